"""Skew-aware joins and partition sizing that preserve parallelism when keys are hot."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, xxhash64

from ledgercast.runtime import estimate_size_bytes, materialize_with_metrics

# Groups with more rows than this are joined in salt buckets of about this size.
HOT_GROUP_ROWS = 50_000
# Caps both the number of salted groups and the salt buckets per group. An unsalted group or a
# single salt bucket therefore holds no more than about 1/10,000 of the rows.
MAX_PIECES = 10_000

_ROWS_PER_TASK = 250_000
# Tables stored in fewer bytes than this are aggregated directly, skipping the counting pass.
_SMALL_TABLE_BYTES = 16 << 20
# Rows are counted per series hash bucket, which bounds the result size at any series cardinality.
_SERIES_BUCKETS = 8192
# Large aggregations may use this many tasks, even if the session has fewer shuffle partitions.
_SUM_TASKS = 200


class GroupLookup:
    """A lookup table with one row per group, for joining back to the detail rows.

    The table is materialized once, with size metrics collected in the same pass. It is broadcast
    if it fits within the session's broadcast threshold; otherwise a shuffle join is used, with
    hot groups salted. ``size`` is the name of the column holding each group's row count.
    """

    def __init__(self, groups_df: DataFrame, keys: Sequence[str], size: str):
        self.keys = list(keys)
        self.size = size
        self.table, metrics = materialize_with_metrics(
            groups_df,
            count="count(*)",
            bytes="sum(octet_length(to_json(struct(*))))",
            largest=f"max({size})",
        )
        self.count = metrics["count"]
        self.bytes = metrics["bytes"] or 0
        self.largest = metrics["largest"] or 0

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto ``rows``; ``how`` is ``inner`` or ``left``."""
        if self.bytes <= get_broadcast_threshold(rows.sparkSession):
            return rows.join(broadcast(self.table), self.keys, how)
        if self.largest <= HOT_GROUP_ROWS:
            return rows.join(self.table.hint("merge"), self.keys, how)
        return salted_join(rows, self.table, self.keys, self.size, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def salted_join(
    rows: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` many-to-one to ``groups_df``, salting hot keys to spread them across tasks.

    A hot group's row is replicated once per salt bucket. Detail rows derive their salt from their
    source partition ID, which also spreads identical rows and is stable across task retries. Only
    the key hashes and bucket counts of at most ``MAX_PIECES`` groups are broadcast. ``groups_df``
    is read twice, so it should be materialized.
    """
    num_salt_buckets = expr(
        f"least(greatest(ceil({size} / {HOT_GROUP_ROWS}), 1), {MAX_PIECES})"
    )
    hot_groups_df = (
        groups_df.where(f"{size} > {HOT_GROUP_ROWS}")
        .groupBy(xxhash64(*keys).alias("_group"))
        .agg(F.max(num_salt_buckets).alias("_pieces"))
        .orderBy(desc("_pieces"), "_group")
        .limit(MAX_PIECES)
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.withColumn("_group", xxhash64(*keys))
            .join(broadcast(hot_groups_df), "_group", "left")
            .withColumn("_salt", expr(salt_sql))
            .drop("_group", "_pieces")
        )

    salted_df = add_salt(rows, "spark_partition_id() % coalesce(_pieces, 1)")
    replicated_df = add_salt(
        groups_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for a compute-heavy stage over ``rows`` rows.

    Uses at least one task per core, capped at the shuffle partition count. By default, adaptive
    query execution coalesces partitions by byte size, which limits parallelism for stages such
    as model fitting that do a lot of work on little data.
    """
    target_tasks = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return min(
        target_tasks,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_sum_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks ``sum_by_series`` uses for ``rows`` rows."""
    return max(get_task_count(spark, rows), min(rows // _ROWS_PER_TASK, _SUM_TASKS))


def sum_by_series(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, a high-cardinality aggregation by ``keys`` and month, to ``rows``.

    Map-side aggregation would make each task hold nearly all of its input, so a large table is
    first repartitioned by series, with a task count based on its row count. Only series too large
    for one task are aggregated map-side, which reduces them well because they have few distinct
    months. Detecting them takes one scan of the key columns.
    """
    if rows.isStreaming or estimate_size_bytes(rows) < _SMALL_TABLE_BYTES:
        return aggregate(rows)
    bucket = pmod(xxhash64(*keys), lit(_SERIES_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    num_tasks = get_sum_task_count(rows.sparkSession, sum(bucket_sizes.values()))
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > _ROWS_PER_TASK
    ]
    if not hot_buckets:
        return aggregate(rows.repartition(num_tasks, *keys))
    non_skewed_df = rows.where(~bucket.isin(hot_buckets)).repartition(num_tasks, *keys)
    return aggregate(non_skewed_df).unionByName(
        aggregate(rows.where(bucket.isin(hot_buckets)))
    )
