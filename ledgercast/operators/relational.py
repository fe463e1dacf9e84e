"""Generic DataFrame operations that avoid moving a whole table to a single partition."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from ledgercast.runtime import materialize

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, tasks: int
) -> DataFrame:
    """Add a 1-based global row number in the given order, without a single-partition sort.

    After a distributed sort each partition numbers its own rows, and only the per-partition row
    counts are collected to compute global offsets. The sort is materialized because its range
    boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id_sql = f"shiftright({output_col}, {_ROW_BITS})"
    row_counts = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=1
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[int({partition_id_sql})]"
    return sorted_df.withColumn(
        output_col, expr(f"{offset_sql} + {output_col} % {1 << _ROW_BITS}")
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based rank as the first column.

    Each task keeps its local top rows, and Spark merges them into one sorted partition.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.selectExpr(
        f"int(monotonically_increasing_id() + 1) AS {rank_col}", "*"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra aggregates.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"), *extra_aggs
    )
    original_cols = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return latest_df.selectExpr(*original_cols, *latest_df.columns[len(keys) + 1 :])
