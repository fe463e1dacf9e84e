"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from ledgercast.operators import skew
from ledgercast.operators.accuracy import forecast_variance
from ledgercast.operators.cleaning import clean_lines
from ledgercast.operators.features import prepare_ledger
from ledgercast.operators.history import BLOCK_ROWS
from ledgercast.operators.relational import with_global_row_number
from ledgercast.plans.forecast_run import build_ledger_history
from ledgercast.queries import accuracy, forecasts, intake, updates, variance, warehouse
from ledgercast.sources.tables import read_table
from tests.support import (
    assert_same_table,
    collect_column,
    ledger,
    physical_plan,
    run_sql,
    session_setting,
)
from tests.test_queries_against_sql import REFERENCE_SQL

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def salting(spark, monkeypatch):
    """Lower the hot key threshold and disable broadcasts so that joins run as they do at scale."""
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 2)
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        yield


def largest_partition_share(df) -> float:
    partition_sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("setting", "expected"), [("-1", -1), ("10MB", 10 << 20), ("512b", 512)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, expected):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, setting):
        assert skew.get_broadcast_threshold(spark) == expected


def test_lookup_is_broadcast_only_within_threshold(spark):
    groups_df = spark.range(100).selectExpr(
        "id", "repeat('x', 100) AS name", "1 AS size"
    )
    lookup = skew.GroupLookup(groups_df, ["id"], "size")
    assert "BroadcastHashJoin" in physical_plan(lookup.join(spark.range(5)))
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "10k"):
        assert "Broadcast" not in physical_plan(lookup.join(spark.range(5)))


@pytest.mark.parametrize("most_pieces", [3, 10_000])
def test_salted_join_preserves_rows_even_when_hot_keys_exceed_salting_limit(
    spark, salting, monkeypatch, most_pieces
):
    monkeypatch.setattr(skew, "MAX_PIECES", most_pieces)
    key_expr = "nullif(IF(id % 3 = 0, 0, id % 50), 7) AS key"
    df = spark.range(900, numPartitions=9).selectExpr(key_expr)
    groups_df = df.where("key != 8").groupBy("key").agg(F.count("*").alias("size"))
    for how in ("inner", "left"):
        joined_df = skew.GroupLookup(groups_df, ["key"], "size").join(df, how)
        assert_same_table(joined_df, df.join(groups_df, "key", how))


def test_salting_distributes_identical_rows_across_partitions(spark, salting):
    df = spark.range(6400, numPartitions=64).selectExpr("'hot' AS key")
    lookup = skew.GroupLookup(
        df.groupBy("key").agg(F.count("*").alias("size")), ["key"], "size"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert largest_partition_share(lookup.join(df)) < 0.3


def test_hot_forecast_key_is_salted_even_without_matching_actuals(spark):
    forecasts_df = spark.range(skew.HOT_GROUP_ROWS + 2).selectExpr(
        "'Imaging' AS department",
        "'North' AS region",
        "IF(id = 0, '2024-01', '2030-01') AS forecast_period",
        "1D AS forecast",
    )
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        variance_df = forecast_variance(clean_lines(ledger(spark)), forecasts_df)
        assert "_salt" in physical_plan(variance_df) and collect_column(
            variance_df, "period"
        ) == ["2024-01"]


def test_duplicate_null_key_lines_without_ids_are_preserved_beyond_block_size(spark):
    duplicates_df = spark.range(BLOCK_ROWS + 5).selectExpr(
        "'2024-01' AS period",
        "string(NULL) AS department",
        "'N' AS region",
        "1D AS actual_revenue",
    )
    assert collect_column(prepare_ledger(clean_lines(duplicates_df)), "lag_1m") == [
        None
    ] * (BLOCK_ROWS + 5)


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_rows_are_numbered_across_partitions(spark, count):
    numbered_df = with_global_row_number(
        spark.range(count), [desc("id")], "place", tasks=7
    )
    assert collect_column(numbered_df, "place", "id") == list(range(count, 0, -1))


@pytest.mark.parametrize(
    "query",
    [
        variance.zscore_anomalies,
        warehouse.kpi_zscores,
        warehouse.kpi_region_rank,
        accuracy.forecast_variance,
        updates.stream_anomaly_alerts,
    ],
    ids=lambda query: query.__name__,
)
def test_salted_queries_match_reference_sql(spark, odd_data, salting, query):
    assert_same_table(query(spark, odd_data), run_sql(REFERENCE_SQL[query], odd_data))


def test_long_series_holdout_metrics_are_unchanged_with_broadcast_disabled(
    spark, long_series_data, monkeypatch
):
    expected = forecasts.linear_holdout_metrics(spark, long_series_data).toArrow()
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 2000)
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        assert_same_table(
            forecasts.linear_holdout_metrics(spark, long_series_data), expected
        )


def test_long_series_is_partitioned_into_blocks(spark, long_series_data):
    history = build_ledger_history(
        read_table(spark, long_series_data, "revenue_ledger")
    )
    assert history.longest > 3 * BLOCK_ROWS
    assert largest_partition_share(history.rows.where("department = 'hot'")) < 0.7


@pytest.mark.parametrize(
    "query",
    [
        intake.prepare_ledger,
        forecasts.standardized_training_split,
        forecasts.future_features,
        updates.monthly_close_append,
    ],
    ids=lambda query: query.__name__,
)
def test_long_series_features_are_correct_across_block_boundaries(
    spark, long_series_data, query
):
    expected = run_sql(REFERENCE_SQL[query], long_series_data)
    assert_same_table(query(spark, long_series_data), expected)
