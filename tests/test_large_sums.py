"""Tests that large tables are repartitioned by series before summing, to limit groups per task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgercast.operators import skew
from ledgercast.operators.cleaning import clean_lines
from ledgercast.operators.history import build_monthly_history
from ledgercast.sources.tables import read_table
from tests.even_tables import make_uniform_tables
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_table,
    max_groups_per_partition,
    physical_plan,
    force_large_table_aggregation,
)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_aggregates_hot_key_map_side_and_repartitions_other_keys(
    spark, monkeypatch, hot_key
):
    force_large_table_aggregation(monkeypatch)
    key_expr = f"IF(id % 3 = 0, {hot_key}, id % 400) AS key"
    df = spark.range(3000, numPartitions=3).selectExpr(key_expr, "id % 7 AS month")
    agg_inputs = []

    def aggregate(input_df):
        agg_inputs.append(input_df)
        return input_df.groupBy("key", "month").count()

    expected_df = df.groupBy("key", "month").count()
    assert_same_table(skew.sum_by_series(df, ["key"], aggregate), expected_df)
    for input_df in agg_inputs:
        assert max_groups_per_partition(input_df, ["key", "month"]) < 300
        assert (
            input_df.groupBy(spark_partition_id())
            .count()
            .where("count > 400")
            .isEmpty()
        )


def test_large_monthly_history_uses_single_shuffle(spark, tmp_path, monkeypatch):
    data_dir = write_tables(make_uniform_tables(80), tmp_path)
    lines_df = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    expected = build_monthly_history(lines_df).rows.toArrow()
    force_large_table_aggregation(monkeypatch)
    history_df = build_monthly_history(lines_df).rows
    assert physical_plan(history_df).count(") Exchange") == 1
    assert_same_table(history_df, expected)
