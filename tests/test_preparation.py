"""Tests for cleaning and derived columns, using ledgers small enough to verify by hand."""

from datetime import date

import pytest

from ledgercast.operators import quality
from ledgercast.operators.cleaning import (
    MissingColumnsError,
    clean_lines,
    filter_invalid_periods,
)
from ledgercast.operators.features import prepare_ledger, with_line_metrics
from ledgercast.plans.intake import audit_nulls, list_bad_values, prepare
from tests.odd_tables import BAD_PERIODS
from tests.support import assert_same_table, collect_column, ledger


def test_error_lists_all_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="region, actual_revenue"):
        prepare(ledger(spark).drop("actual_revenue", "region"), str(tmp_path))


def test_clean_lines_keeps_only_valid_periods(spark):
    periods = ["1900-01", "2199-12", "2024-7", "2200-01", "2024-007", *BAD_PERIODS]
    raw_df = ledger(spark, period=periods)
    valid_periods = collect_column(clean_lines(raw_df), "period", "line_id")
    assert valid_periods == [date(1900, 1, 1), date(2199, 12, 1), date(2024, 7, 1)]
    assert filter_invalid_periods(raw_df).count() == 2 + len(BAD_PERIODS)


def test_typed_input_is_cleaned_like_string_input(spark):
    raw_df = spark.createDataFrame(
        [(date(2024, 7, 19), 5)], "period date, actual_revenue int"
    )
    assert tuple(clean_lines(raw_df).first()) == (date(2024, 7, 1), 5.0, 2024, 7)


def test_actual_revenue_is_imputed_before_budget_and_cost(spark):
    raw_df = ledger(
        spark,
        actual_revenue=[200, "abc"],
        budget_revenue=None,
        cost=None,
        prior_year_revenue=None,
    )
    columns = [
        "actual_revenue",
        "budget_revenue",
        "cost",
        "gross_margin_pct",
        "yoy_growth_pct",
    ]
    rows = (
        with_line_metrics(clean_lines(raw_df))
        .orderBy("line_id")
        .select(columns)
        .collect()
    )
    assert rows == [(200, 200, 130, 35, None), (0, 0, 0, 0, None)]


def test_budget_flag_applies_exclusive_thresholds_to_rounded_percentage(spark):
    raw_df = ledger(
        spark, actual_revenue=[105, 105.004, 105.01, 95, 94.99], budget_revenue=100
    )
    flags = collect_column(
        with_line_metrics(clean_lines(raw_df)), "budget_flag", "line_id"
    )
    assert flags == ["on_track", "on_track", "over_budget", "on_track", "under_budget"]


def test_window_features_use_row_offsets_across_missing_months(spark):
    periods = ["2020-07", "2020-08", "2020-10", "2021-01"]
    raw_df = ledger(spark, period=periods, actual_revenue=[10, 20, 30, 40])
    prepared_df = prepare_ledger(clean_lines(raw_df)).orderBy("line_id")
    assert prepared_df.select(
        "period_index", "is_q4", "rolling_3m_avg", "lag_1m"
    ).collect() == [
        (7, 0, 10, None),
        (8, 0, 15, 10),
        (10, 1, 20, 20),
        (13, 0, 30, 30),
    ]


def test_rolling_average_rounds_half_to_even(spark):
    amounts = [1.00, 1.01, 1.01, 1.02, -1.00, -1.01, 1.005, 1.0050000002]
    raw_df = ledger(spark, actual_revenue=amounts, region=list("aabbccdd"))
    means = collect_column(
        prepare_ledger(clean_lines(raw_df)), "rolling_3m_avg", "line_id"
    )
    assert means[1::2] == [1.00, 1.02, -1.00, 1.01]


def test_prepare_skips_metrics_with_missing_inputs_and_preserves_extra_columns(
    spark, tmp_path
):
    raw_df = ledger(spark, **{"cost centre.code": "x`1", "gross_margin": "n/a"})
    row = prepare(raw_df, str(tmp_path)).first().asDict()
    assert (row["cost centre.code"], row["gross_margin"]) == ("x`1", None)
    assert not {"budget_flag", "yoy_growth_pct", "gross_margin_pct"} & row.keys()


def test_prepare_quarantines_invalid_periods_and_logs_null_keys(
    spark, tmp_path, caplog
):
    raw_df = ledger(
        spark, period=["2024-01", "2024-13", "2024-02"], region=[None, None, "North"]
    )
    assert collect_column(
        prepare(raw_df, str(tmp_path)), "rolling_3m_avg", "line_id"
    ) == [None, 1]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/undated_lines.parquet")
    assert_same_table(quarantined_df, raw_df.where("line_id = 1"))
    assert "leaves 1 nulls" in caplog.text and "Set aside 1 rows" in caplog.text


def test_audits_handle_ledger_with_only_required_columns(spark, tmp_path, caplog):
    raw_df = ledger(spark, period=["x", "2024-01"], actual_revenue="?", department=None)
    assert audit_nulls(raw_df).where("column_name = 'actual_revenue'").first()[1:] == (
        True,
        0,
        2,
        0,
    )
    assert "leaves 1 nulls" in caplog.text
    bad_values_df = list_bad_values(raw_df, str(tmp_path))
    assert collect_column(bad_values_df, "outcome", "line_id") == [
        "set_aside",
        "filled",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/undated_lines.parquet").count() == 1
    )


def test_profile_orders_periods_chronologically(spark):
    profile = quality.ledger_profile(
        ledger(spark, period=["2024-9", "2024-10"])
    ).first()
    assert (profile.first_period, profile.last_period) == (
        date(2024, 9, 1),
        date(2024, 10, 1),
    )
