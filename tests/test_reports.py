"""Tests for variance, KPI and accuracy reports: thresholds, zero denominators, ties and sorting."""

import logging
from datetime import date

import pytest

from ledgercast.operators import accuracy, kpi, variance
from ledgercast.operators.cleaning import MissingColumnsError, clean_lines
from ledgercast.operators.variance import aggregate_department_months
from ledgercast.plans.variance_run import build_budget_report
from ledgercast.queries import warehouse
from ledgercast.queries import variance as variance_queries
from tests.support import collect_column, ledger

FORECAST_SCHEMA = "department string, region string, forecast_period string, model string, forecast double"


def make_clean_lines_df(spark, **columns):
    return clean_lines(ledger(spark, **columns))


def test_budget_report_treats_exactly_ten_percent_as_ok_and_logs_flag_counts(
    spark, caplog
):
    caplog.set_level(logging.INFO, "ledgercast")
    df = make_clean_lines_df(
        spark,
        department=list("abcd"),
        actual_revenue=[110, 110.01, 89.99, 90],
        budget_revenue=100,
    )
    assert collect_column(
        build_budget_report(aggregate_department_months(df)), "flag"
    ) == ["UNDER", "OK", "OK", "OVER"]
    assert "1 department months are over budget and 1 under" in caplog.text


def test_budget_variance_requires_budget_column(spark):
    with pytest.raises(MissingColumnsError, match="budget_revenue"):
        variance.compute_budget_variance(
            aggregate_department_months(make_clean_lines_df(spark))
        )


def test_yoy_variance_without_prior_year_column_is_empty_with_same_schema(
    spark, caplog
):
    report_df, baseline_df = (
        variance.yoy_variance(aggregate_department_months(df))
        for df in (
            make_clean_lines_df(spark),
            make_clean_lines_df(spark, prior_year_revenue=1),
        )
    )
    assert report_df.dtypes == baseline_df.dtypes
    assert report_df.isEmpty() and "no prior_year_revenue" in caplog.text


def test_zero_denominator_handling_is_report_specific(spark):
    df = make_clean_lines_df(
        spark, actual_revenue=50, budget_revenue=0, prior_year_revenue=None
    )
    assert variance.compute_budget_variance(aggregate_department_months(df)).first()[
        -2:
    ] == (0, "OK")
    assert variance.yoy_variance(aggregate_department_months(df)).first()[-3:] == (
        0,
        50,
        0,
    )
    for input_df in (df, df.drop("prior_year_revenue")):
        summary_df = variance.executive_summary(aggregate_department_months(input_df))
        assert summary_df.first()[-5:] == (0, None, 50, None, None)
    assert kpi.monthly_summary(df).first()[-4:] == (None, 50, None, None)


def test_variance_reports_round_ties_to_even_and_warehouse_reports_away_from_zero(
    spark,
):
    df = make_clean_lines_df(spark, actual_revenue=0.125, budget_revenue=0.25)
    assert (
        variance.compute_budget_variance(aggregate_department_months(df))
        .first()
        .variance_amt
        == -0.12
    )
    assert kpi.budget_status(df, date(2024, 6, 30)).first().variance == -0.13


def test_budget_status_compares_unrounded_amounts(spark):
    actuals = [10500, 10500.004, 9500, 9499.999]
    df = make_clean_lines_df(
        spark, department=list("abcd"), actual_revenue=actuals, budget_revenue=10000
    )
    statuses = collect_column(kpi.budget_status(df, date(2024, 1, 1)), "budget_status")
    assert statuses == ["ON TRACK", "OVER BUDGET", "ON TRACK", "UNDER BUDGET"]


def test_region_rank_ties_are_unaffected_by_floating_point_error(spark):
    df = make_clean_lines_df(
        spark,
        region=list("aabc"),
        actual_revenue=[0.1, 0.2, 0.3, 0.12],
        budget_revenue=1,
    )
    ranked_rows = (
        kpi.region_rank(df).select("revenue_rank", "pct_of_total_revenue").collect()
    )
    assert ranked_rows == [(1, 41.7), (1, 41.7), (3, 16.7)]


def test_accuracy_band_upper_bounds_are_inclusive(spark):
    actuals_df = make_clean_lines_df(
        spark, region=list("abcde"), actual_revenue=[105, 115, 115.01, 50, 50]
    )
    forecasts = [100.0, 100.0, 100.0, 0.0, None]
    rows = [
        ("Imaging", region, "2024-1", "m", value)
        for region, value in zip("abcde", forecasts)
    ]
    variance_df = accuracy.forecast_variance(
        actuals_df, spark.createDataFrame(rows, FORECAST_SCHEMA)
    )
    expected = ["ACCURATE", "ACCEPTABLE", "INACCURATE", "ACCURATE", "INACCURATE"]
    assert collect_column(variance_df, "accuracy_flag", "region") == expected


def test_actual_revenue_is_not_double_counted_across_models(spark):
    rows = [
        ("Imaging", "North", "2024-01", "a", 90.0),
        ("Imaging", "North", "2024-01", "b", 110.0),
    ]
    actuals_df = make_clean_lines_df(spark, actual_revenue=100)
    report_df = kpi.forecast_vs_actual(
        actuals_df, spark.createDataFrame(rows, FORECAST_SCHEMA)
    )
    assert report_df.first()[-4:] == (100, 100, 0, 0)


def test_forecast_variance_without_matching_actuals_warns_and_returns_no_rows(
    spark, caplog
):
    forecasts_df = spark.createDataFrame(
        [("Imaging", "North", "2030-01", "m", 1.0)], FORECAST_SCHEMA
    )
    assert accuracy.forecast_variance(
        make_clean_lines_df(spark), forecasts_df
    ).isEmpty()
    assert "share no month" in caplog.text


def test_price_volume_bridge_reconciles_prior_year_to_actual(spark, odd_data):
    rows = warehouse.price_volume_bridge(spark, odd_data).collect()
    assert rows and all(
        sum(row[2:-1]) == pytest.approx(row.actual_revenue) for row in rows
    )
    bridge_actuals = {row[:2]: row.actual_revenue for row in rows}
    trend_actuals = {
        row[:2]: row[2]
        for row in warehouse.kpi_rolling_trend(spark, odd_data).collect()
    }
    assert bridge_actuals == dict.fromkeys(bridge_actuals, 0) | trend_actuals


SORT_KEYS = {
    variance_queries.budget_variance: lambda row: (row.period, row.variance_pct),
    variance_queries.yoy_variance: lambda row: (row.period, row.department),
    variance_queries.executive_summary: lambda row: -row.total_actual,
    warehouse.kpi_monthly_summary: lambda row: (row.period, row.department or ""),
    warehouse.kpi_department_summary: lambda row: -row.total_actual,
    warehouse.kpi_region_rank: lambda row: -row.total_actual,
    warehouse.kpi_budget_status: lambda row: (row.period, row.department or ""),
    warehouse.kpi_rolling_trend: lambda row: (row.department or "", row.period),
    warehouse.kpi_forecast_vs_actual: lambda row: -abs(row.forecast_error or 0),
    warehouse.kpi_top_anomalies: lambda row: -abs(row.z_score),
    warehouse.monthly_executive_report: lambda row: (
        not row.is_total,
        row.ytd_variance,
    ),
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_reports_are_sorted_in_display_order(spark, odd_data, query):
    keys = [SORT_KEYS[query](row) for row in query(spark, odd_data).collect()]
    assert len(keys) > 3 and keys == sorted(keys)
