"""Tests for the ARIMA baseline and model selection."""

import numpy as np
import pytest

from ledgercast.functions.money import cast_to_doubles
from ledgercast.models import evaluation
from ledgercast.models.arima import arima_forecast
from ledgercast.models.linear import LinearRegression
from ledgercast.operators.cleaning import clean_lines
from ledgercast.plans.forecast_run import export_comparison
from ledgercast.queries import forecasts
from ledgercast.sources.tables import read_table
from tests.odd_tables import month_range
from tests.support import assert_same_rows, assert_same_table, ledger


def make_monthly_lines_df(spark, series: dict):
    records = [(name, *point) for name, points in series.items() for point in points]
    regions, periods, amounts = map(list, zip(*records))
    return clean_lines(
        ledger(spark, region=regions, period=periods, actual_revenue=amounts)
    )


def test_arima_extrapolates_trend_and_seasonality_with_missing_months(spark):
    time = np.arange(52)
    actuals = 500 + 4 * time + 50 * np.sin(time * np.pi / 6 + 1)
    points = [
        point
        for i, point in enumerate(zip(month_range("2020-01", 40), actuals))
        if i % 7 != 3
    ]
    rows = sorted(
        arima_forecast(make_monthly_lines_df(spark, {"wave": points})).collect()
    )
    assert [row.forecast_period for row in rows] == month_range("2023-05", 12)
    assert [row.forecast for row in rows] == pytest.approx(actuals[40:], abs=0.01)


def test_arima_captures_autocorrelation_and_widens_intervals_with_horizon(spark):
    rng = np.random.default_rng(4)
    level = np.zeros((60, 241))
    for month in range(1, 241):
        level[:, month] = 0.8 * level[:, month - 1] + rng.normal(0, 10, 60)
    series = {
        f"{i:02d}": zip(month_range("2000-01", 240), 1000 + values)
        for i, values in enumerate(level)
    }
    rows = sorted(arima_forecast(make_monthly_lines_df(spark, series)).collect())
    first_step, last_step = (
        np.array([row[4:7] for row in rows[step::12]]) for step in (0, 11)
    )
    assert np.std(1000 + level[:, -1] - first_step[:, 0]) < 0.75 * np.std(level[:, -1])
    assert np.median(first_step[:, 2] - first_step[:, 0]) == pytest.approx(
        1.96 * 10, rel=0.1
    )
    assert np.median(last_step[:, 2] - last_step[:, 0]) == pytest.approx(
        1.96 * 10 / 0.6, rel=0.2
    )


def test_arima_covers_same_series_and_months_as_main_models(spark, odd_data):
    rows = forecasts.arima_baseline_forecast(spark, odd_data).collect()
    linear_rows = forecasts.linear_forecast_run(spark, odd_data).collect()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in linear_rows])
    assert all(row.lower_bound <= row.forecast <= row.upper_bound for row in rows)
    constant_forecasts = {row[4:] for row in rows if row.department == "constant"}
    assert constant_forecasts == {(1234.56, 1234.56, 1234.56, "(0,0,0)")}


def test_leaderboard_matches_backtests(spark, sample_data):
    leaderboard = {
        row.model: row
        for row in forecasts.backtest_leaderboard(spark, sample_data).collect()
    }
    backtest_df = forecasts.linear_backtest(spark, sample_data)
    pair_count, mae = backtest_df.selectExpr(
        "count(*)", "avg(abs(actual_revenue - forecast))"
    ).first()
    assert [row.pairs for row in leaderboard.values()] == [pair_count] * 3
    assert leaderboard["linear_regression"].mae == pytest.approx(mae)
    assert leaderboard["arima"].wape_pct < 15 and leaderboard["arima"].coverage_pct > 85


def test_calibrated_intervals_meet_target_coverage_out_of_sample(spark, sample_data):
    lines_df = clean_lines(read_table(spark, sample_data, "revenue_ledger"))
    history_df = evaluation.filter_through_cutoff(lines_df, "2025-06")
    for coverage in (0.6, 0.95):
        forecast_df = evaluation.calibrated_forecasts(
            history_df, LinearRegression(), "2024-06", coverage=coverage
        )
        joined_df = cast_to_doubles(
            evaluation.join_actuals(forecast_df, lines_df, ["department", "region"])
        )
        coverage_df = joined_df.selectExpr(
            "avg(int(actual_revenue BETWEEN lower_bound AND upper_bound))"
        )
        assert coverage_df.first()[0] == pytest.approx(coverage, abs=0.07)


def test_combines_and_compares_models_and_selects_champion(spark, odd_data, tmp_path):
    combined_df = forecasts.linear_forecast_run(spark, odd_data).union(
        forecasts.boosted_forecast_run(spark, odd_data)
    )
    assert_same_table(forecasts.combined_forecasts(spark, odd_data), combined_df)

    linear = {
        row[:2]: row
        for row in forecasts.linear_holdout_metrics(spark, odd_data).collect()
    }
    boosted = {
        row[:2]: row
        for row in forecasts.boosted_holdout_metrics(spark, odd_data).collect()
    }
    best_models = {
        key: min(linear[key], boosted[key], key=lambda row: row.rmse).model
        for key in linear
    }
    assert (
        len(set(best_models.values())) == 2
        and best_models["constant", "West"] == "linear_regression"
    )

    comparison_df = export_comparison(
        read_table(spark, odd_data, "revenue_ledger"), str(tmp_path)
    )
    expected = [
        (*k, *row[6:], *row[3:6], *boosted[k][3:6], best_models[k])
        for k, row in linear.items()
    ]
    assert_same_rows(comparison_df.collect(), expected)
    assert spark.read.csv(
        f"{tmp_path}/model_metrics.csv", header=True
    ).count() == 2 * len(linear)

    champions = [
        (*row, linear[row[:2]].rmse, boosted[row[:2]].rmse)
        for row in combined_df.collect()
        if row.model == best_models[row[:2]]
    ]
    assert_same_rows(forecasts.champion_forecast(spark, odd_data).collect(), champions)
