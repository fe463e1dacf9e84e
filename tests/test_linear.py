"""Tests for the linear models against a per-series NumPy reference fit."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ledgercast.columns import FEATURES
from ledgercast.models import linear
from ledgercast.queries import forecasts
from ledgercast.queries.dates import (
    BACKTEST_CUTOFF,
    ROLLING_CUTOFFS,
    SAVED_MODELS_CUTOFF,
)
from tests import brute_force
from tests.brute_force import (
    LeastSquares,
    filter_eligible_series,
    format_month,
    ledger_series,
    monthly_totals,
)
from tests.support import assert_same_rows

# A prediction within floating-point error of a half cent may round up or down.
CENT_TOLERANCE = 0.01001


def expected_forecasts(series: dict, trained_on: dict | None = None) -> list[tuple]:
    return [
        (*key, format_month(month), "linear_regression", *amounts)
        for key, train_points in filter_eligible_series(trained_on or series).items()
        for month, *amounts in brute_force.forecast(
            series[key], LeastSquares(train_points)
        )
    ]


def forecasts_with_actuals(data_dir: str, cutoff: str):
    """Yield the key, step, month, actual, forecast and bounds for each forecast with an actual."""
    full_series = ledger_series(data_dir)
    for key, train_points in filter_eligible_series(
        ledger_series(data_dir, cutoff)
    ).items():
        actuals = monthly_totals(full_series[key])
        predictions = brute_force.forecast(train_points, LeastSquares(train_points))
        for step, (month, *amounts) in enumerate(predictions, 1):
            if month in actuals:
                yield key, step, month, actuals[month], *amounts


def test_forecasts_match_reference(spark, any_data):
    rows = forecasts.linear_forecast_run(spark, any_data).collect()
    assert_same_rows(rows, expected_forecasts(ledger_series(any_data)), CENT_TOLERANCE)


@pytest.mark.parametrize("triangles", [2, 409])
def test_blockwise_fit_of_long_series_matches_reference(
    spark, long_series_data, monkeypatch, triangles
):
    monkeypatch.setattr(linear, "_TRIANGLES_PER_BLOCK", triangles)
    rows = forecasts.linear_forecast_run(spark, long_series_data).collect()
    assert_same_rows(
        rows, expected_forecasts(ledger_series(long_series_data)), CENT_TOLERANCE
    )


def test_product_line_forecasts_match_reference(spark, any_data):
    rows = forecasts.product_line_forecast(spark, any_data).collect()
    assert_same_rows(
        rows, expected_forecasts(brute_force.product_series(any_data)), CENT_TOLERANCE
    )


def test_saved_models_forecast_from_newer_history(spark, any_data):
    train_series = ledger_series(any_data, SAVED_MODELS_CUTOFF)
    expected = expected_forecasts(ledger_series(any_data), trained_on=train_series)
    rows = forecasts.linear_score_saved_models(spark, any_data).collect()
    assert_same_rows(rows, expected, CENT_TOLERANCE)


def test_saved_coefficients_and_scalers_match_reference(spark, any_data):
    series = filter_eligible_series(ledger_series(any_data))
    models = {key: LeastSquares(points) for key, points in series.items()}
    rows = forecasts.linear_model_table(spark, any_data).collect()
    assert len(rows) == len(FEATURES) * len(models)
    for row in rows:
        model = models[row.department, row.region]
        feature_idx = FEATURES.index(row.feature)
        mean = model.means[feature_idx] - 12 * row.base_year * (
            row.feature == "period_index"
        )
        expected = (
            model.coefficients[feature_idx],
            mean,
            model.scales[feature_idx],
            model.intercept,
        )
        assert row[3:7] == pytest.approx(expected, rel=1e-8, abs=1e-7), row


@pytest.mark.parametrize(
    ("query", "name", "leak_free"),
    [
        (forecasts.linear_holdout_metrics, "linear_regression", False),
        (forecasts.linear_leak_free_metrics, "linear_leak_free", True),
    ],
)
def test_holdout_metrics_match_reference(spark, any_data, query, name, leak_free):
    expected = [
        (
            *key,
            name,
            *brute_force.compute_holdout_metrics(
                points, LeastSquares(points, leak_free), leak_free
            ),
        )
        for key, points in filter_eligible_series(ledger_series(any_data)).items()
    ]
    assert_same_rows(query(spark, any_data).collect(), expected)


def test_top_series_by_r2_breaks_ties_by_name(spark, odd_data):
    metrics = forecasts.linear_holdout_metrics(spark, odd_data).collect()
    expected = sorted(metrics, key=lambda row: (-row.r2, row.department, row.region))[
        :10
    ]
    assert [row.department for row in expected[:2]] == ["constant", "linear"]
    top_rows = forecasts.linear_top_series(spark, odd_data).collect()
    assert top_rows == [(rank, *row) for rank, row in enumerate(expected, 1)]


def test_recursive_forecasts_use_previous_predictions_as_inputs(spark, any_data):
    rows = forecasts.recursive_linear_forecast(spark, any_data).collect()
    expected = {}
    for key, points in filter_eligible_series(ledger_series(any_data)).items():
        model = LeastSquares(points, leak_free=True)
        window = points[-12:]
        for step in range(1, 13):
            month = window[-1][0] + 1
            features, _ = brute_force.build_design_matrix(
                [*window, (month, 0)], leak_free=True
            )
            window = [*window[1:], (month, model(features)[0])]
            expected[(*key, step, format_month(month))] = window[-1][1]
    assert {row[:4]: row.forecast for row in rows} == pytest.approx(expected, rel=1e-7)


def test_backtest_evaluates_forecasts_without_lookahead(spark, any_data):
    rows = forecasts.linear_backtest(spark, any_data).collect()
    expected = [
        (format_month(month), *key, "linear_regression", float(actual), *amounts)
        for key, _, month, actual, *amounts in forecasts_with_actuals(
            any_data, BACKTEST_CUTOFF
        )
    ]
    assert_same_rows([row[:8] for row in rows], expected, CENT_TOLERANCE)
    for row in rows:
        actual, forecast = map(
            brute_force.number_of, (row.actual_revenue, row.forecast)
        )
        error = round(actual - forecast, 2)
        error_pct = round(100 * error / forecast, 2)
        grade = ("ACCURATE", "ACCEPTABLE", "INACCURATE")[
            (abs(error_pct) > 5) + (abs(error_pct) > 15)
        ]
        assert row[8:] == (float(error), float(error_pct), grade)


def test_rolling_origin_backtest_reports_error_by_cutoff_and_step(spark, any_data):
    results_by_key = defaultdict(list)
    for cutoff in ROLLING_CUTOFFS:
        for _, step, _, actual, forecast, lower, upper in forecasts_with_actuals(
            any_data, cutoff
        ):
            results_by_key[cutoff, step].append(
                (actual - forecast, lower <= float(actual) <= upper)
            )
    expected = []
    for key, results in results_by_key.items():
        errors, covered = np.array(results, float).T
        metrics = np.abs(errors).mean(), math.sqrt((errors**2).mean()), errors.mean()
        expected.append((*key, len(results), *metrics, 100 * covered.mean()))
    assert_same_rows(
        forecasts.rolling_origin_backtest(spark, any_data).collect(), expected, 0.002
    )
