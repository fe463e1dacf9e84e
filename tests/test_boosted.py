"""Test boosted models on Spark against per-series reference models and for holdout accuracy."""

import random
from dataclasses import replace

import numpy as np
import pytest

from ledgercast.columns import FEATURES, PRODUCT_KEYS, TRAILING_FEATURES
from ledgercast.models import boosted
from ledgercast.models.boosted import BoostedTrees
from ledgercast.models.fitted import train
from ledgercast.models.pooled import PooledModel
from ledgercast.models.trees import (
    NO_SPLIT,
    BoostingParams,
    fit_ensembles,
    sum_tree_predictions,
)
from ledgercast.operators.cleaning import clean_lines
from ledgercast.operators.history import BLOCK_ROWS, build_monthly_history
from ledgercast.plans.forecast_run import build_ledger_history
from ledgercast.queries import forecasts, intake
from ledgercast.queries.dates import BACKTEST_CUTOFF, SAVED_MODELS_CUTOFF
from ledgercast.sources.tables import read_table
from tests import brute_force
from tests.brute_force import filter_eligible_series, format_month, ledger_series
from tests.odd_tables import (
    make_long_series,
    month_range,
    make_edge_case_tables,
    write_tables,
)
from tests.support import assert_same_rows, assert_same_table, collect_column, ledger

# Distributed training runs one Spark job per tree level, so most of those tests use few trees.
SMALL_BOOSTING_CONFIG = BoostingParams(trees=12, learning_rate=0.4)


class ReferenceBoostedModel:
    """Reference model for a single series, trained on features built without Spark."""

    def __init__(self, points):
        train_size = brute_force.train_count(points)
        self.features, self.target = (
            array[:train_size] for array in brute_force.build_design_matrix(points)
        )
        rows = np.column_stack([np.ones(train_size), self.features, self.target])
        (self.model,) = fit_ensembles([rows], BoostingParams())

    def __call__(self, features):
        rows = np.atleast_2d(np.array(features, float))
        return (
            self.model.base_score + sum_tree_predictions(self.model[1:4], rows)
        ).squeeze()


@pytest.fixture(scope="module")
def alone(odd_data) -> dict:
    return {
        key: ReferenceBoostedModel(points)
        for key, points in filter_eligible_series(ledger_series(odd_data)).items()
    }


def expected_forecasts(series: dict, models: dict) -> list[tuple]:
    return [
        (*key, format_month(month), "boosted_trees", *amounts)
        for key, model in models.items()
        for month, *amounts in brute_force.forecast(series[key], model)
    ]


def train_reference_models(data_dir: str, cutoff: str) -> dict:
    train_series = filter_eligible_series(ledger_series(data_dir, cutoff))
    return {key: ReferenceBoostedModel(points) for key, points in train_series.items()}


def test_forecasts_match_reference_models(spark, odd_data, alone):
    rows = forecasts.boosted_forecast_run(spark, odd_data).collect()
    assert_same_rows(rows, expected_forecasts(ledger_series(odd_data), alone))
    assert {row[4:] for row in rows if row.department == "constant"} == {(1234.56,) * 3}


def test_saved_models_preserve_predictions(spark, odd_data):
    models = train_reference_models(odd_data, SAVED_MODELS_CUTOFF)
    rows = forecasts.boosted_score_saved_models(spark, odd_data).collect()
    assert_same_rows(rows, expected_forecasts(ledger_series(odd_data), models))


def test_backtest_does_not_leak_data_after_cutoff(spark, odd_data):
    train_series = ledger_series(odd_data, BACKTEST_CUTOFF)
    full_series = ledger_series(odd_data)
    expected = [
        row
        for row in expected_forecasts(
            train_series, train_reference_models(odd_data, BACKTEST_CUTOFF)
        )
        if brute_force.parse_month_index(row[2]) in dict(full_series[row[:2]])
    ]
    rows = forecasts.boosted_backtest(spark, odd_data).collect()
    assert_same_rows(
        [(*row[1:3], row.period, row.model, *row[5:8]) for row in rows], expected
    )


def test_model_table_describes_stored_trees(spark, odd_data, alone):
    expected = []
    for key, reference in alone.items():
        _, split_nodes = np.nonzero(reference.model.split_features != NO_SPLIT)
        depth = int(split_nodes.max(initial=-1) + 1).bit_length()
        num_leaves = 200 + len(split_nodes)
        expected.append(
            (
                *key,
                2011,
                reference.target.mean(),
                len(reference.target),
                200,
                depth,
                num_leaves,
            )
        )
    assert_same_rows(forecasts.boosted_model_table(spark, odd_data).collect(), expected)


def test_holdout_metrics_and_final_learning_curve_point_match_reference(
    spark, odd_data, alone
):
    series, expected = ledger_series(odd_data), []
    for key, reference in alone.items():
        train_rmse = round(
            np.sqrt(np.mean((reference.target - reference(reference.features)) ** 2)), 2
        )
        expected.append(
            (
                *key,
                "boosted_trees",
                *brute_force.compute_holdout_metrics(series[key], reference),
                train_rmse,
            )
        )
    assert_same_rows(
        forecasts.boosted_holdout_metrics(spark, odd_data).collect(), expected
    )

    curve = sorted(forecasts.boosted_learning_curve(spark, odd_data).collect())
    assert [row[:2] for row in curve] == [
        (num_trees, len(alone)) for num_trees in range(1, 201)
    ]
    assert curve[-1].test_rmse == pytest.approx(
        np.mean([row[4] for row in expected]), abs=0.01
    )
    assert curve[-1].train_rmse == pytest.approx(
        np.mean([row[8] for row in expected]), abs=0.01
    )
    assert curve[-1].train_rmse < curve[0].train_rmse / 4


def test_feature_importance_is_averaged_over_models_and_sorted_descending(
    spark, odd_data, alone
):
    means = np.mean(
        [reference.model.importances for reference in alone.values()], axis=0
    )
    rows = forecasts.boosted_feature_importance(spark, odd_data).collect()
    assert_same_rows(
        rows, [(name, mean, len(alone)) for name, mean in zip(FEATURES, means)]
    )
    assert [row.feature for row in rows] == [
        FEATURES[index] for index in np.argsort(-means)
    ]
    assert means.sum() == pytest.approx(1 - 1 / len(alone))


def test_models_fit_sample_data_and_beat_mean_baseline(spark, sample_data):
    series = ledger_series(sample_data)
    beats_baseline = []
    for row in forecasts.boosted_holdout_metrics(spark, sample_data).collect():
        _, actuals = brute_force.build_design_matrix(series[row.department, row.region])
        y_train = actuals[: row.train_rows]
        y_test = actuals[row.train_rows :]
        assert row.train_rmse <= y_train.std() / 4
        beats_baseline.append(row.mae < np.abs(y_test - y_train.mean()).mean())
    assert np.mean(beats_baseline) > 0.7


def test_most_forecasts_fall_within_padded_training_range(spark, sample_data):
    ranges, in_range = {}, []
    for key, points in filter_eligible_series(ledger_series(sample_data)).items():
        y_train = brute_force.build_design_matrix(points)[1][
            : brute_force.train_count(points)
        ]
        ranges[key] = y_train.min(), y_train.max()
    for row in forecasts.boosted_forecast_run(spark, sample_data).collect():
        low, high = ranges[row.department, row.region]
        in_range.append(
            low - (high - low) / 10 <= row.forecast <= high + (high - low) / 10
        )
    assert len(in_range) == 12 * len(ranges) and np.mean(in_range) >= 0.95


def test_distributed_training_matches_single_task_training(
    spark, odd_data, monkeypatch
):
    history = build_ledger_history(read_table(spark, odd_data, "revenue_ledger"))
    blockwise_history = replace(
        history, ordinary=history.rows.limit(0), long=history.rows, longest=99
    )
    expected = train(history, BoostedTrees(SMALL_BOOSTING_CONFIG)).materialized()
    monkeypatch.setattr(boosted, "MAX_SERIES", expected.table.count() - 3)
    actual = train(blockwise_history, BoostedTrees(SMALL_BOOSTING_CONFIG))
    assert sorted(actual.table.collect()) == sorted(expected.table.collect())
    assert_same_table(actual.forecast(), expected.forecast())


def make_lines_with_outliers() -> list[tuple]:
    """Generate ``BLOCK_ROWS + 1`` ledger lines with trend, seasonality and 1% outliers at 4x."""
    rng, lines = random.Random(2), []
    for line_id in range(BLOCK_ROWS + 1):
        month = month_range("2020-01", 60)[line_id * 60 // (BLOCK_ROWS + 1)]
        base_amount = (
            1000
            + line_id / 2
            + 400 * np.sin(int(month[5:]) * np.pi / 6)
            + rng.gauss(0, 30)
        )
        amount = base_amount * (4 if rng.random() < 0.01 else 1)
        lines.append(
            (line_id, month, None, None, "outliers", "West", None, f"{amount:.2f}")
        )
    return lines


def relative_training_error(lines: list[tuple]) -> float:
    reference = ReferenceBoostedModel(
        [
            (brute_force.parse_month_index(r[1]), brute_force.number_of(r[7]))
            for r in lines
        ]
    )
    return (
        np.sqrt(np.mean((reference.target - reference(reference.features)) ** 2))
        / reference.target.std()
    )


@pytest.mark.xfail(
    strict=True, reason="200 trees of depth 4 reach 0.258, with every split tried"
)
def test_long_series_with_outliers_has_train_rmse_within_quarter_stddev():
    assert relative_training_error(make_lines_with_outliers()) <= 0.25


def test_long_series_match_reference_models(spark, tmp_path):
    lines = make_long_series() + make_lines_with_outliers()
    random.Random(2).shuffle(lines)
    for part in range(3):
        data_dir = write_tables(
            {"revenue_ledger": lines[part::3]}, tmp_path, f"part-{part}"
        )
    models = train(
        build_ledger_history(read_table(spark, data_dir, "revenue_ledger")),
        BoostedTrees(),
    )

    series = ledger_series(data_dir)
    reference_models = {
        key: ReferenceBoostedModel(points) for key, points in series.items()
    }
    assert_same_rows(
        models.forecast().collect(), expected_forecasts(series, reference_models)
    )
    constant_metrics, seasonal_metrics, outlier_metrics = metrics = sorted(
        models.holdout_metrics(True).collect()
    )
    assert (
        seasonal_metrics.train_rows + seasonal_metrics.test_rows == 13_000 - 12
        and seasonal_metrics.r2 > 0.9
    )
    assert (constant_metrics.rmse, constant_metrics.r2) == (0, 1)
    reference_rmse = (
        relative_training_error(make_lines_with_outliers())
        * reference_models["outliers", "West"].target.std()
    )
    assert outlier_metrics.train_rmse == round(reference_rmse, 2)

    final_point = boosted.learning_curve(models).where("trees = 200").first()
    means = np.mean([(row.train_rmse, row.rmse) for row in metrics], axis=0)
    assert final_point[1:] == pytest.approx((3, *means), abs=0.01)


def product_history(spark, data_dir: str):
    lines_df = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    return build_monthly_history(lines_df, PRODUCT_KEYS)


def assert_predicts_every_later_row(predictions_df, features) -> None:
    holdout_df = features.where(
        f"lag_12m IS NOT NULL AND period > '{BACKTEST_CUTOFF}-01'"
    )
    assert_same_table(
        predictions_df.drop("prediction"),
        holdout_df.select(predictions_df.columns[:-1]),
    )
    assert np.isfinite(collect_column(predictions_df, "prediction")).all()


def test_pooled_model_predicts_all_holdout_rows_without_leakage(
    spark, odd_data, tmp_path
):
    model = PooledModel(
        product_history(spark, odd_data), BACKTEST_CUTOFF, SMALL_BOOSTING_CONFIG
    )
    features = intake.product_line_features(spark, odd_data)
    assert_predicts_every_later_row(model.predictions(), features)

    cutoff = brute_force.parse_month_index(BACKTEST_CUTOFF)
    actuals = make_edge_case_tables()["revenue_actuals"]
    train_rows = [
        row for row in actuals if (brute_force.parse_month_index(row[0]) or 0) <= cutoff
    ]
    history = product_history(
        spark, write_tables({"revenue_actuals": train_rows}, tmp_path)
    )
    train_only_model = PooledModel(history, BACKTEST_CUTOFF, SMALL_BOOSTING_CONFIG)
    assert all(map(np.array_equal, model.trees, train_only_model.trees))


def test_offsetting_reversals_do_not_distort_pooled_model(spark):
    reversal_amounts = [(1e6, 0, -1e6, 0)[month % 4] for month in range(36)]
    stable_amounts = np.random.default_rng(8).normal(100, 5, 36 * 20).round(2).tolist()
    regions = [region for region in range(21) for _ in range(36)]
    periods = month_range("2023-01", 36) * 21
    raw_df = ledger(
        spark,
        region=regions,
        period=periods,
        actual_revenue=reversal_amounts + stable_amounts,
    )
    model = PooledModel(
        build_monthly_history(clean_lines(raw_df)),
        BACKTEST_CUTOFF,
        SMALL_BOOSTING_CONFIG,
    )
    stable_predictions_df = model.predictions().where("region != '0'")
    assert (
        stable_predictions_df.selectExpr(
            "avg(abs(actual_revenue - prediction))"
        ).first()[0]
        < 25
    )


def test_pooled_model_uses_all_features_and_beats_baselines(spark, sample_data):
    model = PooledModel(product_history(spark, sample_data), BACKTEST_CUTOFF)
    assert model.trees.importances.all()
    predictions_df = model.predictions()
    features = intake.product_line_features(spark, sample_data)
    assert_predicts_every_later_row(predictions_df, features)

    train_df = features.where(
        f"lag_12m IS NOT NULL AND period <= '{BACKTEST_CUTOFF}-01'"
    )
    predictors = (
        "prediction",
        np.mean(collect_column(train_df, "actual_revenue")),
        *TRAILING_FEATURES,
    )
    error_exprs = [
        f"sum(abs(actual_revenue - {predictor}))" for predictor in predictors
    ]
    joined_df = predictions_df.join(features, predictions_df.columns[:-1])
    model_error, mean_baseline_error, *feature_baseline_errors = joined_df.selectExpr(
        *error_exprs
    ).first()
    assert model_error <= mean_baseline_error / 2 and model_error < min(
        feature_baseline_errors
    )
