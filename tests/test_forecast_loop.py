"""Tests for warehouse forecast publishing, evaluation and retraining against Python references."""

import logging
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest

from ledgercast.operators import accuracy
from ledgercast.operators.cleaning import MissingColumnsError, clean_lines
from ledgercast.plans.forecast_loop import (
    ModelStore,
    evaluate_published_forecasts,
    publish_run,
)
from ledgercast.queries import forecasts
from ledgercast.queries.dates import AS_OF, EARLIER_RUNS, MODELS_STORED_AT
from ledgercast.settings import Settings
from ledgercast.sources.stored import VersionedTable
from ledgercast.sources.tables import read_table
from tests import brute_force
from tests.brute_force import format_month, parse_month_index
from tests.odd_tables import month_range, make_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_column
from tests.test_boosted import ReferenceBoostedModel

EARLY = datetime(2026, 7, 1, tzinfo=UTC)
LATE = datetime(2026, 8, 1, tzinfo=UTC)
FAR_FUTURE = datetime(2200, 1, 1, tzinfo=UTC)
METHODS = {
    "linear_regression": brute_force.LeastSquares,
    "boosted_trees": ReferenceBoostedModel,
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write edge-case actuals plus three series; late rows restate one and make another eligible."""
    spans = {
        "settled": ("2020-07", 74),
        "restated": ("2022-01", 54),
        "young": ("2024-07", 24),
    }
    rows = [
        (
            month,
            int(month[:4]),
            1,
            department,
            "East",
            None,
            500 + i**2 % 97,
            None,
            1,
            EARLY,
        )
        for department, span in spans.items()
        for i, month in enumerate(month_range(*span))
    ]
    rows[-1] = (*rows[-1][:-1], LATE)
    rows += [
        ("2023-3", 2023, 3, "restated", "East", "Basic", 900, None, 1, LATE),
        ("2023-04", 2023, 4, "restated", "East", "Basic", None, None, 1, LATE),
        # Late but excluded: the stored year predates the lookback, or the period is after as-of.
        ("2023-03", 2019, 3, "settled", "East", "Basic", 900, None, 1, LATE),
        ("2026-07", 2026, 7, "settled", "East", "Basic", 900, None, 1, LATE),
    ]
    tables = {"revenue_actuals": make_edge_case_tables()["revenue_actuals"] + rows}
    return write_tables(tables, tmp_path_factory.mktemp("loop"))


def read_run_input_rows(data_dir: str, as_of: date, years: int = 4) -> list[dict]:
    return [
        row
        for row in brute_force.read_table_rows(data_dir, "revenue_actuals")
        if (row["year"] or 0) >= as_of.year - years
        and None
        not in (row["department"], row["region"], parse_month_index(row["period"]))
        and parse_month_index(row["period"]) <= parse_month_index(f"{as_of:%Y-%m}")
    ]


def monthly_series(rows: list[dict]) -> dict[tuple, list[tuple]]:
    series = defaultdict(list)
    for row in rows:
        amount = brute_force.number_of(row["actual_revenue"]) or Fraction(0)
        series[row["department"], row["region"]].append(
            (parse_month_index(row["period"]), amount)
        )
    return {
        key: sorted(brute_force.monthly_totals(points).items())
        for key, points in series.items()
    }


def expected_run(
    data_dir: str, as_of: date, loaded_before: datetime = FAR_FUTURE
) -> dict[tuple, dict]:
    """Return the history length (``months``) and each model's forecast rows for every series."""
    input_rows = [
        row
        for row in read_run_input_rows(data_dir, as_of)
        if row["loaded_at"] < loaded_before
    ]
    return {
        key: {"months": len(points)}
        | {
            name: brute_force.forecast(points, fit(points))
            for name, fit in METHODS.items()
        }
        for key, points in brute_force.filter_eligible_series(
            monthly_series(input_rows)
        ).items()
    }


def test_warehouse_run_returns_both_models_in_wide_format(spark, data, caplog):
    caplog.set_level(logging.INFO, "ledgercast")
    expected = [
        (*key, format_month(linear[0]), run["months"], *linear[1:], *boosted[1:])
        for key, run in expected_run(data, AS_OF).items()
        for linear, boosted in zip(*map(run.get, METHODS))
    ]
    result_df = forecasts.warehouse_forecast_run(spark, data)
    assert_same_rows(result_df.drop("issued_at").collect(), expected)
    assert set(result_df.toArrow()["issued_at"].to_pylist()) == {EARLY}
    assert caplog.text.count("median holdout mae") == 2


def test_published_forecasts_are_evaluated_against_later_actuals(spark, data):
    published = defaultdict(lambda: defaultdict(list))
    for as_of in EARLIER_RUNS:
        for key, run in expected_run(data, as_of).items():
            for model in METHODS:
                for month, forecast, *_ in run[model]:
                    published[key, month][model].append(forecast)
    actuals = monthly_series(read_run_input_rows(data, date(2199, 12, 31), years=2199))
    rows = forecasts.publish_and_grade_forecasts(spark, data).collect()
    rows_by_key = {
        (row[1:3], parse_month_index(f"{row.period:%Y-%m}")): row for row in rows
    }
    assert rows_by_key.keys() == {
        (key, month) for key, month in published if month in dict(actuals[key])
    }
    assert {row.forecasts for row in rows} == {2, 4}
    for (key, month), row in rows_by_key.items():
        linear, boosted = (
            sum(v) / len(v) for v in map(published[key, month].get, METHODS)
        )
        actual = float(dict(actuals[key])[month])
        mean = (linear + boosted) / 2
        assert row.forecasts == 2 * len(published[key, month]["boosted_trees"])
        expected = (
            actual,
            linear,
            boosted,
            mean,
            actual - mean,
            100 * (actual - mean) / mean,
        )
        assert row[5:] == pytest.approx(expected, abs=0.00501)


def test_published_table_is_compatible_with_accuracy_reports(
    spark, data, tmp_path, caplog
):
    locations = {"source": {"path": data}, "warehouse": {"path": str(tmp_path)}}
    settings = Settings(
        forecast_horizon_months=2, models=("linear_regression",), **locations
    )
    publish_run(spark, settings, date(2026, 12, 31))
    assert (
        evaluate_published_forecasts(spark, settings).isEmpty()
        and "share no month" in caplog.text
    )

    run_df = publish_run(spark, settings, EARLIER_RUNS[0])
    assert "too short for a model" in caplog.text
    assert collect_column(run_df.where("department = 'settled'"), "history_months") == [
        54,
        54,
    ]
    published_df = spark.read.parquet(f"{tmp_path}/revenue_forecasts.parquet")
    lines_df = clean_lines(read_table(spark, data, "revenue_actuals")).where(
        "region = 'East'"
    )
    assert collect_column(
        accuracy.compute_interval_coverage(lines_df, published_df), "pairs"
    ) == [4]
    assert sorted(
        collect_column(
            accuracy.compute_skill_by_lead_time(lines_df, published_df), "lead_months"
        )
    ) == [0, 1]

    with pytest.raises(MissingColumnsError, match="district"):
        publish_run(spark, replace(settings, series_keys=("district",)), AS_OF)


def test_refresh_reports_forecast_change_per_series(spark, data):
    before = expected_run(data, AS_OF, MODELS_STORED_AT)
    after = expected_run(data, AS_OF)
    late_rows = (
        row
        for row in read_run_input_rows(data, AS_OF)
        if row["loaded_at"] >= MODELS_STORED_AT
    )
    late_counts = Counter((row["department"], row["region"]) for row in late_rows)
    expected = []
    for key, run in after.items():
        refresh_kind = (
            "new"
            if key not in before
            else "retrained" if late_counts[key] else "unchanged"
        )
        totals = [
            sum(row[1] for row in runs[key][model]) if key in runs else None
            for model in METHODS
            for runs in (after, before)
        ]
        expected.append(
            (
                *key,
                late_counts[key],
                refresh_kind,
                format_month(run["boosted_trees"][0][0]),
                *totals,
            )
        )
    assert_same_rows(forecasts.retrain_changed_series(spark, data).collect(), expected)
    east_changes = {row[0]: row[2:4] for row in expected if row[1] == "East"}
    assert east_changes == dict(
        settled=(0, "unchanged"), restated=(2, "retrained"), young=(1, "new")
    )


def test_refresh_retrains_only_changed_series_and_recovers_from_failure(
    spark, data, tmp_path, monkeypatch
):
    def fail_before_commit(table, *args, original_add=VersionedTable.add):
        if table.path.endswith("coverage"):
            raise RuntimeError("stopped")
        original_add(table, *args)

    def assert_stored_forecasts_match(loaded_before: datetime) -> None:
        expected = [
            (*key, format_month(month), model, *amounts)
            for key, run in expected_run(data, AS_OF, loaded_before).items()
            for model in METHODS
            for month, *amounts in run[model]
        ]
        assert_same_rows(store.forecasts().collect(), expected)

    actuals_df = read_table(spark, data, "revenue_actuals")
    store = ModelStore(spark, str(tmp_path), AS_OF)
    store.refresh(actuals_df, before=MODELS_STORED_AT)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionedTable, "add", fail_before_commit)
        store.refresh(actuals_df)
    assert_stored_forecasts_match(MODELS_STORED_AT)
    for _ in range(2):
        store.refresh(actuals_df)
    assert_stored_forecasts_match(FAR_FUTURE)
    assert set(collect_column(store.changes(), "refresh_kind")) == {"unchanged"}
    assert store.models("boosted_trees").where("region = 'East'").count() == 3
    retrained_df = VersionedTable(spark, f"{tmp_path}/boosted_trees").read_version(1)
    assert sorted(
        collect_column(retrained_df.where("region = 'East'"), "department")
    ) == ["restated", "young"]
