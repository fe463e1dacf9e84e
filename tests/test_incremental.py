"""Tests that incremental tables converge regardless of batching, ordering, replays and failures."""

from datetime import UTC, date, datetime

import pytest

from ledgercast.operators.cleaning import clean_lines
from ledgercast.plans.incremental import (
    CorrectedActuals,
    CurrentForecasts,
    FeatureTable,
    VarianceReport,
)
from ledgercast.queries import updates_sql
from ledgercast.sources.tables import read_table
from tests.support import (
    assert_same_table,
    collect_column,
    inject_task_failure,
    run_sql,
    unreadable,
)


def test_corrections_merge_handles_out_of_order_batches_replays_and_failures(
    spark, odd_data, tmp_path
):
    corrections_df = read_table(spark, odd_data, "revenue_corrections")
    actuals = CorrectedActuals(spark, str(tmp_path))
    actuals.start(read_table(spark, odd_data, "revenue_actuals"))
    snapshot = actuals.read().toArrow()
    with pytest.raises(Exception, match="stopped"):
        actuals.merge(inject_task_failure(corrections_df))
    assert_same_table(actuals.read(), snapshot)

    is_recent = corrections_df.issued_at > datetime(2026, 7, 1, tzinfo=UTC)
    for batch_df in (
        corrections_df.where(is_recent),
        corrections_df.where(~is_recent),
        corrections_df,
    ):
        actuals.merge(batch_df)
    assert_same_table(actuals.read(), run_sql(updates_sql.CORRECTED_ACTUALS, odd_data))
    faults_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/*").select("fault").distinct()
    )
    assert collect_column(faults_df, "fault", "fault") == [
        "invalid_period",
        "missing_name",
        "unknown_kind",
    ]


def test_upserting_older_forecast_run_does_not_overwrite_newer_run(
    spark, odd_data, tmp_path
):
    runs_df = read_table(spark, odd_data, "revenue_forecasts")
    is_recent = runs_df.issued_at >= datetime(2026, 1, 1, tzinfo=UTC)
    current_forecasts = CurrentForecasts(spark, str(tmp_path))
    current_forecasts.upsert(runs_df.where(is_recent))
    with pytest.raises(Exception, match="stopped"):
        current_forecasts.upsert(inject_task_failure(runs_df))
    current_forecasts.upsert(runs_df.where(~is_recent))
    assert_same_table(
        current_forecasts.read(), run_sql(updates_sql.CURRENT_FORECASTS, odd_data)
    )


def test_variance_report_refresh_counts_each_row_exactly_once(
    spark, odd_data, tmp_path
):
    actuals_df = read_table(spark, odd_data, "revenue_actuals")
    budget_df = read_table(spark, odd_data, "revenue_budget")
    report = VarianceReport(spark, str(tmp_path))
    for year in (2000, 2025, 2026):
        report.refresh(actuals_df, budget_df, before=datetime(year, 1, 1, tzinfo=UTC))
    with pytest.raises(Exception, match="stopped"):
        report.refresh(inject_task_failure(actuals_df), budget_df)
    report.refresh(actuals_df, budget_df)
    changed_count = report.changes().where("refresh_kind != 'unchanged'").count()
    assert report.table.read_version(3).count() == changed_count

    report.refresh(actuals_df, budget_df)
    changes_df = report.changes()
    assert (
        set(collect_column(changes_df, "refresh_kind")) == {"unchanged"}
        and changes_df.count() > changed_count
    )
    columns = changes_df.columns[:5]
    expected = run_sql(updates_sql.REFRESHED_VARIANCE, odd_data).select(columns)
    assert_same_table(changes_df.select(columns), expected)


def test_month_close_does_not_read_or_rewrite_earlier_partitions(
    spark, odd_data, tmp_path
):
    lines_df = clean_lines(read_table(spark, odd_data, "revenue_ledger"))
    table = FeatureTable(spark, str(tmp_path))
    table.backfill(lines_df, date(2026, 4, 1))
    with pytest.raises(ValueError, match="backfill"):
        table.close(lines_df, date(2026, 4, 1))
    with unreadable(list(tmp_path.glob("ledger_features/*/*.parquet"))):
        table.close(lines_df, date(2026, 5, 1))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    june_df = lines_df.where("period = '2026-06-01'")
    table.close(june_df.where("region = 'North'"), date(2026, 6, 1))
    with pytest.raises(Exception, match="stopped"):
        table.close(inject_task_failure(june_df), date(2026, 6, 1))
    table.close(june_df, date(2026, 6, 1))
    assert_same_table(table.read(), run_sql(updates_sql.LINE_FEATURES, odd_data))
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }

    with pytest.raises(ValueError, match="later month"):
        table.close(lines_df, date(2026, 5, 1))
    with pytest.raises(ValueError, match="closed already"):
        table.backfill(lines_df, date(2026, 6, 1))
