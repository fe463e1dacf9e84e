"""Compare every SQL-expressible query against its DuckDB reference on two datasets."""

import pytest

from ledgercast.queries import (
    accuracy,
    accuracy_sql,
    forecasts,
    forecasts_sql,
    intake,
    intake_sql,
    updates,
    updates_sql,
    variance,
    variance_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    intake.prepare_ledger: intake_sql.PREPARED_LEDGER,
    intake.ledger_null_audit: intake_sql.NULL_AUDIT,
    intake.ledger_bad_values: intake_sql.BAD_VALUES,
    intake.ledger_profile: intake_sql.LEDGER_PROFILE,
    intake.series_gap_audit: intake_sql.SERIES_GAPS,
    intake.booking_completeness: intake_sql.BOOKING_COMPLETENESS,
    intake.duplicate_postings: intake_sql.DUPLICATE_POSTINGS,
    intake.ledger_warehouse_tie_out: intake_sql.LEDGER_RECONCILIATION,
    intake.seasonality_profile: intake_sql.SEASONALITY,
    intake.series_totals: intake_sql.SERIES_TOTALS,
    intake.product_line_features: intake_sql.PRODUCT_LINE_FEATURES,
    intake.calendar_aligned_features: intake_sql.CALENDAR_ALIGNED_FEATURES,
    intake.export_cleaned_csv: intake_sql.CLEANED_LEDGER,
    intake.export_actuals_parquet: intake_sql.ACTUALS_BY_YEAR,
    variance.budget_variance: variance_sql.BUDGET_VARIANCE,
    variance.yoy_variance: variance_sql.YOY_VARIANCE,
    variance.executive_summary: variance_sql.EXECUTIVE_SUMMARY,
    variance.zscore_anomalies: variance_sql.ANOMALIES,
    variance.budget_exceptions: variance_sql.BUDGET_EXCEPTIONS,
    variance.budget_flag_counts: variance_sql.FLAG_COUNTS,
    variance.off_track_streaks: variance_sql.OFF_TRACK_STREAKS,
    variance.variance_report_run: variance_sql.DEPARTMENT_SCORECARD,
    warehouse.extract_warehouse_actuals: warehouse_sql.RECENT_ACTUALS,
    warehouse.extract_warehouse_budget: warehouse_sql.APPROVED_BUDGET,
    warehouse.warehouse_ledger_build: warehouse_sql.WAREHOUSE_LEDGER,
    warehouse.warehouse_kpi_run: warehouse_sql.KPI_CONTROL_TOTALS,
    warehouse.warehouse_load_modes: warehouse_sql.TABLE_AFTER_EACH_LOAD,
    warehouse.kpi_monthly_summary: warehouse_sql.MONTHLY_SUMMARY,
    warehouse.kpi_department_summary: warehouse_sql.DEPARTMENT_SUMMARY,
    warehouse.kpi_region_rank: warehouse_sql.REGION_RANK,
    warehouse.kpi_budget_status: warehouse_sql.STATUS_THIS_YEAR,
    warehouse.kpi_rolling_trend: warehouse_sql.ROLLING_TREND,
    warehouse.kpi_forecast_vs_actual: warehouse_sql.FORECAST_VS_ACTUAL,
    warehouse.kpi_zscores: warehouse_sql.CELL_Z_SCORES,
    warehouse.kpi_top_anomalies: warehouse_sql.TOP_ANOMALIES,
    warehouse.series_anomalies: warehouse_sql.SERIES_ANOMALIES,
    warehouse.monthly_executive_report: warehouse_sql.EXECUTIVE_REPORT,
    warehouse.budget_reconciliation: warehouse_sql.BUDGET_RECONCILIATION,
    warehouse.ytd_budget_attainment: warehouse_sql.YEAR_TO_DATE,
    warehouse.variance_drivers: warehouse_sql.VARIANCE_DRIVERS,
    warehouse.price_volume_bridge: warehouse_sql.PRICE_VOLUME_BRIDGE,
    warehouse.dashboard_rollup: warehouse_sql.DASHBOARD_ROLLUP,
    warehouse.year_end_outlook: warehouse_sql.YEAR_END_OUTLOOK,
    warehouse.expected_budget_variance: warehouse_sql.EXPECTED_VARIANCE,
    accuracy.forecast_variance: accuracy_sql.FORECAST_VARIANCE,
    accuracy.forecast_accuracy_counts: accuracy_sql.ACCURACY_COUNTS,
    accuracy.forecast_interval_coverage: accuracy_sql.INTERVAL_COVERAGE,
    accuracy.forecast_skill_by_lead: accuracy_sql.SKILL_BY_LEAD,
    accuracy.forecast_revisions: accuracy_sql.FORECAST_REVISIONS,
    forecasts.series_eligibility: forecasts_sql.SERIES_ELIGIBILITY,
    forecasts.standardized_training_split: forecasts_sql.STANDARDIZED_SPLIT,
    forecasts.future_features: forecasts_sql.FUTURE_FEATURES,
    updates.merge_actuals_corrections: updates_sql.CORRECTED_ACTUALS,
    updates.upsert_latest_forecasts: updates_sql.CURRENT_FORECASTS,
    updates.monthly_close_append: updates_sql.LINE_FEATURES,
    updates.late_rows_variance_refresh: updates_sql.REFRESHED_VARIANCE,
    updates.stream_budget_variance: updates_sql.BOOKED_VARIANCE,
    updates.stream_forecast_accuracy: updates_sql.LATEST_FORECAST_GRADES,
    updates.stream_anomaly_alerts: updates_sql.ANOMALY_ALERTS,
    updates.stream_series_features: updates_sql.LATEST_SERIES_FEATURES,
    updates.stream_corrections_upsert: updates_sql.CURRENT_CORRECTIONS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_data, query):
    assert_same_table(query(spark, any_data), run_sql(REFERENCE_SQL[query], any_data))
