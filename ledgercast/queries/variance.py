"""Variance and anomaly reports over the consolidated ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import anomalies, variance
from ledgercast.operators.cleaning import clean_lines, require_columns
from ledgercast.plans import variance_run
from ledgercast.runtime import new_temp_path
from ledgercast.sources.tables import read_table


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals to budget per month and department, flagging variances beyond 10%."""
    raw_df = require_columns(
        read_table(spark, data_dir, "revenue_ledger"), variance.BUDGET_INPUTS
    )
    return variance_run.build_budget_report(
        variance.aggregate_department_months(clean_lines(raw_df))
    )


def yoy_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals to reported prior-year revenue per month and department."""
    return variance_run.build_yoy_report(_totals(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, budget variance, margin and growth per department."""
    return variance_run.build_summary_report(_totals(spark, data_dir))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger lines more than 2.5 standard deviations from their department's mean."""
    return anomalies.anomalies(_lines(spark, data_dir))


def iterative_anomaly_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by iterative sigma clipping, including those masked by larger outliers."""
    return anomalies.detect_sigma_clipped_anomalies(_lines(spark, data_dir))


def budget_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten department-months more than 10% over or under budget."""
    return variance.find_budget_exceptions(
        variance.compute_budget_variance(_totals(spark, data_dir))
    )


def budget_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count department-months per budget flag at thresholds of 5%, 10% and 20%."""
    return variance.count_flags(
        variance.compute_budget_variance(_totals(spark, data_dir))
    )


def off_track_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a department stayed over or under budget."""
    return variance.find_off_track_streaks(
        variance.compute_budget_variance(_totals(spark, data_dir))
    )


def variance_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four variance reports and derive a scorecard that flags off-track departments."""
    raw_df = read_table(spark, data_dir, "revenue_ledger")
    return variance_run.run_variance(raw_df, new_temp_path(spark, "reports"))


def draft_variance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four variance reports from draft inbox files and summarize each department."""
    files_df = read_table(spark, data_dir, "ledger_files")
    return variance_run.run_draft_variance(files_df, new_temp_path(spark, "drafts"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, "revenue_ledger"))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return variance.aggregate_department_months(_lines(spark, data_dir))
