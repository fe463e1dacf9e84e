"""Queries that ingest, validate, clean and export the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgercast.columns import PRODUCT_KEYS
from ledgercast.functions.money import cast_to_doubles, sum_amounts
from ledgercast.operators import features, quality
from ledgercast.operators.cleaning import clean_lines
from ledgercast.plans import intake
from ledgercast.runtime import new_temp_path
from ledgercast.sources.tables import read_table


def validate_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each inbox file and quarantine rejected files."""
    files_df = read_table(spark, data_dir, "ledger_files")
    return intake.validate_files(files_df, new_temp_path(spark, "inbox"))


def extract_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid inbox files into typed records, using each file's own header."""
    files_df = read_table(spark, data_dir, "ledger_files")
    return intake.extract_files(files_df, new_temp_path(spark, "inbox"))


def prepare_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ledger lines with a valid period and add variances, margin and model features."""
    raw_df = read_table(spark, data_dir, "revenue_ledger")
    return intake.prepare(raw_df, new_temp_path(spark, "prepared"))


def ledger_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unparseable values and nulls remaining after cleaning per ledger column."""
    return intake.audit_nulls(read_table(spark, data_dir, "revenue_ledger"))


def ledger_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger values that cleaning rejects or changes, so they can be fixed at the source."""
    raw_df = read_table(spark, data_dir, "revenue_ledger")
    return intake.list_bad_values(raw_df, new_temp_path(spark, "bad-values"))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger in one row: row counts, date range, distinct counts and total revenue."""
    return quality.ledger_profile(read_table(spark, data_dir, "revenue_ledger"))


def series_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate months in each ledger series."""
    return quality.audit_gaps(
        clean_lines(read_table(spark, data_dir, "revenue_ledger"))
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active department and series counts per month; a drop indicates a partial load."""
    return quality.estimate_active_series(
        read_table(spark, data_dir, "revenue_actuals")
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of booked revenue per department."""
    return quality.estimate_revenue_quantiles(
        read_table(spark, data_dir, "revenue_actuals")
    )


def booking_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative completeness of each month's actuals by load delay."""
    return quality.compute_booking_completeness(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspected duplicate warehouse postings and the excess revenue they add."""
    return quality.summarize_duplicate_postings(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def ledger_warehouse_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each department's manually maintained ledger against warehouse actuals."""
    raw_dfs = (
        read_table(spark, data_dir, name)
        for name in ("revenue_ledger", "revenue_actuals")
    )
    return quality.reconcile_ledger(*map(clean_lines, raw_dfs))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's revenue by calendar month, relative to its monthly average."""
    return quality.profile_seasonality(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse actuals across product lines to one row per series and month."""
    return features.aggregate_series_totals(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def product_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features from warehouse actuals per department, region and product line."""
    lines_df = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    return features.build_monthly_features(lines_df, PRODUCT_KEYS)


def calendar_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means per warehouse series over calendar months, not rows."""
    lines_df = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    return features.build_calendar_aligned_features(lines_df)


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed and imputed ledger as standard CSV and read it back."""
    raw_df = read_table(spark, data_dir, "revenue_ledger")
    return intake.export_clean_lines(
        raw_df, new_temp_path(spark, "export"), "revenue_cleaned", "csv"
    )


def export_actuals_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned actuals as Parquet partitioned by year and return yearly control totals."""
    raw_df = read_table(spark, data_dir, "revenue_actuals")
    output_dir = new_temp_path(spark, "export")
    yearly_df = sum_amounts(
        intake.export_clean_lines(
            raw_df, output_dir, "revenue_actuals", "parquet", ["year"]
        ),
        ["year"],
        expr("count(*) AS row_count"),
        expr("min(period) AS first_period"),
        expr("max(period) AS last_period"),
        expr("coalesce(sum(transactions), 0) AS total_transactions"),
        total_actual="actual_revenue",
        total_cost="cost",
    )
    total_cols = ["total_actual", "total_cost", "total_transactions"]
    return cast_to_doubles(yearly_df).select(
        "year", "row_count", "first_period", "last_period", *total_cols
    )
