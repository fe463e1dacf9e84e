"""Incremental batch and streaming updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgercast.operators.cleaning import clean_lines
from ledgercast.plans.incremental import (
    CorrectedActuals,
    CurrentForecasts,
    FeatureTable,
    VarianceReport,
)
from ledgercast.queries import dates
from ledgercast.runtime import new_temp_path
from ledgercast.sources.tables import read_table, stream_table
from ledgercast.streaming.actuals import (
    AnomalyAlertStream,
    BudgetVarianceStream,
    ForecastAccuracyStream,
    SeriesFeatureStream,
)
from ledgercast.streaming.feeds import CorrectionStream, InboxStream


def merge_actuals_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest correction per key into stored actuals as an insert, update or delete."""
    actuals_table = CorrectedActuals(spark, new_temp_path(spark, "corrections"))
    actuals_table.start(read_table(spark, data_dir, "revenue_actuals"))
    actuals_table.merge(read_table(spark, data_dir, "revenue_corrections"))
    return actuals_table.read()


def upsert_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts after upserting half-year batches and replaying the oldest."""
    forecasts_df = read_table(spark, data_dir, "revenue_forecasts")
    in_oldest_batch = col("issued_at") < dates.LAST_HALF_YEAR
    in_latest_batch = col("issued_at") >= dates.THIS_HALF_YEAR
    forecast_table = CurrentForecasts(spark, new_temp_path(spark, "forecasts"))
    for batch_filter in (
        in_oldest_batch,
        ~in_oldest_batch & ~in_latest_batch,
        in_latest_batch,
        in_oldest_batch,
    ):
        forecast_table.upsert(forecasts_df.where(batch_filter))
    return forecast_table.read()


def monthly_close_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table, close each subsequent month, then replay the last close."""
    lines_df = clean_lines(read_table(spark, data_dir, "revenue_ledger"))
    feature_table = FeatureTable(spark, new_temp_path(spark, "features"))
    feature_table.backfill(lines_df, dates.BACKFILL_THROUGH)
    open_months_df = (
        lines_df.where(col("period") > dates.BACKFILL_THROUGH)
        .select("period")
        .distinct()
    )
    months = sorted(row.period for row in open_months_df.collect())
    for month in [*months, *months[-1:]]:
        feature_table.close(lines_df, month)
    return feature_table.read()


def late_rows_variance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh January's stored variance report with late-arriving rows and report the changes."""
    actuals_df = read_table(spark, data_dir, "revenue_actuals")
    budget_df = read_table(spark, data_dir, "revenue_budget")
    report = VarianceReport(spark, new_temp_path(spark, "variance"))
    report.refresh(actuals_df, budget_df, before=dates.REPORT_STORED_AT)
    report.refresh(actuals_df, budget_df)
    return report.changes()


def stream_ingest_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox files into monthly totals; a resent file replaces its previous version."""
    job = InboxStream(spark, new_temp_path(spark, "inbox-stream"))
    job.start(stream_table(spark, data_dir, "ledger_files"))
    job.wait()
    return job.read()


def stream_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update budget variance per month and department from the actuals stream."""
    job = BudgetVarianceStream(spark, new_temp_path(spark, "variance-stream"))
    budget_df = read_table(spark, data_dir, "revenue_budget")
    job.start(stream_table(spark, data_dir, "revenue_actuals"), budget_df)
    job.wait()
    return job.read()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the accuracy of each model's latest forecast from the actuals and forecast streams."""
    job = ForecastAccuracyStream(spark, new_temp_path(spark, "accuracy-stream"))
    actuals_stream = stream_table(spark, data_dir, "revenue_actuals")
    job.start(actuals_stream, stream_table(spark, data_dir, "revenue_forecasts"))
    job.wait()
    return job.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the last year's loads and flag anomalies against a baseline of all earlier loads."""
    job = AnomalyAlertStream(spark, new_temp_path(spark, "alert-stream"))
    job.store_baseline(
        read_table(spark, data_dir, "revenue_actuals"), dates.ALERTS_SINCE
    )
    job.start(stream_table(spark, data_dir, "revenue_actuals"), dates.ALERTS_SINCE)
    job.wait()
    return job.read()


def stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest rolling means and lags per series from the actuals stream."""
    job = SeriesFeatureStream(spark, new_temp_path(spark, "feature-stream"))
    job.start(stream_table(spark, data_dir, "revenue_actuals"))
    job.wait()
    return job.read()


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction per key, handling duplicate and out-of-order stream events."""
    job = CorrectionStream(spark, new_temp_path(spark, "correction-stream"))
    job.start(stream_table(spark, data_dir, "revenue_corrections"))
    job.wait()
    return job.read()
