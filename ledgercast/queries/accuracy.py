"""Accuracy queries for the forecasts published to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import accuracy
from ledgercast.operators.cleaning import clean_lines
from ledgercast.sources.tables import read_table


def forecast_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join published forecasts to actuals, adding the forecast error and accuracy flag."""
    return accuracy.forecast_variance(*_load_actuals_and_forecasts(spark, data_dir))


def forecast_accuracy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accurate, acceptable and inaccurate forecasts per model."""
    return accuracy.count_accuracy_flags(forecast_variance(spark, data_dir))


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of actuals within the prediction interval, per model and run."""
    return accuracy.compute_interval_coverage(
        *_load_actuals_and_forecasts(spark, data_dir)
    )


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with a seasonal naive (prior-year) baseline, by lead time in months."""
    return accuracy.compute_skill_by_lead_time(
        *_load_actuals_and_forecasts(spark, data_dir)
    )


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and central 95% range of observed forecast errors, per model and run."""
    return accuracy.compute_error_quantiles(
        *_load_actuals_and_forecasts(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much later runs revised each model's forecasts, and whether error fell."""
    return accuracy.summarize_revisions(*_load_actuals_and_forecasts(spark, data_dir))


def _load_actuals_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    actuals = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    return actuals, read_table(spark, data_dir, "revenue_forecasts")
