"""Schemas and readers for the six source tables, each a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

_KEY_DDL = "department string, region string, product_line string"
_BOOKED_VALUES_DDL = "actual_revenue double, cost double, transactions bigint"

SCHEMAS = {
    "revenue_ledger": (
        f"line_id bigint, period string, year int, month int, {_KEY_DDL}, actual_revenue string,"
        " budget_revenue string, prior_year_revenue string, cost string, transactions bigint,"
        " memo string"
    ),
    "ledger_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "revenue_actuals": (
        f"period string, year int, month int, {_KEY_DDL}, {_BOOKED_VALUES_DDL}, loaded_at timestamp"
    ),
    "revenue_budget": f"period string, {_KEY_DDL}, budget_revenue double",
    "revenue_forecasts": (
        "department string, region string, forecast_period string, model string, forecast double,"
        " lower_bound double, upper_bound double, issued_at timestamp"
    ),
    "revenue_corrections": (
        f"correction_id bigint, issued_at timestamp, change_kind string, period string, {_KEY_DDL},"
        f" {_BOOKED_VALUES_DDL}, reason string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its inferred schema, so that validation can detect missing columns."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob; this glob also matches a single file.
    return reader.parquet(f"{literal_path(str(data_dir))}/{{{name}.parquet}}")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", path)
