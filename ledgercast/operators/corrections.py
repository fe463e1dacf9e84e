"""Revenue corrections from a change feed that may contain duplicate and out-of-order records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from ledgercast.columns import PRODUCT_MONTH, PRODUCT_KEYS
from ledgercast.operators.cells import BOOKED_VALUES
from ledgercast.operators.cleaning import (
    filter_valid_periods,
    has_non_null_keys,
    has_valid_period,
    require_columns,
    with_typed_amounts,
)
from ledgercast.operators.relational import get_latest_per_key

CORRECTION_INPUTS = (
    "correction_id",
    "issued_at",
    "change_kind",
    *PRODUCT_MONTH,
    *BOOKED_VALUES,
)


def get_key_error(df: DataFrame) -> Column:
    """Return an error code for an invalid period or null key column, or null if the key is valid."""
    return when(~has_valid_period(df), "invalid_period").when(
        ~has_non_null_keys(PRODUCT_KEYS), "missing_name"
    )


def find_invalid_key_actuals(actuals: DataFrame) -> DataFrame:
    """Return the raw actuals with an invalid key, adding the error code as ``fault``."""
    return actuals.withColumn("fault", get_key_error(actuals)).where(
        "fault IS NOT NULL"
    )


def find_invalid_corrections(feed_df: DataFrame) -> DataFrame:
    """Return corrections with an unknown ``change_kind`` or invalid key, adding a ``fault`` code."""
    return feed_df.withColumn("fault", _get_correction_error(feed_df)).where(
        "fault IS NOT NULL"
    )


def clean_corrections(feed_df: DataFrame) -> DataFrame:
    """Keep valid corrections and cast their amounts. Deletes get ``is_deleted`` and null values."""
    valid_df = with_typed_amounts(
        filter_valid_periods(feed_df.where(_get_correction_error(feed_df).isNull()))
    )
    return valid_df.selectExpr(
        *PRODUCT_MONTH,
        "correction_id",
        "issued_at",
        "change_kind = 'delete' AS is_deleted",
        *[
            f"IF(change_kind = 'delete', NULL, {name}) AS {name}"
            for name in BOOKED_VALUES
        ],
    )


def get_latest_corrections(valid_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the latest correction per cell, breaking ties by the highest ``correction_id``."""
    return get_latest_per_key(
        valid_df, PRODUCT_MONTH, ["issued_at", "correction_id"], *extra_cols
    )


def _get_correction_error(feed_df: DataFrame) -> Column:
    require_columns(feed_df, CORRECTION_INPUTS)
    change_kind_error = expr(
        "IF(change_kind IN ('upsert', 'delete'), NULL, 'unknown_kind')"
    )
    return coalesce(change_kind_error, get_key_error(feed_df))
