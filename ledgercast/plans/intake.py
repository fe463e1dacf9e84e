"""Raw data ingestion: reject invalid input, quarantine invalid periods and log warnings."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgercast.columns import REQUIRED_COLUMNS, SERIES_KEYS
from ledgercast.operators.cleaning import (
    clean_lines,
    has_valid_period,
    require_columns,
    filter_invalid_periods,
)
from ledgercast.operators.features import prepare_ledger
from ledgercast.operators.quality import find_bad_values, build_null_audit
from ledgercast.runtime import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
)
from ledgercast.sources.files import export
from ledgercast.sources.inbox import (
    VALIDATION_COLUMNS,
    extract_accepted_records,
    parse_files,
    get_rejected_files,
)

log = logging.getLogger(__name__)


def quarantine(df: DataFrame, folder: str, name: str) -> None:
    """Write rejected rows to ``<folder>/quarantine``, and log a warning if there are any."""
    observed_df, observation = observe_metrics(df, count="count(*)")
    export(observed_df, f"{folder}/quarantine", name, "parquet")
    if observation.get["count"]:
        log.warning(
            "Set aside %d rows as %s under %s", observation.get["count"], name, folder
        )


def screen_ledger(raw_df: DataFrame, folder: str) -> None:
    """Quarantine ledger lines with an invalid period, and warn about null keys in the rest."""
    null_count_sql = " + ".join(
        f"count_if(_dated AND {name} IS NULL)" for name in SERIES_KEYS
    )
    observed_df, observation = observe_metrics(
        raw_df.withColumn("_dated", has_valid_period(raw_df)), nulls=null_count_sql
    )
    quarantine(observed_df.where("NOT _dated").drop("_dated"), folder, "undated_lines")
    _warn_on_nulls(observation.get["nulls"])


def prepare(
    raw_df: DataFrame, folder: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Validate and clean a raw ledger, and return its lines with all derived columns."""
    lines = clean_lines(require_columns(raw_df))
    prepared, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: prepare_ledger(lines, keys),
        lambda: screen_ledger(raw_df, folder),
    )
    return prepared


def audit_nulls(raw_df: DataFrame) -> DataFrame:
    """Return a raw ledger's null audit, warning if cleaning leaves nulls in required columns."""
    audit, metrics = materialize_with_metrics(
        build_null_audit(raw_df), kept="sum(IF(required, nulls_left, 0))"
    )
    _warn_on_nulls(metrics["kept"])
    return audit


def list_bad_values(raw_df: DataFrame, folder: str) -> DataFrame:
    """Return all invalid values in a raw ledger, and quarantine lines with an invalid period."""
    bad_values = find_bad_values(raw_df)
    quarantine(filter_invalid_periods(raw_df), folder, "undated_lines")
    return bad_values


def screen_files(parsed: DataFrame, folder: str) -> DataFrame:
    """Materialize parsed inbox files to avoid reparsing, and quarantine the rejected ones."""
    rejected_text = expr("IF(status = 'accepted', NULL, csv_text)")
    materialized_df = materialize(parsed.withColumn("csv_text", rejected_text))
    quarantine(get_rejected_files(materialized_df), folder, "refused_files")
    return materialized_df


def validate_files(files: DataFrame, folder: str) -> DataFrame:
    """Return each inbox file's validation result and quarantine rejected files, parsing once."""
    results = screen_files(parse_files(files).drop("header", "records"), folder)
    return results.select("file_id", "file_name", *VALIDATION_COLUMNS)


def extract_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the records of accepted inbox files, and quarantine the rest with the reason."""
    return extract_accepted_records(screen_files(parse_files(files), folder))


def export_clean_lines(
    raw_df: DataFrame,
    folder: str,
    name: str,
    file_format: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Export ledger or actuals rows with types cast and nulls filled, and read them back.

    There is no shuffle: rows arrive roughly in time order, so each task spans only a few years.
    """
    lines = clean_lines(require_columns(raw_df))
    exported, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: export(lines, folder, name, file_format, partition_by),
        lambda: quarantine(filter_invalid_periods(raw_df), folder, f"undated_{name}"),
    )
    return exported


def _warn_on_nulls(null_count: int) -> None:
    if null_count:
        required = ", ".join(REQUIRED_COLUMNS)
        log.warning(
            "Cleaning leaves %d nulls in %s; the lines are kept", null_count, required
        )
