"""Read ledger files and write CSV or Parquet exports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, raise_error, when

from ledgercast.columns import quoted
from ledgercast.functions.money import format_plain_number
from ledgercast.runtime import new_temp_path, materialize, run_concurrently
from ledgercast.sources.inbox import has_more_fields

log = logging.getLogger(__name__)

# Follow RFC 4180: include a header, escape quotes by doubling, allow multiline quoted fields and
# preserve whitespace. By default, Spark escapes with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "parquet": {}}


def read_ledger(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a raw ledger from a file or directory.

    The format defaults to Parquet if the path ends in ``.parquet``, and to CSV otherwise. If there
    is no ``line_id`` column, one is generated that follows the row order within each file.

    CSV fields are read as strings and cast later, during cleaning. The CSV is parsed once and
    staged as Parquet in the shared directory, since jobs make several passes that each need only
    a few columns. Short records are padded with nulls. The read fails if a record has more fields
    than the header or if headers differ between files; see ``inbox`` for such files.

    With ``line_breaks``, quoted fields may span lines, so each file must be read by a single task.
    Disable it if there are no multiline fields, so even a single file can be split across tasks.
    """
    file_format = file_format or (
        "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
    )
    if file_format == "csv":
        ledger_df = _read_csv(spark, path, line_breaks)
    else:
        ledger_df = spark.read.load(path, file_format)
    if "line_id" in ledger_df.columns:
        ledger_df = ledger_df.withColumn("line_id", expr("bigint(line_id)"))
    else:
        ledger_df = ledger_df.selectExpr(
            "monotonically_increasing_id() AS line_id", "*"
        )
    if file_format == "csv":
        return export(ledger_df, new_temp_path(spark, "staged"), "ledger", "parquet")
    return ledger_df


def export(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
    spell_out: bool = False,
) -> DataFrame:
    """Write ``df`` as part files under ``<output_dir>/<name>.<format>`` and read it back.

    Missing directories are created. An existing export with the same name and format is fully
    overwritten, including stale partitions. Nothing else in ``output_dir`` is modified.
    ``spell_out`` writes doubles to CSV without scientific notation, for human-readable reports.
    """
    path = f"{output_dir.rstrip('/')}/{name}.{file_format}"
    options = FORMAT_OPTIONS[file_format]
    output_df = (
        _format_doubles_as_plain_text(df) if spell_out and file_format == "csv" else df
    )
    writer = output_df.write.format(file_format).options(
        **options, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).mode("overwrite").save(path)
    log.info("Exported %s", path)
    return df.sparkSession.read.load(path, file_format, df.schema, **options)


def export_formats(
    df: DataFrame,
    output_dir: str,
    name: str,
    formats: Sequence[str],
    spell_out: bool = False,
) -> DataFrame:
    """Export ``df`` in each format, computing it only once, and read back the last export."""
    if len(formats) > 1:
        df = materialize(df)
    return [export(df, output_dir, name, fmt, spell_out=spell_out) for fmt in formats][
        -1
    ]


def export_concurrently(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
    formats: Sequence[str],
    spell_out: bool = False,
) -> dict[str, DataFrame]:
    """Build and export named outputs concurrently, then read each back, keyed by name."""

    def export_output(name: str) -> DataFrame:
        return export_formats(builders[name](), output_dir, name, formats, spell_out)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(export_output, name) for name in builders)
            ),
        )
    )


def _format_doubles_as_plain_text(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: format_plain_number(quoted(name)) for name in double_cols}
    )


def _read_csv(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    reader = spark.read.options(
        **{**CSV_OPTIONS, "multiLine": line_breaks}, enforceSchema=False
    )
    schema = reader.csv(path).schema
    column_names = list(schema.names)
    # The corrupt record column holds the raw text of any record with too few or too many fields.
    df = reader.csv(
        path, schema.add("_misfit", "string"), columnNameOfCorruptRecord="_misfit"
    )
    last_col = col(quoted(column_names[-1]))
    has_extra_fields = last_col.isNotNull() | has_more_fields(
        "_misfit", len(column_names)
    )
    error_message = expr(
        "'MALFORMED record, with more fields than the header: ' || _misfit"
    )
    last_col = when(
        isnotnull("_misfit") & has_extra_fields, raise_error(error_message)
    ).otherwise(last_col)
    return df.withColumn(column_names[-1], last_col).drop("_misfit")
