"""Ingest and validate the CSV files that departments submit, each with its own header.

Spark's CSV reader applies one header to all files and cannot reject an entire file. Each file is
therefore loaded as a single row of text and parsed into records and fields with Spark's regex
functions. Files are processed independently, without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, xxhash64

from ledgercast.columns import LEDGER_AMOUNTS, PRODUCT_KEYS, REQUIRED_COLUMNS
from ledgercast.functions.money import parse_count
from ledgercast.functions.periods import MONTH_PATTERN
from ledgercast.operators.cleaning import with_typed_amounts
from ledgercast.operators.relational import union_by_name
from ledgercast.runtime import materialize
from ledgercast.sources.tables import literal_path

FILE_COLUMNS = ("file_id", "file_name", "received_at", "csv_text")
VALIDATION_COLUMNS = ("status", "missing_columns", "record_count", "bad_periods")
RECORD_COLUMNS = ("period", *PRODUCT_KEYS, *LEDGER_AMOUNTS, "transactions")

_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"

# Lenient RFC 4180 parsing: a quote opens only at the start of a field, text after the closing
# quote is kept, and a carriage return ends a record only as part of CRLF. Possessive quantifiers
# keep matching linear in time and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_ENDS_IN_OPEN_QUOTE = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'


def read_inbox(
    spark: SparkSession,
    path: str,
    processed_df: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read ``*.csv`` files (case-insensitive) at or under ``path`` as rows of ``FILE_COLUMNS``.

    ``file_id`` is a hash of the path, modification time and size, so a file resubmitted to the same
    path gets a new ID. Zero-byte files have an empty ``csv_text`` and a null ``received_at``. Files
    whose ID is in ``processed_df`` are skipped. If ``limit`` is set, at most that many of the
    remaining files are returned, and no others are opened.
    """
    reader = spark.read.format("binaryFile").schema(_BINARY_FILES)
    non_empty_df = reader.load(
        path, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    # Zero-byte files appear in Spark's file listing, but the scan returns no rows for them.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(non_empty_df.inputFiles(), pa.string())})
    )
    zero_byte_df = listing_df.selectExpr(
        "url_decode(replace(uri, '+', '%2B')) AS path", "0L AS length"
    )
    zero_byte_df = _with_location(zero_byte_df).join(
        _with_location(non_empty_df).select("location"), "location", "left_anti"
    )
    files_df = _with_file_id(union_by_name(_with_location(non_empty_df), zero_byte_df))
    if processed_df is not None:
        files_df = files_df.join(processed_df.select("file_id"), "file_id", "left_anti")
    if limit is not None:
        batch_df = materialize(
            files_df.drop("content").orderBy("modificationTime", "path").limit(limit)
        )
        paths = [
            literal_path(row.path) for row in batch_df.where("length > 0").collect()
        ]
        loaded_df = (
            _with_file_id(_with_location(reader.load(paths)))
            if paths
            else files_df.limit(0)
        )
        files_df = union_by_name(loaded_df, batch_df.where("length = 0"))
    return files_df.selectExpr(
        "file_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS received_at",
        "coalesce(make_valid_utf8(string(content)), '') AS csv_text",
    )


def has_more_fields(record_col: str, max_fields: int) -> Column:
    """Check whether the raw CSV record in ``record_col`` has more than ``max_fields`` fields."""
    return expr(rf"{record_col} RLIKE r'\A(?:{_FIELD},){{{max_fields}}}'")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``header`` and ``records`` (arrays of fields) and validate it.

    ``status`` is the first match among ``missing_columns``, ``malformed`` (an unclosed quote or a
    record with more fields than the header), ``bad_period`` and ``accepted``. ``record_count`` and
    ``bad_periods`` are populated only for the last two statuses.
    """
    text_expr = r"regexp_replace(csv_text, r'\A\x{FEFF}', '')"
    lines_expr = f"array_remove(regexp_extract_all({text_expr}, r'{_RECORD}'), '')"
    unquote_expr = rf"""IF(startswith(field, '"'),
        replace(regexp_extract(field, r'\A"({_INSIDE_QUOTES})'), '""', '"')
            || regexp_replace(field, r'\A"{_INSIDE_QUOTES}"?', ''),
        field)"""
    fields_expr = f"""IF(contains(line, '"'),
        transform(regexp_extract_all(',' || line, r',({_FIELD})'), field -> {unquote_expr}),
        split(line, ','))"""
    required_cols_sql = ", ".join(f"'{name}'" for name in REQUIRED_COLUMNS)
    period_expr = "get(record, int(array_position(header, 'period')) - 1)"

    # Use a generator (inline) instead of a plain projection to block predicate pushdown. Otherwise
    # a downstream filter on status would repeat the parsing for each reference to the parsed data.
    tokenized_df = files_df.selectExpr(
        *FILE_COLUMNS, f"{lines_expr} AS lines"
    ).selectExpr(
        *FILE_COLUMNS,
        f"""inline(array(struct(
            transform(lines, line -> {fields_expr}) AS table,
            try_element_at(lines, -1) RLIKE r'{_ENDS_IN_OPEN_QUOTE}' AS open_quote)))""",
    )
    validated_df = tokenized_df.selectExpr(
        "*",
        "coalesce(get(table, 0), array()) AS header",
        "slice(table, 2, size(table)) AS records",
    ).selectExpr(
        "*",
        f"nullif(concat_ws(',', array_except(array({required_cols_sql}), header)), '') AS missing_columns",
        "open_quote OR exists(records, record -> size(record) > size(header)) AS malformed",
        rf"size(filter(records, record -> {period_expr} NOT RLIKE r'\A({MONTH_PATTERN})?\z')) AS bad",
    )
    is_well_formed = "missing_columns IS NULL AND NOT malformed"
    return validated_df.selectExpr(
        *FILE_COLUMNS,
        """CASE WHEN missing_columns IS NOT NULL THEN 'missing_columns'
                WHEN malformed THEN 'malformed'
                WHEN bad > 0 THEN 'bad_period'
                ELSE 'accepted' END AS status""",
        "missing_columns",
        f"IF({is_well_formed}, bigint(size(records)), NULL) AS record_count",
        f"IF({is_well_formed}, bigint(bad), NULL) AS bad_periods",
        "header",
        "records",
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their full text and validation results."""
    return parsed_df.where("status != 'accepted'").select(
        *FILE_COLUMNS, *VALIDATION_COLUMNS
    )


def extract_accepted_records(
    parsed_df: DataFrame, mark_short: bool = False
) -> DataFrame:
    """Explode accepted files into typed records, numbered from 1 within each file.

    Empty fields, missing columns and missing trailing fields are null; no values are imputed.
    ``mark_short`` adds an ``is_short`` column that flags records with fewer fields than the header.
    """
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {name}"
        for name in RECORD_COLUMNS
    ]
    records_df = (
        parsed_df.where("status = 'accepted'")
        .selectExpr("file_id", "records", "size(header) AS width", *index_exprs)
        .selectExpr("*", "posexplode(records) AS (index, record)")
        .selectExpr(
            "file_id",
            "index + 1 AS record_no",
            *[f"nullif(get(record, {name}), '') AS {name}" for name in RECORD_COLUMNS],
            *(["size(record) < width AS is_short"] if mark_short else []),
        )
    )
    return with_typed_amounts(records_df).withColumns(
        {
            "period": expr("try_cast(period AS DATE)"),
            "transactions": parse_count("transactions"),
        }
    )


def _with_location(files_df: DataFrame) -> DataFrame:
    """Add ``location``: the path minus its URI scheme, which listings and scans format differently."""
    return files_df.withColumn("location", regexp_replace("path", r"\A[^:/]+:/+", ""))


def _with_file_id(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "file_id", xxhash64("location", "modificationTime", "length")
    )
