"""Deduplicate lines across documents by range-partitioning and sorting their hashes.

Text is split on ``\\n``; an empty or null text is a single empty line. A line's dedup key is the
line trimmed of ASCII whitespace, with A-Z lowercased. For keys of at least ``min_chars`` code
points, only the document with the smallest ``doc_id`` keeps its lines, including any repeats.
See :mod:`ledgercast.llm` for edge cases.

Only 128-bit hashes and positions are sorted. The result is a run-length encoded keep bitmap per
document, and the text is read again only to apply it. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    count,
    expr,
    first,
    length,
    lit,
    posexplode_outer,
    size,
    split,
    when,
    xxhash64,
)

from ledgercast.llm.corpus import (
    LookupTable,
    ascii_lower,
    document_texts,
    apply_text_edits,
)
from ledgercast.llm.spans import (
    SPAN_BYTES,
    complement_spans,
    slice_by_spans,
    merge_spans,
)
from ledgercast.runtime import materialize

MIN_KEY_CHARS = 10

_HASH_COLUMNS = ("hash_high", "hash_low")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs`` for each affected document.

    ``keep_runs`` encodes the keep bitmap as spans of set bits. Documents that keep every line are
    omitted.
    """
    lines = materialize(_hash_lines(document_texts(docs), min_chars))
    # Salt the keys to handle skew: a line may be in a third of all documents. The first pass uses
    # as many salt buckets as shuffle partitions; the second compares each bucket's first document.
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = _flag_duplicate_lines(
        lines.withColumn("keep", lit(True)), f"pmod(hash(doc_id), {n_salts})"
    )
    lines = _flag_duplicate_lines(lines, "IF(keep, -1, lane)")
    dropped_spans = merge_spans(
        lines.where("NOT keep").selectExpr(
            "*", "position AS start", "position + 1 AS end"
        ),
        F.max("n_lines").alias("n_lines"),
        count("*").alias("n_dropped"),
        dropped="true",
    )
    keep_runs = complement_spans(col("dropped"), col("n_lines")).alias("keep_runs")
    return dropped_spans.select(
        "doc_id", col("n_lines").cast("long"), "n_dropped", keep_runs
    )


def dedup_lines_with_counts(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the deduplicated ``text``."""
    bitmaps = keep_bitmaps(docs, min_chars).drop("n_lines")
    text = col("text")
    keep_runs = col("keep_runs")
    return (
        document_texts(docs)
        .join(_build_keep_lookup(bitmaps).side(), "doc_id", "left")
        .select(
            "doc_id",
            size(split(text, "\n")).cast("long").alias("n_lines"),
            coalesce("n_dropped", lit(0)).alias("n_dropped"),
            when(keep_runs.isNull(), text)
            .otherwise(_apply_keep_runs(text, keep_runs))
            .alias("text"),
        )
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Remove cross-document duplicate lines; a document with no lines left gets an empty text."""
    bitmaps = keep_bitmaps(docs, min_chars).select("doc_id", "keep_runs")
    return apply_text_edits(docs, _build_keep_lookup(bitmaps), _apply_keep_runs)


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select("doc_id", split("text", "\n").alias("lines")).select(
        "doc_id",
        size("lines").alias("n_lines"),
        posexplode_outer("lines").alias("position", "line"),
    )
    stripped = btrim("line", lit(" \t\n\v\f\r"))
    keys = lines.where(length(stripped) >= min_chars).withColumn(
        "key", ascii_lower(stripped)
    )
    hashes = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return keys.select(*hashes, "doc_id", "position", "n_lines")


def _flag_duplicate_lines(lines: DataFrame, salt_expr: str) -> DataFrame:
    """Set ``keep`` to false for lines outside the first document of each key and salt bucket.

    The window reuses the range partitioning and adds the sort by document and position.
    """
    window = (
        Window.partitionBy(*_HASH_COLUMNS, "lane")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first_doc = col("doc_id") == first("doc_id").over(window)
    partitioned = lines.withColumn("lane", expr(salt_expr)).repartitionByRange(
        *_HASH_COLUMNS, "lane"
    )
    return partitioned.withColumn("keep", col("keep") & is_first_doc)


def _build_keep_lookup(bitmaps: DataFrame) -> LookupTable:
    return LookupTable(bitmaps, f"{SPAN_BYTES} * size(keep_runs)")


def _apply_keep_runs(text: Column, keep_runs: Column) -> Column:
    return array_join(slice_by_spans(split(text, "\n"), keep_runs), "\n")
