"""Shared helpers for corpus operators: document normalization and size-aware joins."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from ledgercast.operators.skew import get_broadcast_threshold
from ledgercast.runtime import materialize_with_metrics

# Word characters, for use inside a regex character class: anything but ASCII whitespace, and ASCII
# letters and digits plus all non-ASCII characters. Java tests ranges in order, so the most common
# comes first, which is several times faster than excluding every separator range.
NON_SPACE = r"\S"
ALPHANUMERIC = r"a-zA-Z0-9\x{80}-\x{10FFFF}"

# Broadcast up to this many document ids (80 MB) to avoid shuffling the document text.
MAX_BROADCAST_IDS = 10_000_000


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``. Text is shuffled only if duplicate ids exist."""
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    doc_structs = docs.select("doc_id", struct("*").alias("document"))
    max_document = expr(
        "max_by(document, struct(document.text, to_json(document))) AS document"
    )
    return doc_structs.groupBy("doc_id").agg(max_document).select("document.*")


def documents_as_structs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and each ``document`` as a struct, to avoid column name collisions."""
    return deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("document"))


def document_texts(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document."""
    return deduplicate_by_doc_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def extract_words(text: Column, char_class: str) -> Column:
    """Tokenize ``text`` into runs of characters that match ``char_class``."""
    return regexp_extract_all(text, lit(f"[{char_class}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


class LookupTable:
    """A checkpointed table with one row per key and size metrics, for joining to larger tables.

    It is broadcast if it fits within the session's broadcast threshold. Otherwise it is the build
    side of a shuffle hash join, so the other side is never sorted and adaptive query execution can
    split its skewed partitions. ``payload_size_sql`` is a SQL expression for the size in bytes of
    a row's strings and arrays.
    """

    def __init__(self, rows: DataFrame, payload_size_sql: str = "0", **metrics: str):
        size_sql = f"sum({8 * len(rows.columns)} + {payload_size_sql})"
        self.rows, self.facts = materialize_with_metrics(
            rows, count="count(*)", bytes=size_sql, **metrics
        )
        self.count = self.facts["count"]

    def side(self, *column_names: str) -> DataFrame:
        """Return the table hinted as the right side of a join, optionally renaming its columns."""
        df = self.rows.toDF(*column_names) if column_names else self.rows
        can_broadcast = (self.facts["bytes"] or 0) <= get_broadcast_threshold(
            df.sparkSession
        )
        return df.hint("broadcast" if can_broadcast else "shuffle_hash")


def doc_ids_for_join(rows: DataFrame) -> DataFrame:
    """Select ``doc_id``, hinted as the right side of a join. Expects one row per document."""
    ids = LookupTable(rows.select("doc_id"))
    can_broadcast = (
        ids.count <= MAX_BROADCAST_IDS
        and get_broadcast_threshold(rows.sparkSession) >= 0
    )
    return broadcast(ids.rows) if can_broadcast else ids.side()


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving their columns."""
    return (
        documents_as_structs(docs)
        .join(doc_ids_for_join(excluded), "doc_id", "left_anti")
        .select("document.*")
    )


def apply_text_edits(
    docs: DataFrame, edits: LookupTable, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply ``edits``, a table of ``doc_id`` and one column describing the edit, to the documents.

    ``edit_fn(text, edit)`` returns the new text, and ``n_chars`` is recomputed if that column
    exists. Documents without an edit are unchanged.
    """
    joined = documents_as_structs(docs).join(
        edits.side("doc_id", "edit"), "doc_id", "left"
    )
    document = col("document")
    edit = col("edit")
    text = col("text")
    edited = joined.select(
        document, when(edit.isNotNull(), edit_fn(document["text"], edit)).alias("text")
    )
    updates = {"text": text, "n_chars": length(text)}

    def build_column(name: str, dtype: str) -> Column:
        if name not in updates:
            return document[name].alias(name)
        return coalesce(updates[name].cast(dtype), document[name]).alias(name)

    return edited.select(*(build_column(name, dtype) for name, dtype in docs.dtypes))
