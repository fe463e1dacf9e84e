"""Spans of lines or words within a document: ``start`` is zero-based and ``end`` is exclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    zip_with,
)

from ledgercast.llm.corpus import LookupTable, apply_text_edits

EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"
SPAN_BYTES = 32


def merge_spans(df: DataFrame, *extra_aggs: Column, **conditions: str) -> DataFrame:
    """Merge each document's spans into sorted, disjoint spans and compute ``extra_aggs``.

    Each keyword names an output column and gives the SQL condition that selects its input rows.
    Starts and ends are sorted independently: the union has a gap wherever a start is greater than
    the previous end.
    """
    bounds = [
        expr(
            f"sort_array(collect_list(IF({condition}, {bound}, NULL))) AS {name}_{bound}s"
        )
        for name, condition in conditions.items()
        for bound in ("start", "end")
    ]
    merge_exprs = [
        f"""zip_with(
            filter({name}_starts, (s, i) -> coalesce(s > get({name}_ends, i - 1), true)),
            filter({name}_ends, (e, i) -> coalesce(get({name}_starts, i + 1) > e, true)),
            (s, e) -> named_struct('start', s, 'end', e)) AS {name}"""
        for name in conditions
    ]
    aggregated_df = df.groupBy("doc_id").agg(*extra_aggs, *bounds)
    return aggregated_df.selectExpr(
        *aggregated_df.columns[: 1 + len(extra_aggs)], *merge_exprs
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the number of positions covered by disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the spans of ``0 .. size`` not covered by the sorted, disjoint ``spans``."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], size),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["end"] > gap["start"])


def slice_by_spans(items: Column, spans: Column) -> Column:
    """Return the elements of the array ``items`` that fall within ``spans``, in order."""

    def get_slices(array: Column) -> Column:
        return transform(
            spans, lambda s: F.slice(array, s["start"] + 1, s["end"] - s["start"])
        )

    # Bind the items to a lambda argument so they are evaluated once instead of once per span.
    return flatten(transform(F.array(items), get_slices)[0])


def remove_word_spans(docs: DataFrame, spans: DataFrame, word_chars: str) -> DataFrame:
    """Remove the words covered by ``spans``, a DataFrame of ``doc_id`` and ``spans``.

    A word is a run of ``word_chars`` and is removed along with its trailing separators.
    """
    pattern = lit(f"[^{word_chars}]*+[{word_chars}]+[^{word_chars}]*")

    def remove_words(text: Column, drop_spans: Column) -> Column:
        words = regexp_extract_all(text, pattern, 0)
        return array_join(
            slice_by_spans(words, complement_spans(drop_spans, length(text))), ""
        )

    edits = LookupTable(spans.select("doc_id", "spans"), f"{SPAN_BYTES} * size(spans)")
    return apply_text_edits(docs, edits, remove_words)
