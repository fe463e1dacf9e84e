"""Find long passages duplicated across documents using a sparse suffix array.

Words are split on ASCII whitespace, with A-Z lowercased. A word is *repeated* if it is in a run of
``min_words`` words that also occurs in another document, and *removed* if that run occurs in one
with a smaller ``doc_id``. Repeats within a document are ignored, and null or shorter texts have no
matches. See :mod:`ledgercast.llm` for other edge cases.

Suffixes are sampled at minimizers: in every run of ``min_words`` words, the position whose first
``anchor_words`` words have the lowest hash (Grabowski and Raniszewski, 2015). Identical runs select
the same position, so no duplicate is missed, while only about one suffix in sixteen is kept.
Suffixes whose anchor occurs in several documents are sorted in buckets of bounded size and compared
with their neighbors on both their left and right contexts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgercast.llm.batches import Ragged, map_batches, concat_ranges
from ledgercast.llm.corpus import NON_SPACE, LookupTable, document_texts
from ledgercast.llm.hashing import GOLDEN_RATIO_64, WordBatch, ngram_hashes, mix64
from ledgercast.llm.spans import (
    EMPTY_SPANS_SQL,
    total_span_length,
    merge_spans,
    remove_word_spans,
)
from ledgercast.runtime import materialize

_MATCH_SCHEMA = "doc_id long, start int, end int, is_later boolean, run_hash long"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum passage length, anchor length and bucket size for passage deduplication.

    A task sorts about ``sort_suffixes`` suffixes at a time; an anchor with more than half as many
    occurrences is salted across several buckets.
    """

    min_words: int = 50
    anchor_words: int = 20
    sort_suffixes: int = 20_000

    def __post_init__(self):
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError("anchor_words must lie between 0 and min_words")

    @property
    def reach(self) -> int:
        """Total left and right context words needed to extend an anchor to ``min_words``."""
        return self.min_words - self.anchor_words


def repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the counts and maximal spans of repeated and removed words for each document."""
    texts = document_texts(docs)
    anchors = materialize(_find_anchors(texts, passages))
    spans = merge_spans(
        _find_matches(texts, anchors, passages), repeated="true", removed="is_later"
    )
    repeated_spans, removed_spans = (
        expr(f"coalesce({n}, {EMPTY_SPANS_SQL})") for n in ("repeated", "removed")
    )
    return anchors.join(spans, "doc_id", "left").select(
        "doc_id",
        "n_words",
        total_span_length(repeated_spans).alias("n_repeated_words"),
        total_span_length(removed_spans).alias("n_removed_words"),
        col("repeated").isNotNull().alias("has_repeat"),
        repeated_spans.alias("repeated_spans"),
        removed_spans.alias("removed_spans"),
    )


def cut_repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return all documents, keeping each repeated passage only in the first that contains it."""
    texts = document_texts(docs)
    matches = _find_matches(
        texts, materialize(_find_anchors(texts, passages)), passages
    )
    removed_spans = merge_spans(matches.where("is_later"), spans="true")
    return remove_word_spans(docs, removed_spans, NON_SPACE)


def _find_anchors(texts: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return each document's minimizer ``positions`` and their n-gram hashes as ``anchors``."""

    def select_minimizers(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"]).hashes()
        ngrams = ngram_hashes(words, passages.anchor_words)
        is_minimizer = _minimiser_mask(ngrams, passages.reach + 1)
        positions = concat_ranges(
            np.zeros(len(ngrams), np.int64), ngrams.lengths
        ).astype(np.int32)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "anchors": ngrams.where(is_minimizer).to_lists(),
            "positions": Ragged(positions, ngrams.offsets)
            .where(is_minimizer)
            .to_lists(),
        }

    schema = "doc_id long, n_words long, anchors array<long>, positions array<int>"
    return map_batches(texts, select_minimizers, schema)


def _minimiser_mask(hashes: Ragged, width: int) -> np.ndarray:
    """Mark the leftmost minimum in each sliding window of ``width`` hashes within a row."""
    minima = hashes.values << 32 | np.arange(len(hashes.values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts = concat_ranges(
        hashes.starts, np.maximum(hashes.lengths - width + 1, 0)
    )
    mask = np.zeros(len(hashes.values), bool)
    mask[minima[window_starts].astype(np.uint32)] = True
    return mask


def _find_matches(
    texts: DataFrame, anchors: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return unmerged spans shared with another document; ``is_later`` if with an earlier one."""
    occurrences = anchors.selectExpr(
        "doc_id", "inline(arrays_zip(anchors, positions)) AS (anchor, position)"
    )
    shared_anchors = LookupTable(
        occurrences.groupBy("anchor")
        .agg(expr("count(*) AS size"), expr("min(doc_id) < max(doc_id) AS is_shared"))
        .where("is_shared")
        .drop("is_shared"),
        suffixes="sum(size)",
    )
    n_salts_expr = f"int(ceil(2 * size / {passages.sort_suffixes})) AS pieces"
    candidates = LookupTable(
        occurrences.join(shared_anchors.side(), "anchor")
        .groupBy("doc_id")
        .agg(
            expr(f"collect_list(struct(anchor, position, {n_salts_expr})) AS suffixes")
        ),
        "40 * size(suffixes)",
    )
    n_buckets = math.ceil(
        (shared_anchors.facts["suffixes"] or 1) / passages.sort_suffixes
    )
    bucket_expr = (
        f"pmod(xxhash64(anchor, pmod(xxhash64(doc_id, position), pieces)), {n_buckets})"
    )

    def extend_matches(suffixes: pa.Table) -> pa.Table:
        return _extend_anchors(suffixes, passages)

    matches = materialize(
        _with_contexts(texts.join(candidates.side(), "doc_id"), passages)
        .withColumn("sort", expr(bucket_expr))
        .groupBy("sort")
        .applyInArrow(extend_matches, _MATCH_SCHEMA)
    )
    # Each bucket emits only its first document per run, so these window partitions stay small.
    run_window = Window.partitionBy("run_hash")
    min_doc_id = F.min("doc_id").over(run_window)
    max_doc_id = F.max("doc_id").over(run_window)
    cross_bucket_matches = (
        matches.where("run_hash IS NOT NULL")
        .withColumns(
            {
                "is_later": col("doc_id") > min_doc_id,
                "is_shared": min_doc_id < max_doc_id,
            }
        )
        .where("is_shared")
    )
    return matches.where("run_hash IS NULL").unionByName(
        cross_bucket_matches.drop("is_shared")
    )


def _with_contexts(texts: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return one row per suffix, with the word hashes of its anchor's left and right contexts.

    Both contexts are ordered outward from the anchor and zero-padded past the ends of the text.
    """
    offsets = np.arange(passages.reach)

    def extract_contexts(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"]).hashes()
        hashes32 = np.maximum(words.values.astype(np.uint32), 1)
        suffixes = batch["suffixes"].flatten()
        doc_idx = np.repeat(np.arange(len(batch)), batch["suffixes"].value_lengths())
        position = suffixes.field("position").to_numpy()[:, None]

        def gather_context(positions: np.ndarray) -> pa.Array:
            in_bounds = (positions >= 0) & (positions < words.lengths[doc_idx, None])
            context = (
                hashes32.take(words.starts[doc_idx, None] + positions, mode="clip")
                * in_bounds
            )
            return Ragged.of_lengths(
                context.ravel(), np.full(len(doc_idx), passages.reach)
            ).to_binary()

        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            **{name: suffixes.field(name) for name in ("anchor", "position", "pieces")},
            "left": gather_context(position - 1 - offsets),
            "right": gather_context(position + passages.anchor_words + offsets),
        }

    schema = (
        "doc_id long, anchor long, position int, pieces int, left binary, right binary"
    )
    return map_batches(texts, extract_contexts, schema)


class _SortedSuffixes:
    """Suffixes sorted by anchor and one-sided context, with longest common prefix (LCP) lengths."""

    def __init__(self, anchors: np.ndarray, contexts: pa.ChunkedArray):
        self.words = Ragged.of_bytes(contexts, np.uint32).values.reshape(
            len(anchors), -1
        )
        keys = np.column_stack([anchors.view(np.uint32).reshape(-1, 2), self.words])
        self._order = np.argsort(keys.view(f"S{keys[0].nbytes}").ravel())
        is_equal = keys[self._order[1:]] == keys[self._order[:-1]]
        # LCP with the previous suffix, in context words; negative if the anchors differ.
        self._common = np.append(
            -1, np.logical_and.accumulate(is_equal, axis=1).sum(axis=1) - 2
        )
        self.available = np.count_nonzero(self.words, axis=1)

    def groups(self, n_words: int) -> np.ndarray:
        """Return a group id per suffix, keyed by anchor and the first ``n_words`` context words."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = np.cumsum(self._common < n_words)
        return group_ids


def _extend_anchors(suffixes: pa.Table, passages: PassageDedupConfig) -> pa.Table:
    """Extend anchors to passages, trying every split of ``reach`` between left and right context.

    A suffix with a salted anchor may have its match in another bucket, so the first document
    containing each of its runs is also emitted, with a hash of that run.
    """
    doc_id, anchor, position, n_salts = (
        suffixes[name].to_numpy() for name in ("doc_id", "anchor", "position", "pieces")
    )
    left = _SortedSuffixes(anchor, suffixes["left"])
    right = _SortedSuffixes(anchor, suffixes["right"])
    is_shared, is_later = np.zeros((2, passages.reach + 1, len(anchor)), bool)

    def build_spans(
        rows: np.ndarray, max_left, min_left, later: bool, run_hash=None
    ) -> pa.Table:
        return pa.table(
            {
                "doc_id": doc_id[rows],
                "start": (position[rows] - max_left).astype(np.int32),
                "end": (position[rows] - min_left + passages.min_words).astype(
                    np.int32
                ),
                "is_later": np.full(len(rows), later),
                "run_hash": (
                    pa.nulls(len(rows), pa.int64()) if run_hash is None else run_hash
                ),
            }
        )

    span_tables = []
    for n_left in range(passages.reach + 1):
        n_right = passages.reach - n_left
        group_ids = left.groups(n_left) * (len(anchor) + 1) + right.groups(n_right)
        min_doc_id, max_doc_id = _min_max_doc_ids(group_ids, doc_id)
        in_bounds = (left.available >= n_left) & (right.available >= n_right)
        is_shared[n_left], is_later[n_left] = in_bounds & (
            min_doc_id < max_doc_id
        ), in_bounds & (min_doc_id < doc_id)
        rows = np.flatnonzero(in_bounds & (n_salts > 1) & (doc_id == min_doc_id))
        if len(rows):
            run_hash = anchor[rows].view(np.uint64) + np.uint64(n_left)
            for words in (*left.words[rows, :n_left].T, *right.words[rows, :n_right].T):
                run_hash = mix64(run_hash * GOLDEN_RATIO_64 + words)
            span_tables.append(
                build_spans(rows, n_left, n_left, False, run_hash.view(np.int64))
            )
    for later, matched in ((False, is_shared & ~is_later), (True, is_later)):
        rows = np.flatnonzero(matched.any(axis=0))
        max_left = passages.reach - matched[::-1, rows].argmax(axis=0)
        span_tables.append(
            build_spans(rows, max_left, matched[:, rows].argmax(axis=0), later)
        )
    return pa.concat_tables(span_tables)


def _min_max_doc_ids(
    group_ids: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum ``doc_id`` of each row's group."""
    _, first_row, group_idx = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    min_doc_id = doc_id[first_row]
    max_doc_id = doc_id[first_row]
    np.minimum.at(min_doc_id, group_idx, doc_id)
    np.maximum.at(max_doc_id, group_idx, doc_id)
    return min_doc_id[group_idx], max_doc_id[group_idx]
