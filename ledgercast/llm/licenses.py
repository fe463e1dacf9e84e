"""Detect licenses in documents using the Dice coefficient of word bigrams.

Texts and templates are normalized the same way: A-Z is lowercased, and ASCII punctuation, comment
markers and line breaks act only as word separators. A passage with bigram set A matches a template
with bigram set B if ``2 |A & B| / (|A| + |B|)`` is at least the threshold t. This requires that they
share at least ``|B| t / (2 - t)`` bigrams and that the passage is at most ``(2 - t) / t`` times as
long as the template. These bounds prune nearly all templates and passages before scoring.

Null texts and texts with fewer than two words have no matches. Overlapping matches are ranked by
the number of shared bigrams minus unshared ones, with ties broken by template order. See
:mod:`ledgercast.llm` for other edge cases. The scan does not shuffle any text.
"""

from collections.abc import Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from ledgercast.llm.batches import Ragged, map_batches
from ledgercast.llm.corpus import document_texts
from ledgercast.llm.hashing import SPLIT_AT_PUNCTUATION, WordBatch, ngram_hashes
from ledgercast.llm.license_templates import TEMPLATES, LicenseTemplate

# Spelling variants mapped to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}

_FILTER_SLOTS = 1 << 20
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "dice": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's license ``matches`` with their word spans, best match first.

    ``license``, ``category`` and ``dice`` come from the best match, or are null if there is none.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    matcher = _TemplateMatcher(templates, threshold)

    def match_licenses(batch: pa.RecordBatch) -> dict:
        matches = pa.array(matcher.matches(batch["text"]), _MATCHES_TYPE)
        return {"doc_id": batch["doc_id"], "matches": matches}

    schema = f"doc_id long, matches {from_arrow_type(_MATCHES_TYPE).simpleString()}"
    best_match_exprs = (
        f"get(matches, 0).{name} AS {name}" for name in ("license", "category", "dice")
    )
    return map_batches(document_texts(docs), match_licenses, schema).selectExpr(
        "doc_id", *best_match_exprs, "bigint(size(matches)) AS n_matches", "matches"
    )


class _Passage(NamedTuple):
    """A bigram span matching a template; ``explained`` is shared minus unshared bigram count."""

    template: int
    start: int
    end: int
    dice: float
    explained: int


class _TemplateMatcher:
    """Indexes template bigrams and finds passages similar to a template."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        bigrams = _bigram_hashes(
            pa.array([template.text for template in templates], pa.string())
        )
        self._labels = [(template.license, template.category) for template in templates]
        self._sets, _ = bigrams.sorted().counted()
        self._floor = threshold - 1e-12
        ratio = self._floor / (2 - self._floor)
        self._least_shared = np.maximum(np.ceil(self._sets.lengths * ratio), 1)
        self._longest_passage = (bigrams.lengths / ratio).astype(np.int64)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        bigrams = _bigram_hashes(texts)
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[self._sets.values % _FILTER_SLOTS] = True
        hits = bigrams.where(
            prefilter[(bigrams.values & _FILTER_SLOTS - 1).view(np.int64)]
        )
        hits = hits.where(pc.is_in(hits.values, pa.array(self._sets.values)))
        matches_by_doc = [[] for _ in range(len(bigrams))]
        template_ids = self._sets.owners
        for doc_idx in np.flatnonzero(hits.lengths):
            hit_template_ids = template_ids[np.isin(self._sets.values, hits[doc_idx])]
            shared_counts = np.bincount(hit_template_ids, minlength=len(self._sets))
            passages = [
                passage
                for template_id in np.flatnonzero(shared_counts >= self._least_shared)
                for passage in _select_non_overlapping(
                    self._passages(bigrams[doc_idx], template_id), "dice"
                )
            ]
            matches_by_doc[doc_idx] = [
                (*self._labels[best.template], best.dice, best.start, best.end + 1)
                for best in _select_non_overlapping(passages, "explained")
            ]
        return matches_by_doc

    def _passages(self, bigrams: np.ndarray, template_id: int) -> Iterator[_Passage]:
        """Yield the best matching passage, if any, starting at each run of template bigrams."""
        template_bigrams = self._sets[template_id]
        max_length = self._longest_passage[template_id]
        is_hit = np.isin(bigrams, template_bigrams)
        hits = np.flatnonzero(is_hit)
        hits_in_window = np.searchsorted(hits, hits + max_length) - np.arange(len(hits))
        is_run_start = np.diff(hits, prepend=-2) > 1
        for start in hits[
            is_run_start & (hits_in_window >= self._least_shared[template_id])
        ]:
            window = slice(start, start + max_length)
            first_offsets = np.sort(np.unique(bigrams[window], return_index=True)[1])
            shared_counts = np.cumsum(is_hit[window][first_offsets])
            sizes = np.arange(1, len(first_offsets) + 1) + len(template_bigrams)
            best = np.argmax(shared_counts / sizes)
            dice = 2 * shared_counts[best] / sizes[best]
            n_unshared = sizes[best] - 2 * shared_counts[best]
            if dice >= self._floor:
                end = start + first_offsets[best] + 1
                yield _Passage(
                    template_id, start, end, dice, shared_counts[best] - n_unshared
                )


def _select_non_overlapping(
    passages: Iterable[_Passage], score_field: str
) -> Iterator[_Passage]:
    """Greedily select non-overlapping passages by descending score; ties keep input order."""
    covered = set()
    for passage in sorted(passages, key=attrgetter(score_field), reverse=True):
        if covered.isdisjoint(positions := range(passage.start, passage.end)):
            covered.update(positions)
            yield passage


def _bigram_hashes(texts: pa.Array) -> Ragged:
    words = WordBatch(texts, SPLIT_AT_PUNCTUATION).hashes()
    for variant, canonical in WordBatch(
        pa.array(map(" ".join, _SPELLING_VARIANTS.items()))
    ).hashes():
        words.values[words.values == variant] = canonical
    return ngram_hashes(words, 2)
