"""Tests that word and n-gram hashes are equal if and only if the words are equal."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.batches import Ragged
from ledgercast.llm.hashing import SPLIT_AT_PUNCTUATION, WordBatch, ngram_hashes
from tests.llm.corpora import ascii_lower, split_words

PIECES = ["a", "A", "b", "é", "É", " ", "\n", "\v", ".", "\x00", "abcdefgh", "12345678"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=25).map("".join), max_size=6
)


def assert_one_to_one(hashes: Ragged, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    items = [item for row in expected for item in row]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_hashes_match_only_for_equal_words_ignoring_ascii_case(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert_one_to_one(
        WordBatch(sliced).hashes(), [split_words(ascii_lower(t)) for t in texts]
    )
    alnum_words = [re.findall("[a-z0-9éÉ]+", ascii_lower(text)) for text in texts]
    assert_one_to_one(WordBatch(sliced, SPLIT_AT_PUNCTUATION).hashes(), alnum_words)


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_ngrams_do_not_cross_document_boundaries(texts):
    words = [split_words(ascii_lower(text)) for text in texts]
    expected = [[tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))] for w in words]
    hashes = WordBatch(pa.array(texts, pa.string())).hashes()
    assert_one_to_one(ngram_hashes(hashes, 3, at_least_one=True), expected)


def test_value_counts_are_computed_per_row():
    distinct, counts = (
        Ragged.of_lengths(np.array([2, 1, 2, 2, 2, 5]), [3, 0, 3]).sorted().counted()
    )
    assert [row.tolist() for row in distinct] == [[1, 2], [], [2, 5]]
    assert counts.tolist() == [1, 2, 2, 1]
