"""Test repeated passage detection against a brute-force n-gram index."""

import random
from collections import defaultdict

import pytest

from ledgercast.llm.queries import repeated_passage_spans
from ledgercast.llm.repeated_passages import (
    PassageDedupConfig,
    cut_repeated_passages,
    repeated_passages,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_phrase,
)

TEXTS = EDGE_CASE_TEXTS | {
    1: f"one {random_phrase(50, 'fifty')} two {random_phrase(49, 'short')} three",
    2: f"four {random_phrase(49, 'short')} five\n{random_phrase(50, 'fifty').replace('k', 'K')}\nsix",
    3: f"{random_phrase(60, 'twice')} seven {random_phrase(60, 'twice')}",
    4: "again " * 55 + "eight",
}


def assert_matches_brute_force(df, texts: dict, min_words: int) -> None:
    words_by_doc = {
        i: corpora.split_words(corpora.ascii_lower(text)) for i, text in texts.items()
    }
    hashes_by_doc = {
        doc_id: [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    docs_by_hash = defaultdict(set)
    for doc_id, hashes in hashes_by_doc.items():
        for ngram_hash in hashes:
            docs_by_hash[ngram_hash].add(doc_id)
    rows_by_id = collect_by_id(df)
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        repeated_starts = [
            start
            for start, ngram_hash in enumerate(hashes_by_doc[doc_id])
            if len(docs_by_hash[ngram_hash]) > 1
        ]
        removed_starts = [
            start
            for start in repeated_starts
            if min(docs_by_hash[hashes_by_doc[doc_id][start]]) < doc_id
        ]
        for kind, starts in (
            ("repeated", repeated_starts),
            ("removed", removed_starts),
        ):
            expected = sorted({start + i for start in starts for i in range(min_words)})
            assert corpora.expand_spans(row[f"{kind}_spans"]) == expected
            assert row[f"n_{kind}_words"] == len(expected)
        assert (row["n_words"], row["has_repeat"]) == (
            len(words_by_doc[doc_id]),
            bool(repeated_starts),
        )


def test_edge_case_rows_and_minimum_passage_length(spark):
    assert_matches_brute_force(
        repeated_passages(corpora.make_dirty_documents_df(spark, TEXTS)), TEXTS, 50
    )


@pytest.mark.parametrize("sort_suffixes", [40, 100_000])
def test_overlapping_repeats_match_brute_force_with_skewed_anchors(
    spark, sort_suffixes
):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices("abc", k=rng.randint(0, 60))) for i in range(150)}
    texts |= {
        i: f"{texts[i - 200]} {random_phrase(12, 'hot')} {texts[i - 150]}"
        for i in range(200, 290)
    }
    config = PassageDedupConfig(
        min_words=9, anchor_words=3, sort_suffixes=sort_suffixes
    )
    with corpora.disable_broadcast_joins(spark):
        assert_matches_brute_force(
            repeated_passages(make_documents_df(spark, texts), config), texts, 9
        )


def test_removes_repeated_passage_from_all_but_first_document(spark):
    docs_df = corpora.make_dirty_documents_df(spark, TEXTS)
    changes = {
        2: f"four {random_phrase(49, 'short')} five\nsix",
        9009: "",
        9010: "",
        2**63 - 1: "",
    }
    assert (
        corpora.verify_and_collect_texts(cut_repeated_passages(docs_df), docs_df)
        == TEXTS | changes
    )


def test_sample_corpus_matches_brute_force(spark, sample_data):
    spans_df = repeated_passage_spans(spark, sample_data)
    assert_matches_brute_force(spans_df, corpora.sample_texts(sample_data), 50)
