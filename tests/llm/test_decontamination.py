"""Tests for benchmark decontamination against a brute-force n-gram search and reference SQL."""

import re

import pytest

from ledgercast.llm import decontamination
from ledgercast.llm.decontamination import (
    contamination,
    cut_contaminated_spans,
    drop_contaminated,
)
from ledgercast.llm.queries import contamination_digests
from ledgercast.llm.queries_sql import CONTAMINATION_SQL
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    random_phrase,
)
from tests.support import assert_same_table, physical_plan

# Synthetic benchmark data.
QUESTION = random_words(25, "question")
ITEMS = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[12:])),
    (11, "What is 2+2, École?"),
    (12, "zzyzx"),
    (13, "?!"),
    (14, None),
    (None, "nameless item"),
]
TEXTS = EDGE_CASE_TEXTS | {
    1: f"Before, {', '.join(QUESTION).replace('k', 'K')}! After.",
    2: " ".join(QUESTION[:9]),
    3: " ".join([*QUESTION[:10], "gap", *QUESTION[:11]]),
    4: "so what_is 2 2 École",
    5: "so what is 2 2 école",
    6: "(ZZYZX) zzyzxx zzyzx",
    7: "a nameless item",
    **{
        doc_id: f"{random_phrase(5, doc_id)} {ITEMS[2][1]}"
        for doc_id in range(100, 200)
    },
}


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))


def expected_hits(text: str | None) -> tuple[list[int], list[str]]:
    words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = normalized_words(item)
        size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("limit", [0, decontamination.MAX_BROADCAST_NGRAMS])
def test_finds_all_benchmark_matches(spark, benchmark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_NGRAMS", limit)
    with corpora.disable_broadcast_joins(spark):
        report_df = contamination(
            corpora.make_dirty_documents_df(spark, TEXTS), benchmark
        )
        assert ("BroadcastHashJoin" in physical_plan(report_df)) == bool(limit)
        corpora.assert_efficient_native_plan(report_df)
        actual = collect_by_id(report_df)
    assert actual.keys() == TEXTS.keys()
    for doc_id, row in actual.items():
        hit_positions, item_ids = expected_hits(TEXTS[doc_id])
        assert (corpora.expand_spans(row["spans"]), row["item_ids"]) == (
            hit_positions,
            item_ids,
        )
        counts = (
            len(normalized_words(TEXTS[doc_id])),
            len(hit_positions),
            bool(hit_positions),
        )
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == counts
    assert [actual[doc_id]["n_hit"] for doc_id in range(1, 8)] == [
        25,
        0,
        21,
        5,
        0,
        2,
        2,
    ]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = corpora.make_dirty_documents_df(spark, TEXTS)
    clean_texts = {
        doc_id: text for doc_id, text in TEXTS.items() if not expected_hits(text)[0]
    }
    assert (
        corpora.verify_and_collect_texts(drop_contaminated(docs_df, benchmark), docs_df)
        == clean_texts
    )
    redacted = corpora.verify_and_collect_texts(
        cut_contaminated_spans(docs_df, benchmark), docs_df
    )
    assert redacted.keys() == TEXTS.keys() and clean_texts.items() <= redacted.items()
    assert [redacted[doc_id] for doc_id in (1, 3, 4, 6)] == [
        "Before, After.",
        "gap ",
        "so ",
        "zzyzxx ",
    ]


@pytest.mark.parametrize("shortest", [1, 2, 4])
def test_matches_items_of_any_length_with_shared_prefix(spark, shortest):
    prefixes = {size: " ".join(QUESTION[:size]) for size in range(1, 12)}
    items_df = spark.createDataFrame(
        [*prefixes.items()][shortest - 1 :], "item_id long, text string"
    )
    actual = collect_by_id(contamination(make_documents_df(spark, prefixes), items_df))
    for size in prefixes:
        expected_ids = [
            item_id for item_id in range(shortest, 12) if min(item_id, 10) <= size
        ]
        assert actual[size]["item_ids"] == sorted(map(str, expected_ids))
        assert actual[size]["n_hit"] == (size if expected_ids else 0)


def test_empty_benchmark_produces_no_matches(spark, benchmark):
    actual = collect_by_id(
        contamination(make_documents_df(spark, {1: TEXTS[1]}), benchmark.limit(0))
    )
    assert (actual[1]["n_words"], actual[1]["contaminated"]) == (27, False)


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    expected = corpora.run_sql(CONTAMINATION_SQL, sample_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(contamination_digests(spark, sample_data), expected)
