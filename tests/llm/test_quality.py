"""Test quality statistics against plain Python, and the label model against ground truth."""

import random
from collections import Counter

import pytest

from ledgercast.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    quality_scores,
    text_statistics,
)
from ledgercast.llm.queries import quality_verdicts
from ledgercast.llm.queries_sql import QUALITY_COUNTS_SQL
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    random_prose,
    split_words,
)
from tests.support import assert_same_table

CLEAN_TEXTS = {doc_id: random_prose(120, doc_id) for doc_id in range(100, 200)}
# Synthetic low-quality text: symbol noise, navigation menus and all caps.
LOW_QUALITY_TEXTS = {
    **{doc_id: "### ".join(random_words(120, doc_id)) for doc_id in range(200, 208)},
    **{doc_id: " | ".join(random_words(120, doc_id)) for doc_id in range(210, 218)},
    **{
        doc_id: "!! ".join(random_words(120, doc_id)).upper()
        for doc_id in range(220, 228)
    },
}


def expected_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_text_statistics_match_reference_counts(spark):
    texts = EDGE_CASE_TEXTS | {
        1: "a a a a",
        2: "a b c d A b c a b c",
        3: "ab c d a bc d <#> 5% $&*|",
        4: "same\n\n \n\n \nsame\nsame \nsame",
        # Enough distinct trigrams to cause 32-bit hash collisions.
        5: " ".join(map(str, range(300_000))),
    }
    stats_df = text_statistics(corpora.make_dirty_documents_df(spark, texts))
    corpora.assert_efficient_native_plan(stats_df)
    rows_by_id = collect_by_id(stats_df)
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert expected_counts(text).items() <= rows_by_id[doc_id].items()


def test_label_model_recovers_accuracies_without_labels():
    accuracy_on_good = (0.99, 0.95, 0.9, 0.7, 0.97)
    accuracy_on_bad = (0.9, 0.8, 0.6, 0.5, 0.75)
    rng, vote_counts = random.Random(1), Counter()
    for _ in range(40_000):
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        vote_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(vote_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_quality_scores_are_robust_to_noisy_rule(spark):
    noisy_rule = Rule("coin", good="word_chars % 2 = 0", bad="word_chars % 2 = 1")
    rows_by_id = collect_by_id(
        quality_scores(
            make_documents_df(spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS),
            (*RULES, noisy_rule),
        )
    )
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row["kept"]
    } == CLEAN_TEXTS.keys()
    assert sum(BAD in rows_by_id[doc_id]["votes"] for doc_id in CLEAN_TEXTS) > 30


def test_base_thresholds_at_boundary_values(spark):
    words = [f"w{n}" for n in range(100)]
    texts = {
        1: " ".join(words[:49]),
        2: " ".join(words[:50]),
        3: " ".join(words[:75] + words[:25]),
        4: " ".join(words[:74] + words[:25]),
    }
    rows_by_id = collect_by_id(
        quality_scores(make_documents_df(spark, texts), min_probability=0)
    )
    assert [rows_by_id[doc_id]["base_failed"] for doc_id in texts] == [
        True,
        False,
        False,
        True,
    ]
    assert all(row["kept"] != row["base_failed"] for row in rows_by_id.values())


def test_drop_low_quality_handles_edge_case_rows(spark):
    docs_df = corpora.make_dirty_documents_df(spark, CLEAN_TEXTS | EDGE_CASE_TEXTS)
    passing_texts = {
        doc_id: EDGE_CASE_TEXTS[doc_id]
        for doc_id in (-(2**63), 9007, 9008, 9009, 2**63 - 1)
    }
    assert (
        corpora.verify_and_collect_texts(drop_low_quality(docs_df), docs_df)
        == CLEAN_TEXTS | passing_texts
    )


def test_sample_corpus_matches_sql_counts_and_labels(spark, sample_data):
    verdicts_df = quality_verdicts(spark, sample_data)
    expected = corpora.run_sql(QUALITY_COUNTS_SQL, sample_data)
    assert_same_table(verdicts_df.select(*expected.column_names), expected)
    rows_by_id = collect_by_id(verdicts_df.where("NOT base_failed"))
    labels = corpora.run_sql("FROM labels", sample_data).to_pylist()
    eval_labels = [label for label in labels if label["doc_id"] in rows_by_id]
    correct = [
        rows_by_id[label["doc_id"]]["kept"] == label["quality"] for label in eval_labels
    ]
    assert sum(correct) >= 0.99 * len(correct)
