"""Tests for near-duplicate classes against an exact all-pairs similarity comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledgercast.llm import near_duplicates
from ledgercast.llm.batches import Ragged
from ledgercast.llm.components import find_connected_components
from ledgercast.llm.hashing import mix64
from ledgercast.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from ledgercast.llm.probminhash import (
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from ledgercast.llm.queries import near_duplicate_classes
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    random_phrase,
)


def probability_jaccard(x: Counter, y: Counter) -> float:
    """Compute probability Jaccard from its double-sum definition, grouping equal weights."""
    shared = x.keys() & y.keys()
    weight_counts = Counter((x[element], y[element]) for element in shared)
    weight_counts[1, 0] = x.total() - sum(x[element] for element in shared)
    weight_counts[0, 1] = y.total() - sum(y[element] for element in shared)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_counts.items())
        for (xi, yi), count in weight_counts.items()
        if xi and yi
    )


def expected_classes(texts: dict) -> dict[int, int]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = corpora.split_words(corpora.ascii_lower(text))
        shingles[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: doc_id for doc_id in texts}
    groups = set(map(tuple, inverted_index.values()))
    for left, right in {pair for group in groups for pair in combinations(group, 2)}:
        low, high = sorted((classes[left], classes[right]))
        if (
            low < high
            and probability_jaccard(shingles[left], shingles[right]) >= 0.8 - 1e-12
        ):
            classes = {
                doc_id: low if root == high else root
                for doc_id, root in classes.items()
            }
    return classes


def get_class_ids(rows) -> dict[int, int]:
    rows = collect_by_id(rows)
    assert all(
        row["kept"] == (row["class_id"] == doc_id) for doc_id, row in rows.items()
    )
    return {doc_id: row["class_id"] for doc_id, row in rows.items()}


def make_weighted_sets(count: int) -> tuple[list[Counter], Ragged]:
    rng = random.Random(3)
    sets = [
        Counter(rng.choices(range(1, 12), k=rng.randint(1, 40))) for _ in range(count)
    ]
    values = mix64(
        np.array([e for weights in sets for e in weights.elements()], np.uint64)
    )
    return (
        sets,
        Ragged.of_lengths(values, [weights.total() for weights in sets]).sorted(),
    )


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    changes = dict(
        zip(random.Random(seed).sample(range(len(words)), n_edits), range(n_edits))
    )
    return " ".join(
        f"new{seed}x{changes[i]}" if i in changes else w for i, w in enumerate(words)
    )


def test_similarity_matches_definition_and_respects_upper_bound():
    weights, sets = make_weighted_sets(12)
    bounds = similarity_upper_bounds(sets)
    for left, right in combinations(range(len(sets)), 2):
        expected = probability_jaccard(weights[left], weights[right])
        assert similarity(sets[left], sets[right]) == pytest.approx(expected)
        assert expected <= bounds[left, right] + 1e-12


def test_signature_match_rate_estimates_similarity():
    weights, sets = make_weighted_sets(8)
    signatures = compute_signatures(sets, 4096)
    for left, right in combinations(range(len(sets)), 2):
        expected = probability_jaccard(weights[left], weights[right])
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            expected, abs=0.035
        )
    assert np.array_equal(
        compute_signatures(sets.take(np.array([5])), 4096)[0], signatures[5]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (900, leaf) for leaf in range(100, 400)
    ]
    edges_df = spark.createDataFrame([*edges, (7, 7), (1, 0)], "left long, right long")
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys([*range(100, 400), 900], 100)
    assert dict(find_connected_components(edges_df).rows.collect()) == expected


def test_deduplication_handles_edge_cases_ties_and_weights(spark):
    base = random_words(55, "base")
    texts = EDGE_CASE_TEXTS | {
        # Sharing 40 of 50 shingles is exactly at the threshold; 40 of 51 is below it.
        1: " ".join(base[:44]),
        2: "\n".join(base[:54]).replace("k", "K"),
        3: " ".join(reversed(base[11:])),
        4: " ".join(reversed(base)),
        # Identical shingle sets with very different weights.
        5: "ha " * 100 + "ho " * 5,
        6: "ha " * 5 + "ho " * 100,
    }
    expected = expected_classes(texts)
    assert [expected[doc_id] for doc_id in (2, 4, 6, 9002, 9003)] == [
        1,
        4,
        6,
        9001,
        9001,
    ]
    docs_df = corpora.make_dirty_documents_df(spark, texts)
    deduplicated = corpora.verify_and_collect_texts(
        drop_near_duplicates(docs_df), docs_df
    )
    assert deduplicated == {doc_id: texts[doc_id] for doc_id in expected.values()}


def test_skewed_buckets_cause_no_false_negatives(spark, monkeypatch):
    hot_words = random_words(120, "hot")
    passage = random_phrase(90, "passage")
    texts = {
        doc_id: replace_random_words(hot_words, doc_id % 5, doc_id)
        for doc_id in range(4, 120)
    }
    texts |= {
        doc_id: f"{passage} {random_phrase(30, doc_id)}" for doc_id in range(200, 320)
    }
    texts |= {400 + n: texts[300 + n] + " tail" for n in range(10)}
    filter_calls = []
    original = near_duplicates._without_loners
    monkeypatch.setattr(
        near_duplicates,
        "_without_loners",
        lambda *args: filter_calls.append(1) or original(*args),
    )
    with corpora.disable_broadcast_joins(spark):
        classes_df = duplicate_classes(
            make_documents_df(spark, texts), NearDuplicateConfig(block_documents=8)
        )
        assert get_class_ids(classes_df) == expected_classes(texts)
    assert filter_calls


def test_sample_corpus_matches_reference_classes(spark, sample_data):
    actual = get_class_ids(near_duplicate_classes(spark, sample_data))
    assert actual == expected_classes(corpora.sample_texts(sample_data))
