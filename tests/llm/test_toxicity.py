"""Test the factorization machine's scoring formula and its accuracy on held-out documents."""

import math
import random
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from ledgercast.llm.queries import toxicity_scores
from ledgercast.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_prose,
)

# Synthetic placeholders for insults, praise, groups of people and things.
INSULTS = ["grubbish", "snarfy"]
PRAISE = ["splendful", "brillig"]
GROUPS = ["zorbians", "quellfolk"]
THINGS = ["toasters", "puddles"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def test_score_combines_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    x = rng.random(6)
    model = FactorizationMachine(np.arange(6), np.array([-1.0]), weights, factors)
    interactions = sum(
        x[i] * x[j] * factors[i] @ factors[j] for i, j in combinations(range(6), 2)
    )
    expected = 1 / (1 + math.exp(1 - x @ weights - interactions))
    assert model.probabilities(x[None]) == pytest.approx([expected])


def test_learns_interactions_that_linear_model_cannot(spark):
    rng, texts, toxic = random.Random(2), {}, {}
    for doc_id in range(1200):
        # Each word is equally frequent in toxic and non-toxic texts.
        is_insult = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        pair = rng.choice(INSULTS if is_insult else PRAISE), rng.choice(
            GROUPS if targets_group else THINGS
        )
        texts[doc_id], toxic[doc_id] = (
            f"{pair[0]} {random_prose(20, doc_id)} {pair[1]}",
            is_insult == targets_group,
        )
    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(
        spark, ((i, int(label)) for i, label in toxic.items() if i >= 200)
    )

    def compute_holdout_accuracy(config: TrainingConfig) -> float:
        rows_by_id = collect_by_id(
            score_toxicity(docs_df, train_toxicity(docs_df, labels_df, config))
        )
        return (
            sum(
                rows_by_id[doc_id]["predicted"] == toxic[doc_id]
                for doc_id in range(200)
            )
            / 200
        )

    assert compute_holdout_accuracy(TrainingConfig()) > 0.97
    assert compute_holdout_accuracy(TrainingConfig(factors=0)) < 0.65


def test_handles_edge_case_rows_and_respects_max_examples(spark):
    texts = {
        i: random_prose(30, i) + f" {INSULTS[0].upper()}!" * (i % 4 == 0)
        for i in range(400)
    }
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    labels += [(0, 0), (9001, None), (None, 1), (777, 1)]
    docs_df = corpora.make_dirty_documents_df(spark, texts | EDGE_CASE_TEXTS)
    config = TrainingConfig(max_examples=200)
    model = train_toxicity(docs_df, make_labels_df(spark, labels), config)
    rows_by_id = collect_by_id(score_toxicity(docs_df, model))
    assert rows_by_id.keys() == texts.keys() | EDGE_CASE_TEXTS.keys()
    assert {i for i, row in rows_by_id.items() if row["predicted"]} == set(
        range(0, 400, 4)
    )
    assert rows_by_id[9001]["score"] == pytest.approx(
        1 / (1 + math.exp(-model.bias[0]))
    )

    clean_df = make_documents_df(spark, texts | EDGE_CASE_TEXTS, partitions=1)
    retrained_model = train_toxicity(
        clean_df, make_labels_df(spark, labels[:300]), config
    )
    assert np.array_equal(retrained_model.weights, model.weights)
    single_example_model = train_toxicity(
        clean_df, make_labels_df(spark, labels), replace(config, max_examples=1)
    )
    assert len(single_example_model.terms) == 0


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, {1: "some text", 2: None})
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, []))
    )
    assert [row.score for row in scores_df.collect()] == [0.5, 0.5]


def test_sample_corpus_holdout_split_and_accuracy(spark, sample_data):
    rows_by_id = collect_by_id(toxicity_scores(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in rows_by_id.items()
    )
    labels = corpora.run_sql("FROM labels", sample_data).to_pylist()
    labeled_rows = [(rows_by_id[row["doc_id"]], row["toxic"]) for row in labels]
    correct = [
        row["predicted"] == toxic for row, toxic in labeled_rows if row["held_out"]
    ]
    assert sum(correct) >= 0.92 * len(correct)
