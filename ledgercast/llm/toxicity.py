"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

A text's terms are its words and their stems, hashed to 32 bits; words are runs of ASCII letters,
digits and non-ASCII characters, with A-Z lowercased. A term's feature value is its log-scaled
frequency in the text. Each term has a linear weight and a latent vector, and every pair of terms
in a text contributes the dot product of their vectors. The model can thus learn that an insult is
toxic in combination with the name of a group even if neither is toxic on its own.

An empty or null text has no terms, so its score depends only on the bias. Null labels are ignored,
and a document with multiple labels is toxic if any is positive. If there are no labels, every
score is 0.5. Other edge cases follow the rules in :mod:`ledgercast.llm`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, sqrt, xxhash64

from ledgercast.llm.batches import Ragged, map_batches
from ledgercast.llm.corpus import document_texts
from ledgercast.llm.hashing import SPLIT_AT_PUNCTUATION, WordBatch
from ledgercast.runtime import materialize_with_metrics

_STEM_BYTES = 6
# Rates are per thousand terms. Adding this to the text length smooths the rates of short texts.
_RATE_DAMPING = 500
_EXAMPLES_PER_STEP = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    The model is trained on at most ``max_examples`` labelled documents, sampled by a hash of their
    ids. It uses the ``telling_terms`` terms most correlated with the label and the ``common_terms``
    most frequent ones, which may matter only in pairwise interactions. Training runs in the
    calling process and uses two bytes per example per term, or 30 MB with the defaults.
    """

    max_examples: int = 20_000
    telling_terms: int = 512
    common_terms: int = 256
    factors: int = 8
    steps: int = 600
    learning_rate: float = 0.04
    weight_penalty: float = 0.5
    factor_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model over sorted, hashed ``terms``, each with a weight and a row of ``factors``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a document-term matrix."""
        all_products = ((features @ self.factors) ** 2).sum(axis=1)
        self_products = features**2 @ (self.factors**2).sum(axis=1)
        log_odds = (
            self.bias + features @ self.weights + (all_products - self_products) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on ``labels``, a DataFrame of ``doc_id`` and ``toxic`` (0 or 1)."""
    texts = document_texts(docs)
    sampled_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(int(toxic) > 0)) AS toxic"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_examples)
    )
    examples, metrics = materialize_with_metrics(
        texts.join(broadcast(sampled_labels), "doc_id"),
        n_examples="count(*)",
        n_toxic="count_if(toxic = 1)",
    )
    terms, z_scores = _select_terms(examples, config, **metrics)

    def encode_examples(batch: pa.RecordBatch) -> dict:
        features = _build_term_matrix(batch["text"], terms).astype(np.float16)
        rows = pa.array([row.tobytes() for row in features])
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "values": rows}

    encoded_df = map_batches(
        examples, encode_examples, "doc_id long, toxic int, values binary"
    )
    table = encoded_df.toArrow().sort_by("doc_id")
    features = Ragged.of_bytes(table["values"], np.float16).values.reshape(
        len(table), len(terms)
    )
    return _fit_factorization_machine(
        terms, z_scores, features, table["toxic"].to_numpy(), config
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each document's ``score`` in [0, 1] and ``predicted`` label (1 if score >= 0.5)."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        features = _build_term_matrix(batch["text"], model.terms)
        return {"doc_id": batch["doc_id"], "score": model.probabilities(features)}

    scores = map_batches(document_texts(docs), score_batch, "doc_id long, score double")
    return scores.withColumn("predicted", expr("int(score >= 0.5)"))


def _terms(texts: pa.Array) -> Ragged:
    words = WordBatch(texts, SPLIT_AT_PUNCTUATION)
    word_hashes = words.hashes()
    stem_hashes = words.stem_hashes(_STEM_BYTES)
    hash_pairs = np.column_stack([word_hashes.values, stem_hashes.values]).astype(
        np.int32
    )
    return Ragged(hash_pairs.ravel(), 2 * word_hashes.offsets)


def _log_rate(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return log-scaled term rates, rounded to a binary fraction so sums are order-independent."""
    return np.rint(64 * np.log2(1 + 1000 * counts / (lengths + _RATE_DAMPING))) / 64


def _build_term_matrix(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Build a document-term matrix of log-scaled rates for the sorted ``terms``."""
    all_terms = _terms(texts)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[terms.astype(np.uint16)] = True
    candidates, counts = (
        all_terms.where(prefilter[all_terms.values.astype(np.uint16)])
        .sorted()
        .counted()
    )
    columns = np.minimum(np.searchsorted(terms, candidates.values), len(terms) - 1)
    is_match = terms[columns] == candidates.values
    rows = candidates.owners[is_match]
    matrix = np.zeros((len(candidates), len(terms)), np.float32)
    matrix[rows, columns[is_match]] = _log_rate(
        counts[is_match], all_terms.lengths[rows]
    )
    return matrix


def _select_terms(
    examples: DataFrame, config: TrainingConfig, n_examples: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and the z-score of each term's correlation with the label."""
    toxic_rate = n_toxic / max(n_examples, 1)

    def sum_by_term(batch: pa.RecordBatch) -> dict:
        all_terms = _terms(batch["text"])
        doc_terms, counts = all_terms.sorted().counted()
        values = _log_rate(counts, all_terms.lengths[doc_terms.owners])
        toxic_values = values * batch["toxic"].to_numpy()[doc_terms.owners]
        dict_encoded = pa.array(doc_terms.values).dictionary_encode()
        weights = {
            "holders": None,
            "total": values,
            "squares": values**2,
            "in_toxic": toxic_values,
        }
        sums = {
            name: np.bincount(dict_encoded.indices, weight)
            for name, weight in weights.items()
        }
        return {"term": dict_encoded.dictionary, **sums}

    schema = "term int, holders long, total double, squares double, in_toxic double"
    partial_sums = map_batches(examples, sum_by_term, schema)
    sums = partial_sums.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    centered_sum_squares = col("squares") - col("total") ** 2 / max(n_examples, 1)
    deviation = F.abs(col("in_toxic") - toxic_rate * col("total"))
    z_score = (
        deviation / sqrt(0.1 + centered_sum_squares * toxic_rate * (1 - toxic_rate))
    ).alias("evidence")
    scored_terms = sums.where("holders > 1").select("term", "holders", z_score)
    correlated_terms = scored_terms.orderBy(desc("evidence"), "term").limit(
        config.telling_terms
    )
    frequent_terms = scored_terms.orderBy(desc("holders"), "term").limit(
        config.common_terms
    )
    selected = correlated_terms.union(frequent_terms).toArrow()
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["evidence"].to_numpy()[first_indices]


def _fit_factorization_machine(
    terms: np.ndarray,
    z_scores: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimise the logistic loss with Adam, using an L2 penalty on the factors and an L1 penalty
    on each weight that decreases with its term's z-score (the adaptive lasso of Zou, 2006).
    """
    rng = np.random.default_rng(config.seed)
    bias = np.zeros(1, np.float32)
    weights = np.zeros(len(terms), np.float32)
    factors = rng.normal(0, 0.01, (len(terms), config.factors)).astype(np.float32)
    model = FactorizationMachine(terms, bias, weights, factors)
    if not len(labels):
        return model
    weight_penalties = config.weight_penalty / (len(labels) * (z_scores + 0.01))
    factor_penalty = config.factor_penalty / len(labels) ** 0.5
    # Scale down factor updates: their effect on a text's score is quadratic in its term count.
    factor_lr_scale = max(np.count_nonzero(features) / len(labels), 1) ** -0.5 / 4
    optimizers = _Adam(bias), _Adam(weights), _Adam(factors, factor_lr_scale)
    for step in range(config.steps):
        rows = rng.choice(
            len(labels), min(_EXAMPLES_PER_STEP, len(labels)), replace=False
        )
        batch = features[rows].astype(np.float32)
        error = ((model.probabilities(batch) - labels[rows]) / len(rows)).astype(
            np.float32
        )
        interaction_gradient = batch.T @ (error[:, None] * (batch @ factors))
        gradients = (
            error.sum(),
            error @ batch + weight_penalties * np.sign(weights),
            interaction_gradient
            + (factor_penalty - error @ batch**2)[:, None] * factors,
        )
        learning_rate = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, learning_rate)
    return model


class _Adam:
    """Adam optimizer that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray, lr_scale: float = 1.0):
        self._parameters = parameters
        self._rate = lr_scale
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.99**self._steps)
        self._parameters -= learning_rate * self._rate * m_hat / (np.sqrt(v_hat) + 1e-8)
