"""Tests for language model scoring: exact base counts, normalization and held-out compression."""

import math
import random
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgercast.llm.context_mixing import (
    TargetBits,
    Mixer,
    PrefixCounts,
    update_counters,
    empty_counters,
)
from ledgercast.llm.language_model import score_documents
from ledgercast.llm.queries import language_model_scores
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
)

TABLE_BITS = 16


def assert_base_scores(scores: dict, texts: dict) -> None:
    tokens = {
        i: [*corpora.split_words(corpora.ascii_lower(t)), ""] for i, t in texts.items()
    }
    counts = Counter(
        token for i in texts if not scores[i]["held_out"] for token in tokens[i]
    )
    total = counts.total()
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        doc_tokens = tokens[doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(doc_tokens),
            n_known,
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9)
        assert row["n_bytes"] == sum(len(token.encode()) + 1 for token in doc_tokens)
        bits = row["bits_per_byte"] * row["n_bytes"]
        assert row["score"] == pytest.approx(-bits * math.log10(2)) and bits > 0


def make_fragment_counts(words: list[str]) -> tuple[pa.Array, np.ndarray]:
    fragments, counts = zip(
        *sorted(Counter(f"    {word} ".encode() for word in words).items())
    )
    return pa.array(fragments), np.array(counts)


@pytest.fixture(scope="module")
def trained():
    fragments, occurrences = make_fragment_counts(random_words(6000, "train"))
    block = PrefixCounts(fragments, occurrences)
    bits = TargetBits(fragments, block, TABLE_BITS)
    counters = empty_counters(TABLE_BITS)
    update_counters(counters, bits, occurrences)
    mixer = Mixer(counters)
    mixer.learn(bits, occurrences)
    return block, counters, mixer.learned()


def test_block_prefix_counts_marked_exact_match_corpus_counts():
    fragments, occurrences = make_fragment_counts(
        random_words(3000, "train") + ["x" * 90, "é\0é"]
    )
    expected = Counter()
    for fragment, count in zip(fragments.to_pylist(), occurrences):
        bit_string = "".join(f"{byte:08b}" for byte in fragment)
        expected.update(
            {bit_string[: end + 1]: count for end in range(len(bit_string))}
        )
    block = PrefixCounts(fragments[500:900], occurrences[500:900])
    unseen = make_fragment_counts(random_words(300, "test"))[0].to_pylist()
    n_exact = 0
    for fragment in fragments[490:910].to_pylist() + unseen:
        bits = TargetBits(pa.array([fragment]), block, TABLE_BITS)
        (step,) = bits.steps()
        bit_string = "".join(f"{byte:08b}" for byte in fragment)
        for index in np.flatnonzero(step.is_exact):
            bit, node = divmod(index, len(fragment) - 4)
            prefix = bit_string[: 8 * (4 + bits.nodes.tolist().index(node)) + bit]
            assert step.zeros[index] == expected[prefix + "0"]
            assert step.ones[index] == expected[prefix + "1"]
            n_exact += 1
    assert n_exact > 10_000


@pytest.mark.parametrize("history", [b"    ", b"    kalo", b"abc qqq"])
def test_next_byte_probabilities_sum_to_one(trained, history):
    fragments = pa.array([history, *(history + bytes([byte]) for byte in range(256))])
    block, *model = trained
    lengths = Mixer(*model).code_lengths(
        TargetBits(fragments, block, TABLE_BITS), len(fragments)
    )
    assert np.sum(2 ** (lengths[0] - lengths[1:])) == pytest.approx(1)


def test_mixer_training_reduces_code_length_of_unseen_text(trained):
    fragments = pa.array(
        [f"    {word} ".encode() for word in random_words(1000, "test")]
    )
    block, *model = trained
    bits = TargetBits(fragments, block, TABLE_BITS)
    before, after = (
        m.code_lengths(bits, 1000).sum() for m in (Mixer(model[0]), Mixer(*model))
    )
    # Each word has 2-4 syllables drawn from 15, so no model can average under 13.3 bits per word.
    assert 13_000 < after < 0.97 * before and after < 14_500


def test_scores_handle_edge_cases_word_order_and_both_lookup_strategies(spark):
    cycle = "one two three four five six seven eight".split()
    rng = random.Random(8)
    texts = {i: " ".join((cycle * 9)[i % 8 :]) for i in range(10, 80)} | EDGE_CASE_TEXTS
    texts |= {
        1: " ".join(cycle * 5),
        2: " ".join(reversed(cycle * 5)),
        3: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)),
    }
    held_out = col("doc_id").isin(1, 2, 3)
    scores = collect_by_id(
        score_documents(corpora.make_dirty_documents_df(spark, texts), held_out, 18)
    )
    assert_base_scores(scores, texts)
    assert (
        scores[1]["bits_per_byte"]
        < scores[2]["bits_per_byte"] / 2
        < scores[3]["bits_per_byte"] / 4
    )

    with corpora.disable_broadcast_joins(spark):
        docs_df = make_documents_df(spark, texts, partitions=5)
        join_scores = collect_by_id(
            score_documents(docs_df, held_out, 18, broadcast_fragments=40)
        )
    assert all(
        join_scores[doc_id] == pytest.approx(row, rel=1e-6)
        for doc_id, row in scores.items()
    )


def test_held_out_texts_do_not_leak_into_multi_block_training(spark):
    texts = {i: " ".join(random_words(60, i)) for i in range(1, 40)}
    # Synthetic words that all sort into one block and far outnumber its training fragments.
    skewed_texts = {0: " ".join(f"zz{number}" for number in range(5000))}
    held_out = col("doc_id") < 5
    baseline, with_skew = (
        collect_by_id(score_documents(df, held_out, TABLE_BITS, block_fragments=300))
        for df in (
            make_documents_df(spark, texts),
            make_documents_df(spark, texts | skewed_texts, partitions=5),
        )
    )
    assert_base_scores(with_skew, texts | skewed_texts)
    assert all(
        with_skew[doc_id] == pytest.approx(row, rel=1e-6)
        for doc_id, row in baseline.items()
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    texts = {1: "never seen", 2: None}
    scores = collect_by_id(
        score_documents(make_documents_df(spark, texts), lit(True), TABLE_BITS, 0)
    )
    assert_base_scores(scores, texts)
    assert [row["bits_per_byte"] for row in scores.values()] == pytest.approx([8, 8])


def test_sample_corpus_base_scores_and_held_out_compression(spark, sample_data):
    scores = collect_by_id(language_model_scores(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 7 == 2) for i, row in scores.items()
    )
    assert_base_scores(scores, corpora.sample_texts(sample_data))
    assert (
        mean(row["bits_per_byte"] for row in scores.values() if row["held_out"]) < 2.7
    )
