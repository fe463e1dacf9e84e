"""Tests that sequence packing preserves token ids and places similar documents together."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgercast.llm import tokenizing
from ledgercast.llm.batches import Ragged
from ledgercast.llm.packing import Bm25Index, pack_documents
from ledgercast.llm.queries import packed_piece_digests, standard_packing
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_phrase


def token_ids(texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(standard_packing().tokenizer_file)
    encoded = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encoded)}


def verify_and_get_sequence_lengths(
    pieces: list[dict], expected: dict[int, list[int]]
) -> dict[int, int]:
    """Return sequence lengths after verifying that pieces exactly cover documents and sequences."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == doc_lengths[piece["doc_id"]] and piece["length"] > 0
        assert piece["doc_tokens"] == len(expected[piece["doc_id"]])
        doc_lengths[piece["doc_id"]] += piece["length"]
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return sequence_lengths


def piece_bytes(piece: dict, expected: dict[int, list[int]]) -> bytes:
    ids = expected[piece["doc_id"]][piece["start"] : piece["start"] + piece["length"]]
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_PIECES", 2000)
    definition = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(definition)
    encoder = tokenizing.TextEncoder(definition)
    parts = [
        "the",
        "The",
        "É",
        "é",
        "e\u0301",
        "\u0301",
        "ß",
        "İ",
        "Σ",
        "漢",
        "😀",
        "7",
        "'s",
        "'",
    ]
    parts += [".", "!?", "_", " ", " ", " ", "\n", "\v", "\u00a0", "\x1f", "\x00", "×"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "endoftext", "|>"]
    rng = random.Random(2)
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)]
        expected = [
            e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["", *texts])[1:])
        ] == expected


def test_index_scores_match_bm25_formula():
    rng = random.Random(4)
    docs = [rng.choices(range(30), k=rng.randint(1, 25)) for _ in range(20)]
    doc_freqs = [sum(term in doc for doc in docs) for term in range(30)]
    idf = np.array([math.log(1 + (20 - n + 0.5) / (n + 0.5)) for n in doc_freqs])
    ids = Ragged.of_lengths(np.concatenate(docs), [len(doc) for doc in docs])
    expected = [
        sum(
            idf[t]
            * doc.count(t)
            * 2.2
            / (doc.count(t) + 1.2 * (0.25 + 0.75 * len(doc) / 13))
            for t in set(docs[3])
        )
        for doc in docs
    ]
    assert Bm25Index(ids, idf, 13).scores(3, query_terms=30) == pytest.approx(expected)


def test_shards_stay_balanced_with_edge_cases_and_many_duplicates(spark):
    texts = EDGE_CASE_TEXTS | dict.fromkeys(range(2000), random_phrase(30, "copy"))
    config = replace(standard_packing(), window=512, shard_tokens=40_000)
    expected = token_ids(texts)
    pieces = (
        pack_documents(corpora.make_dirty_documents_df(spark, texts), config)
        .toArrow()
        .to_pylist()
    )
    assert all(piece["token_ids"] == piece_bytes(piece, expected) for piece in pieces)
    lengths = verify_and_get_sequence_lengths(pieces, expected)
    assert all(
        size == 512 or size < 512 and seq_id + 1 not in lengths
        for seq_id, size in lengths.items()
    )
    duplicates_per_shard = Counter(
        p["sequence_id"] >> 32 for p in pieces if 0 <= p["doc_id"] < 2000
    )
    assert len(duplicates_per_shard) > 4 and max(duplicates_per_shard.values()) < 500

    repacked = (
        pack_documents(make_documents_df(spark, texts, partitions=1), config)
        .toArrow()
        .to_pylist()
    )
    assert {tuple(p.values()) for p in repacked} == {tuple(p.values()) for p in pieces}


def test_groups_documents_into_sequences_by_topic(spark):
    topics = [
        "cat dog horse sheep goat",
        "red blue green pink grey",
        "one two six ten nine",
    ]
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices(topics[i % 3].split(), k=15)) for i in range(48)}
    packed_df = pack_documents(
        make_documents_df(spark, texts), replace(standard_packing(), window=64)
    )
    topics_by_sequence = defaultdict(set)
    for piece in packed_df.collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert [len(topic_ids) for topic_ids in topics_by_sequence.values()] == [1] * 12


def test_sample_corpus_packing_preserves_tokens_and_fills_sequences(spark, sample_data):
    expected = token_ids(corpora.sample_texts(sample_data))
    pieces = packed_piece_digests(spark, sample_data).toArrow().to_pylist()
    assert all(
        piece["ids_crc32"] == zlib.crc32(piece_bytes(piece, expected))
        for piece in pieces
    )
    lengths = verify_and_get_sequence_lengths(pieces, expected).values()
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
