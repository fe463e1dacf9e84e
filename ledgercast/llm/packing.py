"""Pack lexically similar documents into fixed-length training sequences.

Documents are tokenized once and partitioned into equal-sized shards, co-locating those with similar
vocabularies. Each shard builds a BM25 inverted index over token ids using corpus-wide document
frequencies. Each sequence starts with a seed document and is filled with the unused documents that
rank highest against it (Staniszewski et al., 2023). A document that overflows the window is split
and its remainder seeds the next sequence, so only a shard's last sequence can be short.

An empty or null text yields only the end token, and a text longer than the window spans several
sequences. Ties go to the smallest ``doc_id``; the result does not depend on partitioning.
See :mod:`ledgercast.llm` for other edge cases.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from ledgercast.llm.batches import Batches, Ragged, map_partitions, concat_ranges
from ledgercast.llm.corpus import document_texts
from ledgercast.llm.hashing import GOLDEN_RATIO_64, mix64
from ledgercast.llm.tokenizing import TextEncoder
from ledgercast.runtime import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_ids binary"
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Extra tokens counted per document when sizing shards, which bounds the rows per shard.
_DOCUMENT_OVERHEAD = 32


@dataclass(frozen=True)
class PackingConfig:
    """Tokenizer file, end-of-document token id and size limits for sequence packing.

    A seed's query is its top ``query_terms`` tokens by weight. A task holds one shard at a time.
    """

    tokenizer_file: str
    end_id: int
    window: int = 4096
    query_terms: int = 32
    shard_tokens: int = 1 << 21


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Return one row per document piece in a sequence; every token is in exactly one piece.

    ``start`` is the piece's token offset in its document and ``offset`` its offset in the sequence.
    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(config.tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(TextEncoder(tokenizer_json).vocabulary_size, config.end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokens = materialize(
        _tokenize_documents(
            document_texts(docs), tokenizer_json, config.end_id, id_dtype
        )
    )
    # There are at most 65,536 topics, so their totals and shard layout fit on the driver.
    topic_stats = tokens.groupBy("topic").agg(count("*"), F.sum("doc_tokens")).toArrow()
    topics, n_docs, n_tokens = (
        column.to_numpy() for column in topic_stats.sort_by("topic").columns
    )
    doc_freqs = _document_frequencies(tokens, vocab_size, id_dtype)
    idf = np.log1p((n_docs.sum() - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
        np.float32
    )
    mean_length = n_tokens.sum() / max(n_docs.sum(), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids = Ragged.of_bytes(shard["ids"], id_dtype)
        index = Bm25Index(ids, idf, mean_length)
        doc_idx, start, length, shard_offset = np.array(
            list(_generate_pieces(ids.lengths, index, config))
        ).T
        piece_ids = ids.values[
            concat_ranges(ids.starts[doc_idx] + start, length)
        ].astype("<u4")
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": ids.lengths[doc_idx],
                "sequence_id": (shard["shard"][0].as_py() << 32)
                + shard_offset // config.window,
                "offset": shard_offset % config.window,
                "token_ids": Ragged.of_lengths(piece_ids, length).to_binary(),
            }
        )

    sharded = _assign_shards(
        tokens, topics, n_tokens + _DOCUMENT_OVERHEAD * n_docs, config.shard_tokens
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


class Bm25Index:
    """An inverted index over the token ids of one shard's documents."""

    def __init__(self, ids: Ragged, idf: np.ndarray, mean_length: float):
        self._terms, term_freqs = ids.sorted().counted()
        terms = self._terms.values
        doc_idx = self._terms.owners
        length_norm = _K1 * (1 - _B + _B * ids.lengths / mean_length)
        weights = (
            idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norm[doc_idx])
        )
        term_order = np.argsort(terms, kind="stable")
        self._weights = Ragged(weights, self._terms.offsets)
        self._posting_docs = doc_idx[term_order]
        self._posting_weights = weights[term_order]
        self._posting_counts = np.bincount(terms, minlength=len(idf))
        self._posting_starts = np.cumsum(self._posting_counts) - self._posting_counts

    def scores(self, seed_idx: int, query_terms: int) -> np.ndarray:
        """Return each document's BM25 score for the top-weighted terms of document ``seed_idx``."""
        query = self._terms[seed_idx][
            np.argsort(-self._weights[seed_idx], kind="stable")[:query_terms]
        ]
        postings = concat_ranges(
            self._posting_starts[query], self._posting_counts[query]
        )
        doc_idx = self._posting_docs[postings]
        weights = self._posting_weights[postings]
        return np.bincount(doc_idx, weights, len(self._terms))


def _generate_pieces(
    lengths: np.ndarray, index: Bm25Index, config: PackingConfig
) -> Iterator[tuple]:
    """Yield ``(doc_idx, start, length, shard_offset)`` per piece, with offsets in tokens."""
    unused = np.ones(len(lengths), bool)
    shard_offset, seed_idx, scores = 0, None, None
    for _ in range(len(lengths)):
        if shard_offset % config.window == 0:
            doc_idx = unused.argmax()
        else:
            if scores is None:
                scores = np.where(
                    unused, index.scores(seed_idx, config.query_terms), -1.0
                )
            doc_idx = scores.argmax()
            scores[doc_idx] = -1.0
        unused[doc_idx], start = False, 0
        while start < lengths[doc_idx]:
            if shard_offset % config.window == 0:
                seed_idx, scores = doc_idx, None
            length = min(
                lengths[doc_idx] - start, config.window - shard_offset % config.window
            )
            yield doc_idx, start, length, shard_offset
            start = start + length
            shard_offset = shard_offset + length


def _tokenize_documents(
    texts: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return each document's token ids and a ``topic`` key from two MinHashes of its vocabulary."""
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    encoder_cache = texts.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            if "encoder" not in encoder_cache.value:
                encoder_cache.value["encoder"] = TextEncoder(
                    encoder_cache.value["definition"]
                )
            encoded = encoder_cache.value["encoder"].encode(batch["text"])
            terminated = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
                id_dtype
            )
            ids = Ragged.of_lengths(terminated, encoded.lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": ids.lengths,
                    "topic": _compute_topic_keys(ids),
                    "ids": ids.to_binary(),
                }
            )

    return map_partitions(
        texts, tokenize, "doc_id long, doc_tokens long, topic int, ids binary"
    )


def _compute_topic_keys(ids: Ragged) -> np.ndarray:
    hashes = mix64(
        np.arange(1, int(ids.values.max()) + 2, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    high_byte, low_byte = (
        np.minimum.reduceat(half.astype(np.uint32)[ids.values], ids.starts) & 0xFF
        for half in (hashes, hashes >> 32)
    )
    return (high_byte << 8 | low_byte).astype(np.int32)


def _document_frequencies(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return the number of documents containing each token id in the vocabulary."""

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            terms, _ = Ragged.of_bytes(batch["ids"], id_dtype).sorted().counted()
            doc_freqs += np.bincount(terms.values, minlength=vocab_size)
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "holders": doc_freqs[seen_terms]})

    counts = map_partitions(
        tokens.select("ids"), count_doc_freqs, "term long, holders long", "ids"
    )
    term_ids, doc_freqs = counts.groupBy("term").sum("holders").toArrow().columns
    return np.bincount(term_ids.to_numpy(), doc_freqs.to_numpy(), vocab_size)


def _assign_shards(
    tokens: DataFrame, topics: np.ndarray, topic_sizes: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Range-partition documents into equal-sized shards by cumulative topic size.

    A document's position within its topic comes from the hash of its id, so a skewed topic, such
    as a large group of duplicates, is spread evenly over as many shards as it needs.
    """
    total_size = max(int(topic_sizes.sum()), 1)
    widths = topic_sizes * (math.ceil(total_size / shard_tokens) / total_size)
    layout = pa.table(
        {"topic": topics, "first": np.cumsum(widths) - widths, "width": widths}
    )
    position_expr = "first + width * pmod(xxhash64(doc_id), 4294967296) / 4294967296"
    joined = tokens.join(
        broadcast(tokens.sparkSession.createDataFrame(layout)), "topic"
    )
    return joined.selectExpr(f"floor({position_expr}) AS shard", "doc_id", "ids")
