"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

import numpy as np
import pyarrow as pa

from ledgercast.llm.batches import Ragged, concat_ranges

_SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and replace word separators with spaces.
SPLIT_AT_WHITESPACE = bytes(
    _SPACE if bytes([b]).isspace() else b for b in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    b if b > 127 or bytes([b]).isalnum() else _SPACE for b in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value. Distinct inputs never collide."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class WordBatch:
    """A batch of texts, tokenized into words using one of the translation tables above."""

    def __init__(self, texts: pa.Array, table: bytes = SPLIT_AT_WHITESPACE):
        raw = Ragged.of_bytes(texts)
        padded = (
            np.insert(raw.values, raw.starts, _SPACE).tobytes().translate(table)
            + b" " * 8
        )
        in_word = np.frombuffer(padded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._offsets = np.searchsorted(
            self._starts, raw.offsets + np.arange(len(raw) + 1)
        )

    def hashes(self) -> Ragged:
        """Return the word hashes for each text."""
        keys = (
            self._read(self._starts, self._lengths)
            + self._lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self._lengths > 8)
        n_chunks = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_chunks), n_chunks)
        tail_chunks = self._read(
            self._starts[word_idx] + offsets, self._lengths[word_idx] - offsets
        )
        np.add.at(
            keys,
            word_idx,
            mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return Ragged(mix64(keys), self._offsets)

    def stem_hashes(self, stem_bytes: int) -> Ragged:
        """Return the word hashes for each text, truncating words to ``stem_bytes`` (at most 8)."""
        lengths = np.minimum(self._lengths, stem_bytes)
        keys = (
            self._read(self._starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        return Ragged(mix64(keys), self._offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class RollingHasher:
    """A polynomial rolling hash that hashes any slice of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._undo = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_RATIO_64_INVERSE))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])


def ngram_hashes(
    word_hashes: Ragged, ngram_size: int, at_least_one: bool = False
) -> Ragged:
    """Hash every n-gram of ``ngram_size`` words in each text.

    With ``at_least_one``, a shorter text gets a single hash of all its words.
    """
    counts = np.maximum(word_hashes.lengths - ngram_size + 1, int(at_least_one))
    starts = concat_ranges(word_hashes.starts, counts)
    ends = starts + np.repeat(np.minimum(word_hashes.lengths, ngram_size), counts)
    return Ragged.of_lengths(RollingHasher(word_hashes.values)(starts, ends), counts)
