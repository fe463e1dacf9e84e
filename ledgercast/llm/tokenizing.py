"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgercast.llm.batches import Ragged
from ledgercast.llm.hashing import WordBatch

_MAX_CACHED_PIECES = 1_000_000
_WORDS_PER_CALL = 200
_IDENTITY_BYTE_TABLE = bytes(range(256))
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# The cache is enabled only if it reproduces the tokenizer's ids for this text.
_PROBE_TEXT = " The  QUICK fox's den,\tÉté à Köln!!\n(3.14) it's... a-b. the end' "


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens.

    If a tokenizer uses an end-of-word suffix and ignores case and whitespace, a word's encoding is
    independent of its context. In that case each distinct word is encoded once and cached, which
    is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._forget()
        self._by_word = bool(suffix) and np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT])).values,
            self._encode_whole([_PROBE_TEXT]).values,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._by_word:
            return self._encode_by_word(texts.cast(pa.string()))
        return self._encode_whole(texts.to_pylist())

    def _encode_whole(self, texts: list[str]) -> Ragged:
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        values = np.fromiter(chain.from_iterable(ids), np.uint32)
        return Ragged.of_lengths(values, np.fromiter(map(len, ids), np.int64))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        # "Word", "word" and "word," share a cache entry; trailing punctuation is a separate piece.
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_latin = pc.match_substring_regex(stripped, _LATIN_WORD)
        prefixes = pc.if_else(is_latin, pc.ascii_lower(stripped), words)
        piece_ids = self._cached(
            pa.concat_arrays([prefixes, _strip_prefixes(words, prefixes)])
        )
        piece_ids = piece_ids.take(np.arange(len(piece_ids)).reshape(2, -1).T.ravel())
        ids = Ragged(piece_ids.values, piece_ids.offsets[::2]).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[word_lists.offsets.to_numpy()])

    def _cached(self, pieces: pa.Array) -> Ragged:
        """Return the token ids of each piece, encoding only cache misses.

        Pieces are looked up by hash and then compared by value, so a hash collision only causes
        redundant encoding.
        """
        if len(self._known) > _MAX_CACHED_PIECES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        hashes = _piece_hashes(dict_encoded.dictionary)
        hash_order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int32)
        positions = self._hashes.searchsorted(hashes[hash_order])
        entries[hash_order] = self._entries[positions]
        is_miss = np.asarray(pc.not_equal(self._known.take(entries), distinct))[
            hash_order
        ]
        misses = hash_order[is_miss]
        positions = positions[is_miss]
        entries[misses], uncached = len(self._known) + np.arange(
            len(misses)
        ), distinct.take(misses)
        self._ids = _concat_ragged(self._ids, self._encode_pieces(uncached))
        self._known = pa.concat_arrays([self._known, uncached])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._entries = np.insert(self._entries, positions, entries[misses])
        return self._ids.take(entries[dict_encoded.indices.to_numpy()])

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode pieces, batching Latin words and splitting their ids at end-of-word tokens."""
        is_latin = pc.match_substring_regex(pieces, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_latin)
        offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        ids = self._encode_whole(lines.to_pylist()).values
        word_ids = Ragged(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))
        other_ids = self._encode_whole(pieces.filter(~is_latin).to_pylist())
        positions = (
            np.where(is_latin, np.cumsum(is_latin), len(words) + np.cumsum(~is_latin))
            - 1
        )
        return _concat_ragged(word_ids, other_ids).take(positions)

    def _forget(self) -> None:
        """Reset the cache. An empty sentinel piece at the maximum hash keeps lookups in bounds."""
        self._known, self._ids = pa.array([""]), self._encode_whole([""])
        self._hashes, self._entries = np.uint64([2**64 - 1]), np.int32([0])


def _piece_hashes(pieces: pa.Array) -> np.ndarray:
    words = WordBatch(pieces, _IDENTITY_BYTE_TABLE).hashes()
    hashes = np.zeros(len(pieces), np.uint64)
    hashes[words.owners] = words.values
    return hashes


def _strip_prefixes(words: pa.Array, prefixes: pa.Array) -> pa.Array:
    """Drop the first n bytes of each word, where n is the byte length of its prefix."""
    raw = Ragged.of_bytes(words)
    offsets = np.column_stack(
        [raw.starts, raw.starts + pc.binary_length(prefixes).to_numpy()]
    )
    segments = Ragged(raw.values, np.append(offsets, raw.offsets[-1]))
    return segments.take(np.arange(1, len(segments), 2)).to_binary().cast(pa.string())


def _concat_ragged(first: Ragged, second: Ragged) -> Ragged:
    offsets = np.concatenate([first.offsets, first.offsets[-1] + second.offsets[1:]])
    return Ragged(np.concatenate([first.values, second.values]), offsets)
