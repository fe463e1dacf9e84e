"""Bitwise byte prediction with logistic context mixing (Mahoney, 2005).

Each context's hash is combined with the known bits of the current byte to select a pair of
counters that predicts the next bit. A mixer computes a weighted sum of their log-odds, with a gate
selecting the weights from the observation counts of the long contexts. An adaptive probability map
then refines the mixed probability. The mixer and the map are both trained online.

The input consists of *fragments*: byte strings whose first ``CONTEXT_PREFIX_BYTES`` bytes are
context only. The short contexts use shared fixed-size tables. The longest context, the full
fragment prefix, would overflow such a table, so it is counted exactly within each block of sorted
fragments.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.batches import Ragged, concat_ranges
from ledgercast.llm.hashing import RollingHasher, mix64

CONTEXT_PREFIX_BYTES = 4

# Context lengths in bytes. The full fragment prefix is used as one additional, final context.
_CONTEXT_ORDERS = (1, 2, 3, 5)
_NUM_CONTEXTS = len(_CONTEXT_ORDERS) + 1
# Size of each context's table, as a right shift of the largest table size.
_TABLE_SIZE_SHIFTS = (6, 4, 2, 0, 2)
# The longest context uses exact counts up to this byte offset, and its hash table beyond it.
_EXACT_BYTES = 32

_EVIDENCE_LEVELS = 12
_NUM_GATES = _EVIDENCE_LEVELS**2
_COUNT_PRIOR = np.float32(0.25)
_LEARNING_RATE = 0.12
# The probability map has an interpolation knot at each integer log-odds up to this magnitude.
_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 1
_KNOT_PRIOR = 20.0
_BYTES_PER_STEP = 2048


class _TargetBytes:
    """The bytes to predict in a batch of fragments, with the fragment index of each.

    A byte's key is the hash of its prefix (all preceding bytes in the fragment), shifted left to
    hold the byte value in the low 8 bits.
    """

    def __init__(self, fragments: pa.Array):
        text = Ragged.of_bytes(fragments)
        lengths = np.maximum(text.lengths - CONTEXT_PREFIX_BYTES, 0)
        self._position = concat_ranges(text.starts + CONTEXT_PREFIX_BYTES, lengths)
        self._first = np.repeat(text.starts, lengths)
        self._hasher = RollingHasher(
            mix64(np.arange(1, 257, dtype=np.uint64))[text.values]
        )
        self.owners = np.repeat(np.arange(len(text)), lengths)
        self.prefixes = self._hasher(self._first, self._position)
        self.keys = self.prefixes << 8 | text.values[self._position]

    def contexts(self, indices: np.ndarray, order: int) -> np.ndarray:
        """Hash up to ``order`` bytes preceding each target byte in ``indices``."""
        position = self._position[indices]
        return self._hasher(
            np.maximum(position - order, self._first[indices]), position
        )


class PrefixCounts:
    """Exact next-byte counts for each prefix in one block of the sorted training fragments.

    Sorting makes fragments with the same prefix adjacent, so only prefixes of the block's first or
    last fragment can span blocks. Those few fall back to the shared table.
    """

    def __init__(self, fragments: pa.Array, occurrences: np.ndarray):
        targets = _TargetBytes(pc.binary_slice(fragments, 0, _EXACT_BYTES))
        boundary_prefixes = targets.prefixes[
            np.isin(targets.owners, (0, len(fragments) - 1))
        ]
        is_interior = ~np.isin(targets.prefixes, boundary_prefixes)
        # Add zero-count min and max sentinels so that every key has two neighbours.
        keys = np.append(targets.keys[is_interior], np.uint64([0, 2**64 - 1]))
        self._keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            inverse, np.append(occurrences[targets.owners[is_interior]], [0, 0])
        )
        self._counts = np.empty((len(counts), 9))
        for known_bits in range(9):
            group_ids = np.cumsum(
                np.diff(self._keys >> 8 - known_bits, prepend=np.uint64(0)) > 0
            )
            self._counts[:, known_bits] = np.bincount(group_ids, counts)[group_ids]

    def following(self, keys: np.ndarray) -> np.ndarray:
        """Count, in row ``i``, how often each prefix is followed by its byte's first ``i`` bits."""
        upper = np.maximum(self._keys.searchsorted(keys), 1)
        nearest = upper - (self._keys[upper - 1] ^ keys < self._keys[upper] ^ keys)
        diff_bits = (self._keys[nearest] ^ keys) >> np.arange(9, dtype=np.uint64)[
            ::-1, None
        ]
        return self._counts[nearest].T * (diff_bits == 0)


class _BitMiniBatch(NamedTuple):
    """A mini-batch of target bits, each with its node and its counter slot in every context.

    ``partial`` holds the known bits of the current byte after a leading 1. Where ``is_exact`` is
    set, the longest context uses ``zeros`` and ``ones`` instead of the counts in its slot.
    """

    node: np.ndarray
    slots: np.ndarray
    partial: np.ndarray
    bit: np.ndarray
    is_exact: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


class TargetBits:
    """The bits to predict in a batch of fragments from one block, with their counter slots.

    A *node* is a distinct (prefix, byte) pair. Sorted fragments share most of their nodes, so each
    is processed once, in hash order. ``nodes`` maps every target byte to its node.
    """

    def __init__(
        self, fragments: pa.Array, prefix_counts: PrefixCounts, table_bits: int
    ):
        targets = _TargetBytes(fragments)
        self._keys, self.nodes = np.unique(targets.keys, return_inverse=True)
        self._owners = targets.owners
        self._block = prefix_counts
        byte_idx = np.empty(len(self._keys), np.int64)
        byte_idx[self.nodes] = np.arange(len(self.nodes))
        contexts = (
            *(targets.contexts(byte_idx, order) for order in _CONTEXT_ORDERS),
            targets.prefixes[byte_idx],
        )
        sizes = _table_sizes(table_bits)
        self._slots = np.empty((_NUM_CONTEXTS, len(self._keys)), np.int64)
        for slots, hashes, size, base in zip(
            self._slots, contexts, sizes, np.cumsum([0, *sizes])
        ):
            slots[:] = (hashes & (size - 257)) + int(base)

    def per_node(self, fragment_values: np.ndarray) -> np.ndarray:
        """For each node, sum the values of the fragments that contain it."""
        return np.bincount(self.nodes, fragment_values[self._owners])

    def per_fragment(self, node_values: np.ndarray, n_fragments: int) -> np.ndarray:
        """For each fragment, sum the values of its nodes."""
        return np.bincount(self._owners, node_values[self.nodes], n_fragments).astype(
            np.float64
        )

    def steps(self) -> Iterator[_BitMiniBatch]:
        shifts = np.arange(7, -1, -1)[:, None]
        nodes = np.arange(len(self._keys))
        for start in range(0, len(nodes), _BYTES_PER_STEP):
            batch_slice = slice(start, start + _BYTES_PER_STEP)
            next_partial = (
                (self._keys[batch_slice] & 255).astype(np.int64) | 256
            ) >> shifts
            partial, bit = next_partial >> 1, next_partial & 1
            counts = self._block.following(self._keys[batch_slice])
            ones = np.where(bit, counts[1:], counts[:-1] - counts[1:])
            yield _BitMiniBatch(
                node=np.tile(nodes[batch_slice], 8),
                slots=(self._slots[:, None, batch_slice] + partial).reshape(
                    _NUM_CONTEXTS, -1
                ),
                partial=partial.ravel(),
                bit=bit.ravel(),
                is_exact=np.tile(counts[0] > 0, 8),
                zeros=(counts[:-1] - ones).ravel(),
                ones=ones.ravel(),
            )


def empty_counters(table_bits: int) -> np.ndarray:
    """Allocate counters for all contexts, with each slot's 0-bit and 1-bit counts interleaved."""
    return np.zeros(2 * sum(_table_sizes(table_bits)))


def update_counters(
    counters: np.ndarray, bits: TargetBits, occurrences: np.ndarray
) -> None:
    """Add each fragment's bits to the counters, weighted by its occurrence count."""
    weights = bits.per_node(occurrences)
    for batch in bits.steps():
        weight = weights[batch.node]
        *short_context_indices, prefix_indices = 2 * batch.slots + batch.bit
        for indices in short_context_indices:
            np.add.at(counters, indices, weight)
        np.add.at(counters, prefix_indices[~batch.is_exact], weight[~batch.is_exact])


class Mixer:
    """A gated logistic mixer and adaptive probability map over fixed counters."""

    def __init__(self, counters: np.ndarray, state: np.ndarray | None = None):
        """Initialize the mixer, optionally from the summed ``learned()`` states of other mixers."""
        self._counters = counters.reshape(-1, 2)
        self._weights = np.full((_NUM_CONTEXTS, _NUM_GATES), 1 / _NUM_CONTEXTS)
        self._gate_bits = np.zeros(_NUM_GATES)
        self._squared_gradients = np.ones((_NUM_CONTEXTS, _NUM_GATES))
        self._knot_ones, self._knot_bits = np.zeros((2, 256 * _NUM_KNOTS))
        if state is not None:
            offsets = np.cumsum([self._weights.size, _NUM_GATES, 256 * _NUM_KNOTS])
            weighted, self._gate_bits, self._knot_ones, self._knot_bits = np.split(
                state, offsets
            )
            self._weights = (self._weights + weighted.reshape(-1, _NUM_GATES)) / (
                1 + self._gate_bits
            )

    def learned(self) -> np.ndarray:
        """Return the state as an additive vector, scaling each gate's weights by its bit count."""
        weighted = (self._weights * self._gate_bits).ravel()
        return np.concatenate(
            [weighted, self._gate_bits, self._knot_ones, self._knot_bits]
        )

    def learn(self, bits: TargetBits, occurrences: np.ndarray) -> None:
        """Train with AdaGrad on fragments that are already included in the counters.

        Each bit is predicted from leave-one-out counts to simulate unseen text.
        """
        weights = bits.per_node(occurrences)
        for batch in bits.steps():
            bit, weight = batch.bit, weights[batch.node]
            inputs, gate, log_odds = self._mixed(batch, own=bit.astype(np.float32))
            error = weight * (bit - _sigmoid(log_odds))
            gradient = np.array(
                [np.bincount(gate, error * x, _NUM_GATES) for x in inputs]
            )
            self._squared_gradients += gradient**2
            self._weights += (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )
            self._gate_bits += np.bincount(gate, weight, _NUM_GATES)
            for knot, coeff in _interpolation_knots(batch.partial, log_odds):
                self._knot_bits += np.bincount(knot, weight * coeff, 256 * _NUM_KNOTS)
                self._knot_ones += np.bincount(
                    knot, weight * coeff * bit, 256 * _NUM_KNOTS
                )

    def code_lengths(self, bits: TargetBits, n_fragments: int) -> np.ndarray:
        """Return each fragment's code length in bits under arithmetic coding."""
        prior_probs = np.tile(
            _sigmoid(np.arange(-_MAX_LOG_ODDS, _MAX_LOG_ODDS + 1.0)), 256
        )
        knot_probs = (self._knot_ones + _KNOT_PRIOR * prior_probs) / (
            self._knot_bits + _KNOT_PRIOR
        )
        lengths = np.zeros(len(bits.nodes))
        for batch in bits.steps():
            _, _, log_odds = self._mixed(batch)
            refined = sum(
                knot_probs[knot] * coeff
                for knot, coeff in _interpolation_knots(batch.partial, log_odds)
            )
            prob_one = (_sigmoid(log_odds) + refined) / 2
            np.add.at(
                lengths,
                batch.node,
                -np.log2(np.where(batch.bit, prob_one, 1 - prob_one)),
            )
        return bits.per_fragment(lengths, n_fragments)

    def _mixed(self, batch: _BitMiniBatch, own: np.ndarray | None = None) -> tuple:
        counts = self._counters.take(batch.slots, axis=0)
        zeros, ones = counts[..., 0], counts[..., 1]
        np.copyto(zeros[-1], batch.zeros, where=batch.is_exact)
        np.copyto(ones[-1], batch.ones, where=batch.is_exact)
        if own is not None:
            zeros, ones = zeros - (1 - own), ones - own
        inputs = np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR))
        evidence = np.minimum(np.log2(zeros[-2:] + ones[-2:] + 1), _EVIDENCE_LEVELS - 1)
        max_order_level, prefix_level = evidence.astype(np.int64)
        gate = prefix_level * _EVIDENCE_LEVELS + max_order_level
        log_odds = np.einsum(
            "ij,ij->j", self._weights.astype(np.float32).take(gate, 1), inputs
        )
        return (
            inputs,
            gate,
            np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS).astype(np.float64),
        )


def _table_sizes(table_bits: int) -> list[int]:
    """Return table sizes, padded because each hash addresses 256 slots, one per partial byte."""
    return [(1 << table_bits - shift) + 256 for shift in _TABLE_SIZE_SHIFTS]


def _interpolation_knots(partial: np.ndarray, log_odds: np.ndarray) -> tuple:
    """Return the two probability map knots around each prediction, with interpolation weights."""
    position = log_odds + _MAX_LOG_ODDS
    lower = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
    knot = partial * _NUM_KNOTS + lower
    fraction = position - lower
    return (knot, 1 - fraction), (knot + 1, fraction)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
