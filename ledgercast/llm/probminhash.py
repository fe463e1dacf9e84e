"""Probability Jaccard similarity of weighted sets, computed exactly or estimated by ProbMinHash.

A weighted set is a sorted array in which an element's multiplicity is its weight. The similarity
follows Moulton and Jiang (2018); with unit weights it equals the standard Jaccard similarity.
"""

import numpy as np

from ledgercast.llm.batches import Ragged
from ledgercast.llm.hashing import GOLDEN_RATIO_64, mix64

_SETS_PER_STEP = 64
_ELEMENTS_PER_STEP = 2048


def compute_signatures(sets: Ragged, n_registers: int) -> np.ndarray:
    """Return one ProbMinHash1 signature (Ertl, 2020) per set; sets must be non-empty.

    Two signatures match in a register with probability equal to their sets' similarity. Each
    element is a Poisson process with its weight as the rate. Arrivals go to random registers, which
    keep the earliest. Sampling stops once an element's time exceeds every register of its set.
    """
    signatures = np.empty((len(sets), n_registers), np.uint64)
    for start in range(0, len(sets), _SETS_PER_STEP):
        rows = np.arange(start, min(start + _SETS_PER_STEP, len(sets)))
        signatures[rows] = _earliest_arrivals(*sets.take(rows).counted(), n_registers)
    return signatures


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the sum, over shared elements ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``."""
    shared = np.intersect1d(left, right)
    x, y = (
        s.searchsorted(shared, "right") - s.searchsorted(shared) for s in (left, right)
    )
    # After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = len(left) - (np.cumsum(x) - x)
    y_prefix_sum = len(right) - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(sets: Ragged) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise similarity, exact for unit weights.

    If two sets have fractions ``a`` and ``b`` of their weight on shared elements, their
    similarity is at most ``ab / (a + b - ab)``.
    """
    elements, weights = sets.counted()
    _, element_idx, set_counts = np.unique(
        elements.values, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    shared_idx = np.flatnonzero(is_shared[element_idx])
    set_idx = elements.owners[shared_idx]
    col_idx = (np.cumsum(is_shared) - 1)[element_idx[shared_idx]]
    shared_weights = np.zeros((len(sets), len(sets)))
    for start in range(0, is_shared.sum(), _ELEMENTS_PER_STEP):
        in_chunk = (col_idx >= start) & (col_idx < start + _ELEMENTS_PER_STEP)
        chunk_weights = np.zeros((len(sets), col_idx[in_chunk].max() + 1 - start))
        chunk_weights[set_idx[in_chunk], col_idx[in_chunk] - start] = weights[
            shared_idx[in_chunk]
        ]
        shared_weights += chunk_weights @ np.sign(chunk_weights).T
    overlap = shared_weights / sets.lengths[:, None]
    product = overlap * overlap.T
    return np.divide(
        product,
        overlap + overlap.T - product,
        out=np.zeros_like(product),
        where=product > 0,
    )


def _earliest_arrivals(
    sets: Ragged, weights: np.ndarray, n_registers: int
) -> np.ndarray:
    min_times = np.full(len(sets) * n_registers, np.inf)
    signatures = np.zeros(len(sets) * n_registers, np.uint64)
    elements, set_idx, elapsed, n_drawn = (
        sets.values,
        sets.owners,
        np.zeros(len(weights)),
        0,
    )
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        hashes = mix64((draws[:, None] + 1) * GOLDEN_RATIO_64 + elements)
        wait_times = -np.log(((hashes >> 32).astype(np.int64) + 0.5) / 2**32)
        times = elapsed + np.cumsum(wait_times, axis=0) / weights
        slots = set_idx * n_registers + (
            (hashes & 0xFFFFFFFF) * n_registers >> 32
        ).astype(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = min_times[slots] == times
        signatures[slots[is_earliest]] = np.broadcast_to(elements, is_earliest.shape)[
            is_earliest
        ]
        is_active = times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[set_idx]
        elements, set_idx, weights, elapsed = (
            v[is_active] for v in (elements, set_idx, weights, times[-1])
        )
        n_drawn += len(draws)
    return signatures.reshape(-1, n_registers)
