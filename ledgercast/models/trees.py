"""NumPy implementation of gradient-boosted regression trees for a batch of series in one task.

Uses squared-error boosting (Friedman, 2001) with the greedy splits and regularized gain of Chen
and Guestrin (2016). A series has only a few dozen rows, so training is vectorized across all
series in a batch. Trees are stored in level order: node ``i`` has the children ``2i + 1`` and
``2i + 2``, and a node without a split sends all its rows left.

Three rules ensure that single-task and distributed training produce identical trees: split
candidates are limited to ``MAX_CUTS`` quantiles per feature, row sampling is deterministic by row
index, and residuals are quantized to integers so that their sums are order-independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SPLIT = -1
MAX_CUTS = 4096

# Residual precision: a series' target range spans about 2**_RESIDUAL_BITS quantization units.
_RESIDUAL_BITS = 36
# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
_INCREMENT, *_MULTIPLIERS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
# Prediction batch size, small enough for the (rows, trees) arrays to stay in the CPU cache.
_SCORING_ROWS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``l2_penalty`` acts like extra zero-residual rows in each leaf."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    l2_penalty: float = 1.0

    def __post_init__(self):
        fractions = (self.learning_rate, self.row_share, self.feature_share)
        if (
            min(self.trees, self.depth, self.l2_penalty, *fractions) <= 0
            or max(fractions) > 1
        ):
            raise ValueError(
                f"Sizes must be positive, and rate and shares at most 1: {self}"
            )

    def offers(self, n_features: int) -> np.ndarray:
        """Sample the indices of the features that each tree may split on."""
        order = (
            np.random.default_rng(self.seed).random((self.trees, n_features)).argsort()
        )
        return order[:, : max(1, int(n_features * self.feature_share))]

    def draws(self, tree_idx: int, row_indices: np.ndarray) -> np.ndarray:
        """Return a tree's row sampling mask by hashing each row's index within its series."""
        hashes = row_indices.astype(np.uint64)
        hashes += ((self.seed << 52) + (tree_idx << 40)) % 2**64
        hashes *= _INCREMENT
        for multiplier, shift in zip(_MULTIPLIERS, (30, 27)):
            hashes ^= hashes >> shift
            hashes *= multiplier
        return hashes >> 32 < round(self.row_share * 2**32)

    def score(self, residual_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized squared error for a leaf with these sums."""
        return residual_sum**2 / (weight_sum + self.l2_penalty)

    def cut_scores(self, left: "_Sums", parent: "_Sums") -> np.ndarray:
        """Sum the left and right ``score`` of each candidate split. Overwrites ``left.pull``."""
        scores, right = left.pull, parent.pull - left.pull
        for residual_sum, weight_sum in (
            (scores, left.weight),
            (right, parent.weight - left.weight),
        ):
            np.square(residual_sum, out=residual_sum)
            residual_sum /= weight_sum + self.l2_penalty
        scores += right
        return scores

    def step(self, residual_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        """Return the leaf value for these sums, rounded to whole quantization units."""
        return np.rint(
            self.learning_rate * residual_sum / (weight_sum + self.l2_penalty)
        )


def get_candidate_split_ranks(n_rows: int) -> np.ndarray:
    """Return the zero-based ranks of the split candidates; all ranks for up to ``MAX_CUTS`` rows."""
    n_candidates = min(n_rows, MAX_CUTS)
    return np.arange(n_candidates) * n_rows // n_candidates


def compute_residual_unit(target_min: np.ndarray, target_max: np.ndarray) -> np.ndarray:
    """Return the power-of-two unit used to quantize residuals for the given target range."""
    return np.ldexp(
        1.0, np.maximum(np.frexp(target_max - target_min)[1] - _RESIDUAL_BITS, -1000)
    )


class Ensemble(NamedTuple):
    """The fitted model for one series. Rows go right when ``feature >= threshold``."""

    base_score: float
    split_features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray
    importances: np.ndarray


def fit_ensembles(
    tables: Sequence[np.ndarray], params: BoostingParams
) -> list[Ensemble]:
    """Fit one ensemble per table of rows ``(weight, *features, target)``.

    Shorter tables are padded with zero-weight rows, and sampling is deterministic by row index,
    so each model is independent of the other series in its batch.
    """
    warm_up_allocator()
    batch = _TrainingBatch(tables, params)
    n_features, _, n_rows = batch.values.shape
    trees = [
        batch.add_tree(
            sampled_features, np.flatnonzero(params.draws(tree_idx, np.arange(n_rows)))
        )
        for tree_idx, sampled_features in enumerate(params.offers(n_features))
    ]
    return build_ensembles(trees, batch.base, batch.unit, n_features)


def build_ensembles(
    trees: list[tuple], base_scores: np.ndarray, units: np.ndarray, n_features: int
) -> list[Ensemble]:
    """Build one model per series from the trees' split features, thresholds, gains and leaves."""
    features, thresholds, gains, quantized_leaves = (
        np.stack(part, axis=1) for part in zip(*trees)
    )
    leaves = single_precision(quantized_leaves * units[:, None, None])
    importances = [
        _compute_feature_importances(*splits, n_features)
        for splits in zip(features, gains)
    ]
    return list(map(Ensemble, base_scores, features, thresholds, leaves, importances))


def single_precision(values: np.ndarray) -> np.ndarray:
    """Clip and cast to finite float32, the type used to store trees and compare features."""
    float32_max = np.finfo(np.float32).max
    return np.clip(values, -float32_max, float32_max).astype(np.float32)


def predict_per_tree(trees: Sequence[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Return each tree's prediction for each feature row, with shape ``(n_rows, n_trees)``.

    ``trees`` holds an ensemble's split features, thresholds and leaf values, in any shape.
    """
    features, thresholds, leaves = trees
    n_trees = leaves.size - thresholds.size
    n_internal_nodes = thresholds.size // n_trees
    roots = np.arange(n_trees) * n_internal_nodes
    predictions = np.empty((len(rows), n_trees))
    for start in range(0, len(rows), _SCORING_ROWS):
        batch = slice(start, start + _SCORING_ROWS)
        values = single_precision(rows[batch])
        row_offsets = np.arange(0, values.size, values.shape[1])[:, None]
        node = 0
        for _ in range(n_internal_nodes.bit_length()):
            flat_idx = roots + node
            value = values.take(row_offsets + features.take(flat_idx))
            node = 2 * node + 1 + (value >= thresholds.take(flat_idx))
        predictions[batch] = leaves.take(
            node + (roots + np.arange(n_trees) - n_internal_nodes)
        )
    return predictions


def sum_tree_predictions(trees: Sequence[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Sum the tree predictions for each feature row, excluding the base score."""
    return predict_per_tree(trees, rows).sum(axis=1)


class _Sums(NamedTuple):
    """Sufficient statistics for squared error: summed weighted residuals (``pull``) and weights."""

    pull: np.ndarray
    weight: np.ndarray


class _TrainingBatch:
    """Padded training data and current residuals for a batch of series.

    Each row has one sort key per feature, which packs its node, split candidate rank and row
    index, from the high bits down. One integer sort per level therefore orders every node's rows
    by every feature. Padding has the lowest key, so it sorts before the first node's rows.
    """

    def __init__(self, tables: Sequence[np.ndarray], params: BoostingParams):
        n_series = len(tables)
        n_rows = max(map(len, tables))
        n_features = tables[0].shape[1] - 2
        self.params = params
        self.bits = n_rows.bit_length()
        self.series = np.arange(n_series)[:, None]
        self.base, self.unit = np.zeros((2, n_series))
        self.weight, self.residual = np.zeros((2, n_series, n_rows))
        self.values = np.full((n_features, n_series, n_rows), -np.inf, np.float32)
        key_type = np.int32 if 2 * self.bits + params.depth < 31 else np.int64
        ranks = np.full(
            self.values.shape, np.iinfo(key_type).min >> self.bits, key_type
        )
        for series_idx, table in enumerate(tables):
            rows = slice(len(table))
            weight = table[:, 0]
            target = table[:, -1]
            unit = self.unit[series_idx] = compute_residual_unit(
                target.min(), target.max()
            )
            quantized_target = np.rint((target - target.min()) / unit)
            mean = quantized_target @ weight / weight.sum()
            self.base[series_idx] = target.min() + mean * unit
            self.weight[series_idx, rows] = weight
            self.residual[series_idx, rows] = quantized_target - np.rint(mean)
            features = single_precision(table[:, 1:-1].T)
            for feature, thresholds in enumerate(
                np.sort(features)[:, get_candidate_split_ranks(len(table))]
            ):
                rank = thresholds.searchsorted(features[feature], "right") - 1
                (
                    ranks[feature, series_idx, rows],
                    self.values[feature, series_idx, rows],
                ) = (rank, thresholds[rank])
        self.unweighted = all((table[:, 0] == 1).all() for table in tables)
        self.keys = ranks << self.bits | np.arange(n_rows, dtype=key_type)

    def add_tree(
        self, sampled_features: np.ndarray, sampled_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Fit one tree per series on the sampled features and rows, and update the residuals.

        Returns the trees' split features, thresholds, gains and quantized leaf values. Nodes at
        each level are numbered across all series, and a row's ``pull`` is its weighted residual.
        """
        n_series = len(self.series)
        keys = self.keys[sampled_features].take(sampled_rows, axis=2)
        row_stats = _Sums(self.weight * self.residual, self.weight)
        sample_stats = [stat.take(sampled_rows, axis=1).ravel() for stat in row_stats]
        row_idx = np.arange(self.weight.size).reshape(self.weight.shape)
        row_nodes = np.broadcast_to(self.series, row_idx.shape)
        sample_idx = row_idx.take(sampled_rows, axis=1)
        sample_nodes = row_nodes.take(sample_idx)

        def sum_by_node(level: int) -> _Sums:
            return _Sums(
                *(
                    np.bincount(sample_nodes.ravel(), stat, n_series << level)
                    for stat in sample_stats
                )
            )

        levels = []
        for level in range(self.params.depth):
            sorted_keys = (
                keys
                | (sample_nodes.astype(keys.dtype) & (1 << level) - 1) << 2 * self.bits
            )
            sorted_keys.sort()
            feature, threshold, gain = self._splits(
                sorted_keys, sampled_features, row_nodes, row_stats, sum_by_node(level)
            )
            levels.append(
                [part.reshape(n_series, -1) for part in (feature, threshold, gain)]
            )
            value = _take_flat(
                self.values,
                _take_flat(feature * np.intp(row_idx.size), row_nodes) + row_idx,
            )
            row_nodes = 2 * row_nodes + (value >= _take_flat(threshold, row_nodes))
            sample_nodes = _take_flat(row_nodes, sample_idx)

        leaf_values = self.params.step(*sum_by_node(self.params.depth))
        self.residual -= _take_flat(leaf_values, row_nodes)
        return *map(np.hstack, zip(*levels)), leaf_values.reshape(n_series, -1)

    def _splits(
        self,
        keys: np.ndarray,
        sampled_features: np.ndarray,
        row_nodes: np.ndarray,
        row_stats: _Sums,
        node_stats: _Sums,
    ) -> tuple[np.ndarray, ...]:
        """Return the feature, threshold and gain of the best split for each node at one level."""
        row_idx = keys & (1 << self.bits) - 1
        row_idx += (
            (self.series * row_nodes.shape[1])
            .astype(keys.dtype)
            .repeat(keys.shape[2], axis=1)
        )
        row_idx = row_idx.astype(np.intp)
        node_ids = _take_flat(row_nodes, row_idx[0])
        # With equal weights, cumulative weights are the same for every feature; compute them once.
        weight_idx = row_idx[:1] if self.unweighted else row_idx
        left = _Sums(
            _cumsum_by_node(row_stats.pull, node_stats.pull, row_idx, node_ids),
            _cumsum_by_node(row_stats.weight, node_stats.weight, weight_idx, node_ids),
        )
        scores = self.params.cut_scores(
            left, _Sums(*(_take_flat(stat, node_ids) for stat in node_stats))
        )

        # A split is only valid between adjacent rows with the same node and different ranks.
        key_diff = np.empty(keys.shape, keys.dtype)
        np.bitwise_xor(keys.ravel()[:-1], keys.ravel()[1:], out=key_diff.ravel()[:-1])
        key_diff[..., -1:] = 0
        scores *= (key_diff >= 1 << self.bits) & (key_diff < 1 << 2 * self.bits)
        scores = scores.reshape(len(sampled_features), -1)
        row_idx = row_idx.reshape(len(sampled_features), -1)

        # Select the best split for each node with positive gain, taking the first on ties.
        candidate_scores, node_ids = scores.max(axis=0), node_ids.ravel()
        best_scores = np.zeros(len(node_stats.pull))
        np.maximum.at(best_scores, node_ids, candidate_scores)
        gain = np.maximum(best_scores - self.params.score(*node_stats), 0)
        best_idx = np.flatnonzero(
            candidate_scores
            == _take_flat(np.where(gain > 0, best_scores, -1), node_ids)
        )
        split_idx = best_idx[np.diff(node_ids.take(best_idx), prepend=-1) > 0]
        feature_idx = scores.take(split_idx, axis=1).argmax(axis=0)

        feature = np.full(len(gain), NO_SPLIT, np.int8)
        threshold = np.full(len(gain), np.inf, np.float32)
        feature[node_ids[split_idx]] = sampled_features[feature_idx]
        threshold[node_ids[split_idx]] = self.values.take(
            sampled_features[feature_idx] * row_nodes.size
            + row_idx[feature_idx, split_idx + 1]
        )
        return feature, threshold, gain


def _cumsum_by_node(
    row_values: np.ndarray,
    node_totals: np.ndarray,
    row_idx: np.ndarray,
    node_ids: np.ndarray,
) -> np.ndarray:
    """Compute the cumulative sum over sorted rows, resetting at each node boundary."""
    per_series = node_totals.reshape(len(row_values), -1)
    cumulative = _take_flat(row_values, row_idx).cumsum(axis=2)
    cumulative -= _take_flat(per_series.cumsum(axis=1) - per_series, node_ids)
    return cumulative


def _take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at flat indices known to be valid; wrapping is faster than bounds checking."""
    return values.take(indices, mode="wrap")


def warm_up_allocator() -> None:
    """Allocate and free one large block so that glibc retains freed memory for reuse. Otherwise
    it returns memory to the OS at every step, which takes about as long as the computation.
    """
    np.empty(16 << 20, np.uint8)


def _compute_feature_importances(
    split_features: np.ndarray, gains: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's mean gain per split, normalized to sum to 1; zeros if no splits."""
    is_split = split_features != NO_SPLIT
    split_counts = np.bincount(split_features[is_split], minlength=n_features)
    mean_gain = np.bincount(
        split_features[is_split], gains[is_split], n_features
    ) / np.maximum(split_counts, 1)
    return mean_gain / (mean_gain.sum() or 1)
