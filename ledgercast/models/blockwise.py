"""Distributed gradient boosting for series of any length, matching single-task training exactly.

Rows and their residuals stay in blocks on the executors. For each level of each tree, Spark builds
histograms of residual sums and row counts per series, node, feature and bin, and the best splits
are chosen from them. Histogram size is bounded regardless of the row count. Only the smaller child
of each node is aggregated; its sibling's histogram is derived by subtraction from the parent's.

Training runs ``trees * depth`` small jobs over the same cached arrays. Like MLlib's trees, it uses
an RDD because query planning for each job would take longer than the computation itself.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgercast.columns import FEATURES
from ledgercast.models.trees import (
    MAX_CUTS,
    NO_SPLIT,
    BoostingParams,
    Ensemble,
    get_candidate_split_ranks,
    build_ensembles,
    warm_up_allocator,
    compute_residual_unit,
    single_precision,
)
from ledgercast.runtime import get_shared_folder

# Maximum number of series trained together. One level's histograms use up to 3 MB per series.
MAX_SERIES = 32

# Rows per block: small enough to fit in the CPU cache for histograms, larger for cut point search.
_HISTOGRAM_BLOCK_ROWS = 30_000
_CUT_SEARCH_BLOCK_ROWS = 120_000
_MIN_TASK_ROWS = 32_768
_MAX_TASK_ROWS = 10_000_000
_TREES_PER_UPDATE = 4
_UPDATES_PER_CHECKPOINT = 10
# Fan-in of each treeReduce step. More task results are merged per step when there are few series.
_HISTOGRAMS_PER_MERGE = 8
_SIGN_BIT = np.uint32(1 << 31)

# (series index, row positions, features, residuals). Once the cut points are known, each feature
# value is replaced by its bin: the index of the last cut point at or below the value.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# Per series: the non-empty (node, sampled feature, bin) cells and their residual sums and counts.
Histograms = dict[int, tuple[np.ndarray, np.ndarray]]


def boost_in_blocks(df: DataFrame, params: BoostingParams) -> dict[int, Ensemble]:
    """Train one ensemble per series, for at most ``MAX_SERIES`` series.

    Each row has a ``series`` id, a ``place`` (its position, used for row sampling), the
    ``FEATURES`` and ``actual_revenue``. ``df`` is read twice, so its source should be materialized.
    """
    cast_exprs = [f"double({name}) AS {name}" for name in (*FEATURES, "actual_revenue")]
    df = df.selectExpr("series", "place", *cast_exprs)
    min_max_aggs = F.min("actual_revenue"), F.max("actual_revenue")
    stats_df = df.groupBy("series").agg(F.count("*"), *min_max_aggs)
    series, sizes, low, high = (
        c.to_numpy() for c in stats_df.toArrow().sort_by("series").columns
    )
    if not len(series):
        return {}
    get_shared_folder(df.sparkSession)
    unit = compute_residual_unit(low, high)
    pieces = _pack_and_partition(df, series, low, unit, int(sizes.sum()))
    cuts = _find_cut_points(
        pieces.mapPartitions(partial(_merge_into_blocks, _CUT_SEARCH_BLOCK_ROWS)), sizes
    )
    binned = pieces.mapPartitions(
        partial(_merge_into_blocks, _HISTOGRAM_BLOCK_ROWS)
    ).map(partial(_bin_features, cuts))
    blocks = _BlockCache(binned, len(series))
    try:
        mean = blocks.total(partial(_residual_sums, len(series)), operator.add) / sizes
        blocks.subtract([], np.rint(mean)[:, None])
        feature_subsets = enumerate(params.offers(len(FEATURES)))
        trees = [
            _add_tree(blocks, cuts, params, tree, subset)
            for tree, subset in feature_subsets
        ]
    finally:
        blocks.release()
    return dict(
        zip(
            series.tolist(),
            build_ensembles(trees, low + mean * unit, unit, len(FEATURES)),
        )
    )


class _BlockCache:
    """Cached blocks, checkpointed periodically to limit recomputation after an executor failure.

    Re-caching costs more than applying a tree, so the cached residuals are updated only every few
    trees. Until then those trees are ``pending``, and each job applies them to the rows it uses.
    """

    def __init__(self, blocks: RDD, series: int):
        self.pending = ()
        self._cached, self._updates = [], 0
        self._cache(blocks)
        fan_in = max(_HISTOGRAMS_PER_MERGE, 2 * MAX_SERIES // series)
        self._merges = max(math.ceil(math.log(blocks.getNumPartitions(), fan_in)), 1)

    def total(self, partition_fn: Callable, reduce_fn: Callable):
        result = (
            self._cached[-1]
            .mapPartitions(partition_fn)
            .treeReduce(reduce_fn, self._merges)
        )
        self.release(keep=1)
        return result

    def subtract(self, levels: list, leaf_values: np.ndarray) -> None:
        """Queue a tree whose leaf values are to be subtracted from the residuals."""
        self.pending = (*self.pending, (levels, leaf_values))
        if len(self.pending) == _TREES_PER_UPDATE:
            self._cache(self._cached[-1].map(partial(_update_residuals, self.pending)))
            if self._updates % _UPDATES_PER_CHECKPOINT == 0:
                self._cached[-1].checkpoint()
            self.pending, self._updates = (), self._updates + 1

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _cache(self, blocks: RDD) -> None:
        # With a serialized storage level, every job would have to decompress the blocks again.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))


def _pack_and_partition(
    df: DataFrame, series: np.ndarray, low: np.ndarray, unit: np.ndarray, size: int
) -> RDD:
    """Pack rows into per-series arrays and repartition them for caching.

    Each row's initial residual is its target minus the minimum target of its series.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_ids, positions, *features, target = map(np.asarray, batch.columns)
            series_indices, features = series.searchsorted(
                series_ids
            ), single_precision(np.array(features))
            for index in np.unique(series_indices).tolist():
                mask = series_indices == index
                residuals = np.rint((target[mask] - low[index]) / unit[index])
                arrays = [
                    part.tobytes()
                    for part in (positions[mask], features.T[mask], residuals)
                ]
                yield pa.record_batch(
                    {"series": [index], "rows": [len(residuals)], "arrays": [arrays]}
                )

    # Training runs hundreds of jobs, each fastest with one task per core (fewer for small inputs).
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores * math.ceil(size / cores / _MAX_TASK_ROWS), 2 + size // _MIN_TASK_ROWS
    )
    packed_df = df.mapInArrow(
        pack_batches, "series long, rows long, arrays array<binary>"
    )
    packed_df = packed_df.repartition(num_partitions)
    return (
        packed_df.sortWithinPartitions("series") if len(series) > 1 else packed_df
    ).rdd


def _merge_into_blocks(size: int, pieces: Iterable[Row]) -> Iterator[Block]:
    """Merge one partition's packed arrays into blocks of about ``size`` rows."""

    def build_block(series: int, buffer: list) -> Block:
        parts = map(b"".join, zip(*buffer))
        positions, features, residuals = map(
            np.frombuffer, parts, (np.int64, np.float32, np.float64)
        )
        return (
            series,
            positions,
            features.reshape(len(positions), -1).T.copy(),
            residuals,
        )

    for series, series_pieces in groupby(pieces, operator.itemgetter(0)):
        buffer, num_rows = [], 0
        for piece in series_pieces:
            if num_rows >= size:
                yield build_block(series, buffer)
                buffer, num_rows = [], 0
            buffer.append(piece.arrays)
            num_rows += piece.rows
        yield build_block(series, buffer)


def _find_cut_points(blocks: RDD, sizes: np.ndarray) -> list[np.ndarray]:
    """Find the exact cut points for each series and feature without a global sort.

    Cut points are the values at the ranks given by ``get_candidate_split_ranks``. The value at
    rank k is the largest value with at most k rows below it. Each pass counts the rows below three
    candidates, which determines two more of the value's 32 bits.
    """
    sorted_blocks = _BlockCache(
        blocks.map(lambda b: (b[0], np.sort(_sort_keys(b[2])))), len(sizes)
    )
    ranks = [get_candidate_split_ranks(size)[:, None] for size in sizes]
    cut_keys = [
        np.zeros((len(FEATURES), len(series_ranks)), np.uint32)
        for series_ranks in ranks
    ]
    try:
        for shift in range(30, -1, -2):
            candidates = [
                keys[..., None] | np.arange(1, 4, dtype=np.uint32) << shift
                for keys in cut_keys
            ]
            for series, counts in sorted_blocks.total(
                partial(_count_rows_below, candidates), _merge_counts
            ).items():
                cut_keys[series] |= (counts <= ranks[series]).sum(
                    axis=2, dtype=np.uint32
                ) << shift
    finally:
        sorted_blocks.release()
    return [
        np.where(keys & _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float32)
        for keys in cut_keys
    ]


def _sort_keys(values: np.ndarray) -> np.ndarray:
    """Map 32-bit floats to unsigned integers that preserve their sort order, with NaN last."""
    bits = values.view(np.uint32)
    return np.where(values < 0, ~bits, bits | _SIGN_BIT)


def _count_rows_below(
    candidates: list[np.ndarray], blocks: Iterable[tuple]
) -> Iterator[dict]:
    counts = {}
    for series, keys in blocks:
        block_counts = np.array(list(map(np.searchsorted, keys, candidates[series])))
        counts[series] = counts.get(series, 0) + block_counts
    yield counts


def _merge_counts(acc: dict, more: dict) -> dict:
    return {series: acc.get(series, 0) + more.get(series, 0) for series in acc | more}


def _bin_features(cuts: list[np.ndarray], block: Block) -> Block:
    series, positions, features, residuals = block
    bins = [
        edges.searchsorted(values, "right") - 1
        for edges, values in zip(cuts[series], features)
    ]
    return series, positions, np.array(bins, np.int16), residuals


def _add_tree(
    blocks: _BlockCache,
    cuts: list[np.ndarray],
    params: BoostingParams,
    tree: int,
    feature_subset: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Grow one tree per series and return the split features, thresholds, gains and leaf values."""
    levels, gains, histograms, smaller_child = [], [], None, None
    for level in range(params.depth):
        partition_fn = partial(
            _build_level_histograms,
            params,
            tree,
            feature_subset,
            blocks.pending,
            levels,
            smaller_child,
        )
        aggregated = blocks.total(partition_fn, _merged)
        histograms = (
            _derive_sibling_histograms(
                aggregated, histograms, smaller_child, len(feature_subset)
            )
            if level
            else aggregated
        )
        splits = (
            _find_best_splits(*histograms[series], 1 << level, feature_subset, params)
            for series in sorted(histograms)
        )
        split_feature, split_bin, gain, smaller_child, leaf_values = map(
            np.array, zip(*splits)
        )
        levels = [*levels, (split_feature, split_bin)]
        gains = [*gains, gain]
    blocks.subtract(levels, leaf_values)
    split_feature, split_bin = map(np.hstack, zip(*levels))
    thresholds = [
        edges[features, bins % MAX_CUTS]
        for edges, features, bins in zip(cuts, split_feature, split_bin)
    ]
    return (
        split_feature,
        np.where(split_feature == NO_SPLIT, np.inf, thresholds),
        np.hstack(gains),
        leaf_values,
    )


def _derive_sibling_histograms(
    children: Histograms,
    parents: Histograms,
    smaller_child: np.ndarray,
    num_features: int,
) -> Histograms:
    """Return a full level's histograms by subtracting each smaller child from its parent."""
    histograms = {}
    cells_per_node = num_features * MAX_CUTS
    for series, (parent_cells, parent_sums) in parents.items():
        child_sums = np.zeros_like(parent_sums)
        child_sums[:, parent_cells.searchsorted(children[series][0])] = children[
            series
        ][1]
        parent = parent_cells // cells_per_node
        side = smaller_child[series][parent]
        cells = np.hstack(
            [
                parent_cells + (parent + child) * cells_per_node
                for child in (side, ~side)
            ]
        )
        sums = np.hstack([child_sums, parent_sums - child_sums])
        non_empty = np.flatnonzero(sums[1] > 0)
        non_empty = non_empty[cells[non_empty].argsort(kind="stable")]
        histograms[series] = cells[non_empty], sums.take(non_empty, axis=1)
    return histograms


def _find_best_splits(
    cells: np.ndarray,
    sums: np.ndarray,
    num_nodes: int,
    feature_subset: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Return each node's split feature, split bin, gain, smaller child and child leaf values.

    Ties are broken by the fewest rows in the left child, then by order in ``feature_subset``. A
    node with no gain gets an out-of-range split bin, which sends every row left.
    """
    histogram_ids, bins = np.divmod(cells, MAX_CUTS)
    node, subset_index = np.divmod(histogram_ids, len(feature_subset))
    totals = np.array(
        [
            np.bincount(histogram_ids, stat, num_nodes * len(feature_subset))
            for stat in sums
        ]
    )
    left = sums.cumsum(axis=1) - (totals.cumsum(axis=1) - totals).take(
        histogram_ids, axis=1
    )
    right = totals.take(histogram_ids, axis=1) - left
    node_sums = totals[:, :: len(feature_subset)]
    score = (params.score(*left) + params.score(*right)) * (right[1] > 0)
    best_score = np.zeros(num_nodes)
    np.maximum.at(best_score, node, score)
    gain = np.maximum(best_score - params.score(*node_sums), 0)

    tied = np.flatnonzero((score == best_score[node]) & (gain[node] > 0))
    tied = tied[np.argsort(left[1, tied], kind="stable")]
    split_nodes, first_indices = np.unique(node[tied], return_index=True)
    selected = tied[first_indices]
    left_sums = node_sums.copy()
    split_feature = np.full(num_nodes, NO_SPLIT, np.int8)
    split_bin = np.full(num_nodes, MAX_CUTS)
    split_feature[split_nodes], split_bin[split_nodes] = (
        feature_subset[subset_index[selected]],
        bins[selected + 1],
    )
    left_sums[:, split_nodes] = left[:, selected]
    child_sums = np.stack([left_sums, node_sums - left_sums], axis=-1).reshape(2, -1)
    return (
        split_feature,
        split_bin,
        gain,
        2 * left_sums[1] > node_sums[1],
        params.step(*child_sums),
    )


def _build_level_histograms(
    params: BoostingParams,
    tree: int,
    feature_subset: np.ndarray,
    pending_trees: tuple,
    levels: list,
    smaller_child: np.ndarray | None,
    blocks: Iterable[Block],
) -> Iterator[Histograms]:
    """Build histograms from one partition's sampled rows. A series' blocks must be contiguous.

    Below the root, only the smaller children are aggregated, indexed by their parent node. Each
    residual and count are packed into a complex number so that one pass accumulates both.
    """
    warm_up_allocator()
    histograms = {}
    num_parents = 1 << max(len(levels) - 1, 0)
    for series, series_blocks in groupby(blocks, operator.itemgetter(0)):
        dense = np.zeros(num_parents * len(feature_subset) * MAX_CUTS, complex)
        for block in series_blocks:
            _, positions, bins, residuals = block
            parent = _assign_nodes(block, levels[:-1])
            if levels:
                rows = np.flatnonzero(
                    _child_mask(block, parent, levels[-1], smaller_child[series])
                )
                rows = rows.compress(params.draws(tree, positions.take(rows)))
            else:
                rows = np.flatnonzero(params.draws(tree, positions))
            sampled_block = series, rows, bins.take(rows, axis=1), residuals.take(rows)
            _, _, bins, residuals = _update_residuals(pending_trees, sampled_block)
            node_offsets = parent.take(rows).astype(np.intp) * (
                len(feature_subset) * MAX_CUTS
            )
            row_stats = residuals + 1j
            for subset_index, feature in enumerate(feature_subset):
                np.add.at(
                    dense[subset_index * MAX_CUTS :],
                    node_offsets + bins[feature],
                    row_stats,
                )
        non_empty = np.flatnonzero(dense.imag > 0)
        sums = dense[non_empty]
        histograms[series] = non_empty.astype(np.int32), np.array(
            [sums.real, sums.imag]
        )
    yield histograms


def _merged(acc: Histograms, more: Histograms) -> Histograms:
    merged = acc | more
    for series in acc.keys() & more.keys():
        cells, sums = map(np.hstack, zip(acc[series], more[series]))
        dense = np.array([np.bincount(cells, stat) for stat in sums])
        non_empty = np.flatnonzero(dense[1] > 0)
        merged[series] = non_empty.astype(np.int32), dense.take(non_empty, axis=1)
    return merged


def _residual_sums(count: int, blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    for series, _, _, residuals in blocks:
        yield np.bincount([series], [residuals.sum()], count)


def _update_residuals(trees: tuple, block: Block) -> Block:
    """Subtract the predictions of ``trees``, as (levels, leaf values) pairs, from the residuals."""
    series, positions, bins, residuals = block
    for levels, leaf_values in trees:
        residuals = residuals - leaf_values[series].take(_assign_nodes(block, levels))
    return series, positions, bins, residuals


def _assign_nodes(block: Block, levels: list) -> np.ndarray:
    """Route each row through ``levels`` and return its zero-based node index in the next level."""
    node = np.zeros(len(block[1]), np.min_scalar_type(1 << len(levels)))
    for depth, level in enumerate(levels):
        node = (
            node
            + node
            + _child_mask(block, node, level, [True] * (1 << depth)).view(np.uint8)
        )
    return node


def _child_mask(
    block: Block, node: np.ndarray, level: tuple, select_right: Iterable[bool]
) -> np.ndarray:
    """Return a mask of the rows routed to each node's selected child (right if true, else left)."""
    series, _, bins, _ = block
    split_features, split_bins = (part[series].tolist() for part in level)
    mask = np.zeros(len(node), bool)
    for index, (feature, split_bin, is_right) in enumerate(
        zip(split_features, split_bins, select_right)
    ):
        mask |= (node == index) & (
            bins[feature] >= split_bin if is_right else bins[feature] < split_bin
        )
    return mask
