"""Test that distributed boosting finds exact cut points without a sort and minimizes aggregation."""

import numpy as np
import pyarrow as pa

from ledgercast.columns import FEATURES
from ledgercast.models import blockwise
from ledgercast.models.trees import (
    MAX_CUTS,
    BoostingParams,
    fit_ensembles,
    get_candidate_split_ranks,
    single_precision,
)


def test_cut_points_match_full_sort(spark):
    rng = np.random.default_rng(1)
    sizes = np.array([3 * MAX_CUTS + 5, 7])
    matrices = [rng.normal(size=(len(FEATURES), size)) for size in sizes]
    for matrix in matrices:
        matrix[0] = rng.choice(
            [-1e300, -1e-44, -0.0, 0, 2.5, 1e300, np.nan], matrix.shape[1]
        )
    matrices = list(map(single_precision, matrices))
    blocks = [
        (series_id, None, chunk, None)
        for series_id, matrix in enumerate(matrices)
        for chunk in np.array_split(matrix, 3, axis=1)
    ]
    cut_points = blockwise._find_cut_points(
        spark.sparkContext.parallelize(blocks, 3), sizes
    )
    for actual, matrix, size in zip(cut_points, matrices, sizes, strict=True):
        assert np.array_equal(
            actual, np.sort(matrix)[:, get_candidate_split_ranks(size)], equal_nan=True
        )


def test_matches_local_trees_aggregating_at_most_half_the_rows_below_root(
    spark, monkeypatch
):
    params = BoostingParams(trees=5)
    original_total = blockwise._BlockCache.total
    row_counts = []

    def total_spy(cache, partition_fn, merge_fn):
        result = original_total(cache, partition_fn, merge_fn)
        if merge_fn is blockwise._merged:
            row_counts.append(result[0][1][1].sum())
        return result

    monkeypatch.setattr(blockwise._BlockCache, "total", total_spy)
    values = np.random.default_rng(2).normal(size=(len(FEATURES) + 1, 5000))
    columns = dict(zip([*FEATURES, "actual_revenue"], values), place=np.arange(5000))
    train_df = (
        spark.createDataFrame(pa.table(columns))
        .selectExpr("*", "9 AS series")
        .repartition(4)
    )
    actual = blockwise.boost_in_blocks(train_df, params)[9]
    (expected,) = fit_ensembles([np.column_stack([np.ones(5000), values.T])], params)
    assert all(map(np.array_equal, actual, expected))
    counts_by_level = np.reshape(row_counts, (params.trees, params.depth))
    assert (counts_by_level[:, 1:] <= counts_by_level[:, :1] / 2).all()
