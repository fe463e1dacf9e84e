"""Gradient-boosted regression trees per series.

Each Spark task receives complete series and trains them in vectorized batches. Series too long for
one task are trained blockwise from distributed histograms. Both paths produce identical trees.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr

from ledgercast.arrays import from_lists, to_lists, to_struct, structs_to_matrices
from ledgercast.columns import FEATURES, quoted
from ledgercast.models.blockwise import MAX_SERIES, boost_in_blocks
from ledgercast.models.fitted import FittedModels
from ledgercast.models.training import EXAMPLE_FIELDS
from ledgercast.models.trees import (
    NO_SPLIT,
    BoostingParams,
    Ensemble,
    fit_ensembles,
    sum_tree_predictions,
    predict_per_tree,
)
from ledgercast.operators.history import LOOKBACK, History
from ledgercast.operators.relational import with_global_row_number, union_by_name
from ledgercast.operators.skew import get_task_count
from ledgercast.runtime import materialize

TREE_FIELDS = ("split_features", "thresholds", "leaf_values")

_PARAMETER_SCHEMA = (
    "base_score double, split_features array<tinyint>, thresholds array<float>,"
    " leaf_values array<float>, importances array<double>"
)
# Rows per training batch: enough to amortize NumPy call overhead, few enough to fit in CPU cache.
_BATCH_ROWS = 8192
# Number of series sorted by length at a time. Their models stay in memory until all are trained.
_SERIES_PER_SORT = 1024
# Models per batch returned to Spark, limited because a model is far larger than its input rows.
_SERIES_PER_OUTPUT_BATCH = 128


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting from the training mean, with no feature scaling or early stopping."""

    params: BoostingParams = BoostingParams()
    name: str = "boosted_trees"

    def fit(self, training_col: str) -> Column:
        params = self.params

        @arrow_udf(_PARAMETER_SCHEMA)
        def boost_series(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _SERIES_PER_SORT):
                    tables = structs_to_matrices(
                        batch.slice(start, _SERIES_PER_SORT), EXAMPLE_FIELDS
                    )
                    yield from _boost_tables(tables, params)

        return boost_series(training_col)

    def predict(self, parameters: str, rows: str) -> Column:
        return arrow_udf(_predict_batch, "array<double>")(parameters, rows)

    def fit_long(self, training_df: DataFrame, history: History) -> DataFrame:
        """Train long series in batches to bound the size of the histograms collected per step."""
        spark = training_df.sparkSession
        keys = list(history.keys)
        keys_df = training_df.select(*keys).distinct()
        series_df = with_global_row_number(
            keys_df, keys, "series", get_task_count(spark, history.longest)
        )
        model_dfs = []
        for start in range(1, max(series_df.count(), 1) + 1, MAX_SERIES):
            batch = broadcast(
                series_df.where(f"series BETWEEN {start} AND {start + MAX_SERIES - 1}")
            )
            rows = training_df.join(batch, keys).withColumn(
                "place", col("series_row") - LOOKBACK - 1
            )
            models = boost_in_blocks(rows, self.params)
            columns = pa.array(list(models), pa.int64()), _as_parameters(
                list(models.values())
            )
            model_df = spark.createDataFrame(
                pa.table(columns, ["series", "parameters"])
            )
            model_dfs.append(
                materialize(model_df.join(batch, "series").select(*keys, "parameters"))
            )
        return union_by_name(*model_dfs)


def describe_models(model_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each boosted model's tree count, depth and leaf count from its stored trees."""
    num_trees_sql = "(size(leaf_values) - size(thresholds))"
    split_nodes_sql = f"""filter(
        transform(split_features, (feature, at) -> IF(feature = {NO_SPLIT}, 0, at % inner + 1)),
        node -> node > 0)"""
    return (
        model_df.select(*keys, "base_year", "train_rows", "parameters.*")
        .selectExpr(
            "*",
            f"{num_trees_sql} AS trees",
            f"size(thresholds) DIV {num_trees_sql} AS inner",
        )
        .withColumn("split_nodes", expr(split_nodes_sql))
        .selectExpr(
            *map(quoted, keys),
            "base_year",
            "base_score",
            "train_rows",
            "trees",
            "coalesce(length(bin(array_max(split_nodes))), 0) AS max_depth",
            "trees + size(split_nodes) AS leaves",
        )
    )


def feature_importance(model_df: DataFrame) -> DataFrame:
    """Return each feature's normalized mean gain per split, averaged over models, highest first."""
    names = ", ".join(f"'{name}'" for name in FEATURES)
    importances_sql = f"map_from_arrays(array({names}), parameters.importances)"
    return (
        model_df.selectExpr(f"explode({importances_sql}) AS (feature, share)")
        .groupBy("feature")
        .agg(expr("avg(share) AS avg_importance"), expr("count(*) AS series"))
        .orderBy(desc("avg_importance"), "feature")
    )


def learning_curve(models: FittedModels) -> DataFrame:
    """Return the training and test RMSE for each number of ``trees``, averaged over series."""
    keys = models.history.keys
    staged_sse = arrow_udf(_staged_squared_errors, "array<double>")
    errors_df = models.examples.select(
        *keys,
        expr("size(training) AS train_rows"),
        expr("size(testing) AS test_rows"),
        staged_sse("parameters", "training").alias("train"),
        staged_sse("parameters", "testing").alias("test"),
    )
    explode_sql = "posexplode(arrays_zip(train, test)) AS (tree, squares)"
    errors_df = (
        errors_df.selectExpr("*", explode_sql)
        .drop("train", "test")
        .select("*", "squares.*")
    )
    if models.blocks is not None:
        sum_cols = ("train_rows", "test_rows", "train", "test")
        errors_df = errors_df.groupBy(*keys, "tree").agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
    return errors_df.groupBy(expr("tree + 1 AS trees")).agg(
        expr("count(*) AS series"),
        expr("avg(sqrt(train / train_rows)) AS train_rmse"),
        expr("avg(sqrt(test / test_rows)) AS test_rmse"),
    )


def _boost_tables(
    tables: Sequence[np.ndarray], params: BoostingParams
) -> Iterator[pa.StructArray]:
    """Train one ensemble per table, batching tables of similar length to reduce padding."""
    remaining = sorted(range(len(tables)), key=lambda i: -len(tables[i]))
    models_by_index = {}
    while remaining:
        batch_size = max(1, _BATCH_ROWS // len(tables[remaining[0]]))
        batch, remaining = remaining[:batch_size], remaining[batch_size:]
        models_by_index.update(
            zip(batch, fit_ensembles([tables[i] for i in batch], params))
        )
    models = [models_by_index[i] for i in range(len(tables))]
    for start in range(0, len(models), _SERIES_PER_OUTPUT_BATCH):
        yield _as_parameters(models[start : start + _SERIES_PER_OUTPUT_BATCH])


def _as_parameters(models: Sequence[Ensemble]) -> pa.StructArray:
    dtypes = zip(Ensemble._fields[1:], (np.int8, np.float32, np.float32, np.float64))
    lists = {
        name: to_lists([getattr(m, name) for m in models], dtype)
        for name, dtype in dtypes
    }
    base_scores = pa.array([model.base_score for model in models], pa.float64())
    return to_struct({"base_score": base_scores, **lists})


def _ensembles(parameters: pa.StructArray) -> Iterator[tuple]:
    """Return the base score and ``TREE_FIELDS`` arrays of each model in an Arrow batch."""
    trees = zip(*(from_lists(parameters.field(name)) for name in TREE_FIELDS))
    return zip(parameters.field("base_score").to_numpy(), trees)


def _predict_batch(parameters: pa.Array, examples: pa.Array) -> pa.Array:
    blocks = zip(_ensembles(parameters), structs_to_matrices(examples, FEATURES))
    return to_lists(
        [base + sum_tree_predictions(trees, rows) for (base, trees), rows in blocks]
    )


def _staged_squared_errors(parameters: pa.Array, examples: pa.Array) -> pa.Array:
    """Return the sum of squared errors after each boosting round, for each array of examples."""
    sse = []
    for (base, trees), rows in zip(
        _ensembles(parameters), structs_to_matrices(examples, EXAMPLE_FIELDS[1:])
    ):
        staged_predictions = base + predict_per_tree(trees, rows[:, :-1]).cumsum(axis=1)
        sse.append(((rows[:, -1:] - staged_predictions) ** 2).sum(axis=0))
    return to_lists(sse)
