"""A global boosted model for all series, including those too short for a per-series model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from ledgercast.columns import FEATURES, TRAILING_FEATURES
from ledgercast.functions.periods import first_day
from ledgercast.models.blockwise import boost_in_blocks
from ledgercast.models.trees import BoostingParams, Ensemble, sum_tree_predictions
from ledgercast.operators.history import LOOKBACK, History
from ledgercast.runtime import materialize


class PooledModel:
    """Boosted trees trained across the cluster on all series' complete rows through ``cutoff``.

    Each series is normalized by its mean absolute actual through the cutoff month, so the model
    learns the same patterns from large and small series. A series with less history uses the mean
    of its first twelve months, which are excluded from training and prediction. ``history`` must
    have one row per series and month. ``trees`` is None if there are no training rows.
    """

    def __init__(
        self, history: History, cutoff: str, params: BoostingParams = BoostingParams()
    ):
        self._names = ["period", *history.keys, "actual_revenue"]
        cutoff_filter_sql = f"period <= DATE '{first_day(cutoff)}'"
        mean_abs_revenue = expr(
            f"avg(IF({cutoff_filter_sql} OR series_row <= {LOOKBACK}, abs(actual_revenue), NULL))"
        )
        normalized = materialize(
            history.rows.withColumn(
                "unit", mean_abs_revenue.over(Window.partitionBy(*history.keys))
            )
            .where("lag_12m IS NOT NULL")
            .select(*self._names, *FEATURES, expr("IF(unit > 0, unit, 1) AS unit"))
            .withColumns({name: expr(f"{name} / unit") for name in TRAILING_FEATURES})
        )
        train_df = normalized.where(cutoff_filter_sql).select(
            lit(0).alias("series"),
            xxhash64("period", *history.keys).alias("place"),
            *FEATURES,
            expr("actual_revenue / unit AS actual_revenue"),
        )
        self._later = normalized.where(f"NOT {cutoff_filter_sql}")
        self.trees: Ensemble | None = boost_in_blocks(train_df, params).get(0)

    def predictions(self) -> DataFrame:
        """Score each complete row after the cutoff, or return no rows if no model was trained."""
        if self.trees is None:
            return self._later.select(
                *self._names, expr("double(NULL) AS prediction")
            ).limit(0)
        base_score, *trees, _ = self.trees

        @arrow_udf("double")
        def predict_batch(*features: pa.Array) -> pa.Array:
            return pa.array(
                base_score + sum_tree_predictions(trees, np.column_stack(features))
            )

        prediction = predict_batch(*FEATURES) * col("unit")
        return self._later.select(*self._names, prediction.alias("prediction"))
