"""Training and scoring of per-series models for any forecast method.

An ordinary series is aggregated into one row, and its model is a column computed from that row.
After the shuffle that sorts the series, training and forecasting need no further shuffle, and
evaluation shuffles only one row of error sums per series. A series too long for one row gets an
equivalent distributed fit, and the resulting model is joined back to each of its blocks.
"""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, lit, posexplode, size

from ledgercast.arrays import limit_arrow_batch_size
from ledgercast.functions.periods import month_label
from ledgercast.models.training import (
    HORIZON,
    TRAIN_FRACTION,
    examples,
    build_future_months,
    split_chronologically,
    summarize_series,
)
from ledgercast.operators.history import BLOCK_INDEX_SQL, History
from ledgercast.operators.relational import union_by_name
from ledgercast.operators.skew import GroupLookup
from ledgercast.runtime import materialize

# Half-width of the forecast interval, in standard deviations of the series' actuals.
INTERVAL_Z_SCORE = 1.96


class ForecastMethod(Protocol):
    """Interface for algorithms that predict ``actual_revenue`` from ``FEATURES``."""

    name: str

    def fit(self, training_col: str) -> Column:
        """Fit a model to an array column of examples and return its parameters."""

    def predict(self, parameters_col: str, rows: str) -> Column:
        """Return one prediction per feature row in the array column named by ``rows``."""

    def fit_long(self, train_df: DataFrame, history: History) -> DataFrame:
        """Return the keys and ``parameters`` of long series, keeping training rows distributed."""


@dataclass(frozen=True)
class FittedModels:
    """Fitted models for the series in a history.

    ``series`` holds each series' summary and ``parameters``. The ``training`` and ``testing``
    examples are stored in ``series`` for ordinary series and in ``blocks`` for long series.
    """

    method: ForecastMethod
    history: History
    series: DataFrame
    blocks: DataFrame | None = None

    @property
    def table(self) -> DataFrame:
        """The model table to persist. Later scoring must use the same ``base_year``."""
        return self.series.select(
            *self.history.keys,
            lit(self.method.name).alias("model"),
            lit(self.history.base_year).alias("base_year"),
            "train_rows",
            "parameters",
        )

    @property
    def examples(self) -> DataFrame:
        """Size-bounded ``training`` and ``testing`` example arrays with their ``parameters``."""
        if self.blocks is None:
            return self.series
        return union_by_name(self.series.where("testing IS NOT NULL"), self.blocks)

    def materialized(self, keep_training: bool = False) -> "FittedModels":
        """Materialize the models so they can be reused without retraining.

        The training examples make up most of the data and are only needed for training error.
        """
        series = self.series if keep_training else self.series.drop("training")
        return replace(self, series=materialize(series))

    def applied(self, horizon: int = HORIZON) -> "FittedModels":
        """Materialize the predictions for a ``forecast`` of this horizon and for holdout metrics.

        Predictions are stored instead of parameters because they are far smaller than the trees.
        """
        if self.blocks is not None:
            return self.materialized()
        future_df = self.series.withColumn(
            "rows", build_future_months(self.history.base_year, horizon)
        )
        predictions = {
            f"predicted_{horizon}": self.method.predict("parameters", "rows"),
            "predicted_tests": self.method.predict("parameters", "testing"),
        }
        series = future_df.withColumns(predictions).drop(
            "training", "parameters", "rows"
        )
        return replace(self, series=materialize(series))

    def forecast(
        self,
        horizon: int = HORIZON,
        deviations: float = INTERVAL_Z_SCORE,
        with_step: bool = False,
    ) -> DataFrame:
        """Return forecasts and bounds for the next ``horizon`` months of each fitted series.

        The bounds are based on the series' standard deviation, not on the model's residuals.
        """
        future_df = self.series.withColumn(
            "rows", build_future_months(self.history.base_year, horizon)
        )
        margin_sql = f"{deviations}D * spread"
        return self._scored(future_df, f"predicted_{horizon}", "spread").select(
            *self.history.keys,
            *(["row.step"] if with_step else []),
            month_label("row.period").alias("forecast_period"),
            lit(self.method.name).alias("model"),
            expr("bround(prediction, 2) AS forecast"),
            expr(f"bround(prediction - {margin_sql}, 2) AS lower_bound"),
            expr(f"bround(prediction + {margin_sql}, 2) AS upper_bound"),
        )

    def holdout_metrics(self, with_train_rmse: bool = False) -> DataFrame:
        """Compute ``mae``, ``rmse`` and ``r2`` on each series' holdout set (its latest rows).

        ``r2`` uses the test set mean as its baseline and may be negative. If the test actuals are
        constant, it is 1 for a perfect fit and 0 otherwise.
        """
        rows_sql = "concat(testing, training)" if with_train_rmse else "testing"
        eval_df = self.examples.withColumns(
            {"rows": expr(rows_sql), "tests": size("testing")}
        )
        precomputed_col = None if with_train_rmse else "predicted_tests"
        scored = self._scored(
            eval_df, precomputed_col, "train_rows", "tests"
        ).selectExpr(
            "*",
            "IF(place < tests, row.actual_revenue, NULL) AS actual",
            "IF(place < tests, row.actual_revenue - prediction, NULL) AS error",
            "IF(place < tests, NULL, row.actual_revenue - prediction) AS train_error",
        )
        mse_sql = "avg(error * error)"
        r2_sql = f"""IF(min(actual) = max(actual),
                    double(bround(sqrt({mse_sql}), 2) = 0),
                    bround(1 - try_divide({mse_sql}, var_pop(actual)), 4))"""
        metrics = [
            f"'{self.method.name}' AS model",
            "bround(avg(abs(error)), 2) AS mae",
            f"bround(sqrt({mse_sql}), 2) AS rmse",
            f"{r2_sql} AS r2",
            "max(train_rows) AS train_rows",
            "count(actual) AS test_rows",
        ]
        if with_train_rmse:
            metrics.append(
                "bround(sqrt(avg(train_error * train_error)), 2) AS train_rmse"
            )
        return scored.groupBy(*self.history.keys).agg(*map(expr, metrics))

    def _scored(
        self, df: DataFrame, precomputed_col: str | None, *kept: str
    ) -> DataFrame:
        """Explode ``rows`` into each element's position (``place``), ``row`` and ``prediction``.

        Reuses the predictions in ``precomputed_col`` if ``applied`` has materialized them.
        """
        passthrough_cols = [*self.history.keys, *kept]
        is_precomputed = precomputed_col in df.columns
        predictions = (
            col(precomputed_col)
            if is_precomputed
            else self.method.predict("parameters", "rows")
        )
        pairs = posexplode(arrays_zip("rows", "predictions")).alias("place", "pair")
        exploded = df.withColumn("predictions", predictions).select(
            *passthrough_cols, pairs
        )
        return exploded.selectExpr(
            "*", "pair.rows AS row", "pair.predictions AS prediction"
        )


def train(
    history: History, method: ForecastMethod, train_share: float = TRAIN_FRACTION
) -> FittedModels:
    """Fit a model to the older rows of each eligible series, holding out the test rows."""
    limit_arrow_batch_size(history.ordinary.sparkSession)
    keys = list(history.keys)
    train_count = expr("max(train_rows) AS train_rows")
    example_cols = [
        examples("is_train").alias("training"),
        examples("NOT is_train").alias("testing"),
    ]
    parameters = method.fit("training").alias("parameters")
    split_df = split_chronologically(history.ordinary, train_share)
    ordinary_series = summarize_series(
        split_df, keys, train_count, *example_cols
    ).select("*", parameters)
    if history.long is None:
        return FittedModels(method, history, ordinary_series)

    split_df = materialize(split_chronologically(history.long, train_share))
    long_models = method.fit_long(split_df.where("is_train"), history)
    long_series = materialize(
        summarize_series(split_df, keys, train_count).join(
            long_models.hint("merge"), keys
        )
    )
    model_lookup = GroupLookup(
        long_series.select(*keys, "train_rows", "parameters"), keys, "train_rows"
    )
    blocks = split_df.groupBy(*keys, expr(f"{BLOCK_INDEX_SQL} AS block")).agg(
        *example_cols
    )
    return FittedModels(
        method,
        history,
        union_by_name(ordinary_series, long_series),
        model_lookup.join(blocks),
    )


def forecast_from_table(
    model_table: DataFrame,
    history: History,
    method: ForecastMethod,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast using a saved ``FittedModels.table`` and a newer history with the same base year."""
    limit_arrow_batch_size(model_table.sparkSession)
    keys = list(history.keys)
    series = summarize_series(history.rows, keys).join(model_table.hint("merge"), keys)
    return FittedModels(method, history, series).forecast(horizon)
