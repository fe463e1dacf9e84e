"""Per-series least-squares regression on standardized features, with an intercept.

The fit uses QR decomposition, which avoids squaring the condition number as the normal equations
would. This matters for the shortest series, which have as many rows as parameters. It also allows
a blockwise fit of long series: each block is reduced to a 10 x 10 upper-triangular R factor, and
the stacked R factors have the same least-squares solution as the original rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ledgercast.arrays import to_lists, to_struct, structs_to_matrices
from ledgercast.columns import FEATURES, quoted
from ledgercast.functions.periods import calendar_sql, month_label
from ledgercast.models.fitted import FittedModels
from ledgercast.models.training import (
    CONSTANT_TOLERANCE,
    EXAMPLE_FIELDS,
    HORIZON,
    examples,
    steps,
)
from ledgercast.operators.history import BLOCK_INDEX_SQL, BLOCK_ROWS, LOOKBACK, History

_PARAMETER_SCHEMA = "intercept double, coefficients array<double>, means array<double>, scales array<double>"
_R_FACTOR_TYPE = (
    f"array<struct<{', '.join(f'{name}: double' for name in EXAMPLE_FIELDS)}>>"
)
_TRIANGLES_PER_BLOCK = BLOCK_ROWS // len(EXAMPLE_FIELDS)
# Singular values below this fraction of the largest are treated as zero (exact collinearity).
_RANK_CUTOFF = 1e-10


@dataclass(frozen=True)
class LinearRegression:
    """Ordinary least squares, using the minimum-norm solution for rank-deficient data. A feature
    that is constant in the training set gets scale 1 and coefficient 0."""

    name: str = "linear_regression"

    def fit(self, training_col: str) -> Column:
        return arrow_udf(_solve_least_squares, _PARAMETER_SCHEMA)(training_col)

    def predict(self, parameters_col: str, rows: str) -> Column:
        prediction_sql = _prediction_sql(
            parameters_col, [f"line.{name}" for name in FEATURES]
        )
        return expr(f"transform({rows}, line -> {prediction_sql})")

    def fit_long(self, train_df: DataFrame, history: History) -> DataFrame:
        blocks = train_df.groupBy(*history.keys, expr(f"{BLOCK_INDEX_SQL} AS block"))
        blocks = blocks.agg(examples().alias("training"))
        max_block_index = (history.longest - 1) // BLOCK_ROWS
        while max_block_index > 0:
            max_block_index //= _TRIANGLES_PER_BLOCK
            blocks = (
                blocks.withColumn(
                    "triangle",
                    arrow_udf(_compute_r_factors, _R_FACTOR_TYPE)("training"),
                )
                .groupBy(
                    *history.keys, expr(f"block DIV {_TRIANGLES_PER_BLOCK} AS block")
                )
                .agg(expr("flatten(sort_array(collect_list(triangle))) AS training"))
            )
        return blocks.select(*history.keys, self.fit("training").alias("parameters"))


def coefficient_table(model_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten a table of linear models to one row per series and feature for reporting.

    Coefficients and means with magnitude below 1e-6 are treated as rounding noise and set to 0.
    """

    def zero_if_negligible(field: str) -> str:
        return f"IF(abs(parameters.{field}) < 1e-6, 0, parameters.{field})"

    feature_structs_sql = ", ".join(
        f"""struct('{name}' AS feature,
                   {zero_if_negligible(f"coefficients[{i}]")} AS coefficient,
                   {zero_if_negligible(f"means[{i}]")} AS feature_mean,
                   parameters.scales[{i}] AS feature_scale)"""
        for i, name in enumerate(FEATURES)
    )
    return model_table.selectExpr(
        *map(quoted, keys),
        f"inline(array({feature_structs_sql}))",
        "parameters.intercept",
        "base_year",
    )


def recursive_forecast(models: FittedModels, horizon: int = HORIZON) -> DataFrame:
    """Forecast recursively, feeding each month's prediction into the next month's features.

    The models must be trained on a leak-free history, whose features do not use the target
    month's amount. The recursion is a fold over each series' last twelve amounts, within one row.
    """
    features = calendar_sql("add_months(last_period, step)", models.history.base_year)
    for window_size in (3, LOOKBACK):
        window_sum_sql = f"aggregate(slice(seen, -{window_size}, {window_size}), 0D, (so_far, amount) -> so_far + amount)"
        features[f"rolling_{window_size}m_avg"] = f"{window_sum_sql} / {window_size}"
    for lag in (1, LOOKBACK):
        features[f"lag_{lag}m"] = f"element_at(seen, -{lag})"
    next_prediction_sql = _prediction_sql(
        "parameters", [features[name] for name in FEATURES]
    )
    extended_series_sql = f"""aggregate({steps(horizon)}, last_lines.actual_revenue,
                         (seen, step) -> array_append(seen, {next_prediction_sql}))"""
    forecasts_sql = f"posexplode(slice({extended_series_sql}, -{horizon}, {horizon})) AS (index, forecast)"
    return models.series.selectExpr("*", forecasts_sql).select(
        *models.history.keys,
        expr("index + 1 AS step"),
        month_label("add_months(last_period, index + 1)").alias("forecast_period"),
        "forecast",
    )


def _prediction_sql(parameters_col: str, features: Sequence[str]) -> str:
    terms = (
        f"{parameters_col}.coefficients[{i}] * (({feature}) - {parameters_col}.means[{i}]) / {parameters_col}.scales[{i}]"
        for i, feature in enumerate(features)
    )
    return f"{parameters_col}.intercept + ({' + '.join(terms)})"


def _compute_r_factors(batch: pa.Array) -> pa.Array:
    r_factors = (
        np.linalg.qr(matrix, mode="r")
        for matrix in structs_to_matrices(batch, EXAMPLE_FIELDS)
    )
    return pa.array(
        [
            [dict(zip(EXAMPLE_FIELDS, row)) for row in r_factor.tolist()]
            for r_factor in r_factors
        ]
    )


def _solve_least_squares(batch: pa.Array) -> pa.Array:
    """Fit each series in a batch from its training rows or their stacked R factors.

    With the intercept as the first column, the first row of R gives the count and the means, and
    the rest is the R factor of the centered data. Subtracting the first data row beforehand keeps
    a constant series exactly constant. Scaling each column by a power of two near its largest
    magnitude prevents overflow when squaring large amounts, with no loss of precision.
    """
    num_fields = len(EXAMPLE_FIELDS)
    offsets = np.zeros((len(batch), num_fields))
    r_factors = np.zeros((len(batch), num_fields, num_fields))
    pow2_scales = np.ones((len(batch), num_fields - 1))
    matrices = structs_to_matrices(batch, EXAMPLE_FIELDS)
    for offset, r_factor, pow2_scale, matrix in zip(
        offsets, r_factors, pow2_scales, matrices
    ):
        pow2_scale[:] = np.ldexp(
            1.0, np.frexp(np.abs(matrix[:, 1:]).max(axis=0, initial=1))[1] - 1
        )
        matrix[:, 1:] /= pow2_scale
        offset[1:] = matrix[0, 1:] / matrix[0, 0]
        r_factor[: len(matrix)] = np.linalg.qr(
            matrix - matrix[:, :1] * offset, mode="r"
        )

    sqrt_count = r_factors[:, 0, :1]
    means = (offsets[:, 1:] + r_factors[:, 0, 1:] / sqrt_count) * pow2_scales
    features = r_factors[:, 1:, 1:-1]
    target = r_factors[:, 1:, -1:]
    magnitudes = np.maximum(np.abs(means[:, :-1]), 1)
    stddevs = (
        np.linalg.norm(features, axis=1) / np.abs(sqrt_count) * pow2_scales[:, :-1]
    )
    has_variance = stddevs > CONSTANT_TOLERANCE * magnitudes
    scales = np.where(has_variance, stddevs, 1)

    # Standardization amplifies rounding error in features with a large mean and low variance.
    noise_floor = (
        100
        * np.finfo(float).eps
        * np.where(has_variance, magnitudes / scales, 0).max(axis=1)
    )
    standardized = features * (has_variance * pow2_scales[:, :-1] / scales)[:, None]
    pseudoinverse = np.linalg.pinv(standardized, np.maximum(noise_floor, _RANK_CUTOFF))
    coefficients = (pseudoinverse @ target)[..., 0] * pow2_scales[:, -1:]
    return to_struct(
        {
            "intercept": pa.array(means[:, -1]),
            "coefficients": to_lists(np.where(has_variance, coefficients, 0)),
            "means": to_lists(means[:, :-1]),
            "scales": to_lists(scales),
        }
    )
