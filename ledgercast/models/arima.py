"""A univariate ARIMA baseline, fitted to the monthly totals of each series.

The model is a regression on a trend and annual Fourier terms with ARIMA(p, d, q) errors, where
each order is 0 or 1. Coefficients are found by grid search on the conditional sum of squares, and
the order is selected by AIC. A month with no lines is treated as missing rather than zero.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ledgercast.arrays import collect_sorted_structs, structs_to_matrices
from ledgercast.columns import SERIES_KEYS
from ledgercast.functions.money import double_sql, sum_amounts
from ledgercast.functions.periods import month_label, month_number
from ledgercast.models.fitted import INTERVAL_Z_SCORE
from ledgercast.models.training import HORIZON, MIN_SERIES_LENGTH, steps
from ledgercast.operators.cleaning import has_non_null_keys
from ledgercast.operators.skew import get_task_count

_COEFFICIENT_GRID = np.arange(-9, 10) / 10
_RESULT_SCHEMA = "arima_order string, means array<double>, deviations array<double>"
# Observed months required for each regressor: intercept, trend, and seasonal sine and cosine.
_MIN_HISTORY_MONTHS = np.array([1, 6, 12, 12])


def arima_forecast(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the same series and months as the main models, and report the ``arima_order`` used.

    The bounds are 95% prediction intervals, estimated from the model's one-step-ahead errors.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def forecast_batch(batch: pa.Array) -> pa.Array:
        matrices = structs_to_matrices(batch, ["month", "amount"])
        return pa.array([_forecast_series(*matrix.T, horizon) for matrix in matrices])

    monthly_totals = sum_amounts(
        lines.where(has_non_null_keys(keys)),
        [*keys, "period"],
        expr("count(*) AS lines"),
        amount="actual_revenue",
    ).withColumn("month", month_number("period"))
    num_partitions = get_task_count(lines.sparkSession, lines.count())
    series_df = (
        monthly_totals.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(
            expr("sum(lines) AS lines"),
            expr("max(period) AS last_period"),
            collect_sorted_structs(
                ["month", f"{double_sql('$amount')} AS amount"]
            ).alias("totals"),
        )
    )
    mean = "fit.means[step - 1]"
    margin = f"{INTERVAL_Z_SCORE}D * fit.deviations[step - 1]"
    return (
        series_df.where(f"lines >= {MIN_SERIES_LENGTH}")
        .select(*keys, "last_period", forecast_batch("totals").alias("fit"))
        .withColumn("step", expr(f"explode({steps(horizon)})"))
        .select(
            *keys,
            month_label("add_months(last_period, step)").alias("forecast_period"),
            expr("'arima' AS model"),
            expr(f"bround({mean}, 2) AS forecast"),
            expr(f"bround({mean} - {margin}, 2) AS lower_bound"),
            expr(f"bround({mean} + {margin}, 2) AS upper_bound"),
            "fit.arima_order",
        )
    )


def _forecast_series(months: np.ndarray, amounts: np.ndarray, horizon: int) -> dict:
    """Fit and forecast one series, vectorized over all candidate coefficients."""
    observed = (months - months[0]).astype(int)
    time = np.arange(observed[-1] + 1 + horizon)
    angle = 2 * np.pi * time / 12
    design = np.column_stack(
        [np.ones(len(time)), time / len(time), np.sin(angle), np.cos(angle)]
    )
    design = design[:, _MIN_HISTORY_MONTHS <= len(observed)]
    coefficients = np.linalg.lstsq(design[observed], amounts - amounts[0], rcond=1e-8)[
        0
    ]
    baseline = amounts[0] + design @ coefficients
    residuals = dict(zip(observed, amounts - baseline[observed]))

    d, ar, ma = (
        axis.ravel()
        for axis in np.meshgrid((0, 1), _COEFFICIENT_GRID, _COEFFICIENT_GRID)
    )
    lag1_coef, lag2_coef = ar + d, -ar * d
    lag1, lag2, innovation, sse = np.zeros((4, len(d)))
    predictions = []
    for month in time:
        predictions.append(lag1_coef * lag1 + lag2_coef * lag2 + ma * innovation)
        lag2 = lag1
        lag1 = residuals.get(month, predictions[-1])
        innovation = lag1 - predictions[-1]
        sse += innovation**2

    variance = sse / max(len(observed) - design.shape[1], 1)
    num_terms = (ar != 0) * 1 + d + (ma != 0)
    best = np.argmin(
        len(observed) * np.log(variance + np.finfo(float).tiny) + 2 * num_terms
    )
    psi_weights = [1, lag1_coef[best] + ma[best]]
    while len(psi_weights) < horizon:
        psi_weights.append(
            lag1_coef[best] * psi_weights[-1] + lag2_coef[best] * psi_weights[-2]
        )
    return {
        "arima_order": f"({int(ar[best] != 0)},{d[best]},{int(ma[best] != 0)})",
        "means": baseline[-horizon:]
        + [prediction[best] for prediction in predictions[-horizon:]],
        "deviations": np.sqrt(
            variance[best] * np.cumsum(np.square(psi_weights[:horizon]))
        ),
    }
