"""Model selection using holdout comparisons and out-of-sample backtests.

Holdout scores are optimistic because the rolling features leak the target. A backtest forecasts
from a cutoff as a production run would, so it gives a realistic error estimate. Backtests accept
a raw or cleaned ledger and do not read the years after the cutoff for training.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from ledgercast.columns import FORECAST_AMOUNTS, SERIES_KEYS, quoted
from ledgercast.functions.money import cast_to_doubles, cast_to_exact, double_sql
from ledgercast.functions.periods import FIRST_YEAR, first_day, month_label
from ledgercast.functions.sketches import approx_quantiles
from ledgercast.models.arima import arima_forecast
from ledgercast.models.boosted import BoostedTrees
from ledgercast.models.fitted import ForecastMethod, train
from ledgercast.models.linear import LinearRegression
from ledgercast.models.training import HORIZON
from ledgercast.operators.accuracy import IS_INSIDE, with_accuracy_metrics
from ledgercast.operators.cleaning import clean_lines, filter_year_range
from ledgercast.operators.history import line_history, monthly_actuals
from ledgercast.operators.relational import get_top_n_rows, union_by_name

# Maps each metric column prefix in a comparison to its model name.
COMPARED_MODELS = {"linear": LinearRegression.name, "boosted": BoostedTrees.name}


def top_series_by_r2(
    metrics: DataFrame, keys: Sequence[str] = SERIES_KEYS, count: int = 10
) -> DataFrame:
    """Return the top ``count`` rows of holdout metrics by ``r2``, ranked in ``r2_rank``."""
    return get_top_n_rows(metrics, [desc("r2"), *keys], count, "r2_rank")


def compare_models(metrics: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pivot both models' holdout metrics to one row per series and add ``better_model``.

    The boosted model is selected only if its RMSE is strictly lower; ties favor the simpler model.
    """
    metric_cols = [
        expr(f"max({metric}) FILTER (WHERE model = '{model}') AS {prefix}_{metric}")
        for prefix, model in COMPARED_MODELS.items()
        for metric in ("mae", "rmse", "r2")
    ]
    better_model_sql = f"IF(boosted_rmse < linear_rmse, '{COMPARED_MODELS['boosted']}', '{COMPARED_MODELS['linear']}')"
    comparison = metrics.groupBy(*keys, "train_rows", "test_rows").agg(*metric_cols)
    return comparison.withColumn("better_model", expr(better_model_sql))


def champion_forecasts(
    forecasts: DataFrame, comparison: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Filter the union of both models' forecasts to the better model for each series."""
    best_models = comparison.withColumnRenamed("better_model", "model")
    best_forecasts = forecasts.join(best_models.hint("merge"), [*keys, "model"])
    return best_forecasts.select(*forecasts.columns, "linear_rmse", "boosted_rmse")


def filter_through_cutoff(lines: DataFrame, cutoff: str) -> DataFrame:
    """Filter cleaned lines to months up to and including ``cutoff``."""
    return lines.where(f"period <= DATE '{first_day(cutoff)}'")


def backtest(
    ledger: DataFrame,
    method: ForecastMethod,
    cutoff: str,
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Train on lines through ``cutoff`` and evaluate the forecasts for months with actuals."""
    forecasts = train(
        line_history(_clean_lines_as_of(ledger, cutoff), keys), method
    ).forecast(horizon)
    return with_accuracy_metrics(
        join_actuals(forecasts, clean_lines(ledger), keys)
    ).select(
        expr("forecast_period AS period"),
        *keys,
        "model",
        "actual_revenue",
        *FORECAST_AMOUNTS,
        "forecast_error",
        "forecast_error_pct",
        "accuracy_flag",
    )


def rolling_backtest(
    ledger: DataFrame,
    method: ForecastMethod,
    cutoffs: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute forecast error metrics for each cutoff and forecast ``step``.

    The cutoff is treated as an additional series key, so all cutoffs are trained in the same job.
    """
    cutoff_dates_sql = ", ".join(
        f"DATE '{day}'" for day in sorted({first_day(month) for month in cutoffs})
    )
    lines = _clean_lines_as_of(ledger, max(cutoffs, key=first_day))
    lines_by_cutoff = lines.withColumn(
        "cutoff", expr(f"explode(array({cutoff_dates_sql}))")
    ).where("period <= cutoff")
    models = train(line_history(lines_by_cutoff, [*keys, "cutoff"]), method)
    forecasts = models.forecast(horizon, with_step=True)
    with_actuals = cast_to_exact(
        join_actuals(forecasts, clean_lines(ledger), keys), *FORECAST_AMOUNTS
    )
    return (
        with_actuals.withColumn(
            "error", expr(double_sql("$actual_revenue - $forecast"))
        )
        .groupBy(month_label("cutoff").alias("cutoff"), "step")
        .agg(
            expr("count(*) AS pairs"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(error) AS bias"),
            expr(f"100 * count_if({IS_INSIDE}) / count(*) AS coverage_pct"),
        )
    )


def leaderboard(
    ledger: DataFrame,
    cutoff: str,
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return error metrics per model, including ARIMA, over the same months after ``cutoff``.

    ``wape_pct`` is the total absolute error as a percentage of the total absolute revenue, so
    large series carry more weight. ``median_error_pct`` is the median absolute percentage error.
    """
    cutoff_lines = _clean_lines_as_of(ledger, cutoff)
    history = line_history(cutoff_lines, keys)
    forecasts = union_by_name(
        train(history, LinearRegression()).forecast(horizon),
        train(history, BoostedTrees()).forecast(horizon),
        arima_forecast(cutoff_lines, keys, horizon).drop("arima_order"),
    )
    with_actuals = cast_to_doubles(join_actuals(forecasts, clean_lines(ledger), keys))
    abs_error_sql = "abs(actual_revenue - forecast)"
    in_bounds_sql = "actual_revenue BETWEEN lower_bound AND upper_bound"
    return with_actuals.groupBy("model").agg(
        expr("count(*) AS pairs"),
        expr(f"avg({abs_error_sql}) AS mae"),
        expr("avg(actual_revenue - forecast) AS bias"),
        expr(
            f"try_divide(100 * sum({abs_error_sql}), sum(abs(actual_revenue))) AS wape_pct"
        ),
        *approx_quantiles(
            f"try_divide(100 * {abs_error_sql}, abs(actual_revenue))",
            {"median_error_pct": 0.5},
        ),
        expr(f"100 * count_if({in_bounds_sql}) / count(*) AS coverage_pct"),
    )


def calibrated_forecasts(
    ledger: DataFrame,
    method: ForecastMethod,
    cutoff: str,
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = HORIZON,
    coverage: float = 0.95,
) -> DataFrame:
    """Forecast from all lines, calibrating the intervals with a backtest from ``cutoff``.

    The default intervals are scaled by ``width_factor``: for each forecast step, the factor that
    would have achieved the target ``coverage`` in the backtest (split conformal prediction).
    Steps without actuals use a factor of 1. Only these factors, one row per step, are
    broadcast.
    """
    half_width_sql = "(upper_bound - lower_bound) / 2"
    lines = clean_lines(ledger)
    cutoff_lines = _clean_lines_as_of(ledger, cutoff)
    backtest_forecasts = train(line_history(cutoff_lines, keys), method).forecast(
        horizon, with_step=True
    )
    nonconformity_sql = (
        f"try_divide(abs({double_sql('$actual_revenue')} - forecast), {half_width_sql})"
    )
    per_step = join_actuals(backtest_forecasts, lines, keys).groupBy("step")
    factors = per_step.agg(*approx_quantiles(nonconformity_sql, {"factor": coverage}))
    margin_sql = f"coalesce(factor, 1) * {half_width_sql}"
    return (
        train(line_history(lines, keys), method)
        .forecast(horizon, with_step=True)
        .join(broadcast(factors), "step", "left")
        .selectExpr(
            *map(quoted, keys),
            "forecast_period",
            "model",
            "forecast",
            f"bround(forecast - {margin_sql}, 2) AS lower_bound",
            f"bround(forecast + {margin_sql}, 2) AS upper_bound",
            "coalesce(factor, 1) AS width_factor",
        )
    )


def join_actuals(
    forecasts: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a run's forecasts to monthly actuals, assuming few forecasts per series and month."""
    with_period = forecasts.withColumn("period", expr("date(forecast_period)"))
    return with_period.join(
        monthly_actuals(lines, keys).hint("merge"), ["period", *keys]
    ).drop("period")


def _clean_lines_as_of(ledger: DataFrame, cutoff: str) -> DataFrame:
    return filter_through_cutoff(
        clean_lines(filter_year_range(ledger, FIRST_YEAR, first_day(cutoff).year)),
        cutoff,
    )
