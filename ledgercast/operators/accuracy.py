"""Accuracy metrics that compare published forecasts with actual revenue."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgercast.columns import SERIES_KEYS, quoted
from ledgercast.functions.labels import ACCURACY_BANDS_PCT, accuracy_flag
from ledgercast.functions.money import (
    cast_to_doubles,
    cast_to_exact,
    double_sql,
    to_exact_amount,
    abs_formula,
    percent_or_zero,
    round_to_cents,
)
from ledgercast.functions.periods import month_label, month_number, utc_month_number
from ledgercast.functions.sketches import approx_quantiles
from ledgercast.operators.cells import join_prior_year
from ledgercast.operators.cleaning import clean_forecasts
from ledgercast.operators.history import monthly_actuals
from ledgercast.operators.skew import HOT_GROUP_ROWS, GroupLookup
from ledgercast.runtime import materialize

log = logging.getLogger(__name__)

# Published rows that match on these columns are duplicates of the same forecast.
FORECAST_KEYS = (*SERIES_KEYS, "forecast_period", "model", "issued_at")

# SQL predicates that compare a month's actual with its forecast bounds, using exact amounts.
IS_BELOW = f"{double_sql('$actual_revenue - $lower_bound')} < 0"
IS_INSIDE = f"NOT {IS_BELOW} AND {double_sql('$actual_revenue - $upper_bound')} <= 0"

ERROR_QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}


def join_with_actuals(
    forecasts: DataFrame, actuals_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Inner-join cleaned forecasts to monthly actuals on period and ``keys``.

    Forecasts are first counted per join key. This limits the lookup to the relevant months and
    detects hot keys, with or without actuals, that need skew handling in the join.
    """
    join_keys = ["period", *keys]
    counts_df = forecasts.groupBy(*join_keys).agg(expr("count(*) AS forecast_rows"))
    has_actual = "actual_revenue IS NOT NULL"
    months_df = counts_df.join(actuals_df.hint("merge"), join_keys, "left")
    matched_or_hot_df = months_df.where(
        f"{has_actual} OR forecast_rows > {HOT_GROUP_ROWS}"
    )
    lookup = GroupLookup(matched_or_hot_df, join_keys, "forecast_rows")
    if lookup.table.where(has_actual).isEmpty():
        log.warning(
            "Actuals and forecasts share no month, so there is nothing to compare"
        )
    return lookup.join(forecasts).where(has_actual).drop("forecast_rows")


def with_accuracy_metrics(
    df: DataFrame, bands_pct: tuple[float, float] = ACCURACY_BANDS_PCT
) -> DataFrame:
    """Add ``forecast_error``, its percentage of the forecast, and ``accuracy_flag``."""
    exact_cols = {
        "_actual": to_exact_amount(df, "actual_revenue"),
        "_forecast": to_exact_amount(df, "forecast"),
    }
    return cast_to_doubles(
        df.withColumns(exact_cols)
        .withColumn("forecast_error", round_to_cents("$_actual - $_forecast"))
        .withColumn(
            "forecast_error_pct", percent_or_zero("$forecast_error", "$_forecast")
        )
        .withColumn("accuracy_flag", accuracy_flag("forecast_error_pct", bands_pct))
        .drop(*exact_cols)
    )


def forecast_variance(
    lines: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    bands_pct: tuple[float, float] = ACCURACY_BANDS_PCT,
) -> DataFrame:
    """Score every forecast row, across all models and runs, against its series' monthly actual."""
    joined_df = join_with_actuals(
        clean_forecasts(forecasts), monthly_actuals(lines, keys), keys
    )
    labelled_df = joined_df.drop("forecast_period").withColumn(
        "period", month_label("period")
    )
    scored_df = with_accuracy_metrics(labelled_df, bands_pct)
    run_cols = [name for name in ("model", "issued_at") if name in scored_df.columns]
    output_cols = dict.fromkeys(
        ["period", *keys, "actual_revenue", *run_cols, *scored_df.columns]
    )
    return scored_df.selectExpr(*map(quoted, output_cols))


def count_accuracy_flags(scored_df: DataFrame) -> DataFrame:
    """Return the count and percentage of each model's forecasts by accuracy flag."""
    counts_df = scored_df.groupBy("model", "accuracy_flag").agg(
        expr("count(*) AS forecasts")
    )
    model_total = F.sum("forecasts").over(Window.partitionBy("model"))
    return counts_df.withColumn("share_pct", expr("100 * forecasts") / model_total)


def compute_interval_coverage(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count the actuals below, inside and above the prediction interval, per model and run."""
    bounded_df = clean_forecasts(forecasts).dropna(
        subset=["lower_bound", "upper_bound"]
    )
    joined_df = _join_and_deduplicate(
        bounded_df, monthly_actuals(lines), "lower_bound", "upper_bound"
    )
    return joined_df.groupBy("model", "issued_at").agg(
        expr("count(*) AS pairs"),
        expr(f"count_if({IS_BELOW}) AS below"),
        expr(f"count_if({IS_INSIDE}) AS inside"),
        expr(f"count(*) - count_if({IS_BELOW}) - count_if({IS_INSIDE}) AS above"),
        expr(f"100 * count_if({IS_INSIDE}) / count(*) AS coverage_pct"),
        _mean("$upper_bound - $lower_bound", "mean_width"),
    )


def compute_skill_by_lead_time(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare forecast MAE with a seasonal naive (prior-year) baseline, per model and lead time.

    ``skill`` is 1 for perfect forecasts, 0 for no improvement and negative if the baseline is better.
    """
    actuals_df = join_prior_year(monthly_actuals(lines), SERIES_KEYS)
    joined_df = _join_and_deduplicate(
        clean_forecasts(forecasts).where("forecast IS NOT NULL"),
        actuals_df.where("prior_year_revenue IS NOT NULL"),
        "forecast",
        "prior_year_revenue",
    )
    lead_months = month_number("period") - utc_month_number("issued_at")
    return (
        joined_df.groupBy("model", lead_months.alias("lead_months"))
        .agg(
            expr("count(*) AS pairs"),
            _mean(abs_formula("$actual_revenue - $forecast"), "mae"),
            _mean("$actual_revenue - $forecast", "bias"),
            _mean(abs_formula("$actual_revenue - $prior_year_revenue"), "naive_mae"),
        )
        .withColumn("skill", expr("1 - try_divide(mae, naive_mae)"))
    )


def compute_error_quantiles(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Estimate the median and central 95% range of percentage errors, per model and run."""
    positive_df = clean_forecasts(forecasts).where("forecast > 0")
    joined_df = _join_and_deduplicate(positive_df, monthly_actuals(lines), "forecast")
    error_pct = f"try_divide(100 * {double_sql('$actual_revenue - $forecast')}, {double_sql('$forecast')})"
    return joined_df.groupBy("model", "issued_at").agg(
        expr("count(*) AS pairs"), *approx_quantiles(error_pct, ERROR_QUANTILES)
    )


def summarize_revisions(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Summarize the size of forecast revisions and their effect on error, per model and month.

    Compares each series' first and latest forecast for months with actuals and multiple runs.
    """
    published_df = clean_forecasts(forecasts).where("forecast IS NOT NULL")
    first_and_latest_df = published_df.groupBy("period", *FORECAST_KEYS[:-1]).agg(
        expr("min_by(forecast, issued_at) AS first"),
        expr("max_by(forecast, issued_at) AS latest"),
        expr("min(issued_at) < max(issued_at) AS revised"),
    )
    joined_df = join_with_actuals(
        materialize(first_and_latest_df.where("revised")), monthly_actuals(lines)
    )
    first_abs_error = abs_formula("$actual_revenue - $first")
    latest_abs_error = abs_formula("$actual_revenue - $latest")
    return (
        cast_to_exact(joined_df, "first", "latest")
        .groupBy("model", "period")
        .agg(
            expr("count(*) AS revised"),
            expr(
                f"count_if({double_sql(f'{latest_abs_error} - {first_abs_error}')} < 0) AS improved"
            ),
            _mean(abs_formula("$latest - $first"), "mean_change"),
            _mean(first_abs_error, "first_mae"),
            _mean(latest_abs_error, "latest_mae"),
        )
    )


def _mean(formula: str, alias: str) -> Column:
    return expr(f"{double_sql(f'sum({formula})')} / count(*) AS {alias}")


def _join_and_deduplicate(
    forecasts: DataFrame, actuals_df: DataFrame, *amount_cols: str
) -> DataFrame:
    """Join forecasts to actuals, drop duplicates and cast ``amount_cols`` to exact amounts."""
    joined_df = join_with_actuals(forecasts, actuals_df)
    deduplicated_df = joined_df.select(
        "period", *FORECAST_KEYS, "actual_revenue", *amount_cols
    ).distinct()
    return cast_to_exact(deduplicated_df, *amount_cols)
