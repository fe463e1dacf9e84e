"""Derived columns: line-level variance and margin metrics, and time series features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lead, lit, quarter, row_number

from ledgercast.columns import FEATURES, SERIES_KEYS, TRAILING_FEATURES, quoted
from ledgercast.functions.labels import LINE_THRESHOLD_PCT, line_flag
from ledgercast.functions.money import (
    cast_to_doubles,
    sum_amounts,
    with_variance_columns,
)
from ledgercast.functions.periods import month_number
from ledgercast.operators.cleaning import has_non_null_keys
from ledgercast.operators.history import (
    History,
    build_features_and_history,
    monthly_actuals,
    build_monthly_history,
    with_time_features,
    with_trailing_features,
)

# Time feature columns of the prepared ledger, in export order.
TIME_COLUMNS = (
    "quarter",
    "month_sin",
    "month_cos",
    "is_q4",
    "period_index",
    *TRAILING_FEATURES,
)


def with_line_metrics(
    lines: DataFrame, threshold_pct: float = LINE_THRESHOLD_PCT
) -> DataFrame:
    """Add budget variance, prior-year variance and gross margin to each line.

    A metric is skipped if its input column is missing. A zero denominator yields 0 percent, and a
    null prior-year amount yields null results.
    """
    actual = "actual_revenue"
    budget = "budget_revenue"
    prior = "prior_year_revenue"
    if budget in lines.columns:
        lines = with_variance_columns(
            lines, actual, budget, budget, "variance_vs_budget", "variance_pct_budget"
        )
        lines = lines.withColumn(
            "budget_flag", line_flag("variance_pct_budget", threshold_pct)
        )
    if prior in lines.columns:
        lines = with_variance_columns(
            lines, actual, prior, prior, "variance_vs_prior_year", "yoy_growth_pct"
        )
    if "cost" in lines.columns:
        lines = with_variance_columns(
            lines, actual, "cost", actual, "gross_margin", "gross_margin_pct"
        )
    return lines


def prepare_ledger(lines: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add all derived columns to cleaned lines: line metrics, followed by ``TIME_COLUMNS``.

    Metrics are computed after the shuffle by series, so they are never sent over the network.
    """
    return _build_prepared_ledger(lines, with_time_features(lines, keys))


def prepare_ledger_and_history(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> tuple[DataFrame, History]:
    """Return the ``prepare_ledger`` output and a training history built from the same features."""
    features, history = build_features_and_history(lines, keys)
    return _build_prepared_ledger(lines, features), history


def _build_prepared_ledger(lines: DataFrame, features: DataFrame) -> DataFrame:
    prepared = with_line_metrics(features).withColumn("quarter", quarter("period"))
    ordered_cols = dict.fromkeys([*lines.columns, *prepared.columns])
    non_time_cols = [quoted(name) for name in ordered_cols if name not in TIME_COLUMNS]
    return prepared.selectExpr(*non_time_cols, *TIME_COLUMNS)


def aggregate_series_totals(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Aggregate cleaned actuals across product lines to one row per series and month."""
    totals = sum_amounts(
        lines.where(has_non_null_keys(keys)),
        ["period", *keys],
        expr("coalesce(sum(transactions), 0) AS transactions"),
        expr("count(DISTINCT product_line) AS product_lines"),
        expr("count(*) AS row_count"),
        actual_revenue="actual_revenue",
        cost="cost",
    )
    return cast_to_doubles(totals)


def build_monthly_features(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build model features from monthly series totals. Lags are row-based, so gaps shift them."""
    return build_monthly_history(lines, keys).rows.select(
        "period", *keys, "actual_revenue", *FEATURES
    )


def build_calendar_aligned_features(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute lags and rolling means by calendar month, filling gaps with null-revenue rows."""
    series_window = Window.partitionBy(*keys).orderBy("period")
    month_index = month_number("period")
    gap_after = coalesce(
        lead(month_index).over(series_window) - month_index - 1, lit(0)
    )
    gap_filled = (
        monthly_actuals(lines, keys)
        .withColumn("gap_after", gap_after)
        .withColumn("offset", expr("explode(sequence(0, gap_after))"))
        .selectExpr(
            *map(quoted, keys),
            "add_months(period, offset) AS period",
            "offset > 0 AS is_gap",
            "IF(offset = 0, actual_revenue, NULL) AS actual_revenue",
        )
    )
    return cast_to_doubles(with_trailing_features(gap_filled, series_window))


def get_latest_features(
    monthly_totals: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest monthly total and its features for each series."""
    series_window = Window.partitionBy(*keys).orderBy("period")
    features = with_trailing_features(
        monthly_totals,
        series_window,
        months=row_number().over(series_window),
        following=lead("period").over(series_window),
    )
    return cast_to_doubles(features.where("following IS NULL")).selectExpr(
        *map(quoted, keys),
        "bigint(months) AS months",
        "period AS last_period",
        "actual_revenue AS last_actual",
        *TRAILING_FEATURES,
    )
