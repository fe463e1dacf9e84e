"""Model inputs: series eligibility, train/test splits and feature rows for future months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from ledgercast.arrays import collect_sorted_structs
from ledgercast.columns import FEATURES, SERIES_KEYS, quoted
from ledgercast.functions.periods import calendar_sql, month_label
from ledgercast.operators.history import LOOKBACK, History
from ledgercast.operators.quality import count_lines_per_month
from ledgercast.operators.skew import GroupLookup

# Defaults: months to forecast, and the fraction of complete rows (oldest first) to train on.
HORIZON = 12
TRAIN_FRACTION = 0.8
# Minimum number of complete rows (all lag features populated) required to fit a series.
MIN_COMPLETE_ROWS = 12
MIN_SERIES_LENGTH = LOOKBACK + MIN_COMPLETE_ROWS
# A standard deviation below this fraction of max(abs(mean), 1) is treated as rounding noise.
CONSTANT_TOLERANCE = 1e-13

# Training example fields. A single line has weight 1; an example summarizing many lines has more.
EXAMPLE_FIELDS = ("weight", *FEATURES, "actual_revenue")


def series_eligibility(
    lines: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Report each series' model eligibility and train/test split, using only line counts."""
    series_window = Window.partitionBy(*keys)
    monthly_counts = count_lines_per_month(lines, keys).withColumns(
        {
            "row_count": F.sum("lines").over(series_window),
            "lines_so_far": F.sum("lines").over(series_window.orderBy("period")),
        }
    )
    train_rows_sql = _train_row_count_sql("row_count", train_share)
    first_test_sql = (
        f"min(period) FILTER (WHERE lines_so_far > {LOOKBACK} + {train_rows_sql})"
    )
    is_eligible_sql = f"row_count >= {MIN_SERIES_LENGTH}"
    return (
        monthly_counts.groupBy(*keys, "row_count")
        .agg(expr(f"{first_test_sql} AS first_test"))
        .selectExpr(
            *map(quoted, keys),
            "row_count",
            f"greatest(row_count - {LOOKBACK}, 0) AS complete_rows",
            f"{is_eligible_sql} AS eligible",
            f"IF({is_eligible_sql}, {train_rows_sql}, NULL) AS train_rows",
            f"IF({is_eligible_sql}, row_count - {LOOKBACK} - {train_rows_sql}, NULL) AS test_rows",
            f"IF({is_eligible_sql}, first_test, NULL) AS first_test_period",
        )
    )


def find_short_series(lines: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the keys and ``count`` of series with too few cleaned lines to fit a model."""
    return (
        lines.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .where(f"count < {MIN_SERIES_LENGTH}")
    )


def split_chronologically(
    history_df: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Filter a history to eligible series and add ``train_rows`` and ``is_train``.

    ``is_train`` is null for the initial incomplete rows, true for the training rows that follow,
    and false for the latest rows, which form the test set.
    """
    is_train_sql = (
        f"IF(series_row > {LOOKBACK}, series_row <= {LOOKBACK} + train_rows, NULL)"
    )
    return (
        history_df.where(f"series_length >= {MIN_SERIES_LENGTH}")
        .withColumn(
            "train_rows", expr(_train_row_count_sql("series_length", train_share))
        )
        .withColumn("is_train", expr(is_train_sql))
    )


def examples(condition: str = "true") -> Column:
    """Aggregate a group's matching rows into a time-ordered array of ``EXAMPLE_FIELDS`` structs."""
    field_exprs = [f"double({name}) AS {name}" for name in EXAMPLE_FIELDS[1:]]
    return collect_sorted_structs(
        ["series_row", "1D AS weight", *field_exprs], condition
    )


def split_and_standardize(
    history: History, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Return train and test rows with a ``z_`` column per feature, using training set statistics.

    The scale is the population standard deviation, or 1 for a feature that is constant in
    training. Z-scores with magnitude below 1e-9 are treated as rounding noise and set to 0.
    """
    keys = list(history.keys)
    split_df = split_chronologically(history.ordinary, train_share).where(
        "is_train IS NOT NULL"
    )
    joined = split_df.join(_fit_scalers(split_df, keys).hint("merge"), keys)
    if history.long is not None:
        split_df = split_chronologically(history.long, train_share).where(
            "is_train IS NOT NULL"
        )
        joined = joined.unionByName(
            GroupLookup(_fit_scalers(split_df, keys), keys, "lines").join(split_df)
        )
    z_scores = {
        f"z_{name}": f"({name} - mean_{name}) / scale_{name}" for name in FEATURES
    }
    scaled_exprs = [
        f"IF(abs({z_score}) < 1e-9, 0, {z_score}) AS {name}"
        for name, z_score in z_scores.items()
    ]
    return joined.selectExpr(*map(quoted, split_df.columns), *scaled_exprs)


def summarize_series(
    history_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate a history to one row per series with the inputs needed for forecasting.

    ``spread`` is the sample standard deviation of the actuals. ``extra_aggs`` are additional
    aggregate columns to include.
    """
    last_line_cols = [
        "series_row",
        "actual_revenue",
        "rolling_3m_avg",
        "rolling_12m_avg",
    ]
    month_mean_exprs = (
        f"avg(IF(_month = {month}, actual_revenue, NULL))" for month in range(1, 13)
    )
    return (
        history_df.withColumn("_month", F.month("period"))
        .groupBy(*keys)
        .agg(
            expr("max(period) AS last_period"),
            collect_sorted_structs(
                last_line_cols, f"series_row > series_length - {LOOKBACK}"
            ).alias("last_lines"),
            expr("stddev_samp(actual_revenue) AS spread"),
            expr("avg(actual_revenue) AS overall_mean"),
            expr(f"array({', '.join(month_mean_exprs)}) AS month_means"),
            *extra_aggs,
        )
    )


def build_future_months(base_year: int, horizon: int = HORIZON) -> Column:
    """Build an array of future months (``step``, ``period`` and features) from a series summary.

    Calendar features advance each month. The rolling means and ``lag_1m`` are forward-filled,
    and ``lag_12m`` is the series' mean for that calendar month, falling back to its overall mean
    if the month has no data.
    """
    features = {
        **calendar_sql("day", base_year),
        "rolling_3m_avg": "element_at(last_lines, -1).rolling_3m_avg",
        "rolling_12m_avg": "element_at(last_lines, -1).rolling_12m_avg",
        "lag_1m": "element_at(last_lines, -1).actual_revenue",
        "lag_12m": "coalesce(month_means[month(day) - 1], overall_mean)",
    }
    fields_sql = ", ".join(f"{features[name]} AS {name}" for name in FEATURES)
    periods_sql = f"transform({steps(horizon)}, step -> add_months(last_period, step))"
    month_struct_sql = f"struct(index + 1 AS step, day AS period, {fields_sql})"
    return expr(f"transform({periods_sql}, (day, index) -> {month_struct_sql})")


def build_future_rows(history: History, horizon: int = HORIZON) -> DataFrame:
    """Explode ``build_future_months`` into one row per eligible series and future month."""
    series = summarize_series(split_chronologically(history.rows), history.keys)
    future_df = series.select(
        *history.keys, inline(build_future_months(history.base_year, horizon))
    )
    forecast_period = month_label("period").alias("forecast_period")
    return future_df.select(*history.keys, "step", forecast_period, *FEATURES)


def steps(horizon: int) -> str:
    """Return a SQL expression for the array of steps from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}")
    return f"sequence(1, {horizon})"


def _fit_scalers(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = ["count(*) AS lines"]
    for name in FEATURES:
        mean_sql = f"avg({name})"
        stddev_sql = f"stddev_pop({name})"
        has_variance_sql = (
            f"{stddev_sql} > {CONSTANT_TOLERANCE} * greatest(abs({mean_sql}), 1)"
        )
        agg_exprs.append(
            f"IF({has_variance_sql}, {mean_sql}, min({name})) AS mean_{name}"
        )
        agg_exprs.append(f"IF({has_variance_sql}, {stddev_sql}, 1) AS scale_{name}")
    return split_df.where("is_train").groupBy(*keys).agg(*map(expr, agg_exprs))


def _train_row_count_sql(length_col: str, train_share: float) -> str:
    if not 1 / MIN_COMPLETE_ROWS < train_share < 1:
        raise ValueError(
            f"A training share of {train_share} leaves no rows to train or to test on"
        )
    return f"bigint(floor(({length_col} - {LOOKBACK}) * {train_share}BD))"
