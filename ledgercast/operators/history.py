"""Time-ordered series history with calendar, rolling and lag features.

A window partitioned by series processes each series in a single task. That works for a typical
series of a few dozen lines, but repeated postings can make one arbitrarily long and cause skew.
Skewed series are detected by row count, numbered with a distributed sort and split into blocks.
Each block overlaps the end of the previous one, so both paths produce identical features.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, lit, row_number, struct, when, xxhash64

from ledgercast.columns import FEATURES, SERIES_KEYS, TRAILING_FEATURES, quoted
from ledgercast.functions.money import (
    RoundingMode,
    cast_to_doubles,
    cast_to_exact,
    split_cents,
    mean_of_cents,
    sum_amounts,
)
from ledgercast.functions.periods import calendar_features
from ledgercast.operators.cleaning import has_non_null_keys, require_columns
from ledgercast.operators.relational import with_global_row_number
from ledgercast.operators.skew import (
    GroupLookup,
    sum_by_series,
    get_sum_task_count,
    get_task_count,
)
from ledgercast.runtime import materialize_with_metrics, observe_metrics

# Maximum lookback of any feature, in rows.
LOOKBACK = 12
# Maximum rows of one series processed as a single block. This exceeds the number of valid
# months, so a series without duplicate months always fits in one block.
BLOCK_ROWS = 4096
# SQL expression for the block index of a history row.
BLOCK_INDEX_SQL = f"(series_row - 1) DIV {BLOCK_ROWS}"


@dataclass(frozen=True)
class History:
    """Lines and features for all series with non-null keys.

    ``ordinary`` holds the series that fit in one block, partitioned by their keys. ``long`` holds
    the skewed series, if any, and ``longest`` is the row count of the largest one. In addition to
    the features, each row has ``series_row`` (its 1-based row number within the series) and
    ``series_length``. ``base_year`` is the origin of ``period_index``.
    """

    keys: tuple[str, ...]
    base_year: int
    ordinary: DataFrame
    long: DataFrame | None = None
    longest: int = 0

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.long is None else self.ordinary.unionByName(self.long)
        )


def line_history(
    lines: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    *,
    base_year: int | None = None,
    leak_free: bool = False,
) -> History:
    """Build an unaggregated history from cleaned lines, ordered by period and ``line_id``.

    ``base_year`` defaults to the earliest year across all lines, including those with null keys.
    See ``with_trailing_features`` for ``leak_free``. Counting rows per series takes one
    column-pruned scan.
    """
    required_cols = dict.fromkeys([*keys, *_get_sort_columns(lines), "actual_revenue"])
    projected = require_columns(lines, keys).selectExpr(*map(quoted, required_cols))
    return _build_history(
        projected, keys, has_non_null_keys(keys), base_year, leak_free
    )


def with_time_features(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the ``line_history`` features to cleaned lines, preserving all rows and columns.

    A line with a null key belongs to no series and gets only the calendar features.
    """
    return _restore_line_rows(_build_all_lines_history(lines, keys).rows)


def build_features_and_history(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> tuple[DataFrame, History]:
    """Return the ``with_time_features`` and ``line_history`` results, computing features once."""
    full_history = _build_all_lines_history(lines, keys)
    features, metrics = materialize_with_metrics(full_history.rows, lines="count(*)")
    required_cols = [
        *keys,
        "period",
        "actual_revenue",
        "series_row",
        "series_length",
        *FEATURES,
    ]
    keyed_lines = features.where("_alone IS NULL").selectExpr(
        *map(quoted, dict.fromkeys(required_cols))
    )
    is_skewed = f"series_length > {BLOCK_ROWS}"
    num_partitions = get_task_count(features.sparkSession, metrics["lines"])
    history = replace(
        full_history,
        keys=tuple(keys),
        ordinary=keyed_lines.where(f"NOT {is_skewed}").repartition(
            num_partitions, *keys
        ),
        long=None if full_history.long is None else keyed_lines.where(is_skewed),
    )
    return _restore_line_rows(features), history


def build_monthly_history(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> History:
    """Build a history of monthly totals per series. Each series always fits in one block."""
    keyed_lines = require_columns(lines, keys).where(has_non_null_keys(keys))
    monthly_totals = sum_by_series(
        keyed_lines, keys, lambda df: monthly_actuals(df, keys)
    )
    return _build_history_from_months(monthly_totals, keyed_lines, keys)


def build_history_from_totals(
    monthly_totals: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> History:
    """Build the same history as ``build_monthly_history`` from ``monthly_actuals`` output."""
    return _build_history_from_months(
        cast_to_exact(monthly_totals, "actual_revenue"), monthly_totals, keys
    )


def monthly_actuals(lines: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return exact ``actual_revenue`` totals per series and booked month, excluding null keys."""
    keyed_lines = lines.where(has_non_null_keys(keys))
    return sum_amounts(keyed_lines, ["period", *keys], actual_revenue="actual_revenue")


def with_trailing_features(
    df: DataFrame,
    window: WindowSpec,
    *,
    ties: RoundingMode = RoundingMode.EVEN,
    leak_free: bool = False,
    **extra_cols: Column,
) -> DataFrame:
    """Add row-based rolling means and lags of ``actual_revenue`` over ``window``.

    The means cover the non-null amounts in frames of up to 3 and 12 rows ending at the current
    row, and are rounded to cents. With ``leak_free``, the frames end one row earlier to prevent
    target leakage, and the means are not rounded. ``extra_cols`` are additional expressions over
    the same window, computed in the same pass.
    """
    frame_end = -1 if leak_free else 0
    amount_parts = dict(zip(("_cents", "_rest"), split_cents(df, "actual_revenue")))
    window_aggs, means = {}, {}
    for frame_size in (3, LOOKBACK):
        frame = window.rowsBetween(frame_end - frame_size + 1, frame_end)
        frame_aggs = {
            f"_cents_{frame_size}": expr("sum(_cents)").over(frame),
            f"_rest_{frame_size}": expr("sum(_rest)").over(frame),
            f"_count_{frame_size}": expr("count(_cents)").over(frame),
        }
        window_aggs.update(frame_aggs)
        means[f"rolling_{frame_size}m_avg"] = mean_of_cents(
            *frame_aggs, None if leak_free else ties
        )
    lags = {
        f"lag_{offset}m": lag("actual_revenue", offset).over(window)
        for offset in (1, LOOKBACK)
    }
    windowed = df.withColumns(amount_parts).withColumns(
        {**window_aggs, **lags, **extra_cols}
    )
    return windowed.withColumns(means).drop(*amount_parts, *window_aggs)


def _get_sort_columns(lines: DataFrame) -> list[str]:
    """Return deterministic sort columns, breaking ties by amount if ``line_id`` is absent."""
    return ["period", "line_id" if "line_id" in lines.columns else "actual_revenue"]


def _build_history_from_months(
    monthly_totals: DataFrame, source: DataFrame, keys: Sequence[str]
) -> History:
    """Build a history from monthly totals, counting ``source`` to avoid aggregating them twice."""
    row_count, first_year = source.selectExpr(
        "count(*)", "coalesce(year(min(period)), 0)"
    ).first()
    num_partitions = get_sum_task_count(monthly_totals.sparkSession, row_count)
    windowed = _window_by_series(
        monthly_totals, keys, ["period"], num_partitions, leak_free=False
    )
    features = cast_to_doubles(windowed).withColumns(
        calendar_features("period", first_year)
    )
    return History(tuple(keys), first_year, features)


def _build_all_lines_history(lines: DataFrame, keys: Sequence[str]) -> History:
    """Build a history of all lines, salting null keys so they do not skew a single task."""
    null_key_salt = when(~has_non_null_keys(keys), xxhash64(*_get_sort_columns(lines)))
    salted = require_columns(lines, keys).withColumn("_alone", null_key_salt)
    return _build_history(
        salted, [*keys, "_alone"], lit(True), base_year=None, leak_free=False
    )


def _restore_line_rows(features: DataFrame) -> DataFrame:
    masked_cols = {
        name: expr(f"IF(_alone IS NULL, {name}, NULL)") for name in TRAILING_FEATURES
    }
    return features.withColumns(masked_cols).drop(
        "_alone", "series_row", "series_length"
    )


def _build_history(
    lines: DataFrame,
    keys: Sequence[str],
    in_series: Column,
    base_year: int | None,
    leak_free: bool,
) -> History:
    """Count rows per series, then window skewed series by block and the rest by series.

    Rows are grouped by a hash of the series keys, so the count does not shuffle the keys
    themselves. At worst, a hash collision causes a regular series to be treated as skewed.
    """
    series_id = when(in_series, xxhash64(*keys)).alias("_series")
    series_sizes = lines.groupBy(series_id).agg(
        expr("count(*) AS _lines"), expr("min(period) AS _start")
    )
    series_sizes, observation = observe_metrics(
        series_sizes,
        lines="coalesce(sum(_lines), 0)",
        first_year="coalesce(year(min(_start)), 0)",
    )
    skewed_sizes = series_sizes.where(
        f"_series IS NOT NULL AND _lines > {BLOCK_ROWS}"
    ).drop("_start")
    skewed_lookup = GroupLookup(skewed_sizes, ["_series"], "_lines")

    sort_cols = _get_sort_columns(lines)
    num_partitions = get_task_count(lines.sparkSession, observation.get["lines"])
    base_year = observation.get["first_year"] if base_year is None else base_year
    calendar_cols = calendar_features("period", base_year)
    regular, skewed = lines.where(in_series), None
    if skewed_lookup.count:
        joined = skewed_lookup.join(regular.select("*", series_id), "left")
        regular = joined.where("_lines IS NULL").drop("_series", "_lines")
        skewed = joined.where("_lines IS NOT NULL").drop("_series", "_lines")
        skewed = _window_by_block(
            skewed, keys, sort_cols, num_partitions, leak_free
        ).withColumns(calendar_cols)
    regular = _window_by_series(
        regular, keys, sort_cols, num_partitions, leak_free
    ).withColumns(calendar_cols)
    return History(tuple(keys), base_year, regular, skewed, skewed_lookup.largest)


def _window_by_series(
    lines: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    num_partitions: int,
    leak_free: bool,
) -> DataFrame:
    series_window = Window.partitionBy(*keys).orderBy(*sort_cols)
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_trailing_features(
        lines.repartition(num_partitions, *keys),
        series_window,
        leak_free=leak_free,
        series_row=row_number().over(series_window).cast("long"),
        series_length=expr("count(*)").over(unbounded_window),
    )


def _window_by_block(
    lines: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    num_partitions: int,
    leak_free: bool,
) -> DataFrame:
    """Compute trailing features per block, overlapping the previous block by ``LOOKBACK`` rows."""
    numbered = with_global_row_number(
        lines, [*keys, *sort_cols], "_number", num_partitions
    )
    # Join on a struct of the keys, because struct field comparison is null-safe.
    numbered = numbered.withColumn("_key", struct(*keys))
    series_ranges = numbered.groupBy("_key").agg(
        expr("min(_number) AS _first"), expr("count(*) AS series_length")
    )
    overlap_block_sql = f"(series_row - 1 + {LOOKBACK}) DIV {BLOCK_ROWS}"
    overlapping_blocks = (
        GroupLookup(series_ranges, ["_key"], "series_length")
        .join(numbered)
        .withColumn("series_row", expr("_number - _first + 1"))
        .withColumn(
            "_block", expr(f"explode(sequence({BLOCK_INDEX_SQL}, {overlap_block_sql}))")
        )
        .drop("_key", "_number", "_first")
        .repartition(num_partitions, *keys, "_block")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("series_row")
    features = with_trailing_features(
        overlapping_blocks, block_window, leak_free=leak_free
    )
    return features.where(f"_block = {BLOCK_INDEX_SQL}").drop("_block")
