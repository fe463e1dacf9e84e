"""Revenue anomaly detection by department or series.

Department means and standard deviations are aggregated and joined back to the rows, because a
window function would process the largest department in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, collect_list, expr, lit

from ledgercast.arrays import from_lists
from ledgercast.columns import SERIES_KEYS, SERIES_MONTH
from ledgercast.functions.money import cast_to_doubles
from ledgercast.operators.history import monthly_actuals
from ledgercast.operators.relational import union_by_name
from ledgercast.operators.skew import GroupLookup, get_task_count
from ledgercast.runtime import materialize, observe_metrics

Z_THRESHOLD = 2.5
# Standard threshold for median-based modified z-scores (Iglewicz and Hoaglin, 1993).
ROBUST_Z_THRESHOLD = 3.5

# Maximum rows per department for sigma clipping within a single task.
CLIPPING_LINES = 250_000

_Z_SCORE_SQL = "try_divide(double(actual_revenue) - mean, deviation)"


def compute_department_statistics(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the line count, mean revenue and sample standard deviation per department.

    ``deviation`` is null when all amounts are equal. This is checked by comparing min and max,
    because floating-point error can give equal amounts a tiny nonzero variance.
    """
    amount_sql = "double(actual_revenue)"
    return (
        lines.where("department IS NOT NULL")
        .groupBy("department")
        .agg(
            expr("count(*) AS lines"),
            expr(f"avg({amount_sql}) AS mean"),
            expr(
                f"IF(min({amount_sql}) < max({amount_sql}), stddev_samp({amount_sql}), NULL) AS deviation"
            ),
            *extra_aggs,
        )
    )


def build_department_baseline(lines: DataFrame) -> GroupLookup:
    """Build a lookup of department statistics to score rows against."""
    return GroupLookup(compute_department_statistics(lines), ["department"], "lines")


def with_z_score(lines: DataFrame, baseline: GroupLookup) -> DataFrame:
    """Add the unrounded, nullable z-score ``z``, keeping only departments in ``baseline``."""
    return (
        baseline.join(lines)
        .withColumn("z", expr(_Z_SCORE_SQL))
        .drop("lines", "mean", "deviation")
    )


def outliers(
    lines: DataFrame, baseline: GroupLookup, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return lines whose absolute ``z_score``, rounded to three decimals, exceeds ``threshold``."""
    outliers_df = with_z_score(lines, baseline).where(
        _exceeds_threshold_sql("z", threshold)
    )
    return outliers_df.withColumn("z_score", expr("bround(z, 3)")).drop("z")


def anomalies(lines: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Build the anomaly report of lines that are z-score outliers within their department."""
    lines = _select_report_columns(lines)
    outliers_df = outliers(lines, build_department_baseline(lines), threshold)
    return outliers_df.selectExpr(*lines.columns, "z_score", "true AS is_anomaly")


def detect_series_anomalies(
    lines: DataFrame, threshold: float = ROBUST_Z_THRESHOLD
) -> DataFrame:
    """Return the monthly totals that are outliers within their own series.

    Department z-scores mostly flag the largest series and miss a small one that doubles. This
    uses the modified z-score instead, based on the series median and the median absolute
    deviation (MAD), which is robust to outliers. If most months are equal, the MAD is 0 and the
    mean absolute deviation is used as a fallback. A series needs at least 12 months of data.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    abs_deviation_sql = "abs(actual_revenue - median_revenue)"
    # Both constants scale the score to a standard z-score for normally distributed amounts.
    score_sql = """coalesce(
        try_divide(0.6745D * (actual_revenue - median_revenue), median_distance),
        try_divide(0.7979D * (actual_revenue - median_revenue), mean_distance))"""
    return (
        cast_to_doubles(monthly_actuals(lines))
        .withColumns(
            {
                "months": expr("count(*)").over(series_window),
                "median_revenue": expr("percentile(actual_revenue, 0.5)").over(
                    series_window
                ),
            }
        )
        .withColumns(
            {
                "median_distance": expr(f"percentile({abs_deviation_sql}, 0.5)").over(
                    series_window
                ),
                "mean_distance": expr(f"avg({abs_deviation_sql})").over(series_window),
            }
        )
        .where(f"months >= 12 AND abs({score_sql}) > {threshold}D")
        .selectExpr(
            *SERIES_MONTH,
            "actual_revenue",
            "median_revenue",
            f"{score_sql} AS robust_z",
        )
    )


def detect_sigma_clipped_anomalies(
    lines: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Detect anomalies by iteratively removing z-score outliers until no more are found.

    Each iteration is fully defined by its mean and standard deviation, so these are computed
    first. A single scan then finds the first iteration that flags each line. Small departments
    run all iterations in one task; large ones need a distributed aggregation per iteration.
    """
    lines = _select_report_columns(lines).where("department IS NOT NULL")
    amounts_df = lines.select("department", "actual_revenue")
    initial_stats_df, observation = observe_metrics(
        _compute_statistics_and_range(amounts_df), lines="coalesce(sum(lines), 0)"
    )
    large_departments = GroupLookup(
        initial_stats_df.where(f"lines > {CLIPPING_LINES}"), ["department"], "lines"
    )
    tasks = get_task_count(lines.sparkSession, observation.get["lines"])
    if large_departments.count:
        joined_df = large_departments.join(amounts_df, "left")
        large_dept_df = materialize(
            joined_df.where("lines IS NOT NULL").select(*amounts_df.columns)
        )
        iterations_df = _sigma_clip_with_udf(
            joined_df.where("lines IS NULL"), threshold, tasks
        ).unionByName(
            _sigma_clip_with_aggregation(large_dept_df, large_departments, threshold)
        )
    else:
        iterations_df = _sigma_clip_with_udf(amounts_df, threshold, tasks)

    # No iteration flags an amount within these bounds, so most lines can skip scoring.
    margin_sql = f"({threshold}D - 0.001) * test.deviation"
    iterations_df = iterations_df.selectExpr(
        "*",
        f"array_max(transform(tests, test -> test.mean - {margin_sql})) AS usual_from",
        f"array_min(transform(tests, test -> test.mean + {margin_sql})) AS usual_to",
    )
    scores_sql = """transform(tests, (test, index) -> struct(
        index + 1 AS found_in_round, (actual_revenue - test.mean) / test.deviation AS z))"""
    first_flag_sql = f"slice(filter({scores_sql}, score -> {_exceeds_threshold_sql('score.z', threshold)}), 1, 1)"
    return (
        GroupLookup(iterations_df, ["department"], "lines")
        .join(lines)
        .where("actual_revenue NOT BETWEEN usual_from AND usual_to")
        .selectExpr(*lines.columns, f"inline({first_flag_sql})")
        .selectExpr(*lines.columns, "found_in_round", "bround(z, 3) AS z_score")
    )


def _exceeds_threshold_sql(z: str, threshold: float) -> str:
    """Build a SQL predicate for ``abs(z) > threshold`` at three decimal places. Rounding is slow,
    so it is only applied to scores near the threshold."""
    is_near_threshold = f"abs(abs({z}) - {threshold}D) < 0.001"
    return f"(abs(IF({is_near_threshold}, bround({z}, 3), {z})) > {threshold}D)"


def _select_report_columns(lines: DataFrame) -> DataFrame:
    report_cols = ("line_id", "file_id", "record_no", *SERIES_MONTH, "actual_revenue")
    return lines.select(*[name for name in report_cols if name in lines.columns])


def _compute_statistics_and_range(
    amounts_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    range_aggs = expr("min(actual_revenue) AS low"), expr("max(actual_revenue) AS high")
    return compute_department_statistics(amounts_df, *range_aggs, *extra_aggs)


def _sigma_clip(amounts: np.ndarray, threshold: float) -> list[dict]:
    iterations, amounts = [], np.sort(amounts)
    while amounts.size and amounts[0] < amounts[-1]:
        mean, stddev = amounts.mean(), amounts.std(ddof=1)
        is_outlier = np.abs(np.round((amounts - mean) / stddev, 3)) > threshold
        if not is_outlier.any():
            break
        iterations.append({"mean": mean, "deviation": stddev})
        amounts = amounts[~is_outlier]
    return iterations


def _sigma_clip_with_udf(
    amounts_df: DataFrame, threshold: float, tasks: int
) -> DataFrame:
    @arrow_udf("array<struct<mean: double, deviation: double>>")
    def sigma_clip_udf(amount_lists: pa.Array) -> pa.Array:
        stats_type = pa.struct({"mean": pa.float64(), "deviation": pa.float64()})
        iterations = [
            _sigma_clip(values, threshold) for values in from_lists(amount_lists)
        ]
        return pa.array(iterations, pa.list_(stats_type))

    by_department = amounts_df.repartition(tasks, "department").groupBy("department")
    return by_department.agg(
        expr("count(*) AS lines"),
        sigma_clip_udf(collect_list("actual_revenue")).alias("tests"),
    )


def _sigma_clip_with_aggregation(
    amounts_df: DataFrame, first: GroupLookup, threshold: float
) -> DataFrame:
    """Run distributed sigma clipping. Only extremes are removed, so inliers are tracked as a range."""
    iterations = [first]
    while iterations[-1].count:
        inliers_df = iterations[-1].join(amounts_df)
        inliers_df = inliers_df.where(
            f"actual_revenue BETWEEN low AND high AND NOT {_exceeds_threshold_sql(_Z_SCORE_SQL, threshold)}"
        )
        stats_df = _compute_statistics_and_range(
            inliers_df, expr("max(lines) AS lines_before")
        )
        unconverged_df = stats_df.where("lines < lines_before").drop("lines_before")
        iterations.append(GroupLookup(unconverged_df, ["department"], "lines"))
    iteration_dfs = [
        lookup.table.withColumn("number", lit(i)) for i, lookup in enumerate(iterations)
    ]
    sorted_stats_sql = (
        "sort_array(collect_list(struct(number, struct(mean, deviation) AS test))).test"
    )
    return (
        union_by_name(*iteration_dfs)
        .where("deviation IS NOT NULL")
        .groupBy("department")
        .agg(expr("max(lines) AS lines"), expr(f"{sorted_stats_sql} AS tests"))
    )
