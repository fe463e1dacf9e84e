"""Warehouse KPI reports.

The input ledger has one row per cell (month, department, region and product line). Reports follow
SQL semantics: null keys form their own group, ties round away from zero, and a percentage with a
zero denominator is null. Each report is returned in display order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr

from ledgercast.columns import PRODUCT_MONTH, DEPARTMENT_MONTH, SERIES_MONTH
from ledgercast.functions import labels
from ledgercast.functions.money import (
    AMOUNT_PARTS,
    RoundingMode,
    exact_expr,
    cast_to_doubles,
    double_sql,
    exact_literal,
    percent_or_null,
    divide_by_count,
    round_to_cents,
    sum_amounts,
    multiply_by_count,
)
from ledgercast.operators.anomalies import (
    Z_THRESHOLD,
    build_department_baseline,
    with_z_score,
)
from ledgercast.operators.cleaning import clean_forecasts, filter_year_range
from ledgercast.operators.history import monthly_actuals, with_trailing_features
from ledgercast.operators.relational import with_global_row_number
from ledgercast.operators.skew import get_task_count
from ledgercast.runtime import materialize_with_metrics

ACTUAL_AND_BUDGET = {"actual": "actual_revenue", "budget": "budget_revenue"}


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Compare actual revenue with budget and prior year by month and department."""
    totals = sum_amounts(
        ledger, DEPARTMENT_MONTH, **ACTUAL_AND_BUDGET, prior="prior_year_revenue"
    )
    report = totals.orderBy(*DEPARTMENT_MONTH).select(
        *DEPARTMENT_MONTH,
        expr("actual AS total_actual"),
        expr("budget AS total_budget"),
        expr("prior AS total_prior_year"),
        expr(double_sql("$actual - $budget")).alias("budget_variance"),
        percent_or_null("$actual - $budget", "$budget").alias("budget_variance_pct"),
        percent_or_null("$actual - $prior", "$prior").alias("yoy_growth_pct"),
    )
    return cast_to_doubles(report)


def department_summary(ledger: DataFrame) -> DataFrame:
    """Summarize revenue, mean cell margin and budget attainment (0 if on budget) by department."""
    totals = sum_amounts(
        ledger,
        ["department"],
        expr("count(gross_margin_pct) AS cells"),
        **ACTUAL_AND_BUDGET,
        margins="gross_margin_pct",
    )
    report = totals.orderBy(expr(double_sql("$actual")).desc(), "department").select(
        "department",
        _round_to_cents("$actual", "total_actual"),
        _round_to_cents("$budget", "total_budget"),
        _round_to_cents("$actual - $budget", "total_variance"),
        divide_by_count("$margins", "cells", 1, RoundingMode.AWAY).alias(
            "avg_margin_pct"
        ),
        percent_or_null("$actual - $budget", "$budget").alias("budget_attainment_pct"),
    )
    return cast_to_doubles(report)


def region_rank(ledger: DataFrame) -> DataFrame:
    """Rank regions by revenue and compute their share of the total. Ties share a rank.

    Region cardinality grows with the data, so ranking uses a distributed sort instead of an
    unpartitioned window.
    """
    totals, metrics = materialize_with_metrics(
        sum_amounts(ledger, ["region"], **ACTUAL_AND_BUDGET),
        regions="count(*)",
        **{part: f"sum(actual.{part})" for part in AMOUNT_PARTS},
    )
    report = totals.withColumn(
        "everything", exact_literal(*map(metrics.get, AMOUNT_PARTS))
    ).select(
        "region",
        expr("actual AS total_actual"),
        expr("budget AS total_budget"),
        percent_or_null("$actual", "$everything", places=1).alias(
            "pct_of_total_revenue"
        ),
        percent_or_null("$actual - $budget", "$budget").alias("budget_variance_pct"),
    )
    num_partitions = get_task_count(ledger.sparkSession, metrics["regions"])
    numbered = with_global_row_number(
        cast_to_doubles(report), [desc("total_actual")], "revenue_rank", num_partitions
    )
    min_rank = (
        F.min("revenue_rank").over(Window.partitionBy("total_actual")).cast("int")
    )
    # Range-partition by revenue so that ranking ties and sorting the output share one shuffle.
    range_partitioned = numbered.repartitionByRange(desc("total_actual"))
    ranked = range_partitioned.withColumn("revenue_rank", min_rank)
    return ranked.sortWithinPartitions("revenue_rank", "region")


def budget_status(ledger: DataFrame, as_of: date) -> DataFrame:
    """Label each department as over, under or on budget for each month of the ``as_of`` year."""
    totals = sum_amounts(
        filter_year_range(ledger, as_of.year), DEPARTMENT_MONTH, **ACTUAL_AND_BUDGET
    )
    report = totals.orderBy(*DEPARTMENT_MONTH).select(
        "department",
        "period",
        _round_to_cents("$actual", "actual"),
        _round_to_cents("$budget", "budget"),
        _round_to_cents("$actual - $budget", "variance"),
        labels.budget_status("actual", "budget").alias("budget_status"),
    )
    return cast_to_doubles(report)


def rolling_trend(ledger: DataFrame) -> DataFrame:
    """Return monthly revenue by department with rolling means over 12 and 3 booked months."""
    totals = sum_amounts(ledger, DEPARTMENT_MONTH, actual_revenue="actual_revenue")
    department_window = Window.partitionBy("department").orderBy("period")
    # Range-partition by department so that the window and the output sort share one shuffle.
    range_partitioned = totals.repartitionByRange("department")
    return (
        cast_to_doubles(
            with_trailing_features(
                range_partitioned, department_window, ties=RoundingMode.AWAY
            )
        )
        .withColumnRenamed("actual_revenue", "monthly_revenue")
        .select(
            *DEPARTMENT_MONTH, "monthly_revenue", "rolling_12m_avg", "rolling_3m_avg"
        )
        .orderBy("department", "period")
    )


def forecast_vs_actual(
    ledger: DataFrame, forecasts: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Compare actual revenue with the mean of all raw forecasts, largest absolute error first.

    Both sides are aggregated to one row per series and month before the join, so multiple models
    or runs do not double-count revenue. ``extra_aggs`` are additional SQL aggregates over the
    forecast rows of each series and month.
    """
    forecast_totals = sum_amounts(
        clean_forecasts(forecasts),
        SERIES_MONTH,
        expr("count(forecast) AS forecasts"),
        *(expr(agg_sql).alias(name) for name, agg_sql in extra_aggs.items()),
        forecast_sum="forecast",
    )
    report = (
        monthly_actuals(ledger)
        .join(forecast_totals.hint("merge"), list(SERIES_MONTH))
        .withColumn("actual_sum", multiply_by_count("$actual_revenue", "forecasts"))
        .withColumn("error_sum", exact_expr("$actual_sum - $forecast_sum"))
        .select(
            *SERIES_MONTH,
            _round_to_cents("$actual_revenue", "actual"),
            divide_by_count("$forecast_sum", "forecasts", ties=RoundingMode.AWAY).alias(
                "forecast"
            ),
            divide_by_count("$error_sum", "forecasts", ties=RoundingMode.AWAY).alias(
                "forecast_error"
            ),
            percent_or_null("$error_sum", "$forecast_sum").alias("forecast_error_pct"),
            *extra_aggs,
        )
    )
    return cast_to_doubles(report).orderBy(
        F.abs("forecast_error").desc(), *SERIES_MONTH
    )


def compute_z_scores(ledger: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Compute within-department z-scores and anomaly flags for cells with a non-null department."""
    return _label_anomalies(
        with_z_score(ledger, build_department_baseline(ledger)), threshold
    )


def top_anomalies(
    ledger: DataFrame, count: int = 20, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the top ``count`` cells by absolute within-department z-score, flagged or not."""
    scored = with_z_score(ledger, build_department_baseline(ledger))
    sort_cols = [F.abs("z").desc_nulls_last(), *map(asc_nulls_last, PRODUCT_MONTH)]
    return _label_anomalies(scored.orderBy(*sort_cols).limit(count), threshold)


def _label_anomalies(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        *PRODUCT_MONTH,
        expr("round(double(actual_revenue), 2) AS actual_revenue"),
        expr("round(z, 3) AS z_score"),
        expr(f"IF(abs(z) > {threshold}D, 'ANOMALY', 'NORMAL') AS anomaly_flag"),
    )


def _round_to_cents(formula: str, alias: str) -> Column:
    return round_to_cents(formula, RoundingMode.AWAY).alias(alias)
