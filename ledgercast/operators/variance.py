"""Variance reports over cleaned ledger lines.

Lines with a null department are excluded. Rounding is half-even to two decimal places.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, row_number

from ledgercast.columns import DEPARTMENT_MONTH
from ledgercast.functions.labels import REPORT_FLAGS, REPORT_THRESHOLD_PCT, report_flag
from ledgercast.functions.money import (
    RoundingMode,
    cast_to_doubles,
    double_sql,
    coalesce_zero,
    percent_or_null,
    percent_or_zero,
    round_to_cents,
    sum_amounts,
    with_variance_columns,
)
from ledgercast.functions.periods import month_number
from ledgercast.operators.cleaning import require_columns
from ledgercast.operators.relational import get_top_n_rows

log = logging.getLogger(__name__)

BUDGET_INPUTS = ("period", "department", "actual_revenue", "budget_revenue")


def aggregate_department_months(lines_df: DataFrame) -> DataFrame:
    """Compute the exact totals per month and department that feed the variance reports.

    ``lines`` is the line count and ``margins`` is the sum of the lines' margin percentages. A total
    is omitted if the ledger lacks its source column, and null prior-year revenue counts as 0.
    """
    df = require_columns(lines_df, BUDGET_INPUTS[:3]).where("department IS NOT NULL")
    if "cost" in df.columns:
        df = with_variance_columns(
            df, "actual_revenue", "cost", "actual_revenue", "margin", "margins"
        )
    if "prior_year_revenue" in df.columns:
        df = df.withColumn(
            "prior_year_revenue", coalesce_zero(df, "prior_year_revenue")
        )
    amount_cols = ("actual_revenue", "budget_revenue", "prior_year_revenue", "margins")
    amounts = {name: name for name in amount_cols if name in df.columns}
    line_count = expr("count(*) AS lines")
    return sum_amounts(df, DEPARTMENT_MONTH, line_count, **amounts)


def compute_budget_variance(
    totals_df: DataFrame, threshold_pct: float = REPORT_THRESHOLD_PCT
) -> DataFrame:
    """Compute budget variance from the output of ``aggregate_department_months``.

    Variances beyond ``threshold_pct`` are flagged. The percentage uses the rounded variance.
    """
    return cast_to_doubles(
        require_columns(totals_df, BUDGET_INPUTS)
        .select(*BUDGET_INPUTS)
        .withColumn("variance_amt", round_to_cents("$actual_revenue - $budget_revenue"))
        .withColumn("variance_pct", percent_or_zero("$variance_amt", "$budget_revenue"))
        .withColumn("flag", report_flag("variance_pct", threshold_pct))
    )


def yoy_variance(totals_df: DataFrame) -> DataFrame:
    """Compute year-over-year variance from the output of ``aggregate_department_months``.

    Uses the reported ``prior_year_revenue``. Without that column, the report is empty but keeps
    its schema.
    """
    if "prior_year_revenue" not in totals_df.columns:
        log.warning(
            "The ledger has no prior_year_revenue, so the year-over-year report is empty"
        )
        totals_df = totals_df.withColumn(
            "prior_year_revenue", col("actual_revenue")
        ).limit(0)
    return cast_to_doubles(
        totals_df.select(*DEPARTMENT_MONTH, "actual_revenue", "prior_year_revenue")
        .withColumn(
            "yoy_variance_amt", round_to_cents("$actual_revenue - $prior_year_revenue")
        )
        .withColumn(
            "yoy_growth_pct",
            percent_or_zero("$yoy_variance_amt", "$prior_year_revenue"),
        )
    )


def executive_summary(totals_df: DataFrame) -> DataFrame:
    """Summarize revenue, budget variance, margin and growth per department.

    Takes the output of ``aggregate_department_months``. The margin is the unweighted mean of the
    line margins, or null if the ledger has no costs. Percentages with a zero denominator are null.
    """
    defaults = {"prior_year_revenue": lit(0), "margins": lit(None)}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in totals_df.columns
    }
    totals_df = sum_amounts(
        require_columns(totals_df, BUDGET_INPUTS).withColumns(missing_cols),
        ["department"],
        expr("sum(lines) AS lines"),
        actual="actual_revenue",
        budget="budget_revenue",
        prior="prior_year_revenue",
        margins="margins",
    ).withColumn("variance", round_to_cents("$actual - $budget"))
    return cast_to_doubles(
        totals_df.select(
            "department",
            round_to_cents("$actual").alias("total_actual"),
            round_to_cents("$budget").alias("total_budget"),
            round_to_cents("$prior").alias("total_prior_year"),
            expr(f"{double_sql('$margins')} / lines AS avg_margin_pct"),
            expr("variance AS budget_variance_amt"),
            percent_or_null("$variance", "$budget", ties=RoundingMode.EVEN).alias(
                "budget_variance_pct"
            ),
            percent_or_null("$actual - $prior", "$prior", ties=RoundingMode.EVEN).alias(
                "yoy_growth_pct"
            ),
        )
    )


def find_budget_exceptions(report_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest flagged budget variance rows, worst shortfall first within a month."""
    order_by = ["period", "variance_pct", "department"]
    return get_top_n_rows(
        report_df.where("flag != 'OK'"), order_by, limit, "exception_no"
    )


def count_flags(
    report_df: DataFrame, thresholds_pct: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Count department-months and distinct departments per threshold and flag.

    Every (threshold, flag) pair gets a row, so dashboards show zeros instead of missing values.
    """
    threshold_flags = [
        (int(threshold), flag) for threshold in thresholds_pct for flag in REPORT_FLAGS
    ]
    flag_cols = {
        f"flag_{t}": report_flag("variance_pct", t) for t, _ in threshold_flags
    }
    per_department_df = (
        report_df.withColumns(flag_cols)
        .groupBy("department")
        .agg(
            *[
                expr(f"count_if(flag_{t} = '{flag}') AS {flag}_{t}")
                for t, flag in threshold_flags
            ]
        )
    )
    count_structs = [
        f"""struct({t} AS threshold_pct, '{flag}' AS flag,
                   coalesce(sum({flag}_{t}), 0) AS department_months,
                   count_if({flag}_{t} > 0) AS departments)"""
        for t, flag in threshold_flags
    ]
    return per_department_df.selectExpr(
        f"array({', '.join(count_structs)}) AS counts"
    ).select(inline("counts"))


def find_off_track_streaks(report_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive calendar months in which a department had the same non-OK flag.

    Uses the gaps-and-islands technique: the month number minus the row number within the
    department and flag is constant across a streak, so it serves as the streak ID.
    """
    department_window = Window.partitionBy("department")
    flag_window = Window.partitionBy("department", "flag").orderBy("period")
    flagged_df = (
        report_df.withColumn("last_period", F.max("period").over(department_window))
        .where("flag != 'OK'")
        .withColumn("streak", month_number("period") - row_number().over(flag_window))
    )
    streaks_df = sum_amounts(
        flagged_df,
        ["department", "flag", "streak"],
        expr("min(period) AS start_period"),
        expr("max(period) AS end_period"),
        expr("int(count(*)) AS months"),
        expr("bool_or(period = last_period) AS ongoing"),
        total_variance="variance_amt",
    )
    return cast_to_doubles(streaks_df).select(
        "department",
        "start_period",
        "end_period",
        "flag",
        "months",
        "total_variance",
        "ongoing",
    )


def build_department_scorecard(
    summary_df: DataFrame,
    budget_df: DataFrame,
    yoy_df: DataFrame,
    anomalies_df: DataFrame,
) -> DataFrame:
    """Combine the four variance reports into one row per department, with its current status."""
    budget_stats_df = budget_df.groupBy("department").agg(
        expr("count(*) AS months"),
        expr("count_if(flag = 'OVER') AS months_over"),
        expr("count_if(flag = 'UNDER') AS months_under"),
        expr("max(period) AS latest_period"),
        expr("max_by(flag, period) AS latest_flag"),
    )
    growth_df = yoy_df.groupBy("department").agg(
        expr("max_by(yoy_growth_pct, period) AS latest_yoy_growth_pct")
    )
    anomaly_counts_df = anomalies_df.groupBy("department").agg(
        expr("count(*) AS unusual_lines")
    )
    return (
        summary_df.select("department", "total_actual", "budget_variance_pct")
        .join(budget_stats_df, "department")
        .join(growth_df, "department", "left")
        .join(anomaly_counts_df, "department", "left")
        .withColumn("off_track", expr("latest_flag != 'OK'"))
        .withColumn("anomalies", expr("coalesce(unusual_lines, 0)"))
        .drop("unusual_lines")
    )
