"""Monthly executive report summarizing monthly, year-to-date and full-year performance."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from ledgercast.columns import DEPARTMENT_MONTH, SERIES_MONTH
from ledgercast.functions.labels import budget_status
from ledgercast.functions.money import (
    RoundingMode,
    exact_expr,
    cast_to_doubles,
    cast_to_exact,
    double_sql,
    percent_or_null,
    round_to_cents,
    sum_amounts,
)
from ledgercast.operators.cleaning import clean_budget, filter_year_range
from ledgercast.operators.planning import compute_consensus_forecasts
from ledgercast.operators.relational import union_by_name


def build_monthly_report(
    ledger: DataFrame, budget: DataFrame, forecasts: DataFrame, as_of: date
) -> DataFrame:
    """Build the ``as_of`` month's report for the company and each department active that year.

    Each row compares the month with budget, the prior month and the same month of the prior year.
    It also includes year-to-date totals and the outlook against the annual budget. The outlook uses
    the latest forecasts for the remaining months, falling back to budget where a series has none.

    The company total (``is_total``) sorts first, followed by departments in ascending order of
    year-to-date variance. Revenue with a null department gets its own row, so the department rows
    reconcile to the total.
    """
    month_sql = f"DATE '{as_of.replace(day=1)}'"
    in_current_year = f"year(period) = {as_of.year}"
    metric_specs = {
        "actual": ("$actual_revenue", f"period = {month_sql}"),
        "budget": ("$budget_revenue", f"period = {month_sql}"),
        "month_cost": ("$cost", f"period = {month_sql}"),
        "month_before": ("$actual_revenue", f"period = add_months({month_sql}, -1)"),
        "year_before": ("$actual_revenue", f"period = add_months({month_sql}, -12)"),
        "ytd_actual": ("$actual_revenue", in_current_year),
        "ytd_budget": ("$budget_revenue", in_current_year),
        "remaining": ("coalesce($forecast, $planned)", f"period > {month_sql}"),
        "annual_budget": ("$planned", in_current_year),
    }
    agg_exprs = [
        exact_expr(f"coalesce(sum({formula}) FILTER (WHERE {condition}), 0)").alias(
            name
        )
        for name, (formula, condition) in metric_specs.items()
    ]
    totals = (
        _union_report_amounts(ledger, budget, forecasts, as_of)
        .rollup("department")
        .agg(
            expr("grouping_id() = 1 AS is_total"),
            expr(f"any({in_current_year}) AS active"),
            *agg_exprs,
        )
        .where("active")
        .withColumn(
            "outlook", round_to_cents("$ytd_actual + $remaining", RoundingMode.AWAY)
        )
        .withColumn("ytd_variance", expr(double_sql("$ytd_actual - $ytd_budget")))
        .orderBy(desc("is_total"), "ytd_variance", "department")
    )

    def pct_change(value_col: str, base_col: str) -> Column:
        return percent_or_null(f"${value_col} - ${base_col}", f"${base_col}")

    report = totals.select(
        expr(f"{month_sql} AS period"),
        "is_total",
        "department",
        "actual",
        "budget",
        pct_change("actual", "budget").alias("variance_pct"),
        budget_status("actual", "budget").alias("budget_status"),
        percent_or_null("$actual - $month_cost", "$actual").alias("margin_pct"),
        pct_change("actual", "month_before").alias("mom_growth_pct"),
        pct_change("actual", "year_before").alias("yoy_growth_pct"),
        "ytd_actual",
        "ytd_budget",
        "ytd_variance",
        "outlook",
        "annual_budget",
        pct_change("outlook", "annual_budget").alias("outlook_variance_pct"),
    )
    return cast_to_doubles(report)


def _union_report_amounts(
    ledger: DataFrame, budget: DataFrame, forecasts: DataFrame, as_of: date
) -> DataFrame:
    """Union the last 13 ledger months with the year's budget and forecast per series and month."""
    amount_cols = ("actual_revenue", "budget_revenue", "cost")
    month_sql = f"DATE '{as_of.replace(day=1)}'"
    actuals = ledger.where(
        f"period BETWEEN add_months({month_sql}, -12) AND {month_sql}"
    )
    forecasts = filter_year_range(forecasts, as_of.year, source="forecast_period")
    budget_and_forecasts = union_by_name(
        clean_budget(filter_year_range(budget, as_of.year)).select(
            *SERIES_MONTH, "budget_revenue"
        ),
        compute_consensus_forecasts(forecasts).where(f"period > {month_sql}"),
    )
    return union_by_name(
        cast_to_exact(actuals, *amount_cols).select(*DEPARTMENT_MONTH, *amount_cols),
        sum_amounts(
            budget_and_forecasts,
            SERIES_MONTH,
            planned="budget_revenue",
            forecast="forecast",
        ),
    )
