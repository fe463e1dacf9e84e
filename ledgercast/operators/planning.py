"""Budget planning views: year-to-date totals, variance drivers, dashboard rollups and outlook."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number, when, year

from ledgercast.columns import (
    PRODUCT_MONTH,
    DEPARTMENT_MONTH,
    PRODUCT_KEYS,
    SERIES_MONTH,
)
from ledgercast.functions.labels import (
    BUDGET_STATUSES,
    REPORT_THRESHOLD_PCT,
    budget_status,
    report_flag,
)
from ledgercast.functions.money import (
    exact_expr,
    cast_to_doubles,
    cast_to_exact,
    double_sql,
    percent_or_null,
    percent_or_zero,
    divide_by_count,
    round_to_cents,
    sum_amounts,
    multiply_by_count,
    unrounded_percent,
)
from ledgercast.functions.periods import LAST_YEAR
from ledgercast.operators.cleaning import (
    clean_budget,
    clean_forecasts,
    clean_lines,
    has_non_null_keys,
    filter_year_range,
)
from ledgercast.operators.kpi import ACTUAL_AND_BUDGET
from ledgercast.operators.relational import get_latest_per_key, union_by_name
from ledgercast.runtime import materialize


def compute_year_to_date(ledger: DataFrame) -> DataFrame:
    """Compute running totals of actual and budget revenue by department and calendar year."""
    ytd_window_sql = "OVER (PARTITION BY department, year ORDER BY period)"
    running_totals = {
        f"ytd_{name}": exact_expr(f"sum(${name}) {ytd_window_sql}")
        for name in ACTUAL_AND_BUDGET
    }
    return cast_to_doubles(
        sum_amounts(ledger, ["department", "period"], **ACTUAL_AND_BUDGET)
        .withColumn("year", year("period"))
        .withColumns(running_totals)
        .withColumn(
            "ytd_variance_pct",
            percent_or_null("$ytd_actual - $ytd_budget", "$ytd_budget"),
        )
        .drop("year")
    )


def variance_drivers(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cells driving the variance of each off-budget department and month.

    Only cells whose variance has the same sign as the department's qualify. Spark applies the rank
    limit before and after the shuffle, so each task shuffles only a few rows per department and
    month, regardless of department size.
    """
    over_status, under_status, _ = BUDGET_STATUSES
    amount_cols = ACTUAL_AND_BUDGET.values()
    department_rows = ledger.where("department IS NOT NULL").select(
        *PRODUCT_MONTH, *amount_cols
    )
    ledger = materialize(cast_to_exact(department_rows, *amount_cols))
    department_variances = sum_amounts(
        ledger, DEPARTMENT_MONTH, **ACTUAL_AND_BUDGET
    ).select(
        *DEPARTMENT_MONTH,
        budget_status("actual", "budget").alias("budget_status"),
        expr(double_sql("$actual - $budget")).alias("department_variance"),
    )
    join_keys = [*DEPARTMENT_MONTH, "budget_status"]
    rank_window = Window.partitionBy(*join_keys).orderBy(
        F.abs("cell_variance").desc(),
        asc_nulls_last("region"),
        asc_nulls_last("product_line"),
    )
    top_drivers = (
        ledger.withColumn(
            "cell_variance", expr(double_sql("$actual_revenue - $budget_revenue"))
        )
        .where("cell_variance != 0")
        .withColumn(
            "budget_status",
            expr(f"IF(cell_variance > 0, '{over_status}', '{under_status}')"),
        )
        .withColumn("driver_rank", row_number().over(rank_window))
        .where(f"driver_rank <= {top_n}")
    )
    return top_drivers.join(department_variances, join_keys).select(
        *DEPARTMENT_MONTH,
        "driver_rank",
        "region",
        "product_line",
        "budget_status",
        "department_variance",
        "cell_variance",
    )


def dashboard_rollup(ledger: DataFrame) -> DataFrame:
    """Sum yearly actuals and budget for all grouping sets of department, region and product line.

    Rolled-up dimensions are null. The ``rollup_level`` bitmask distinguishes them from null keys:
    4 for department, 2 for region and 1 for product line. Rows are pre-aggregated by year before
    being expanded into the eight grouping sets.
    """
    yearly_totals = sum_amounts(
        ledger.withColumn("year", year("period")),
        ["year", *PRODUCT_KEYS],
        expr("count(*) AS cells"),
        **ACTUAL_AND_BUDGET,
    )
    subset_sizes = range(len(PRODUCT_KEYS) + 1)
    grouping_sets = [
        ["year", *dims]
        for size in subset_sizes
        for dims in combinations(PRODUCT_KEYS, size)
    ]
    totals = yearly_totals.groupingSets(grouping_sets, "year", *PRODUCT_KEYS).agg(
        expr("int(grouping_id()) AS rollup_level"),
        expr("sum(cells) AS cells"),
        exact_expr("sum($actual)").alias("total_actual"),
        exact_expr("sum($budget)").alias("total_budget"),
    )
    variance_pct = unrounded_percent("$total_actual - $total_budget", "$total_budget")
    output_cols = [
        "year",
        "rollup_level",
        *PRODUCT_KEYS,
        "cells",
        "total_actual",
        "total_budget",
    ]
    return cast_to_doubles(
        totals.select(*output_cols, variance_pct.alias("variance_pct"))
    )


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Decompose year-over-year revenue change per cell and aggregate it by department and month.

    For a cell with transactions in both years, ``volume_effect`` is the change in transaction count
    times prior-year revenue per transaction, and ``price_effect`` is the remaining change. Cells
    present in only one year count as ``new_revenue`` or ``lost_revenue`` (negative). The change in
    cells with no transaction counts or with a null key is ``unexplained``. These five components
    reconcile prior-year revenue exactly to actual revenue.

    The output has a row for every booked department and month, including a null department. Those
    booked only in the prior year are also included, up to the latest period in the input.
    """
    latest_period = lines.selectExpr("max(period)").first()[0]
    current_and_prior = union_by_name(
        lines.selectExpr(
            *PRODUCT_MONTH, "actual_revenue AS now", "transactions AS units_now"
        ),
        lines.selectExpr(
            "add_months(period, 12) AS period",
            *PRODUCT_KEYS,
            "actual_revenue AS before",
            "transactions AS units_before",
        ).where(col("period") <= latest_period),
    )
    yoy_totals = sum_amounts(
        current_and_prior,
        PRODUCT_MONTH,
        expr("IF(sum(units_now) > 0, sum(units_now), NULL) AS units_now"),
        expr("IF(sum(units_before) > 0, sum(units_before), NULL) AS units_before"),
        now="now",
        before="before",
    )
    volume_effects = (
        yoy_totals.withColumn("named", has_non_null_keys(PRODUCT_KEYS))
        .withColumn("added", multiply_by_count("$before", "units_now - units_before"))
        .withColumn(
            "volume", when(col("named"), divide_by_count("$added", "units_before"))
        )
    )
    change_formula = "coalesce($now, 0) - coalesce($before, 0)"
    bridge_formulas = {
        "prior_year_revenue": "$before",
        "volume_effect": "$volume",
        "price_effect": "$now - $before - $volume",
        "new_revenue": "IF(named AND before IS NULL, $now, 0)",
        "lost_revenue": "IF(named AND now IS NULL, -$before, 0)",
        "unexplained": f"IF(named, IF(volume IS NULL, $now - $before, 0), {change_formula})",
        "actual_revenue": "$now",
    }
    agg_exprs = [
        expr(double_sql(f"coalesce(sum({formula}), 0)")).alias(name)
        for name, formula in bridge_formulas.items()
    ]
    return (
        cast_to_exact(volume_effects, "volume")
        .groupBy(*DEPARTMENT_MONTH)
        .agg(*agg_exprs)
    )


def compute_expected_variance(
    forecasts: DataFrame,
    budget: DataFrame,
    as_of: date,
    threshold_pct: float = REPORT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the variance between the latest forecasts and budget for each month after ``as_of``.

    Only series that have both a forecast and a budget are compared; ``covered_pct`` is their
    share of the department's budget for the month.
    """
    consensus = compute_consensus_forecasts(
        filter_year_range(forecasts, as_of.year, LAST_YEAR, "forecast_period")
    )
    cleaned_budget = clean_budget(filter_year_range(budget, as_of.year, LAST_YEAR))
    budget_and_forecasts = union_by_name(
        consensus, cleaned_budget.select(*SERIES_MONTH, "budget_revenue")
    )
    series_totals = sum_amounts(
        budget_and_forecasts.where(f"period > DATE '{as_of}'"),
        SERIES_MONTH,
        forecast="forecast",
        planned="budget_revenue",
    )
    department_totals = series_totals.groupBy(*DEPARTMENT_MONTH).agg(
        exact_expr("sum(IF(planned IS NULL, NULL, $forecast))").alias("forecast"),
        exact_expr("sum(IF(forecast IS NULL, NULL, $planned))").alias("budget"),
        exact_expr("sum($planned)").alias("whole_budget"),
    )
    return cast_to_doubles(
        department_totals.where("budget IS NOT NULL")
        .withColumn("forecast", round_to_cents("$forecast"))
        .withColumn("covered_pct", percent_or_zero("$budget", "$whole_budget"))
        .withColumn("variance_pct", percent_or_zero("$forecast - $budget", "$budget"))
        .withColumn("flag", report_flag("variance_pct", threshold_pct))
        .drop("whole_budget")
    )


def compute_consensus_forecasts(forecasts: DataFrame) -> DataFrame:
    """Average the latest non-null forecast from each model, per series and month."""
    valid_forecasts = clean_forecasts(forecasts).where("forecast IS NOT NULL")
    dedup_keys = [*SERIES_MONTH, "model"]
    latest = get_latest_per_key(
        valid_forecasts.select(*dedup_keys, "issued_at", "forecast"),
        dedup_keys,
        ["issued_at"],
    )
    grouped = cast_to_exact(latest, "forecast").groupBy(*SERIES_MONTH)
    return grouped.agg(exact_expr("avg($forecast)").alias("forecast"))


def year_end_outlook(
    actuals: DataFrame, budget: DataFrame, forecasts: DataFrame, as_of: date
) -> DataFrame:
    """Compare each department's actuals through ``as_of`` plus later forecasts with annual budget.

    A series without forecasts contributes nothing for the remaining months. The three raw inputs
    are filtered to the year, unioned and aggregated, which takes one shuffle and no outer join.
    """
    is_closed_month = f"month(period) <= {as_of.month}"
    lines = clean_lines(filter_year_range(actuals, as_of.year))
    consensus = compute_consensus_forecasts(
        filter_year_range(forecasts, as_of.year, source="forecast_period")
    )
    combined = union_by_name(
        lines.where(is_closed_month).select("department", "actual_revenue"),
        clean_budget(filter_year_range(budget, as_of.year)).select(
            "department", "budget_revenue"
        ),
        consensus.where(f"NOT {is_closed_month}").select("department", "forecast"),
    )
    totals = sum_amounts(
        combined.where("department IS NOT NULL"),
        ["department"],
        expr("count(forecast) AS forecast_months"),
        **ACTUAL_AND_BUDGET,
        remaining="forecast",
    ).select(
        "department",
        exact_expr("coalesce($actual, 0)").alias("booked"),
        exact_expr("coalesce($remaining, 0)").alias("remaining_forecast"),
        "forecast_months",
        exact_expr("coalesce($actual, 0) + coalesce($remaining, 0)").alias("outlook"),
        exact_expr("coalesce($budget, 0)").alias("annual_budget"),
    )
    variance_pct = unrounded_percent("$outlook - $annual_budget", "$annual_budget")
    return cast_to_doubles(totals.withColumn("variance_pct", variance_pct))
