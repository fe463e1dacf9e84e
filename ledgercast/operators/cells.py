"""Build the warehouse ledger, with actual, budget and prior-year revenue in one row per cell.

A cell is one combination of month, department, region and product line. Null keys also form
cells, but never match across tables or years. The inputs are unioned and aggregated instead of
joined: this needs one shuffle and no sort, and duplicate postings cause neither join fan-out nor
task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, first, isnull, lit, when

from ledgercast.columns import (
    PRODUCT_MONTH,
    DEPARTMENT_MONTH,
    LEDGER_AMOUNTS,
    PRODUCT_KEYS,
)
from ledgercast.functions.money import cast_to_doubles, double_sql, sum_amounts
from ledgercast.functions.periods import month_number
from ledgercast.operators.cleaning import (
    COST_RATIO,
    clean_budget,
    filter_valid_periods,
    has_non_null_keys,
    require_columns,
    with_filled_amounts,
    with_typed_amounts,
)
from ledgercast.operators.features import with_line_metrics
from ledgercast.operators.relational import union_by_name
from ledgercast.operators.skew import sum_by_series

BOOKED_VALUES = ("actual_revenue", "cost", "transactions")


def booked_cells(actuals: DataFrame) -> DataFrame:
    """Sum raw actuals per cell as exact amounts; a measure with only nulls stays null."""
    return _sum_cells(_prepare_actuals(actuals))


def build_budgeted_cells(
    actuals: DataFrame,
    budget: DataFrame,
    with_prior_year: bool = False,
    cost_ratio: float = COST_RATIO,
) -> DataFrame:
    """Sum raw actuals per cell as exact amounts, add the budget and fill missing values.

    ``prior_year_revenue`` is the actual for the same keys twelve calendar months earlier, or
    null if that cell does not exist.
    """
    postings_df = _prepare_actuals(actuals).withColumn("booked", lit(True))
    combined_df = union_by_name(
        postings_df, _prepare_budget(budget).where(has_non_null_keys(PRODUCT_KEYS))
    )
    cells_df = _sum_cells(combined_df, expr("any(booked) AS booked"))
    cells_df = with_filled_amounts(cells_df.where("booked").drop("booked"), cost_ratio)
    if not with_prior_year:
        return cells_df
    masked_prior_year = when(has_non_null_keys(PRODUCT_KEYS), col("prior_year_revenue"))
    return join_prior_year(cells_df, PRODUCT_KEYS).withColumn(
        "prior_year_revenue", masked_prior_year
    )


def warehouse_ledger(
    actuals: DataFrame, budget: DataFrame, cost_ratio: float = COST_RATIO
) -> DataFrame:
    """Build the source table for KPI reports: budgeted cells with prior year, margin and flag."""
    cells_df = build_budgeted_cells(
        actuals, budget, with_prior_year=True, cost_ratio=cost_ratio
    )
    return cast_to_doubles(with_line_metrics(cells_df)).selectExpr(
        "period",
        "year(period) AS year",
        *PRODUCT_KEYS,
        *LEDGER_AMOUNTS,
        "transactions",
        "variance_pct_budget",
        "gross_margin_pct",
        "budget_flag",
    )


def reconcile_budget(actuals: DataFrame, budget: DataFrame) -> DataFrame:
    """Count and sum the matched, actuals-only and budget-only cells per month and department."""
    combined_df = union_by_name(
        _prepare_actuals(actuals).selectExpr(
            *PRODUCT_MONTH, "coalesce(actual_revenue, 0) AS actual"
        ),
        _prepare_budget(budget).selectExpr(
            *PRODUCT_MONTH, "coalesce(budget_revenue, 0) AS budget"
        ),
    )
    flagged_df = combined_df.withColumn(
        "unmatched", ~has_non_null_keys(PRODUCT_KEYS) & isnull("actual")
    )
    cells_df = sum_amounts(
        flagged_df, [*PRODUCT_MONTH, "unmatched"], actual="actual", budget="budget"
    )
    status_conditions = {
        "matched": "actual IS NOT NULL AND budget IS NOT NULL",
        "unbudgeted": "budget IS NULL",
        "unbooked": "actual IS NULL",
    }

    def sum_for_status(status: str, amount_col: str) -> Column:
        sum_sql = double_sql(
            f"sum(${amount_col}) FILTER (WHERE {status_conditions[status]})"
        )
        return expr(f"coalesce({sum_sql}, 0) AS {status}_{amount_col}")

    return cells_df.groupBy(*DEPARTMENT_MONTH).agg(
        *[
            expr(f"count_if({condition}) AS {status}_keys")
            for status, condition in status_conditions.items()
        ],
        sum_for_status("matched", "actual"),
        sum_for_status("matched", "budget"),
        sum_for_status("unbudgeted", "actual"),
        sum_for_status("unbooked", "budget"),
    )


def sum_budget_by_department(budget: DataFrame) -> DataFrame:
    """Sum the raw budget per month and department as exact amounts; null if all values are null."""
    cleaned_df = clean_budget(require_columns(budget, DEPARTMENT_MONTH))
    return sum_amounts(cleaned_df, DEPARTMENT_MONTH, budget_revenue="budget_revenue")


def join_budget(totals_df: DataFrame, budget_df: DataFrame) -> DataFrame:
    """Left-join budgets to monthly department totals; a missing budget defaults to the actual."""
    return with_filled_amounts(
        totals_df.join(budget_df, list(DEPARTMENT_MONTH), "left")
    )


def join_prior_year(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prior_year_revenue`` to totals of one row per month and ``keys``."""
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(month_number("period")).rangeBetween(-12, -12)
    )
    return totals_df.withColumn(
        "prior_year_revenue", first("actual_revenue").over(prior_year_window)
    )


def _prepare_actuals(actuals: DataFrame) -> DataFrame:
    columns = (*PRODUCT_MONTH, *BOOKED_VALUES)
    return with_typed_amounts(
        filter_valid_periods(require_columns(actuals, columns).selectExpr(*columns))
    )


def _prepare_budget(budget: DataFrame) -> DataFrame:
    columns = (*PRODUCT_MONTH, "budget_revenue")
    return clean_budget(require_columns(budget, columns).selectExpr(*columns))


def _sum_cells(postings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    amount_cols = {name: name for name in LEDGER_AMOUNTS if name in postings_df.columns}
    transactions_agg = expr("sum(transactions) AS transactions")

    def aggregate_cells(df: DataFrame) -> DataFrame:
        return sum_amounts(
            df, PRODUCT_MONTH, transactions_agg, *extra_aggs, **amount_cols
        )

    return sum_by_series(postings_df, PRODUCT_KEYS, aggregate_cells)
