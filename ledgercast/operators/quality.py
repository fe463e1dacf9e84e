"""Data quality checks: invalid values, gaps, coverage and revenue distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    inline,
    lag,
    lit,
    month,
    when,
    year,
)

from ledgercast.columns import (
    PRODUCT_MONTH,
    DEPARTMENT_MONTH,
    LEDGER_AMOUNTS,
    PRODUCT_KEYS,
    REQUIRED_COLUMNS,
    SERIES_KEYS,
    SERIES_MONTH,
)
from ledgercast.functions.money import (
    cast_to_doubles,
    cast_to_exact,
    double_sql,
    abs_formula,
    sum_amounts,
    multiply_by_count,
)
from ledgercast.functions.periods import month_number, utc_month_number
from ledgercast.functions.sketches import approx_distinct_count, approx_quantiles
from ledgercast.operators.cleaning import (
    amount_of,
    filter_valid_periods,
    has_non_null_keys,
    has_valid_period,
    require_columns,
    with_typed_amounts,
)
from ledgercast.operators.history import monthly_actuals
from ledgercast.operators.relational import union_by_name

# How cleaning handles an invalid value in each column.
CLEANING_OUTCOMES = {
    "period": "set_aside",
    "year": "overwritten",
    "month": "overwritten",
    "actual_revenue": "filled",
    "budget_revenue": "filled",
    "prior_year_revenue": "nulled",
    "cost": "filled",
}

REVENUE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_null_audit(raw_df: DataFrame) -> DataFrame:
    """Count nulls, unparseable values and nulls left after cleaning per raw ledger column."""

    def null_counts_sql(name: str) -> str:
        parsed_col = name if name in SERIES_KEYS else f"_{name}"
        is_filled = CLEANING_OUTCOMES.get(name) == "filled"
        nulls_left = (
            "0L"
            if is_filled
            else f"count_if(_period IS NOT NULL AND {parsed_col} IS NULL)"
        )
        return f"""struct(
            '{name}' AS column_name,
            {name in REQUIRED_COLUMNS} AS required,
            count_if({name} IS NULL) AS null_cells,
            count_if({name} IS NOT NULL AND {parsed_col} IS NULL) AS unreadable_cells,
            {nulls_left} AS nulls_left)"""

    audited_cols = [
        name for name in raw_df.columns if name in (*REQUIRED_COLUMNS, *LEDGER_AMOUNTS)
    ]
    totals_df = _with_parsed_values(raw_df).selectExpr(
        f"array({', '.join(map(null_counts_sql, audited_cols))}) AS rows"
    )
    return totals_df.select(inline("rows"))


def find_bad_values(raw_df: DataFrame) -> DataFrame:
    """Return each raw ledger value that cleaning rejects or changes, with its outcome.

    A rejected line is reported only for its period. Nulls in other lines are not reported.
    """

    def is_invalid_sql(name: str) -> str:
        if name == "period":
            return "_period IS NULL"
        if name in LEDGER_AMOUNTS:
            is_valid = f"_{name} IS NOT NULL"
        else:
            is_valid = f"try_cast({name} AS INT) <=> {name}(_period)"
        return f"_period IS NOT NULL AND {name} IS NOT NULL AND NOT ({is_valid})"

    def bad_value_sql(name: str) -> str:
        fields = f"'{name}' AS column_name, string({name}) AS raw_value"
        return f"IF({is_invalid_sql(name)}, struct({fields}, '{CLEANING_OUTCOMES[name]}' AS outcome), NULL)"

    bad_value_exprs = ", ".join(
        bad_value_sql(name) for name in CLEANING_OUTCOMES if name in raw_df.columns
    )
    return (
        _with_parsed_values(require_columns(raw_df, ["line_id"]))
        .selectExpr(
            "line_id", "department", f"explode(array({bad_value_exprs})) AS cell"
        )
        .where("cell IS NOT NULL")
        .select(
            "line_id",
            "cell.column_name",
            "department",
            "cell.raw_value",
            "cell.outcome",
        )
    )


def ledger_profile(raw_df: DataFrame) -> DataFrame:
    """Return a one-row profile of a raw ledger.

    The date range, distinct counts and revenue cover only lines with a valid period. Lines are
    pre-aggregated by series, so the distinct counts run over a much smaller table.
    """
    lines_df = _with_parsed_values(raw_df).selectExpr(
        "_period AS period",
        "IF(_period IS NULL, NULL, department) AS department",
        "IF(_period IS NULL, NULL, region) AS region",
        "IF(_period IS NULL, NULL, _actual_revenue) AS actual",
    )
    per_series_df = sum_amounts(
        lines_df,
        SERIES_KEYS,
        expr("count(*) AS lines"),
        expr("count(period) AS valid_lines"),
        expr("min(period) AS first_period"),
        expr("max(period) AS last_period"),
        actual="actual",
    )
    return per_series_df.selectExpr(
        "coalesce(sum(lines), 0) AS row_count",
        "coalesce(sum(valid_lines), 0) AS valid_rows",
        "min(first_period) AS first_period",
        "max(last_period) AS last_period",
        "count(DISTINCT department) AS departments",
        "count(DISTINCT region) AS regions",
        "count(department, region) AS series",
        f"coalesce({double_sql('sum($actual)')}, 0) AS total_actual",
    )


def count_lines_per_month(
    lines_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count ``lines`` per series and month, omitting null keys and months with no lines."""
    return (
        lines_df.where(has_non_null_keys(keys))
        .groupBy(*keys, "period")
        .agg(expr("count(*) AS lines"))
    )


def audit_gaps(lines_df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Report missing and duplicate months per series, which misalign row lags with months."""
    month_index = month_number("period")
    prev_month_index = lag(month_index).over(
        Window.partitionBy(*keys).orderBy("period")
    )
    return (
        count_lines_per_month(lines_df, keys)
        .withColumn("gap", coalesce(month_index - prev_month_index - 1, lit(0)))
        .groupBy(*keys)
        .agg(
            expr("min(period) AS first_period"),
            expr("max(period) AS last_period"),
            expr("sum(lines) AS row_count"),
            expr("count(*) AS months_present"),
            expr("sum(gap) AS months_missing"),
            expr("bigint(max(gap)) AS longest_gap"),
            expr("count_if(lines > 1) AS months_repeated"),
        )
        .withColumn("is_regular", expr("months_missing = 0 AND months_repeated = 0"))
    )


def estimate_active_series(actuals_df: DataFrame) -> DataFrame:
    """Return each month's row count and approximate distinct department and series counts."""
    return (
        filter_valid_periods(actuals_df)
        .groupBy("period")
        .agg(
            expr("count(*) AS row_count"),
            approx_distinct_count(["department"]).alias("departments"),
            approx_distinct_count(SERIES_KEYS).alias("series"),
            approx_distinct_count(PRODUCT_KEYS).alias("product_series"),
        )
    )


def estimate_revenue_quantiles(actuals_df: DataFrame) -> DataFrame:
    """Return the min, max and approximate quantiles of non-null revenue per department."""
    return (
        with_typed_amounts(filter_valid_periods(actuals_df))
        .where("department IS NOT NULL AND actual_revenue IS NOT NULL")
        .groupBy("department")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(actual_revenue) AS min_revenue"),
            *approx_quantiles("actual_revenue", REVENUE_QUANTILES),
            expr("max(actual_revenue) AS max_revenue"),
        )
    )


def profile_seasonality(lines_df: DataFrame) -> DataFrame:
    """Compute the seasonal index per department and calendar month.

    The index is revenue relative to the year's monthly average. Only years with all twelve
    months and a positive total are included.
    """
    year_window = "OVER (PARTITION BY department, year)"
    return (
        monthly_actuals(lines_df, ["department"])
        .repartition("department")
        .withColumn("year", year("period"))
        .withColumn("months", expr(f"count(*) {year_window}"))
        .withColumn("annual", expr(double_sql(f"sum($actual_revenue) {year_window}")))
        .where("months = 12 AND annual > 0")
        .withColumn("ratio", expr(f"12 * {double_sql('$actual_revenue')} / annual"))
        .groupBy("department", month("period").alias("month"))
        .agg(
            expr("count(*) AS years"),
            expr(f"{double_sql('sum($actual_revenue)')} / count(*) AS mean_revenue"),
            expr("avg(ratio) AS seasonal_index"),
            expr("min(ratio) AS min_index"),
            expr("max(ratio) AS max_index"),
        )
    )


def compute_booking_completeness(lines_df: DataFrame) -> DataFrame:
    """Aggregate each month's rows by ``months_late``, with the cumulative percentage loaded.

    A model sees partially loaded recent months as a drop in revenue, so this shows how long to
    wait for late-arriving data. A load in the following month counts as on time.
    """
    months_late = greatest(
        utc_month_number("loaded_at") - month_number("period") - 1, lit(0)
    )
    arrivals_df = sum_amounts(
        lines_df.withColumn("months_late", months_late),
        ["period", "months_late"],
        expr("count(*) AS row_count"),
        actual_revenue="actual_revenue",
    )
    month_window = Window.partitionBy("period")
    loaded_rows = F.sum("row_count")
    complete_pct = (
        100
        * loaded_rows.over(month_window.orderBy("months_late"))
        / loaded_rows.over(month_window)
    )
    return cast_to_doubles(arrivals_df).select(
        "period",
        "months_late",
        "row_count",
        "actual_revenue",
        complete_pct.alias("complete_pct"),
    )


def summarize_duplicate_postings(lines_df: DataFrame) -> DataFrame:
    """Summarize suspected duplicate postings and the revenue they add per month and department.

    Reports do not deduplicate, since a repeated posting can be legitimate. Postings in the same
    product series and month with equal revenue, cost and transactions are suspected duplicates;
    all but the first count as ``surplus``.
    """
    grouped_postings = lines_df.groupBy(
        *PRODUCT_MONTH, "actual_revenue", "cost", "transactions"
    )
    duplicates_df = grouped_postings.agg(expr("count(*) - 1 AS surplus")).where(
        "surplus > 0"
    )
    surplus_revenue = multiply_by_count("$actual_revenue", "surplus")
    totals_df = sum_amounts(
        cast_to_exact(duplicates_df, "actual_revenue").withColumn(
            "added", surplus_revenue
        ),
        DEPARTMENT_MONTH,
        expr("count(*) AS repeated_postings"),
        expr("sum(surplus) AS surplus_rows"),
        surplus_revenue="added",
    )
    return cast_to_doubles(totals_df)


def reconcile_ledger(
    ledger_df: DataFrame, warehouse_df: DataFrame, tolerance_pct: float = 5.0
) -> DataFrame:
    """Reconcile the manual ledger's cleaned lines against the warehouse's, per department.

    The two are compared by series and month. A month is ``tied`` if the ledger is within
    ``tolerance_pct`` of the warehouse. Totals cover only the months present in both sources.
    """
    combined_df = union_by_name(
        ledger_df.selectExpr(*SERIES_MONTH, "actual_revenue AS kept"),
        warehouse_df.selectExpr(*SERIES_MONTH, "actual_revenue AS booked"),
    )
    valid_df = combined_df.where(has_non_null_keys(SERIES_KEYS))
    monthly_df = sum_amounts(valid_df, SERIES_MONTH, kept="kept", booked="booked")
    tolerance_excess = f"{abs_formula('$kept - $booked')} * 100 - {abs_formula('$booked')} * {tolerance_pct}BD"
    within_tolerance = f"{double_sql(tolerance_excess)} <= 0"
    conditions = {
        "tied_months": within_tolerance,
        "differing_months": f"NOT {within_tolerance}",
        "ledger_only_months": "booked IS NULL",
        "warehouse_only_months": "kept IS NULL",
    }
    overlap_filter = "FILTER (WHERE kept IS NOT NULL AND booked IS NOT NULL)"
    return monthly_df.groupBy("department").agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ],
        expr(double_sql(f"coalesce(sum($kept) {overlap_filter}, 0)")).alias(
            "ledger_actual"
        ),
        expr(double_sql(f"coalesce(sum($booked) {overlap_filter}, 0)")).alias(
            "warehouse_actual"
        ),
    )


def _with_parsed_values(raw_df: DataFrame) -> DataFrame:
    """Add ``_``-prefixed columns holding the period and amounts as cleaning parses them."""
    require_columns(raw_df)
    parsed_amounts = {
        f"_{name}": amount_of(raw_df, name)
        for name in LEDGER_AMOUNTS
        if name in raw_df.columns
    }
    month_start = expr("trunc(try_cast(period AS DATE), 'MM')")
    return raw_df.withColumns(
        {"_period": when(has_valid_period(raw_df), month_start), **parsed_amounts}
    )
