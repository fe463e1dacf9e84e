"""Shared DuckDB SQL fragments that define expected query results independently of Spark.

Rounding uses integer arithmetic, so it shares no floating-point approximations with the library.
"""


def month(period: str) -> str:
    """Return SQL that parses a period to the first day of its month, or null if invalid."""
    is_valid = f"regexp_full_match({period}, '(19|20|21)[0-9][0-9]-(0?[1-9]|1[012])')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({period} || '-01' AS DATE) END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a string or double as a decimal, or null if invalid."""
    text = f"CAST({expr} AS VARCHAR)"
    is_numeric = f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST(trim({text}) AS DECIMAL(28,10)) END"


def to_double(expr: str) -> str:
    """Return SQL that casts a decimal to the nearest double."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


def divide(
    numerator: str, denominator: str = "1", places: int = 2, ties: str = "even"
) -> str:
    """Return SQL for ``numerator / denominator`` as a decimal, or null for a zero denominator.

    ``ties`` sets the rounding mode: half to ``even`` or half ``away`` from zero.
    """
    doubled_numerator = (
        f"2 * {10**places} * CAST(abs({numerator}) * 10000000000 AS HUGEINT)"
    )
    scaled_denominator = f"nullif(CAST(abs(CAST({denominator} AS DECIMAL(38,10))) * 10000000000 AS HUGEINT), 0)"
    quotient = (
        f"({doubled_numerator} + {scaled_denominator}) // (2 * {scaled_denominator})"
    )
    if ties == "even":
        quotient += f" - CAST(({doubled_numerator}) % (4 * {scaled_denominator}) = {scaled_denominator} AS INTEGER)"
    scale_factor = f"{10**-places:.{places}f}"
    return f"(CAST(sign({numerator}) * sign({denominator}) * ({quotient}) AS DECIMAL(24,0)) * {scale_factor})"


def round_to_cents(amount: str, ties: str = "even") -> str:
    """Return SQL that rounds an amount to two decimal places and casts it to a double."""
    return to_double(divide(amount, ties=ties))


def percent_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for a decimal percentage rounded half to even, or 0 for a zero denominator."""
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE {divide(f'100 * ({numerator})', denominator)} END"


def percent_or_null(
    numerator: str, denominator: str, places: int = 2, ties: str = "away"
) -> str:
    """Return SQL for a percentage as a double, or null for a zero denominator."""
    return to_double(divide(f"100 * ({numerator})", denominator, places, ties))


def threshold_flag(
    percent: str, threshold: str = "10", labels: tuple = ("OVER", "UNDER", "OK")
) -> str:
    """Return SQL that labels a percentage as above, below or within +/- ``threshold``."""
    over, under, within = labels
    return f"""CASE WHEN {percent} > {threshold} THEN '{over}'
                    WHEN {percent} < -{threshold} THEN '{under}' ELSE '{within}' END"""


def trailing_mean(expr: str, window_size: int, ties: str = "even") -> str:
    """Return SQL for the rounded mean of the last ``window_size`` rows in the ``series`` window."""
    frame = f"OVER (series ROWS {window_size - 1} PRECEDING)"
    return to_double(
        divide(f"(sum({expr}) {frame})", f"(count({expr}) {frame})", ties=ties)
    )


def trailing_features(expr: str) -> str:
    """Return SQL for the rolling mean and lag columns over the ``series`` window."""
    return f"""
        {trailing_mean(expr, 3)} AS rolling_3m_avg,
        {trailing_mean(expr, 12)} AS rolling_12m_avg,
        {to_double(f"lag({expr}, 1) OVER series")} AS lag_1m,
        {to_double(f"lag({expr}, 12) OVER series")} AS lag_12m"""


LINE_FLAGS = ("over_budget", "under_budget", "on_track")

SEASONAL_FEATURES = """
    sin(2 * pi() * month(period) / 12) AS month_sin,
    cos(2 * pi() * month(period) / 12) AS month_cos,
    CAST(quarter(period) = 4 AS INTEGER) AS is_q4"""

PERIOD_INDEX = """
    CAST(12 * (year(period) - min(year(period)) OVER ()) + month(period) AS INTEGER)
        AS period_index"""

BUDGET_STATUS = """
    CASE WHEN actual > 1.05 * budget THEN 'OVER BUDGET'
         WHEN actual < 0.95 * budget THEN 'UNDER BUDGET' ELSE 'ON TRACK' END"""

LINES = f"""
lines AS (
    SELECT line_id, {month("period")} AS period, department, region, product_line,
           coalesce({parse_decimal("actual_revenue")}, 0) AS actual,
           coalesce({parse_decimal("budget_revenue")}, actual) AS budget,
           {parse_decimal("prior_year_revenue")} AS prior_year,
           CAST(coalesce({parse_decimal("cost")}, 0.65 * actual) AS DECIMAL(28,10)) AS cost,
           transactions, memo
    FROM revenue_ledger
    WHERE {month("period")} IS NOT NULL)"""

POSTINGS = f"""
postings AS (
    SELECT {month("period")} AS period, department, region, product_line,
           {parse_decimal("actual_revenue")} AS booked, coalesce(booked, 0) AS actual,
           {parse_decimal("cost")} AS cost, transactions, loaded_at
    FROM revenue_actuals
    WHERE {month("period")} IS NOT NULL)"""

BUDGETS = f"""
plans AS (
    SELECT {month("period")} AS period, department, region, product_line,
           {parse_decimal("budget_revenue")} AS budget
    FROM revenue_budget
    WHERE {month("period")} IS NOT NULL)"""

PUBLISHED_FORECASTS = f"""
published AS (
    SELECT {month("forecast_period")} AS period, department, region, forecast_period, model,
           issued_at, {parse_decimal("forecast")} AS forecast,
           {parse_decimal("lower_bound")} AS lower_bound, {parse_decimal("upper_bound")} AS upper_bound
    FROM revenue_forecasts
    WHERE {month("forecast_period")} IS NOT NULL)"""

SERIES_MONTHS = f"""{POSTINGS},
series_months AS (
    SELECT period, department, region, sum(actual) AS actual
    FROM postings
    WHERE department IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL)"""

CELLS = f"""{POSTINGS}, {BUDGETS},
booked_cells AS (
    SELECT period, department, region, product_line, sum(actual) AS actual,
           CAST(coalesce(sum(cost), 0.65 * sum(actual)) AS DECIMAL(38,10)) AS cost,
           CAST(sum(transactions) AS BIGINT) AS transactions
    FROM postings GROUP BY ALL),
planned_cells AS (
    SELECT period, department, region, product_line, sum(budget) AS budget
    FROM plans GROUP BY ALL),
year_before AS (
    SELECT CAST(period + INTERVAL 1 YEAR AS DATE) AS period, department, region, product_line,
           actual AS prior_year
    FROM booked_cells),
cells AS (
    SELECT * REPLACE (coalesce(budget, actual) AS budget)
    FROM booked_cells
    LEFT JOIN planned_cells USING (period, department, region, product_line)
    LEFT JOIN year_before USING (period, department, region, product_line))"""


def variance_report(table: str) -> str:
    """Return SQL for the budget variance report on a table of ``actual`` and ``budget`` totals."""
    return f"""
    SELECT period, department,
           {to_double("actual")} AS actual_revenue, {to_double("budget")} AS budget_revenue,
           {to_double("gap")} AS variance_amt,
           {to_double(percent_or_zero("gap", "budget"))} AS variance_pct,
           {threshold_flag("variance_pct")} AS flag
    FROM (SELECT *, {divide("actual - budget")} AS gap FROM {table})"""


def with_forecast_accuracy(table: str) -> str:
    """Return a subquery that adds error and accuracy columns from ``actual`` and ``forecast``."""
    return f"""(
    SELECT *, {to_double("gap")} AS forecast_error,
           {to_double(percent_or_zero("gap", "forecast"))} AS forecast_error_pct,
           CASE WHEN abs(forecast_error_pct) <= 5 THEN 'ACCURATE'
                WHEN abs(forecast_error_pct) <= 15 THEN 'ACCEPTABLE'
                ELSE 'INACCURATE' END AS accuracy_flag
    FROM (SELECT *, {divide("actual - forecast")} AS gap FROM {table}))"""


def department_statistics(table: str) -> str:
    """Return a subquery for the mean and sample standard deviation of ``actual`` per department.

    The standard deviation is null when all of a department's values are equal.
    """
    return f"""(
    SELECT department, avg({to_double("actual")}) AS mean,
           CASE WHEN min(actual) < max(actual) THEN stddev_samp({to_double("actual")}) END AS deviation
    FROM {table} GROUP BY department)"""
