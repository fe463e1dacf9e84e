"""DuckDB reference SQL for the queries in ``intake``."""

from ledgercast.queries.shared_sql import (
    LINE_FLAGS,
    LINES,
    PERIOD_INDEX,
    POSTINGS,
    SEASONAL_FEATURES,
    SERIES_MONTHS,
    parse_decimal,
    to_double,
    threshold_flag,
    month,
    percent_or_zero,
    trailing_features,
    trailing_mean,
)

_CLEAN_COLUMNS = f"""
    line_id, period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
    department, region, product_line,
    {to_double("actual")} AS actual_revenue, {to_double("budget")} AS budget_revenue,
    {to_double("prior_year")} AS prior_year_revenue, {to_double("cost")} AS cost, transactions, memo"""

CLEANED_LEDGER = f"WITH {LINES} SELECT {_CLEAN_COLUMNS} FROM lines"

PREPARED_LEDGER = f"""
WITH {LINES},
features AS (
    SELECT line_id, {trailing_features("actual")}
    FROM lines
    WHERE department IS NOT NULL AND region IS NOT NULL
    WINDOW series AS (PARTITION BY department, region ORDER BY period, line_id))
SELECT {_CLEAN_COLUMNS},
       {to_double("actual - budget")} AS variance_vs_budget,
       {to_double(percent_or_zero("actual - budget", "budget"))} AS variance_pct_budget,
       {threshold_flag("variance_pct_budget", "5", LINE_FLAGS)} AS budget_flag,
       {to_double("actual - prior_year")} AS variance_vs_prior_year,
       {to_double(percent_or_zero("actual - prior_year", "prior_year"))} AS yoy_growth_pct,
       {to_double("actual - cost")} AS gross_margin,
       {to_double(percent_or_zero("actual - cost", "actual"))} AS gross_margin_pct,
       CAST(quarter(period) AS INTEGER) AS quarter, {SEASONAL_FEATURES}, {PERIOD_INDEX},
       rolling_3m_avg, rolling_12m_avg, lag_1m, lag_12m
FROM lines LEFT JOIN features USING (line_id)"""

_RAW_CELLS = f"""
raw_cells AS (
    SELECT line_id, department, {month("period")} AS first_day,
           unnest(['period', 'year', 'month', 'department', 'region', 'actual_revenue',
                   'budget_revenue', 'prior_year_revenue', 'cost']) AS column_name,
           unnest([period, CAST(year AS VARCHAR), CAST(month AS VARCHAR), department, region,
                   actual_revenue, budget_revenue, prior_year_revenue, cost]) AS raw_value
    FROM revenue_ledger),
checked AS (
    SELECT *, CASE
        WHEN column_name = 'period' THEN first_day IS NOT NULL
        WHEN column_name = 'year' THEN raw_value = CAST(year(first_day) AS VARCHAR)
        WHEN column_name = 'month' THEN raw_value = CAST(month(first_day) AS VARCHAR)
        WHEN column_name IN ('department', 'region') THEN raw_value IS NOT NULL
        ELSE {parse_decimal("raw_value")} IS NOT NULL END AS usable
    FROM raw_cells)"""

NULL_AUDIT = f"""
WITH {_RAW_CELLS}
SELECT column_name,
       column_name IN ('period', 'department', 'region', 'actual_revenue') AS required,
       count(*) FILTER (raw_value IS NULL) AS null_cells,
       count(raw_value) FILTER (NOT usable) AS unreadable_cells,
       count(first_day) FILTER (
           NOT usable AND column_name IN ('department', 'region', 'prior_year_revenue')
       ) AS nulls_left
FROM checked
WHERE column_name NOT IN ('year', 'month')
GROUP BY column_name"""

BAD_VALUES = f"""
WITH {_RAW_CELLS}
SELECT line_id, column_name, department, raw_value,
       CASE WHEN column_name = 'period' THEN 'set_aside'
            WHEN column_name IN ('year', 'month') THEN 'overwritten'
            WHEN column_name = 'prior_year_revenue' THEN 'nulled'
            ELSE 'filled' END AS outcome
FROM checked
WHERE CASE WHEN first_day IS NULL THEN column_name = 'period'
           ELSE raw_value IS NOT NULL AND NOT usable END"""

LEDGER_PROFILE = f"""
WITH {LINES}
SELECT (SELECT count(*) FROM revenue_ledger) AS row_count, count(*) AS valid_rows,
       min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT department) AS departments, count(DISTINCT region) AS regions,
       count(DISTINCT (department, region))
           FILTER (department IS NOT NULL AND region IS NOT NULL) AS series,
       {to_double("coalesce(sum(actual), 0)")} AS total_actual
FROM lines"""

SERIES_GAPS = f"""
WITH {LINES},
months AS (
    SELECT department, region, period, count(*) AS line_count,
           date_diff('month', lag(period) OVER series, period) - 1 AS gap
    FROM lines
    WHERE department IS NOT NULL AND region IS NOT NULL
    GROUP BY department, region, period
    WINDOW series AS (PARTITION BY department, region ORDER BY period))
SELECT department, region, min(period) AS first_period, max(period) AS last_period,
       CAST(sum(line_count) AS BIGINT) AS row_count, count(*) AS months_present,
       date_diff('month', first_period, last_period) + 1 - months_present AS months_missing,
       coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (line_count > 1) AS months_repeated,
       months_missing = 0 AND months_repeated = 0 AS is_regular
FROM months
GROUP BY department, region"""

SEASONALITY = f"""
WITH {POSTINGS},
months AS (SELECT department, period, year(period) AS year, sum(actual) AS actual
           FROM postings GROUP BY ALL),
whole_years AS (SELECT department, year, sum(actual) AS annual
                FROM months GROUP BY ALL HAVING count(*) = 12 AND sum(actual) > 0),
ratios AS (SELECT *, actual / (annual / 12) AS ratio
           FROM months JOIN whole_years USING (department, year))
SELECT department, CAST(month(period) AS INTEGER) AS month, count(*) AS years,
       avg({to_double("actual")}) AS mean_revenue, avg(ratio) AS seasonal_index,
       min(ratio) AS min_index, max(ratio) AS max_index
FROM ratios
GROUP BY ALL"""

SERIES_TOTALS = f"""
WITH {POSTINGS}
SELECT period, department, region, {to_double("sum(actual)")} AS actual_revenue,
       {to_double("sum(coalesce(cost, 0.65 * actual))")} AS cost,
       CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
       count(DISTINCT product_line) AS product_lines, count(*) AS row_count
FROM postings
WHERE department IS NOT NULL AND region IS NOT NULL
GROUP BY period, department, region"""

PRODUCT_LINE_FEATURES = f"""
WITH {POSTINGS},
months AS (
    SELECT period, department, region, product_line, sum(actual) AS actual
    FROM postings
    WHERE department IS NOT NULL AND region IS NOT NULL AND product_line IS NOT NULL
    GROUP BY ALL)
SELECT period, department, region, product_line, {to_double("actual")} AS actual_revenue,
       {PERIOD_INDEX}, {SEASONAL_FEATURES}, {trailing_features("actual")}
FROM months
WINDOW series AS (PARTITION BY department, region, product_line ORDER BY period)"""

CALENDAR_ALIGNED_FEATURES = f"""
WITH {SERIES_MONTHS},
calendar AS (
    SELECT department, region,
           CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE)
               AS period
    FROM series_months GROUP BY department, region)
SELECT department, region, period, actual IS NULL AS is_gap, {to_double("actual")} AS actual_revenue,
       {to_double("lag(actual, 1) OVER series")} AS lag_1m,
       {to_double("lag(actual, 12) OVER series")} AS lag_12m,
       {trailing_mean("actual", 3)} AS rolling_3m_avg,
       {trailing_mean("actual", 12)} AS rolling_12m_avg
FROM calendar LEFT JOIN series_months USING (department, region, period)
WINDOW series AS (PARTITION BY department, region ORDER BY period)"""

ACTUALS_BY_YEAR = f"""
WITH {POSTINGS}
SELECT CAST(year(period) AS INTEGER) AS year, count(*) AS row_count,
       min(period) AS first_period, max(period) AS last_period,
       {to_double("sum(actual)")} AS total_actual,
       {to_double("sum(coalesce(cost, 0.65 * actual))")} AS total_cost,
       CAST(coalesce(sum(transactions), 0) AS BIGINT) AS total_transactions
FROM postings
GROUP BY ALL"""

BOOKING_COMPLETENESS = f"""
WITH {POSTINGS},
delays AS (SELECT *, date_diff('month', period, make_timestamp(epoch_us(loaded_at))) AS delay
           FROM postings)
SELECT period, CAST(greatest(delay - 1, 0) AS INTEGER) AS months_late, count(*) AS row_count,
       {to_double("sum(actual)")} AS actual_revenue,
       100 * sum(count(*)) OVER (PARTITION BY period ORDER BY months_late)
           / sum(count(*)) OVER (PARTITION BY period) AS complete_pct
FROM delays
GROUP BY period, months_late"""

LEDGER_RECONCILIATION = f"""
WITH {LINES}, {SERIES_MONTHS},
ledger_months AS (SELECT period, department, region, sum(actual) AS kept FROM lines
                  WHERE department IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
SELECT department, count(*) FILTER (abs(kept - actual) <= 0.05 * abs(actual)) AS tied_months,
       count(kept + actual) - tied_months AS differing_months,
       count(*) - count(actual) AS ledger_only_months,
       count(*) - count(kept) AS warehouse_only_months,
       {to_double("coalesce(sum(kept) FILTER (actual IS NOT NULL), 0)")} AS ledger_actual,
       {to_double("coalesce(sum(actual) FILTER (kept IS NOT NULL), 0)")} AS warehouse_actual
FROM ledger_months FULL JOIN series_months USING (period, department, region)
GROUP BY department"""

DUPLICATE_POSTINGS = f"""
WITH {POSTINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY period, department, region, product_line, actual,
                                 coalesce(cost, 0.65 * actual), transactions) AS copy
    FROM postings)
SELECT period, department, {to_double("sum(actual)")} AS surplus_revenue,
       count(*) FILTER (copy = 2) AS repeated_postings, count(*) AS surplus_rows
FROM numbered
WHERE copy > 1
GROUP BY period, department"""
