"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from ledgercast.queries.dates import AS_OF, THIS_HALF_YEAR
from ledgercast.queries.shared_sql import (
    BUDGET_STATUS,
    CELLS,
    LINE_FLAGS,
    BUDGETS,
    POSTINGS,
    PUBLISHED_FORECASTS,
    SERIES_MONTHS,
    parse_decimal,
    round_to_cents,
    department_statistics,
    divide,
    to_double,
    threshold_flag,
    percent_or_null,
    percent_or_zero,
    trailing_mean,
)

RECENT_ACTUALS = f"""
SELECT period, year, month, department, region, product_line,
       CASE WHEN isfinite(actual_revenue) THEN actual_revenue END AS actual_revenue,
       CASE WHEN isfinite(cost) THEN cost END AS cost, transactions
FROM revenue_actuals
WHERE year >= {AS_OF.year} - 4"""

APPROVED_BUDGET = """
SELECT period, department, region, product_line,
       CASE WHEN isfinite(budget_revenue) THEN budget_revenue END AS budget_revenue
FROM revenue_budget"""

WAREHOUSE_LEDGER = f"""
WITH {CELLS}
SELECT period, CAST(year(period) AS INTEGER) AS year, department, region, product_line,
       {to_double("actual")} AS actual_revenue, {to_double("budget")} AS budget_revenue,
       {to_double("prior_year")} AS prior_year_revenue, {to_double("cost")} AS cost, transactions,
       {to_double(percent_or_zero("actual - budget", "budget"))} AS variance_pct_budget,
       {to_double(percent_or_zero("actual - cost", "actual"))} AS gross_margin_pct,
       {threshold_flag("variance_pct_budget", "5", LINE_FLAGS)} AS budget_flag
FROM cells"""

TABLE_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"""
    SELECT {load_no} AS load_no, '{mode}' AS load_mode, {mode == "fail"} AS refused,
           count(*) AS row_count, count(*) FILTER (lower_bound IS NULL) AS null_bounds,
           {to_double(f"coalesce(sum({parse_decimal('forecast')}), 0)")} AS total_forecast
    FROM revenue_forecasts
    WHERE {load_no} != 2 OR issued_at < TIMESTAMPTZ '{THIS_HALF_YEAR}'"""
    for load_no, mode in enumerate(("replace", "replace", "append", "fail"), start=1)
)

MONTHLY_SUMMARY = f"""
WITH {CELLS},
totals AS (SELECT period, department, sum(actual) AS actual, sum(budget) AS budget,
                  sum(prior_year) AS prior_year FROM cells GROUP BY ALL)
SELECT period, department, {to_double("actual")} AS total_actual, {to_double("budget")} AS total_budget,
       {to_double("prior_year")} AS total_prior_year, {to_double("actual - budget")} AS budget_variance,
       {percent_or_null("actual - budget", "budget")} AS budget_variance_pct,
       {percent_or_null("actual - prior_year", "prior_year")} AS yoy_growth_pct
FROM totals"""

DEPARTMENT_SUMMARY = f"""
WITH {CELLS},
totals AS (SELECT department, sum(actual) AS actual, sum(budget) AS budget, count(*) AS cell_count,
                  sum({percent_or_zero("actual - cost", "actual")}) AS margins
           FROM cells GROUP BY department)
SELECT department, {round_to_cents("actual", "away")} AS total_actual,
       {round_to_cents("budget", "away")} AS total_budget,
       {round_to_cents("actual - budget", "away")} AS total_variance,
       {to_double(divide("margins", "cell_count", 1, "away"))} AS avg_margin_pct,
       {percent_or_null("actual - budget", "budget")} AS budget_attainment_pct
FROM totals"""

REGION_RANK = f"""
WITH {CELLS},
totals AS (SELECT region, sum(actual) AS actual, sum(budget) AS budget,
                  sum(sum(actual)) OVER () AS everything FROM cells GROUP BY region)
SELECT region, {to_double("actual")} AS total_actual, {to_double("budget")} AS total_budget,
       {percent_or_null("actual", "everything", 1)} AS pct_of_total_revenue,
       {percent_or_null("actual - budget", "budget")} AS budget_variance_pct,
       CAST(rank() OVER (ORDER BY actual DESC) AS INTEGER) AS revenue_rank
FROM totals"""

_DEPARTMENT_MONTHS = f"""{CELLS},
months AS (SELECT department, period, sum(actual) AS actual, sum(budget) AS budget
           FROM cells GROUP BY ALL)"""

STATUS_THIS_YEAR = f"""
WITH {_DEPARTMENT_MONTHS}
SELECT department, period, {round_to_cents("actual", "away")} AS actual, {round_to_cents("budget", "away")} AS budget,
       {round_to_cents("actual - budget", "away")} AS variance, {BUDGET_STATUS} AS budget_status
FROM months
WHERE year(period) = {AS_OF.year}"""

ROLLING_TREND = f"""
WITH {POSTINGS},
months AS (SELECT period, department, sum(actual) AS actual FROM postings GROUP BY ALL)
SELECT period, department, {to_double("actual")} AS monthly_revenue,
       {trailing_mean("actual", 12, "away")} AS rolling_12m_avg,
       {trailing_mean("actual", 3, "away")} AS rolling_3m_avg
FROM months
WINDOW series AS (PARTITION BY department ORDER BY period)"""

FORECAST_VS_ACTUAL = f"""
WITH {SERIES_MONTHS}, {PUBLISHED_FORECASTS},
pairs AS (
    SELECT period, department, region, actual, count(forecast) AS forecasts,
           sum(forecast) AS forecast_sum, sum(actual - forecast) AS error_sum
    FROM series_months JOIN published USING (period, department, region)
    GROUP BY period, department, region, actual)
SELECT period, department, region, {round_to_cents("actual", "away")} AS actual,
       {to_double(divide("forecast_sum", "forecasts", ties="away"))} AS forecast,
       {to_double(divide("error_sum", "forecasts", ties="away"))} AS forecast_error,
       {percent_or_null("error_sum", "forecast_sum")} AS forecast_error_pct
FROM pairs"""

CELL_Z_SCORES = f"""
WITH {CELLS},
scored AS (SELECT *, ({to_double("actual")} - mean) / deviation AS z
           FROM booked_cells JOIN {department_statistics("booked_cells")} USING (department))
SELECT period, department, region, product_line, {round_to_cents("actual", "away")} AS actual_revenue,
       round(z, 3) + 0 AS z_score,
       CASE WHEN abs(z) > 2.5 THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM scored"""

TOP_ANOMALIES = f"""{CELL_Z_SCORES}
ORDER BY abs(z) DESC NULLS LAST, period, department, region NULLS LAST, product_line NULLS LAST
LIMIT 20"""

KPI_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS row_count,
           {to_double(f"coalesce(sum({parse_decimal(column)}), 0)")} AS total_actual
    FROM ({sql})"""
    for report, sql, column in (
        ("kpi_monthly_summary", MONTHLY_SUMMARY, "total_actual"),
        ("kpi_department_summary", DEPARTMENT_SUMMARY, "total_actual"),
        ("kpi_region_rank", REGION_RANK, "total_actual"),
        ("kpi_budget_status", STATUS_THIS_YEAR, "actual"),
        ("kpi_rolling_trend", ROLLING_TREND, "monthly_revenue"),
        ("kpi_forecast_vs_actual", FORECAST_VS_ACTUAL, "actual"),
        ("kpi_top_anomalies", TOP_ANOMALIES, "actual_revenue"),
    )
)

BUDGET_RECONCILIATION = f"""
WITH {CELLS},
paired AS (
    SELECT period, department, actual, budget,
           CASE WHEN booked_cells.period IS NULL THEN 'unbooked'
                WHEN planned_cells.period IS NULL THEN 'unbudgeted' ELSE 'matched' END AS kind
    FROM booked_cells FULL JOIN planned_cells USING (period, department, region, product_line))
SELECT period, department,
       count(*) FILTER (kind = 'matched') AS matched_keys,
       count(*) FILTER (kind = 'unbudgeted') AS unbudgeted_keys,
       count(*) FILTER (kind = 'unbooked') AS unbooked_keys,
       {to_double("coalesce(sum(actual) FILTER (kind = 'matched'), 0)")} AS matched_actual,
       {to_double("coalesce(sum(budget) FILTER (kind = 'matched'), 0)")} AS matched_budget,
       {to_double("coalesce(sum(actual) FILTER (kind = 'unbudgeted'), 0)")} AS unbudgeted_actual,
       {to_double("coalesce(sum(budget) FILTER (kind = 'unbooked'), 0)")} AS unbooked_budget
FROM paired
GROUP BY period, department"""

YEAR_TO_DATE = f"""
WITH {_DEPARTMENT_MONTHS},
running AS (
    SELECT *, sum(actual) OVER so_far AS ytd_actual, sum(budget) OVER so_far AS ytd_budget
    FROM months WINDOW so_far AS (PARTITION BY department, year(period) ORDER BY period))
SELECT department, period, {to_double("actual")} AS actual, {to_double("budget")} AS budget,
       {to_double("ytd_actual")} AS ytd_actual, {to_double("ytd_budget")} AS ytd_budget,
       {percent_or_null("ytd_actual - ytd_budget", "ytd_budget")} AS ytd_variance_pct
FROM running"""

VARIANCE_DRIVERS = f"""
WITH {_DEPARTMENT_MONTHS},
misses AS (
    SELECT period, department, {BUDGET_STATUS} AS budget_status, actual - budget AS miss,
           CASE budget_status WHEN 'OVER BUDGET' THEN 1 WHEN 'UNDER BUDGET' THEN -1 END AS direction
    FROM months)
SELECT period, department,
       CAST(row_number() OVER (
           PARTITION BY period, department
           ORDER BY direction * (actual - budget) DESC, region NULLS LAST, product_line NULLS LAST
       ) AS INTEGER) AS driver_rank,
       region, product_line, budget_status, {to_double("miss")} AS department_variance,
       {to_double("actual - budget")} AS cell_variance
FROM cells JOIN misses USING (period, department)
WHERE direction * (actual - budget) > 0
QUALIFY driver_rank <= 3"""

DASHBOARD_ROLLUP = f"""
WITH {CELLS}
SELECT CAST(year(period) AS INTEGER) AS year,
       CAST(grouping(department, region, product_line) AS INTEGER) AS rollup_level,
       department, region, product_line, count(*) AS cells,
       {to_double("sum(actual)")} AS total_actual, {to_double("sum(budget)")} AS total_budget,
       100 * {to_double("sum(actual - budget)")} / nullif(total_budget, 0) AS variance_pct
FROM cells
GROUP BY year(period), CUBE (department, region, product_line)"""

_CLOSING_MONTH = f"DATE '{AS_OF.replace(day=1)}'"

_CONSENSUS = f"""{PUBLISHED_FORECASTS},
latest AS (
    SELECT * FROM published
    WHERE forecast IS NOT NULL AND period > {_CLOSING_MONTH}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY department, region, period, model ORDER BY issued_at DESC, forecast DESC)),
consensus AS (
    SELECT department, region, period, {divide("sum(forecast)", "count(*)", 10, "away")} AS forecast
    FROM latest GROUP BY ALL)"""

_REST_OF_YEAR_FORECASTS = f"{_CONSENSUS}, ahead AS (SELECT * FROM consensus WHERE year(period) = {AS_OF.year})"

YEAR_END_OUTLOOK = f"""
WITH {POSTINGS}, {BUDGETS}, {_REST_OF_YEAR_FORECASTS},
parts AS (
    SELECT department, period, actual FROM postings WHERE period <= {_CLOSING_MONTH}
    UNION ALL BY NAME SELECT department, period, budget FROM plans
    UNION ALL BY NAME SELECT department, period, forecast FROM ahead)
SELECT department, {to_double("coalesce(sum(actual), 0)")} AS booked,
       {to_double("coalesce(sum(forecast), 0)")} AS remaining_forecast,
       count(forecast) AS forecast_months, booked + remaining_forecast AS outlook,
       {to_double("coalesce(sum(budget), 0)")} AS annual_budget,
       100 * (outlook - annual_budget) / nullif(annual_budget, 0) AS variance_pct
FROM parts
WHERE department IS NOT NULL AND year(period) = {AS_OF.year}
GROUP BY department"""

EXECUTIVE_REPORT = f"""
WITH {CELLS}, {_REST_OF_YEAR_FORECASTS},
still_planned AS (
    SELECT department, region, period, sum(budget) AS planned FROM plans
    WHERE year(period) = {AS_OF.year} AND period > {_CLOSING_MONTH} GROUP BY ALL),
parts AS (
    SELECT department, period, actual, budget, cost FROM cells WHERE period <= {_CLOSING_MONTH}
    UNION ALL BY NAME SELECT department, period, budget AS planned FROM plans
    UNION ALL BY NAME
    SELECT department, period, coalesce(forecast, planned) AS expected
    FROM ahead FULL JOIN still_planned USING (department, region, period)),
aged AS (SELECT *, date_diff('month', period, {_CLOSING_MONTH}) AS age,
                year(period) = {AS_OF.year} AS this_year FROM parts),
totals AS (
    SELECT grouping(department) = 1 AS is_total, department,
           coalesce(sum(actual) FILTER (age = 0), 0) AS actual,
           coalesce(sum(budget) FILTER (age = 0), 0) AS budget,
           coalesce(sum(cost) FILTER (age = 0), 0) AS cost,
           sum(actual) FILTER (age = 1) AS last_month, sum(actual) FILTER (age = 12) AS last_year,
           coalesce(sum(actual) FILTER (this_year), 0) AS ytd_actual,
           coalesce(sum(budget) FILTER (this_year), 0) AS ytd_budget,
           {divide("ytd_actual + coalesce(sum(expected), 0)", ties="away")} AS outlook,
           coalesce(sum(planned) FILTER (this_year), 0) AS annual_budget
    FROM aged GROUP BY ROLLUP (department) HAVING bool_or(this_year))
SELECT {_CLOSING_MONTH} AS period, is_total, department,
       {to_double("actual")} AS actual, {to_double("budget")} AS budget,
       {percent_or_null("actual - budget", "budget")} AS variance_pct,
       {BUDGET_STATUS} AS budget_status, {percent_or_null("actual - cost", "actual")} AS margin_pct,
       {percent_or_null("actual - last_month", "last_month")} AS mom_growth_pct,
       {percent_or_null("actual - last_year", "last_year")} AS yoy_growth_pct,
       {to_double("ytd_actual")} AS ytd_actual, {to_double("ytd_budget")} AS ytd_budget,
       {to_double("ytd_actual - ytd_budget")} AS ytd_variance,
       {to_double("outlook")} AS outlook, {to_double("annual_budget")} AS annual_budget,
       {percent_or_null("outlook - annual_budget", "annual_budget")} AS outlook_variance_pct
FROM totals"""

PRICE_VOLUME_BRIDGE = f"""
WITH {CELLS},
last_year AS (
    SELECT CAST(period + INTERVAL 1 YEAR AS DATE) AS period, department, region, product_line,
           actual AS earlier, transactions AS units
    FROM booked_cells WHERE period + INTERVAL 1 YEAR <= (SELECT max(period) FROM booked_cells)),
effects AS (
    SELECT *, department || region || product_line IS NOT NULL AS has_names,
           CASE WHEN transactions > 0 AND units > 0
                THEN {divide("earlier * (transactions - units)", "units")} END AS volume
    FROM booked_cells FULL JOIN last_year USING (period, department, region, product_line)),
steps AS (
    SELECT period, department, coalesce(sum(earlier), 0) AS opening,
           coalesce(sum(volume), 0) AS volumes,
           coalesce(sum(actual - earlier - volume), 0) AS prices,
           coalesce(sum(actual) FILTER (has_names AND earlier IS NULL), 0) AS won,
           coalesce(-sum(earlier) FILTER (has_names AND actual IS NULL), 0) AS lost,
           coalesce(sum(actual), 0) AS closing
    FROM effects GROUP BY period, department)
SELECT period, department, {to_double("opening")} AS prior_year_revenue,
       {to_double("volumes")} AS volume_effect, {to_double("prices")} AS price_effect,
       {to_double("won")} AS new_revenue, {to_double("lost")} AS lost_revenue,
       {to_double("closing - opening - volumes - prices - won - lost")} AS unexplained,
       {to_double("closing")} AS actual_revenue
FROM steps"""

SERIES_ANOMALIES = f"""
WITH {SERIES_MONTHS},
centred AS (
    SELECT period, department, region, {to_double("actual")} AS actual_revenue,
           median(actual_revenue) OVER (PARTITION BY department, region) AS median_revenue
    FROM series_months),
spreads AS (
    SELECT department, region,
           coalesce(nullif(median(abs(actual_revenue - median_revenue)), 0) / 0.6745,
                    avg(abs(actual_revenue - median_revenue)) / 0.7979) AS spread
    FROM centred GROUP BY ALL HAVING count(*) >= 12)
SELECT period, department, region, actual_revenue, median_revenue,
       (actual_revenue - median_revenue) / nullif(spread, 0) AS robust_z
FROM centred JOIN spreads USING (department, region)
WHERE abs(robust_z) > 3.5"""

EXPECTED_VARIANCE = f"""
WITH {BUDGETS}, {_CONSENSUS},
planned AS (SELECT period, department, region, sum(budget) AS approved,
                   sum(sum(budget)) OVER (PARTITION BY period, department) AS whole
            FROM plans GROUP BY period, department, region),
totals AS (
    SELECT period, department, whole, {divide("sum(forecast)")} AS expected, sum(approved) AS base
    FROM consensus JOIN planned USING (period, department, region)
    WHERE approved IS NOT NULL GROUP BY period, department, whole)
SELECT period, department, {to_double("expected")} AS forecast, {to_double("base")} AS budget,
       {to_double(percent_or_zero("base", "whole"))} AS covered_pct,
       {to_double(percent_or_zero("expected - base", "base"))} AS variance_pct,
       {threshold_flag("variance_pct")} AS flag
FROM totals"""
