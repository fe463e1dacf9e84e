"""DuckDB reference SQL for the queries in ``variance``."""

from ledgercast.queries.shared_sql import (
    LINES,
    parse_decimal,
    round_to_cents,
    department_statistics,
    divide,
    to_double,
    threshold_flag,
    percent_or_null,
    percent_or_zero,
    variance_report,
)

_TOTALS = f"""{LINES},
totals AS (
    SELECT period, department, sum(actual) AS actual, sum(budget) AS budget,
           coalesce(sum(prior_year), 0) AS prior_year
    FROM lines WHERE department IS NOT NULL GROUP BY ALL)"""

BUDGET_VARIANCE = f"WITH {_TOTALS} {variance_report('totals')}"

YOY_VARIANCE = f"""
WITH {_TOTALS}
SELECT period, department, {to_double("actual")} AS actual_revenue,
       {to_double("prior_year")} AS prior_year_revenue, {to_double("gap")} AS yoy_variance_amt,
       {to_double(percent_or_zero("gap", "prior_year"))} AS yoy_growth_pct
FROM (SELECT *, {divide("actual - prior_year")} AS gap FROM totals)"""

EXECUTIVE_SUMMARY = f"""
WITH {LINES},
totals AS (
    SELECT department, sum(actual) AS actual, sum(budget) AS budget,
           coalesce(sum(prior_year), 0) AS prior_year,
           {to_double(f"sum({percent_or_zero('actual - cost', 'actual')})")} / count(*) AS margin
    FROM lines WHERE department IS NOT NULL GROUP BY department)
SELECT department, {round_to_cents("actual")} AS total_actual, {round_to_cents("budget")} AS total_budget,
       {round_to_cents("prior_year")} AS total_prior_year, margin AS avg_margin_pct,
       {to_double("gap")} AS budget_variance_amt,
       {percent_or_null("gap", "budget", ties="even")} AS budget_variance_pct,
       {percent_or_null("actual - prior_year", "prior_year", ties="even")} AS yoy_growth_pct
FROM (SELECT *, {divide("actual - budget")} AS gap FROM totals)"""

ANOMALIES = f"""
WITH {LINES}
SELECT line_id, period, department, region, {to_double("actual")} AS actual_revenue,
       round_even(1000 * (actual_revenue - mean) / deviation, 0) / 1000 AS z_score,
       true AS is_anomaly
FROM lines JOIN {department_statistics("lines")} USING (department)
WHERE abs(z_score) > 2.5"""

BUDGET_EXCEPTIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY period, variance_pct, department) AS INTEGER)
           AS exception_no, *
FROM ({BUDGET_VARIANCE})
WHERE flag != 'OK'
QUALIFY exception_no <= 10"""

FLAG_COUNTS = f"""
WITH cases AS (
    SELECT threshold_pct, unnest(['OVER', 'UNDER', 'OK']) AS flag
    FROM (SELECT unnest([5, 10, 20]) AS threshold_pct)),
flagged AS (
    SELECT department, threshold_pct, {threshold_flag("variance_pct", "threshold_pct")} AS flag
    FROM (SELECT *, unnest([5, 10, 20]) AS threshold_pct FROM ({BUDGET_VARIANCE})))
SELECT threshold_pct, flag, count(department) AS department_months,
       count(DISTINCT department) AS departments
FROM cases LEFT JOIN flagged USING (threshold_pct, flag)
GROUP BY ALL"""

OFF_TRACK_STREAKS = f"""
WITH marked AS (
    SELECT *, period = max(period) OVER (PARTITION BY department) AS is_last,
           coalesce(lag(flag) OVER months != flag
                    OR date_diff('month', lag(period) OVER months, period) > 1, true) AS starts
    FROM ({BUDGET_VARIANCE})
    WINDOW months AS (PARTITION BY department ORDER BY period)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY department ORDER BY period) AS streak
    FROM marked)
SELECT department, min(period) AS start_period, max(period) AS end_period, flag,
       CAST(count(*) AS INTEGER) AS months,
       {to_double(f"sum({parse_decimal('variance_amt')})")} AS total_variance, bool_or(is_last) AS ongoing
FROM numbered
WHERE flag != 'OK'
GROUP BY department, flag, streak"""

DEPARTMENT_SCORECARD = f"""
WITH monthly AS (
    SELECT department, count(*) AS months, count(*) FILTER (flag = 'OVER') AS months_over,
           count(*) FILTER (flag = 'UNDER') AS months_under, max(period) AS latest_period,
           arg_max(flag, period) AS latest_flag,
           arg_max(yoy_growth_pct, period) AS latest_yoy_growth_pct
    FROM ({BUDGET_VARIANCE}) JOIN ({YOY_VARIANCE}) USING (period, department)
    GROUP BY department),
unusual AS (SELECT department, count(*) AS found FROM ({ANOMALIES}) GROUP BY department)
SELECT department, total_actual, budget_variance_pct, months, months_over, months_under,
       latest_period, latest_flag, latest_yoy_growth_pct, latest_flag != 'OK' AS off_track,
       coalesce(found, 0) AS anomalies
FROM ({EXECUTIVE_SUMMARY}) JOIN monthly USING (department) LEFT JOIN unusual USING (department)"""
