"""DuckDB reference SQL for the queries in ``updates``, each computed as a single batch."""

from ledgercast.queries.dates import ALERTS_SINCE, REPORT_STORED_AT
from ledgercast.queries.intake_sql import PREPARED_LEDGER
from ledgercast.queries.shared_sql import (
    BUDGETS,
    POSTINGS,
    PUBLISHED_FORECASTS,
    SERIES_MONTHS,
    department_statistics,
    to_double,
    threshold_flag,
    with_forecast_accuracy,
    month,
    percent_or_zero,
    trailing_features,
    variance_report,
)

CURRENT_CORRECTIONS = f"""
WITH usable AS (
    SELECT * REPLACE ({month("period")} AS period), change_kind = 'upsert' AS kept
    FROM revenue_corrections
    WHERE change_kind IN ('upsert', 'delete') AND {month("period")} IS NOT NULL
      AND department IS NOT NULL AND region IS NOT NULL AND product_line IS NOT NULL)
SELECT period, department, region, product_line, correction_id, issued_at, NOT kept AS is_deleted,
       CASE WHEN kept AND isfinite(actual_revenue) THEN actual_revenue END AS actual_revenue,
       CASE WHEN kept AND isfinite(cost) THEN cost END AS cost,
       CASE WHEN kept THEN transactions END AS transactions,
       count(DISTINCT correction_id) OVER cell AS corrections
FROM usable
WINDOW cell AS (PARTITION BY period, department, region, product_line)
QUALIFY row_number() OVER (cell ORDER BY issued_at DESC, correction_id DESC) = 1"""

CORRECTED_ACTUALS = f"""
WITH {POSTINGS}, latest AS ({CURRENT_CORRECTIONS})
SELECT period, department, region, product_line, {to_double("sum(booked)")} AS actual_revenue,
       {to_double("sum(cost)")} AS cost, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(NULL AS BIGINT) AS correction_id
FROM postings ANTI JOIN latest USING (period, department, region, product_line)
WHERE department IS NOT NULL AND region IS NOT NULL AND product_line IS NOT NULL
GROUP BY period, department, region, product_line
UNION ALL
SELECT period, department, region, product_line, actual_revenue, cost, transactions, correction_id
FROM latest WHERE NOT is_deleted"""

CURRENT_FORECASTS = f"""
WITH {PUBLISHED_FORECASTS}
SELECT department, region, forecast_period, model, {to_double("forecast")} AS forecast,
       {to_double("lower_bound")} AS lower_bound, {to_double("upper_bound")} AS upper_bound, issued_at,
       min(issued_at) OVER runs AS first_issued_at
FROM published
WINDOW runs AS (PARTITION BY department, region, forecast_period, model)
QUALIFY row_number() OVER (runs ORDER BY issued_at DESC) = 1"""

LINE_FEATURES = f"""
SELECT line_id, period, department, region, actual_revenue, period_index,
       rolling_3m_avg, rolling_12m_avg, lag_1m, lag_12m
FROM ({PREPARED_LEDGER})"""

_TOTALS = f"""{POSTINGS}, {BUDGETS},
planned AS (SELECT period, department, sum(budget) AS approved FROM plans GROUP BY ALL),
totals AS (
    SELECT period, department, sum(actual) AS actual, coalesce(approved, sum(actual)) AS budget,
           sum(actual) FILTER (loaded_at < TIMESTAMPTZ '{REPORT_STORED_AT}') AS old_actual,
           coalesce(approved, old_actual) AS old_budget,
           bool_or(loaded_at >= TIMESTAMPTZ '{REPORT_STORED_AT}') AS has_new_rows
    FROM postings LEFT JOIN planned USING (period, department)
    WHERE department IS NOT NULL
    GROUP BY period, department, approved)"""

BOOKED_VARIANCE = f"WITH {_TOTALS} {variance_report('totals')}"

REFRESHED_VARIANCE = f"""
WITH {_TOTALS},
percents AS (SELECT *, {percent_or_zero("actual - budget", "budget")} AS pct,
                    {percent_or_zero("old_actual - old_budget", "old_budget")} AS old_pct
             FROM totals)
SELECT period, department, {to_double("actual")} AS actual_revenue,
       {to_double("budget")} AS budget_revenue, {threshold_flag("pct")} AS flag,
       {to_double("old_actual")} AS previous_actual,
       CASE WHEN old_actual IS NOT NULL THEN {threshold_flag("old_pct")} END AS previous_flag,
       CASE WHEN old_actual IS NULL THEN 'new' WHEN has_new_rows THEN 'restated'
            ELSE 'unchanged' END AS refresh_kind
FROM percents"""

LATEST_FORECAST_GRADES = f"""
WITH {SERIES_MONTHS}, {PUBLISHED_FORECASTS},
latest AS (
    SELECT * FROM published JOIN series_months USING (period, department, region)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY department, region, forecast_period, model ORDER BY issued_at DESC))
SELECT department, region, forecast_period, model, issued_at, {to_double("actual")} AS actual_revenue,
       {to_double("forecast")} AS forecast, forecast_error, forecast_error_pct, accuracy_flag
FROM {with_forecast_accuracy("latest")}
WHERE forecast IS NOT NULL"""

ANOMALY_ALERTS = f"""
WITH {POSTINGS},
known AS (SELECT * FROM postings WHERE loaded_at < TIMESTAMPTZ '{ALERTS_SINCE}')
SELECT period, department, region, product_line, loaded_at, {to_double("actual")} AS actual_revenue,
       round_even(1000 * (actual_revenue - mean) / deviation, 0) / 1000 AS z_score
FROM postings JOIN {department_statistics("known")} USING (department)
WHERE loaded_at >= TIMESTAMPTZ '{ALERTS_SINCE}' AND abs(z_score) > 2.5"""

LATEST_SERIES_FEATURES = f"""
WITH {SERIES_MONTHS}
SELECT department, region, row_number() OVER series AS months, period AS last_period,
       {to_double("actual")} AS last_actual, {trailing_features("actual")}
FROM series_months
WINDOW series AS (PARTITION BY department, region ORDER BY period)
QUALIFY lead(period) OVER series IS NULL"""
