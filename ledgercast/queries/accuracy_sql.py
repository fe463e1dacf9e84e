"""DuckDB reference SQL for the queries in ``accuracy``."""

from ledgercast.queries.shared_sql import (
    PUBLISHED_FORECASTS,
    SERIES_MONTHS,
    to_double,
    with_forecast_accuracy,
)

_FORECAST_ACTUAL_CTES = f"""{SERIES_MONTHS}, {PUBLISHED_FORECASTS},
paired AS (SELECT * FROM published JOIN series_months USING (period, department, region))"""

FORECAST_VARIANCE = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT strftime(period, '%Y-%m') AS period, department, region,
       {to_double("actual")} AS actual_revenue, model, issued_at, {to_double("forecast")} AS forecast,
       {to_double("lower_bound")} AS lower_bound, {to_double("upper_bound")} AS upper_bound,
       forecast_error, forecast_error_pct, accuracy_flag
FROM {with_forecast_accuracy("paired")}"""

ACCURACY_COUNTS = f"""
SELECT model, accuracy_flag, count(*) AS forecasts,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model) AS share_pct
FROM ({FORECAST_VARIANCE})
GROUP BY model, accuracy_flag"""

INTERVAL_COVERAGE = f"""
WITH {_FORECAST_ACTUAL_CTES},
placed AS (
    SELECT DISTINCT *, CASE WHEN actual < lower_bound THEN -1
                            WHEN actual > upper_bound THEN 1 ELSE 0 END AS side
    FROM paired WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL)
SELECT model, issued_at, count(*) AS pairs, count(*) FILTER (side = -1) AS below,
       count(*) FILTER (side = 0) AS inside, count(*) FILTER (side = 1) AS above,
       100 * inside / pairs AS coverage_pct,
       {to_double("sum(upper_bound - lower_bound)")} / pairs AS mean_width
FROM placed
GROUP BY model, issued_at"""

SKILL_BY_LEAD = f"""
WITH {_FORECAST_ACTUAL_CTES},
naive AS (SELECT CAST(period + INTERVAL 1 YEAR AS DATE) AS period, department, region,
                 actual AS last_year FROM series_months),
compared AS (SELECT DISTINCT * FROM paired JOIN naive USING (period, department, region)
             WHERE forecast IS NOT NULL)
SELECT model,
       CAST(date_diff('month', make_timestamp(epoch_us(issued_at)), period) AS INTEGER)
           AS lead_months,
       count(*) AS pairs, {to_double("sum(abs(actual - forecast))")} / pairs AS mae,
       {to_double("sum(actual - forecast)")} / pairs AS bias,
       {to_double("sum(abs(actual - last_year))")} / pairs AS naive_mae,
       1 - mae / nullif(naive_mae, 0) AS skill
FROM compared
GROUP BY model, lead_months"""

FORECAST_REVISIONS = f"""
WITH {_FORECAST_ACTUAL_CTES},
runs AS (
    SELECT model, period, actual, list(forecast ORDER BY issued_at) AS path
    FROM (SELECT DISTINCT * FROM paired WHERE forecast IS NOT NULL)
    GROUP BY model, period, actual, department, region, forecast_period HAVING count(*) > 1)
SELECT model, period, count(*) AS revised,
       count(*) FILTER (abs(actual - path[-1]) < abs(actual - path[1])) AS improved,
       {to_double("sum(abs(path[-1] - path[1]))")} / revised AS mean_change,
       {to_double("sum(abs(actual - path[1]))")} / revised AS first_mae,
       {to_double("sum(abs(actual - path[-1]))")} / revised AS latest_mae
FROM runs
GROUP BY model, period"""
