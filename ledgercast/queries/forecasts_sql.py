"""DuckDB reference SQL for the model inputs in ``forecasts``. Fitting has no SQL equivalent."""

from ledgercast.columns import FEATURES
from ledgercast.queries.intake_sql import PREPARED_LEDGER
from ledgercast.queries.shared_sql import SEASONAL_FEATURES

_NUMBERED = f"""
numbered AS (
    SELECT *, row_number() OVER (series ORDER BY period, line_id) AS place,
           count(*) OVER series AS line_count, (line_count - 12) * 4 // 5 AS training
    FROM ({PREPARED_LEDGER})
    WHERE department IS NOT NULL AND region IS NOT NULL
    WINDOW series AS (PARTITION BY department, region))"""

SERIES_ELIGIBILITY = f"""
WITH {_NUMBERED}
SELECT department, region, count(*) AS row_count, count(*) FILTER (place > 12) AS complete_rows,
       complete_rows >= 12 AS eligible, CASE WHEN eligible THEN max(training) END AS train_rows,
       complete_rows - train_rows AS test_rows,
       CASE WHEN eligible THEN max(period) FILTER (place = 13 + training) END AS first_test_period
FROM numbered
GROUP BY department, region"""

_SCALED = ", ".join(
    f"""({name} - avg({name}) FILTER (is_train) OVER series)
        / CASE WHEN stddev_pop({name}) FILTER (is_train) OVER series < 1e-9 THEN 1
               ELSE stddev_pop({name}) FILTER (is_train) OVER series END AS z_{name}"""
    for name in FEATURES
)

STANDARDIZED_SPLIT = f"""
WITH {_NUMBERED},
split AS (SELECT *, place <= 12 + training AS is_train
          FROM numbered WHERE place > 12 AND line_count >= 24)
SELECT line_id, department, region, period, is_train, actual_revenue, {_SCALED}
FROM split
WINDOW series AS (PARTITION BY department, region)"""

FUTURE_FEATURES = f"""
WITH {_NUMBERED},
future AS (
    SELECT * REPLACE (CAST(period + to_months(step) AS DATE) AS period)
    FROM (SELECT *, CAST(unnest(range(1, 13)) AS INTEGER) AS step
          FROM numbered WHERE place = line_count AND line_count >= 24))
SELECT department, region, step, strftime(period, '%Y-%m') AS forecast_period,
       period_index + step AS period_index, {SEASONAL_FEATURES}, rolling_3m_avg, rolling_12m_avg,
       actual_revenue AS lag_1m,
       (SELECT coalesce(avg(actual_revenue) FILTER (past.month = month(future.period)),
                        avg(actual_revenue))
        FROM numbered AS past
        WHERE past.department = future.department AND past.region = future.region) AS lag_12m
FROM future"""
