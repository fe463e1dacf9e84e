"""Tests that approximate distinct counts and quantiles stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from ledgercast.functions.sketches import approx_distinct_count
from ledgercast.operators.accuracy import ERROR_QUANTILES
from ledgercast.operators.quality import REVENUE_QUANTILES
from ledgercast.queries import accuracy, intake
from ledgercast.queries.shared_sql import POSTINGS, PUBLISHED_FORECASTS, SERIES_MONTHS
from tests.support import run_sql


def assert_quantiles(row, values, quantiles):
    values = np.array(values, float)
    for name, probability in quantiles.items():
        is_close = np.isclose(values, row[name], rtol=1e-12, atol=1e-12)
        is_below = (values < row[name]) & ~is_close
        assert is_close.any()
        assert (
            is_below.mean() <= probability + 0.002
            and (is_below | is_close).mean() >= probability - 0.002
        )


def test_small_distinct_counts_are_exact(spark, any_data):
    keys_by_period = defaultdict(list)
    for row in run_sql(f"WITH {POSTINGS} SELECT * FROM postings", any_data).to_pylist():
        keys_by_period[row["period"]].append(
            (row["department"], row["region"], row["product_line"])
        )
    expected = {
        period: (
            len(keys),
            *(len({key[:n] for key in keys if None not in key[:n]}) for n in (1, 2, 3)),
        )
        for period, keys in keys_by_period.items()
    }
    assert {
        r[0]: r[1:] for r in intake.approx_active_series(spark, any_data).collect()
    } == expected


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    pairs_df = spark.range(200_000).selectExpr(
        "string(id DIV 1000) AS a", "string(id % 1000) AS b"
    )
    estimates = {
        df.select(approx_distinct_count(["a", "b"])).first()[0]
        for df in (
            pairs_df,
            pairs_df.coalesce(1),
            pairs_df.union(pairs_df).repartition(5),
        )
    }
    assert len(estimates) == 1 and estimates.pop() == pytest.approx(200_000, rel=0.03)


def test_revenue_quantiles(spark, any_data):
    sql = f"""WITH {POSTINGS} SELECT department, list(booked) AS amounts FROM postings
              WHERE department IS NOT NULL AND booked IS NOT NULL GROUP BY department"""
    amounts = {
        row["department"]: row["amounts"] for row in run_sql(sql, any_data).to_pylist()
    }
    rows = intake.approx_revenue_quantiles(spark, any_data).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        values = [float(value) for value in amounts[row.department]]
        assert row.row_count == len(values)
        assert (row.min_revenue, row.max_revenue) == (min(values), max(values))
        assert_quantiles(row, values, REVENUE_QUANTILES)


def test_forecast_error_quantiles(spark, any_data):
    sql = f"""WITH {SERIES_MONTHS}, {PUBLISHED_FORECASTS}
              SELECT model, issued_at, list(100 * (actual - forecast) / forecast) AS errors
              FROM (SELECT DISTINCT * FROM published WHERE forecast > 0)
              JOIN series_months USING (period, department, region) GROUP BY ALL"""
    errors = {
        (r["model"], r["issued_at"]): r["errors"]
        for r in run_sql(sql, any_data).to_pylist()
    }
    rows = (
        accuracy.approx_forecast_error_quantiles(spark, any_data).toArrow().to_pylist()
    )
    assert len(rows) == len(errors)
    for row in rows:
        assert row["pairs"] == len(errors[row["model"], row["issued_at"]])
        assert_quantiles(row, errors[row["model"], row["issued_at"]], ERROR_QUANTILES)
