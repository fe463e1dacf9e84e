"""Tests that extreme finite amounts neither fail a job nor get lost. All amounts are synthetic."""

from datetime import UTC, date, datetime

import pytest

from ledgercast.cli import named_queries
from ledgercast.queries import intake, updates, variance
from tests.odd_tables import make_edge_case_tables, write_tables

# Maps each department to the (actual, budget) of its single ledger line.
AMOUNTS = {"large": (1e20, 8e19), "huge": (1e300, 5e299), "tiny": (4e-11, 2e-11)}


def close_to(expected):
    return pytest.approx(expected, rel=1e-14, abs=0)


@pytest.fixture(scope="module")
def extreme_data(tmp_path_factory) -> str:
    cases = [(department, *amounts) for department, amounts in AMOUNTS.items()]
    cases += [("mixed", 1e20, 1e20), ("mixed", 150.255, 100.0)]
    lines = [
        (
            line_id,
            "2024-01",
            None,
            None,
            department,
            "North",
            None,
            repr(actual),
            repr(budget),
        )
        for line_id, (department, actual, budget) in enumerate(cases)
    ]
    records = [
        f"2024-01,{department},North,{actual}" for department, actual, _ in cases
    ]
    csv_text = "\n".join(["period,department,region,actual_revenue", *records])
    files = [(1, "extreme.csv", datetime(2024, 2, 1, tzinfo=UTC), csv_text)]
    tables = {"revenue_ledger": lines, "ledger_files": files}
    return write_tables(tables, tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="module")
def spiked_data(tmp_path_factory) -> str:
    """Write the edge-case tables with an extreme amount injected into every 37th row."""
    outliers = [1e20, 4e-11, -1e300, 1.7e308, 9e14]
    tables = make_edge_case_tables()
    amount_indexes = dict(
        revenue_ledger=7, revenue_actuals=6, revenue_budget=4, revenue_forecasts=4
    )
    for name, col_idx in amount_indexes.items():
        for row_idx in range(0, len(tables[name]), 37):
            row = tables[name][row_idx]
            outlier = outliers[row_idx % len(outliers)]
            value = repr(outlier) if name == "revenue_ledger" else outlier
            tables[name][row_idx] = (*row[:col_idx], value, *row[col_idx + 1 :])
    return write_tables(tables, tmp_path_factory.mktemp("spiked"))


def test_prepare_ledger_handles_extreme_amounts(spark, extreme_data):
    rows = {
        row.department: row
        for row in intake.prepare_ledger(spark, extreme_data).collect()
    }
    for department, variance_pct in (("large", 25), ("huge", 100), ("tiny", 100)):
        row, (actual, budget) = rows[department], AMOUNTS[department]
        amounts = row.cost, row.variance_vs_budget, row.gross_margin
        assert amounts == close_to((0.65 * actual, actual - budget, 0.35 * actual))
        assert (row.variance_pct_budget, row.gross_margin_pct) == (variance_pct, 35)
        assert (row.budget_flag, row.rolling_3m_avg) == (
            "over_budget",
            close_to(round(actual, 2)),
        )


def test_csv_export_handles_extreme_amounts(spark, extreme_data):
    rows = {
        row.department: row
        for row in intake.export_cleaned_csv(spark, extreme_data).collect()
    }
    for department, (actual, budget) in AMOUNTS.items():
        assert (rows[department].actual_revenue, rows[department].budget_revenue) == (
            actual,
            budget,
        )
        assert rows[department].cost == close_to(0.65 * actual)


def test_budget_variance_handles_extreme_amounts(spark, extreme_data):
    rows = {
        row[1]: row[2:]
        for row in variance.budget_variance(spark, extreme_data).collect()
    }
    assert rows == {
        "large": (1e20, 8e19, 2e19, 25, "OVER"),
        "huge": (1e300, 5e299, 5e299, 100, "OVER"),
        "tiny": (4e-11, 2e-11, 0, 0, "OK"),
        "mixed": (1e20, 1e20, 50.26, 0, "OK"),
    }


def test_ledger_profile_handles_extreme_amounts(spark, extreme_data):
    assert intake.ledger_profile(spark, extreme_data).first().total_actual == 1e300


def test_streaming_ingest_handles_extreme_amounts(spark, extreme_data):
    rows = updates.stream_ingest_ledger_files(spark, extreme_data).collect()
    assert {row.period for row in rows} == {date(2024, 1, 1)}
    expected = {department: actual for department, (actual, _) in AMOUNTS.items()} | {
        "mixed": 1e20
    }
    assert {row.department: row.actual_revenue for row in rows} == expected


@pytest.mark.parametrize(
    "name",
    [
        "full_forecast_run",
        "warehouse_kpi_run",
        "backtest_leaderboard",
        "model_comparison",
        "monthly_executive_report",
        "price_volume_bridge",
        "forecast_variance",
        "iterative_anomaly_clipping",
    ],
)
def test_jobs_complete_with_extreme_amounts(spark, spiked_data, name):
    assert named_queries()[name](spark, spiked_data).collect()
