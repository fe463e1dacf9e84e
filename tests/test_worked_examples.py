"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from ledgercast.queries import accuracy, intake, variance, warehouse
from ledgercast.sources.tables import SCHEMAS
from tests.odd_tables import month_range, write_tables
from tests.support import assert_same_rows


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def first(month: str) -> date:
    return date.fromisoformat(f"{month}-01")


def make_actuals_row(
    period,
    amount,
    dimensions=("A", "N", "P"),
    cost=None,
    units=None,
    loaded="2026-07-01",
):
    return (period, None, None, *dimensions, amount, cost, units, utc_datetime(loaded))


def make_budget_row(period, amount, dimensions=("A", "N", "P")):
    return (period, *dimensions, amount)


def make_forecast_row(
    period, amount, dimensions=("A", "N"), model="m", issued="2026-01-01"
):
    return (*dimensions, period, model, amount, None, None, utc_datetime(issued))


def make_ledger_row(period, amount, dimensions=("A", "N"), budget=None):
    return (period, None, None, *dimensions, None, str(amount), budget and str(budget))


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given rows and collect the result; omitted tables are empty."""

    def run(query, actuals=(), budget=(), forecasts=(), lines=(), files=()) -> list:
        tables = dict.fromkeys(SCHEMAS, []) | {
            "revenue_actuals": actuals,
            "revenue_budget": budget,
            "revenue_forecasts": forecasts,
            "revenue_ledger": [(line_id, *line) for line_id, line in enumerate(lines)],
            "ledger_files": [(file_id, *file) for file_id, file in enumerate(files)],
        }
        return query(spark, write_tables(tables, tmp_path)).collect()

    return run


def test_booking_completeness(answer):
    amounts_by_load_time = {
        "2024-01-20": 1,
        "2024-02-29T23:59:59": 2,
        "2024-03-01": 4,
        "2025-02-01": 8,
    }
    actuals = [
        make_actuals_row("2024-01", amount, loaded=loaded_at)
        for loaded_at, amount in amounts_by_load_time.items()
    ]
    january = first("2024-01")
    assert_same_rows(
        answer(
            intake.booking_completeness, [*actuals, make_actuals_row("2024-13", 16)]
        ),
        [
            (january, 0, 2, 3.0, 50.0),
            (january, 1, 1, 4.0, 75.0),
            (january, 12, 1, 8.0, 100.0),
        ],
    )


def test_duplicate_postings(answer):
    actuals = [
        *(
            make_actuals_row(period, 10.1, cost=5, units=1)
            for period in ("2024-01", "2024-1", "2024-01")
        ),
        *(
            make_actuals_row("2024-01", 7, loaded=loaded_at)
            for loaded_at in ("2024-02-01", "2024-03-01")
        ),
        # Each row differs from the first three in one column, so none is a duplicate.
        make_actuals_row("2024-01", 10.2, cost=5, units=1),
        make_actuals_row("2024-01", 10.1, cost=6, units=1),
        make_actuals_row("2024-01", 10.1, cost=5, units=2),
        make_actuals_row("2024-01", 10.1, ("A", "N", "Q"), cost=5, units=1),
        make_actuals_row("2024-02", 10.1, cost=5, units=1),
    ]
    assert answer(intake.duplicate_postings, actuals) == [
        (first("2024-01"), "A", 27.2, 2, 3)
    ]


def test_ledger_warehouse_tie_out(answer):
    ledger_amounts = {
        "2024-01": 105,
        "2024-02": 105.01,
        "2024-03": 95,
        "2024-04": 94.99,
        "2024-06": 1,
    }
    lines = [
        *(make_ledger_row(*line) for line in ledger_amounts.items()),
        make_ledger_row("2024-01", 9, ("A", None)),
    ]
    actuals = [
        make_actuals_row(m, 50, ("A", "N", plan))
        for m in month_range("2024-01", 5)
        for plan in "PQ"
    ]
    result = answer(intake.ledger_warehouse_tie_out, actuals, lines=lines)
    assert result == [("A", 2, 2, 1, 1, 400.0, 400.0)]


def test_series_anomalies(answer):
    series = {
        # The median is 100 and the MAD is 10, so 152 scores 3.507 and 49 only -3.44.
        "varied": [90] * 5 + [110] * 5 + [100, 152, 49],
        # The MAD is 0; the mean absolute deviation is 1/36 of the spike's deviation.
        "flat": [100] * 35 + [1_000_000],
        "constant": [100] * 36,
        "eleven months": [100] * 10 + [1_000_000],
    }
    actuals = [
        make_actuals_row(month, amount, (name, "N", "P"))
        for name, amounts in series.items()
        for month, amount in zip(month_range("2022-01", 36), amounts)
    ]
    expected = [
        (first("2022-12"), "varied", "N", 152.0, 100.0, 0.6745 * 5.2),
        (first("2024-12"), "flat", "N", 1e6, 100.0, 0.7979 * 36),
    ]
    assert_same_rows(answer(warehouse.series_anomalies, actuals), expected)


def test_price_volume_bridge(answer):
    actuals = [
        # Two extra units at the prior-year price of 10 are the volume effect; the other 30 is price.
        make_actuals_row("2024-01", 100, units=10),
        make_actuals_row("2025-01", 150, units=12),
        make_actuals_row("2024-01", 8, ("A", "N", "dropped"), units=1),
        make_actuals_row("2025-01", 5, ("A", "N", "added"), units=1),
        make_actuals_row("2024-01", 1, ("A", None, "P"), units=1),
        make_actuals_row("2025-01", 4, ("A", None, "P"), units=2),
        make_actuals_row("2024-01", 60, ("closed", "N", "P")),
        make_actuals_row("2025-01", 70, ("opened", "N", "P")),
    ]
    prior_period = first("2024-01")
    current_period = first("2025-01")
    assert sorted(answer(warehouse.price_volume_bridge, actuals)) == [
        (prior_period, "A", 0, 0, 0, 108, 0, 1, 109),
        (prior_period, "closed", 0, 0, 0, 60, 0, 0, 60),
        (current_period, "A", 109, 20, 30, 5, -8, 3, 159),
        (current_period, "closed", 60, 0, 0, 0, -60, 0, 0),
        (current_period, "opened", 0, 0, 0, 70, 0, 0, 70),
    ]


def test_expected_budget_variance(answer):
    forecasts = [
        make_forecast_row("2026-06", 500),
        make_forecast_row("2026-07", 999, issued="2025-07-01"),
        make_forecast_row("2026-07", 100),
        make_forecast_row("2026-07", 120, model="other"),
        make_forecast_row("2026-07", 77, ("A", "unbudgeted")),
        make_forecast_row("2026-08", 89.99),
        make_forecast_row("2027-01", 110.01),
    ]
    budget = [make_budget_row(month, 100) for month in month_range("2026-06", 8)]
    budget.append(make_budget_row("2026-07", 300, ("A", "unforeseen", "P")))
    assert sorted(
        answer(warehouse.expected_budget_variance, (), budget, forecasts)
    ) == [
        (first("2026-07"), "A", 110, 100, 25, 10, "OK"),
        (first("2026-08"), "A", 89.99, 100, 100, -10.01, "UNDER"),
        (first("2027-01"), "A", 110.01, 100, 100, 10.01, "OVER"),
    ]


def test_forecast_revisions(answer):
    forecasts_by_region = {
        "N": [80, 500, 95],
        "S": [110, None, 90],
        "once": [None, 100, None],
    }
    forecasts = [
        make_forecast_row("2026-02", amount, ("A", region), issued=issued_at)
        for region, amounts in forecasts_by_region.items()
        for issued_at, amount in zip(
            ("2025-01-01", "2025-07-01", "2026-01-01"), amounts
        )
    ]
    actuals = [
        make_actuals_row("2026-02", 100, ("A", region, "P"))
        for region in forecasts_by_region
    ]
    # North's absolute error drops from 20 to 5 and South's stays at 10; the revisions are 15 and 20.
    result = answer(accuracy.forecast_revisions, actuals, forecasts=forecasts)
    assert result == [("m", first("2026-02"), 2, 1, 17.5, 15, 7.5)]


def test_forecast_skill_by_lead(answer):
    amounts = {
        "2025-01": 60,
        "2025-03": 100,
        "2026-01": 100,
        "2026-02": 100,
        "2026-03": 100,
    }
    forecasts = [
        make_forecast_row("2026-01", 110),
        make_forecast_row("2026-01", 110),
        make_forecast_row("2026-02", 1),
    ]
    forecasts += [
        make_forecast_row("2026-03", 95),
        make_forecast_row("2026-03", None, issued="2026-02-01"),
    ]
    actuals = [make_actuals_row(*entry) for entry in amounts.items()]
    # February has no prior-year baseline, and March's baseline has zero error.
    result = answer(accuracy.forecast_skill_by_lead, actuals, forecasts=forecasts)
    assert sorted(result) == [
        ("m", 0, 1, 10, -10, 40, 0.75),
        ("m", 2, 1, 5, 5, 0, None),
    ]


def test_monthly_executive_report(answer):
    actuals = [
        make_actuals_row("2025-06", 80),
        make_actuals_row("2025-12", 999),
        make_actuals_row("2026-05", 96),
        make_actuals_row("2026-06", 120, cost=90),
        make_actuals_row("2026-07", 999),
        make_actuals_row("2025-06", 20, ("closed", "N", "P")),
    ]
    budget = [
        make_budget_row(month, 100)
        for month in ("2025-12", *month_range("2026-05", 4), "2027-01")
    ]
    forecasts = [
        make_forecast_row("2026-06", 999),
        make_forecast_row("2026-07", 124),
        make_forecast_row("2027-01", 999),
    ]
    # The outlook sums year-to-date actuals of 216, July's forecast of 124 and August's budget of 100.
    month_metrics = (120, 100, 20, "OVER BUDGET", 25, 25)
    year_metrics = (216, 200, 16, 440, 400, 10)
    assert answer(warehouse.monthly_executive_report, actuals, budget, forecasts) == [
        (first("2026-06"), True, None, *month_metrics, 20, *year_metrics),
        (first("2026-06"), False, "A", *month_metrics, 50, *year_metrics),
    ]


def test_year_end_outlook(answer):
    amounts = {"2025-12": 999, "2026-1": 40, "2026-06": 60, "2026-07": 999}
    actuals = [make_actuals_row(*entry) for entry in amounts.items()]
    actuals.append(make_actuals_row("2026-01", 999, (None, "N", "P")))
    budget = [
        make_budget_row(month, 100)
        for month in ("2025-12", "2026-01", "2026-12", "2027-01")
    ]
    forecasts = [
        make_forecast_row("2026-06", 999),
        make_forecast_row("2026-07", 999, issued="2025-07-01"),
        make_forecast_row("2026-07", 70),
        make_forecast_row("2026-07", 90, model="other"),
        make_forecast_row("2026-12", 50, issued="2025-07-01"),
        make_forecast_row("2026-12", None),
        make_forecast_row("2027-01", 999),
    ]
    result = answer(warehouse.year_end_outlook, actuals, budget, forecasts)
    assert result == [("A", 100, 130, 2, 230, 200, 15)]


def test_variance_drivers(answer):
    amounts = {"a": 110, "b": 150, "c": 120, "d": 120, "e": 40}
    entries = [
        ("2024-01", amount, ("A", region, "P")) for region, amount in amounts.items()
    ]
    entries += [("2024-02", 105, ("A", "a", "P")), ("2024-03", 94.99, ("A", "a", "P"))]
    actuals = [make_actuals_row(*entry) for entry in entries]
    budget = [
        make_budget_row(month, 100, dimensions) for month, _, dimensions in entries
    ]
    assert sorted(answer(warehouse.variance_drivers, actuals, budget)) == [
        (first("2024-01"), "A", 1, "b", "P", "OVER BUDGET", 40, 50),
        (first("2024-01"), "A", 2, "c", "P", "OVER BUDGET", 40, 20),
        (first("2024-01"), "A", 3, "d", "P", "OVER BUDGET", 40, 20),
        (first("2024-03"), "A", 1, "a", "P", "UNDER BUDGET", -5.01, -5.01),
    ]


def test_off_track_streaks(answer):
    # A streak ends on a variance of exactly 10%, a missing month or a change of direction.
    amounts = [120, 111, 110, 130, None, 140, 80, 70]
    lines = [
        make_ledger_row(m, a, budget=100)
        for m, a in zip(month_range("2023-12", 8), amounts)
        if a
    ]
    assert sorted(answer(variance.off_track_streaks, lines=lines)) == [
        ("A", first("2023-12"), first("2024-01"), "OVER", 2, 31, False),
        ("A", first("2024-03"), first("2024-03"), "OVER", 1, 30, False),
        ("A", first("2024-05"), first("2024-05"), "OVER", 1, 40, False),
        ("A", first("2024-06"), first("2024-07"), "UNDER", 2, -50, True),
    ]


def test_draft_variance_run(answer):
    header = (
        "period,department,region,actual_revenue,budget_revenue,prior_year_revenue,cost"
    )
    latest_csv = f"{header}\n2024-01,A,N,150,100,125,75\n2024-02,A,N,100\n,A,N,999\n2024-01,,N,999"
    # Ten identical rows and one outlier, which has a z-score of 10 / sqrt(11).
    outlier_csv = "\n".join([header, *["2024-01,B,N,10,,,"] * 10, "2024-01,B,N,900,,,"])
    files = [
        ("a.csv", utc_datetime("2024-03-01"), f"{header}\n2024-01,A,N,999"),
        ("a.csv", utc_datetime("2024-03-02"), f"{header}\n2024-01,A,N,999"),
        ("a.csv", utc_datetime("2024-03-02"), latest_csv),
        ("a.csv", utc_datetime("2024-03-03"), "period,department\n2024-01,A"),
        ("A.csv", utc_datetime("2024-03-01"), f"{header}\n2024-02,A,N"),
        ("b.csv", utc_datetime("2024-03-01"), outlier_csv),
    ]
    assert_same_rows(
        answer(variance.draft_variance_run, files=files),
        [
            ("A", 2, 3, 2, 250.0, 200.0, 85 / 3, 25.0, 100.0, 1, 0),
            ("B", 1, 11, 0, 1000.0, 1000.0, 35.0, 0.0, None, 0, 1),
        ],
    )
