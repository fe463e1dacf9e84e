"""Synthetic tables with a configurable number of complete series, for work distribution tests."""

from datetime import UTC, datetime

from tests.odd_tables import month_range

MONTHS = month_range("2023-01", 42)


def make_uniform_tables(n_series: int) -> dict[str, list[tuple]]:
    """Build a ledger, actuals and budget row per series-month, one forecast and one correction."""
    timestamp = datetime(2026, 7, 1, tzinfo=UTC)
    points = [
        (
            month,
            (f"Department {series_id % 4}", f"Region {series_id}", "Basic"),
            100.0 + series_id + offset % 7,
        )
        for series_id in range(n_series)
        for offset, month in enumerate(MONTHS)
    ]
    actuals = [
        (month, int(month[:4]), int(month[5:]), *key, amount)
        for month, key, amount in points
    ]
    month, key, _ = points[0]
    return {
        "revenue_ledger": [
            (line_id, *row[:-1], str(row[-1])) for line_id, row in enumerate(actuals)
        ],
        "revenue_actuals": [(*row, 60.0, 3, timestamp) for row in actuals],
        "revenue_budget": [(month, *key, amount + 20) for month, key, amount in points],
        "revenue_forecasts": [
            (*key[:2], "2026-08", "trend", 110.0, 90.0, 130.0, timestamp)
        ],
        "revenue_corrections": [
            (1, timestamp, "upsert", month, *key, 5.0, 4.0, 1, "restated")
        ],
    }
