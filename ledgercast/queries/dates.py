"""Reporting dates for the predefined queries, based on the June 2026 month-end close."""

from datetime import UTC, date, datetime

AS_OF = date(2026, 6, 30)

# Inclusive training cutoffs for backtests and for the models saved at the end of last year.
BACKTEST_CUTOFF = "2025-06"
ROLLING_CUTOFFS = ("2024-06", "2024-09", "2024-12", "2025-03", "2025-06")
SAVED_MODELS_CUTOFF = "2025-12"

# The last month in the feature table's backfill; later months are added incrementally.
BACKFILL_THROUGH = date(2026, 3, 1)

# Load-time cutoffs for the stored variance report and the alert baseline.
REPORT_STORED_AT = datetime(2026, 1, 15, tzinfo=UTC)
ALERTS_SINCE = datetime(2025, 7, 1, tzinfo=UTC)

# The starts of the last two half-years, used to split forecast runs into load batches.
LAST_HALF_YEAR = datetime(2025, 7, 1, tzinfo=UTC)
THIS_HALF_YEAR = datetime(2026, 1, 1, tzinfo=UTC)

# As-of dates of two earlier warehouse runs, and the load-time cutoff for the stored models.
EARLIER_RUNS = (date(2025, 6, 30), date(2025, 12, 31))
MODELS_STORED_AT = datetime(2026, 7, 15, tzinfo=UTC)
