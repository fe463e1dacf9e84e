"""Monthly accounting periods, as ``YYYY-MM`` or ``YYYY-M`` strings or first-of-month dates."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches the years 1900 to 2199, which bounds any group with one row per month to 3,600 rows.
MONTH_PATTERN = "(?:19|20|21)[0-9]{2}-(?:0?[1-9]|1[0-2])"
FIRST_YEAR, LAST_YEAR = 1900, 2199


def first_day(month: str) -> date:
    """Parse a month parameter, such as a cutoff, and return the first day of that month."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"Not a month of the form YYYY-MM: {month!r}")
    year, month_of_year = month.split("-")
    return date(int(year), int(month_of_year), 1)


def is_month(text: str) -> Column:
    """Check whether the entire string is a valid month; false for null."""
    return expr(rf"coalesce({text} RLIKE r'\A{MONTH_PATTERN}\z', false)")


def month_label(period: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return expr(f"left(string({period}), 7)")


def month_number(period: str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return expr(f"12 * year({period}) + month({period})")


def utc_month_number(timestamp: str) -> Column:
    """Return the ``month_number`` of a timestamp in UTC, regardless of the session time zone."""
    return month_number(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
    )


def calendar_sql(period: str, base_year: int) -> dict[str, str]:
    """Return SQL for each calendar feature; January of ``base_year`` has period index 1."""
    month = f"month({period})"
    return {
        "period_index": f"12 * (year({period}) - {base_year}) + {month}",
        "month_sin": f"sin(2 * pi() * {month} / 12)",
        "month_cos": f"cos(2 * pi() * {month} / 12)",
        "is_q4": f"int({month} >= 10)",
    }


def calendar_features(period: str, base_year: int) -> dict[str, Column]:
    """Return the ``calendar_sql`` expressions as columns."""
    return {name: expr(sql) for name, sql in calendar_sql(period, base_year).items()}
