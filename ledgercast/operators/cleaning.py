"""Column checks, typing and filling: the way from raw rows to clean lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, month
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ledgercast.columns import (
    FORECAST_AMOUNTS,
    LEDGER_AMOUNTS,
    REQUIRED_COLUMNS,
    quoted,
)
from ledgercast.functions.money import (
    finite_or_null,
    coalesce_zero,
    parse_amount,
    parse_count,
    multiply_by_fraction,
)
from ledgercast.functions.periods import is_month

# The share of revenue taken as cost where none was booked.
COST_RATIO = 0.65

# Amounts that a ledger may bring along although preparation derives them.
DERIVED_AMOUNTS = ("gross_margin", "variance_vs_budget", "variance_vs_prior_year")


class MissingColumnsError(ValueError):
    """An input lacks columns that the job cannot do without."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing columns: {', '.join(missing)}")
        self.missing = tuple(missing)


def require_columns(
    rows: DataFrame, names: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``rows``, or refuse them by naming every missing column. Starts no job."""
    missing = [name for name in dict.fromkeys(names) if name not in rows.columns]
    if missing:
        raise MissingColumnsError(missing)
    return rows


def has_valid_period(rows: DataFrame, source: str = "period") -> Column:
    """Whether a row's text, date or timestamp in ``source`` gives a valid month."""
    return is_month(_month_text_sql(rows, source))


def filter_valid_periods(rows: DataFrame, source: str = "period") -> DataFrame:
    """The rows with a valid month in ``source``, and that month's first day as ``period``."""
    first_day = expr(f"try_cast({_month_text_sql(rows, source)} AS DATE)")
    return rows.where(has_valid_period(rows, source)).withColumn("period", first_day)


def filter_invalid_periods(rows: DataFrame, source: str = "period") -> DataFrame:
    """The rows that ``dated`` leaves out, unchanged."""
    return rows.where(~has_valid_period(rows, source))


def filter_year_range(
    rows: DataFrame, first: int, last: int | None = None, source: str = "period"
) -> DataFrame:
    """The rows whose month lies in the years ``first`` to ``last``, or in ``first`` alone.

    The test is a range on the column as it is stored, text or date, so a scan can skip by it.
    Invalid texts inside the range are left for ``dated`` to remove.
    """
    bounds = first, (last or first) + 1
    is_text = isinstance(rows.schema[source].dataType, StringType)
    start, end = (
        f"'{year}-'" if is_text else f"DATE '{year}-01-01'" for year in bounds
    )
    return rows.where(f"{quoted(source)} >= {start} AND {quoted(source)} < {end}")


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Whether none of ``keys`` is null. Any text, even blank, is a name."""
    return expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def amount_of(rows: DataFrame, name: str) -> Column:
    """A text or numeric column as a finite double, or null where it holds no such number."""
    if isinstance(rows.schema[name].dataType, StringType):
        return parse_amount(quoted(name))
    return finite_or_null(f"double({quoted(name)})")


def with_typed_amounts(
    rows: DataFrame, names: Sequence[str] = LEDGER_AMOUNTS
) -> DataFrame:
    """``rows`` with ``amount_of`` applied to those of ``names`` that exist."""
    return rows.withColumns(
        {name: amount_of(rows, name) for name in names if name in rows.columns}
    )


def with_filled_amounts(rows: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Fill a missing actual with 0, then budget with that actual and cost with a share of it.

    Prior year stays missing. Columns keep their type, and absent ones are not added.
    """
    rows = rows.withColumn("actual_revenue", coalesce_zero(rows, "actual_revenue"))
    filled = {}
    if "budget_revenue" in rows.columns:
        filled["budget_revenue"] = coalesce("budget_revenue", "actual_revenue")
    if "cost" in rows.columns:
        filled["cost"] = coalesce(
            "cost", multiply_by_fraction(rows, "actual_revenue", cost_ratio)
        )
    return rows.withColumns(filled)


def clean_lines(raw: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Type and fill ledger lines or warehouse actuals; works on streams too.

    Lines with an invalid period are left out (see ``undated``). ``year`` and ``month`` are taken
    from the period, whatever was keyed in. Null names, repeats and unknown columns stay.
    """
    lines = filter_valid_periods(require_columns(raw, ("period", "actual_revenue")))
    counts = {"year": F.year("period"), "month": month("period")}
    if ("transactions", "string") in lines.dtypes:
        counts["transactions"] = parse_count("transactions")
    lines = lines.withColumns(counts)
    typed = with_typed_amounts(lines, (*LEDGER_AMOUNTS, *DERIVED_AMOUNTS))
    return with_filled_amounts(typed, cost_ratio)


def clean_budget(raw: DataFrame) -> DataFrame:
    """The validly dated budget rows; a missing amount stays null."""
    return with_typed_amounts(
        filter_valid_periods(require_columns(raw, ("period", "budget_revenue")))
    )


def clean_forecasts(raw: DataFrame) -> DataFrame:
    """The forecast rows for a valid month, with that month added as the date ``period``."""
    require_columns(raw, ("forecast_period", "forecast"))
    return with_typed_amounts(
        filter_valid_periods(raw, "forecast_period"), FORECAST_AMOUNTS
    )


def _month_text_sql(rows: DataFrame, source: str) -> str:
    text = f"string({quoted(source)})"
    if isinstance(
        rows.schema[source].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return f"left({text}, 7)"
    return text
