"""Exact arithmetic on monetary amounts of any magnitude.

Input and output amounts are doubles, each interpreted as its decimal string representation.
Internally, an *exact amount* is the sum of two parts. ``fixed`` is a decimal with scale 10 that
fully represents a typical amount, so totals do not depend on partitioning and half-cent ties round
deterministically. ``rest`` is a double that holds the residual: amounts of 1e15 or more, and digits
beyond the tenth decimal place. No finite amount overflows or underflows.

A *formula* is a SQL expression that is linear in exact amount columns, prefixed with ``$``, such as
``$actual - $budget`` or ``sum(IF(booked, $actual, 0))``. It is evaluated once for each part.
"""

import re
from collections.abc import Sequence
from decimal import Decimal
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgercast.columns import quoted

FIXED_DECIMAL_TYPE = "DECIMAL(30,10)"
AMOUNT_PARTS = ("fixed", "rest")

# Amounts at or above this magnitude are stored in ``rest``, leaving headroom to sum 1e13 others.
_LARGE_AMOUNT_THRESHOLD = "1e15"
# Results at or above this magnitude are stored in ``rest``.
_FIXED_OVERFLOW_THRESHOLD = "1e19"
_AMOUNT_REF_PATTERN = re.compile(r"\$(`(?:[^`]|``)*`|\w+)")

# An ASCII decimal with optional sign, fraction, exponent and surrounding spaces. Spark's cast is
# too lenient: it also accepts "12d", "NaN" and hexadecimal.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


class RoundingMode(Enum):
    """Tie-breaking rule: round half to even, or round half away from zero."""

    EVEN = "bround"
    AWAY = "round"


# The fastest SQL function for rounding a double to an integer in each mode.
_ROUNDING_FUNCTIONS = {RoundingMode.EVEN: "rint", RoundingMode.AWAY: "round"}


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def parse_amount(text: str) -> Column:
    """Parse a string as a double, returning null if it is not a plain number."""
    return finite_or_null(
        f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN double({text}) END"
    )


def format_plain_number(value: str) -> Column:
    """Format a double as a round-trippable string, preferring ``12500000.5`` to ``1.25000005E7``."""
    plain_text = (
        rf"regexp_replace(string(CAST({value} AS {FIXED_DECIMAL_TYPE})), r'\B0+$', '')"
    )
    return expr(f"IF(abs({value}) BETWEEN 1e7 AND 1e19, {plain_text}, string({value}))")


def parse_count(text: str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return expr(rf"CASE WHEN {text} RLIKE r'\A[0-9]{{1,18}}\z' THEN bigint({text}) END")


def to_exact_amount(rows: DataFrame, name: str) -> Column:
    """Convert a numeric column of ``rows`` to an exact amount, unless it already is one."""
    if _is_exact(rows, name):
        return expr(quoted(name))
    return expr(
        f"IF({quoted(name)} IS NULL, NULL, {_amount_struct_sql(*_split_amount_sql(rows, name))})"
    )


def exact_literal(fixed: Decimal | None, rest: float | None) -> Column:
    """Build an exact amount literal from its parts, treating None as 0."""
    return expr(
        _combine_parts_sql(
            f"CAST('{fixed or 0}' AS DECIMAL(38,10))", f"double('{rest or 0}')"
        )
    )


def exact_expr(formula: str) -> Column:
    """Evaluate a formula as an exact amount."""
    return expr(_combine_parts_sql(*_expand_formula(formula)))


def double_sql(formula: str) -> str:
    """Return SQL that evaluates a formula to the nearest double, preserving the exact sign."""
    fixed, rest = _expand_formula(formula)
    return f"(double({fixed}) + {rest})"


def abs_formula(formula: str) -> str:
    """Return a formula for the absolute value of ``formula``."""
    return f"IF({double_sql(formula)} < 0, -({formula}), {formula})"


def exact_sum(rows: DataFrame, name: str) -> Column:
    """Sum a column exactly and return a double, or 0 if it has no non-null values."""
    fixed, rest = _split_amount_sql(rows, name)
    return expr(f"coalesce(double(sum({fixed})) + sum({rest}), 0)")


def coalesce_zero(rows: DataFrame, name: str) -> Column:
    """Replace nulls with 0 in a numeric or exact amount column."""
    return expr(
        f"coalesce({quoted(name)}, {_amount_struct_sql('0', '0D') if _is_exact(rows, name) else 0})"
    )


def multiply_by_fraction(rows: DataFrame, name: str, share: float) -> Column:
    """Multiply a column by a decimal fraction; exact amounts stay exact, others become doubles."""
    fixed, rest = (f"({part} * {share}BD)" for part in _split_amount_sql(rows, name))
    if not _is_exact(rows, name):
        return expr(f"double({fixed}) + {rest}")
    cast_residual = (
        f"coalesce(double({fixed} - try_cast({fixed} AS {FIXED_DECIMAL_TYPE})), 0)"
    )
    return expr(_combine_parts_sql(fixed, f"{rest} + {cast_residual}"))


def multiply_by_count(formula: str, count: str) -> Column:
    """Multiply an exact amount by a count. Spark reduces a product this wide to scale 6, so the
    amount is temporarily scaled by 10,000 to preserve the other four decimal places."""
    fixed, rest = _expand_formula(formula)
    scaled = f"CAST({fixed} * 10000 AS DECIMAL(30,6))"
    product = f"CAST({scaled} * ({count}) AS DECIMAL(30,6)) * 0.0001"
    magnitude = f"abs(double({fixed}) * ({count}))"
    return expr(
        f"""CASE WHEN {magnitude} < {_FIXED_OVERFLOW_THRESHOLD} THEN {_amount_struct_sql(product, f"{rest} * ({count})")}
                 WHEN {magnitude} >= {_FIXED_OVERFLOW_THRESHOLD} THEN {_amount_struct_sql("0", f"{double_sql(formula)} * ({count})")}
            END"""
    )


def split_cents(rows: DataFrame, name: str) -> tuple[Column, Column]:
    """Split an amount into two doubles: rounded cents, and a remainder in units of 1e-8 cents.

    For a typical amount both are integers, so they sum without rounding error. A sliding window
    recomputes its frame for every row, and sums doubles many times faster than decimals. See
    ``mean_of_cents``.
    """
    fixed, rest = _split_amount_sql(rows, name)
    value = (
        double_sql(f"${quoted(name)}")
        if _is_exact(rows, name)
        else f"double({quoted(name)})"
    )
    cents = f"rint({value} * 100)"
    remainder = f"double(({fixed} * 100 - CAST({cents} AS DECIMAL(22,0))) * 100000000) + {rest} * 1e10"
    has_no_remainder = (
        f"{cents} / 100 = {value} OR abs({value}) >= {_LARGE_AMOUNT_THRESHOLD}"
    )
    return expr(cents), expr(f"IF({has_no_remainder}, 0, {remainder})")


def mean_of_cents(
    cents_sum: str, remainder_sum: str, count: str, ties: RoundingMode | None
) -> Column:
    """Compute the mean amount from summed ``split_cents`` outputs; null if the count is 0.

    The mean is rounded to cents unless ``ties`` is None. Half a cent is exactly representable in
    binary, so ties are computed without error, and near-ties are distinguished to 15 digits.
    """
    mean = f"try_divide({cents_sum} + {remainder_sum} / 1e8, {count})"
    if ties is not None:
        mean = f"{_ROUNDING_FUNCTIONS[ties]}({mean})"
    return expr(f"{mean} / 100 + 0")


def round_to_cents(formula: str, ties: RoundingMode = RoundingMode.EVEN) -> Column:
    """Evaluate a formula as an exact amount rounded to whole cents."""
    fixed, rest = _expand_formula(formula)
    small_residual = f"CAST(IF(abs({rest}) < 1, {rest}, 0) AS DECIMAL(17,16))"
    rounded = _amount_struct_sql(
        f"{ties.value}({fixed} + {small_residual}, 2)",
        f"IF(abs({rest}) < 1, 0, {rest})",
    )
    return expr(f"IF({rest} IS NULL, NULL, {rounded})")


def divide_by_count(
    formula: str, count: str, places: int = 2, ties: RoundingMode = RoundingMode.EVEN
) -> Column:
    """Divide a formula by a count with exact rounding; null if the count is 0."""
    return _rounded_ratio(
        _expand_formula(formula), (count, "0D"), 1, places, ties, if_zero="NULL"
    )


def percent_or_zero(numerator: str, base: str) -> Column:
    """Compute a variance percentage from two formulas: two places, half to even, 0 if base is 0."""
    return _rounded_ratio(
        _expand_formula(numerator),
        _expand_formula(base),
        100,
        2,
        RoundingMode.EVEN,
        if_zero="0",
    )


def percent_or_null(
    numerator: str, base: str, places: int = 2, ties: RoundingMode = RoundingMode.AWAY
) -> Column:
    """Compute a SQL-style percentage: rounded half away from zero by default, null if base is 0."""
    return _rounded_ratio(
        _expand_formula(numerator),
        _expand_formula(base),
        100,
        places,
        ties,
        if_zero="NULL",
    )


def unrounded_percent(numerator: str, base: str) -> Column:
    """Compute a full-precision percentage from two formulas; null if base is 0."""
    return expr(f"try_divide(100 * {double_sql(numerator)}, {double_sql(base)}) + 0")


def with_variance_columns(
    rows: DataFrame,
    left_col: str,
    right_col: str,
    base_col: str,
    diff_col: str,
    pct_col: str,
) -> DataFrame:
    """Add ``left_col - right_col`` as a double and as a ``percent_or_zero`` of ``base_col``.

    This runs on every ledger line, so the parts are kept as plain columns and subtracted only once.
    """
    parts = {
        f"_{column}_{part}": expr(sql)
        for column in (left_col, right_col)
        for part, sql in zip(AMOUNT_PARTS, _split_amount_sql(rows, column))
    }
    diffs = {
        f"_gap_{part}": expr(f"_{left_col}_{part} - _{right_col}_{part}")
        for part in AMOUNT_PARTS
    }
    ratio = _rounded_ratio(
        diffs,
        [f"_{base_col}_{part}" for part in AMOUNT_PARTS],
        100,
        2,
        RoundingMode.EVEN,
        "0",
    )
    results = {diff_col: expr("double(_gap_fixed) + _gap_rest"), pct_col: ratio}
    return (
        rows.withColumns(parts)
        .withColumns(diffs)
        .withColumns(results)
        .drop(*parts, *diffs)
    )


def cast_to_exact(rows: DataFrame, *names: str) -> DataFrame:
    """Cast the named columns to exact amounts."""
    return rows.withColumns({name: to_exact_amount(rows, name) for name in names})


def cast_to_doubles(rows: DataFrame) -> DataFrame:
    """Cast every exact amount column to the nearest double, the library's output type."""
    names = [name for name in rows.columns if _is_exact(rows, name)]
    return rows.withColumns(
        {name: expr(double_sql(f"${quoted(name)}")) for name in names}
    )


def sum_amounts(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column, **amounts: str
) -> DataFrame:
    """Group by ``keys`` and sum amounts exactly, specified as ``result_name="source_name"``.

    A sum with no non-null values is null. ``extra_aggs`` are appended after the totals.
    """
    totals = [
        expr(
            _combine_parts_sql(
                *(f"sum({part})" for part in _split_amount_sql(rows, source))
            )
        ).alias(name)
        for name, source in amounts.items()
    ]
    return rows.groupBy(*keys).agg(*totals, *extra_aggs)


def _is_exact(rows: DataFrame, name: str) -> bool:
    data_type = rows.schema[name].dataType
    return isinstance(data_type, StructType) and tuple(data_type.names) == AMOUNT_PARTS


def _expand_formula(formula: str) -> tuple[str, ...]:
    return tuple(
        _AMOUNT_REF_PATTERN.sub(rf"\1.{part}", f"({formula})") for part in AMOUNT_PARTS
    )


def _split_amount_sql(rows: DataFrame, name: str) -> tuple[str, ...]:
    """Return SQL for the ``fixed`` and ``rest`` parts of a column.

    Spark casts a double to a decimal via a string. Nearly all amounts are whole cents, so they
    use an integer fast path that is several times faster.
    """
    if _is_exact(rows, name):
        return _expand_formula(f"${quoted(name)}")
    value = f"double({quoted(name)})"
    cents = f"rint({value} * 100)"
    is_large = f"abs({value}) >= {_LARGE_AMOUNT_THRESHOLD}"
    is_cents = f"{cents} / 100 = {value} AND abs({value}) < 1e13"
    fast_path = (
        f"CAST(CAST(floor({cents}) AS DECIMAL(20,0)) * 0.01 AS {FIXED_DECIMAL_TYPE})"
    )
    fallback = f"CAST(IF({is_large}, 0, {value}) AS {FIXED_DECIMAL_TYPE})"
    return (
        f"IF({is_cents}, {fast_path}, {fallback})",
        f"IF({is_cents}, 0, {value} - {fallback})",
    )


def _amount_struct_sql(fixed: str, rest: str) -> str:
    """Return SQL for an exact amount struct. The cast narrows Spark's widened result precision;
    without that headroom, later arithmetic would lose decimal places."""
    return (
        f"named_struct('fixed', CAST({fixed} AS {FIXED_DECIMAL_TYPE}), 'rest', {rest})"
    )


def _combine_parts_sql(fixed: str, rest: str) -> str:
    return f"""CASE WHEN abs({fixed}) < {_FIXED_OVERFLOW_THRESHOLD}BD THEN {_amount_struct_sql(fixed, rest)}
                    WHEN {fixed} IS NOT NULL THEN {_amount_struct_sql("0", f"double({fixed}) + {rest}")} END"""


def _rounded_ratio(
    numerator: Sequence[str],
    base: Sequence[str],
    factor: int,
    places: int,
    ties: RoundingMode,
    if_zero: str,
) -> Column:
    """Return ``factor * numerator / base`` as a double, rounded as if at arbitrary precision.

    Double division handles values that are not near a tie or have a nonzero ``rest``. For the few
    others, decimal division counts half-units in the last place, and the remainder shows whether
    the value is exactly on a half-unit or past it. Adding zero normalizes negative zero.
    """
    (num_fixed, num_rest), (base_fixed, base_rest) = numerator, base
    scale = factor * 10**places
    round_func = _ROUNDING_FUNCTIONS[ties]
    divisor = f"double({base_fixed}) + {base_rest}"
    scaled_ratio = (
        f"(try_divide(double({num_fixed}) + {num_rest}, {divisor}) * {scale})"
    )
    doubled_num = f"({num_fixed} * {2 * scale})"
    tie_offset = f"sign({doubled_num} % {base_fixed}) * sign({base_fixed}) * 0.25D"
    return expr(
        f"""CASE WHEN abs({scaled_ratio} - rint({scaled_ratio})) < 0.49 THEN rint({scaled_ratio})
                 WHEN {divisor} = 0 THEN {if_zero}
                 ELSE {round_func}(IF({num_rest} = 0 AND {base_rest} = 0,
                     ({doubled_num} DIV {base_fixed}) * 0.5D + {tie_offset}, {scaled_ratio}))
            END / {10**places} + 0"""
    )
