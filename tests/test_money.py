"""Tests for exact amount parsing, summation and rounding, checked against rational arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from ledgercast.functions import money
from ledgercast.functions.money import RoundingMode
from tests.support import session_setting


def round_to_places(value: Fraction, places: int, mode: RoundingMode) -> float:
    if mode is RoundingMode.EVEN:
        return float(round(value, places))
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def make_exact_pairs_df(spark, pairs):
    df = spark.createDataFrame(
        pairs, f"part {money.FIXED_DECIMAL_TYPE}, base {money.FIXED_DECIMAL_TYPE}"
    )
    return df.selectExpr(
        *(f"struct({name} AS fixed, 0D AS rest) AS {name}" for name in df.columns)
    )


def test_parse_amount_accepts_only_plain_finite_decimals(spark):
    valid = {
        "1": 1,
        "-2.50": -2.5,
        " +3. ": 3,
        ".5": 0.5,
        "1.25E+02": 125,
        "1e-2": 0.01,
    }
    invalid = [
        "",
        " ",
        "-",
        ".",
        "1,200.50",
        "$9",
        "(1)",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
    ]
    invalid += ["1e999", "1 2", "1\n", "\t1", "１", "e5", None]
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "text string")
    assert dict(df.select("text", money.parse_amount("text")).collect()) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_to_exact_amount_matches_decimal_repr_of_double(spark):
    values = [
        0.1,
        -0.07,
        1.005,
        123456.7891,
        1e-9,
        9999999999999.99,
        1e15,
        -3.5e18,
        1e300,
        4e-11,
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    amounts = dict(df.select("value", money.to_exact_amount(df, "value")).collect())
    assert all(
        amounts[x].fixed + Decimal(repr(amounts[x].rest)) == Decimal(repr(x))
        for x in values
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_amounts_handles_values_outside_decimal_range(spark, ansi):
    groups = {
        "large": ([1e25, 3e25], 4e25),
        "cancelling": ([1e300, 0.07, -1e300], 0.07),
        "tiny": ([4e-11, 4e-11], 8e-11),
        "smallest": ([5e-324, 0.0], 5e-324),
    }
    rows = [(name, value) for name, (values, _) in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, value double")
    df = df.union(spark.range(200_000).selectExpr("'many'", "9e14"))
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        totals = dict(
            money.cast_to_doubles(
                money.sum_amounts(df, ["name"], total="value")
            ).collect()
        )
    expected = {name: total for name, (_, total) in groups.items()} | {"many": 1.8e20}
    assert totals == pytest.approx(expected, rel=1e-15, abs=0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_amounts_is_exact_regardless_of_partitioning(spark, partitions):
    df = spark.range(10_000, numPartitions=partitions).select(lit(0.1).alias("value"))
    assert money.sum_amounts(df, [], total="value").first().total == (1000, 0)


def test_ratio_rounding_matches_rational_arithmetic_at_and_near_ties(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(1500):
        base = (
            Decimal(rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randint(1, 14)))
            / 100
        )
        tie_part = base * (2 * rng.randint(-30_000, 30_000) + 1) / 20_000
        pairs += [(tie_part + offset * Decimal("1e-10"), base) for offset in (-1, 0, 1)]
        pairs.append((Decimal(rng.randint(-(10**8), 10**8)) / 100, base))
    result_df = make_exact_pairs_df(spark, pairs).select(
        "part.fixed",
        "base.fixed",
        money.percent_or_zero("$part", "$base"),
        money.percent_or_null("$part", "$base"),
        money.divide_by_count("$part", "base.fixed", 4),
    )
    for part, base, half_even_pct, half_away_pct, ratio in result_df.collect():
        exact = Fraction(part) / Fraction(base)
        assert half_even_pct == round_to_places(100 * exact, 2, RoundingMode.EVEN), (
            part,
            base,
        )
        assert half_away_pct == round_to_places(100 * exact, 2, RoundingMode.AWAY), (
            part,
            base,
        )
        assert ratio == round_to_places(exact, 4, RoundingMode.EVEN), (part, base)


def test_percentages_handle_zero_and_null_denominators(spark):
    cases = [
        (Decimal(5), Decimal(0)),
        (Decimal(5), None),
        (Decimal("-0.0001"), Decimal(1000)),
    ]
    percent_cols = money.percent_or_zero("$part", "$base"), money.percent_or_null(
        "$part", "$base"
    )
    result_df = make_exact_pairs_df(spark, cases).select(*percent_cols)
    assert (
        str([tuple(row) for row in result_df.collect()])
        == "[(0.0, None), (None, None), (0.0, 0.0)]"
    )


def test_multiply_by_count_preserves_precision(spark):
    df = make_exact_pairs_df(spark, [(Decimal("1.0000000001"), Decimal(10**14))])
    products = (
        money.multiply_by_count(name, f"{10**12 + 1}L") for name in ("$part", "$base")
    )
    expected = ((Decimal("1000000000101.0000000001"), 0), (0, 1e14 * (10**12 + 1)))
    assert df.select(*products).first() == expected
