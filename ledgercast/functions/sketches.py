"""Approximate aggregates with small, bounded state regardless of group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgercast.columns import quoted

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% above that.
DISTINCT_BITS = 14


def approx_quantiles(value: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per named quantile. All share one sketch and return observed values."""
    probabilities = ", ".join(f"{quantile}D" for quantile in quantiles.values())
    sketch = f"percentile_approx({value}, array({probabilities}), {QUANTILE_ACCURACY})"
    return [
        expr(f"{sketch}[{index}] AS {name}") for index, name in enumerate(quantiles)
    ]


def approx_distinct_count(names: Sequence[str]) -> Column:
    """Estimate the distinct combinations of the named columns, ignoring any that contain a null.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of
    values and not on their order or on duplicates.
    """
    columns = [quoted(name) for name in names]
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    row_hash = f"CASE WHEN {all_not_null} THEN xxhash64({', '.join(columns)}) END"
    return expr(f"theta_sketch_estimate(theta_sketch_agg({row_hash}, {DISTINCT_BITS}))")
