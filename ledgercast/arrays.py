"""Convert bounded groups of rows between Spark and NumPy on the executors."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

import ledgercast

# Pickle this package by value, so executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(ledgercast)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's defaults suit narrow rows. When a row holds a whole series or model, a batch can grow
    to 64 MB, and every Python worker holds several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_ARROW_BATCH_BYTES))


def collect_sorted_structs(fields: Sequence[str], condition: str = "true") -> Column:
    """Aggregate a group's rows into a sorted array of structs.

    Sorting makes the result independent of input order. Callers must choose grouping keys that
    bound the group size.
    """
    return expr(
        f"sort_array(collect_list(IF({condition}, struct({', '.join(fields)}), NULL)))"
    )


def structs_to_matrices(
    struct_lists: pa.ListArray, fields: Sequence[str]
) -> list[np.ndarray]:
    """Convert each array of structs in an Arrow batch to a matrix with one column per named field.

    Sums and means of very large amounts can overflow; they are clamped to the finite double range.
    """
    structs = struct_lists.flatten()
    values = np.column_stack([structs.field(name) for name in fields]).astype(
        np.float64
    )
    return _split_by_offsets(struct_lists, np.nan_to_num(values, copy=False))


def from_lists(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert each numeric list in an Arrow batch to a NumPy array."""
    return _split_by_offsets(list_array, list_array.flatten().to_numpy())


def to_lists(arrays: Sequence[np.ndarray], dtype: type = np.float64) -> pa.ListArray:
    """Build an Arrow list array with one flattened list per NumPy array."""
    offsets = np.cumsum([0, *(array.size for array in arrays)], dtype=np.int32)
    values = np.concatenate([np.empty(0, dtype), *(array.ravel() for array in arrays)])
    return pa.ListArray.from_arrays(offsets, values.astype(dtype, copy=False))


def to_struct(fields: Mapping[str, pa.Array]) -> pa.StructArray:
    """Combine equal-length Arrow arrays into a struct column."""
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _split_by_offsets(list_array: pa.ListArray, values: np.ndarray) -> list[np.ndarray]:
    offsets = list_array.offsets.to_numpy() - list_array.offsets[0].as_py()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
