"""Running NumPy code over documents inside tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import ledgercast

# Task code travels with the task, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(ledgercast)

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    rows: DataFrame,
    work: Callable[[Batches], Batches],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Run ``work`` over each partition, in batches of about ``BATCH_BYTES`` of one column.

    Unless the session has its own limit, Spark is also asked to send small batches, which bounds
    the memory outside the executors' heaps.
    """
    settings = rows.sparkSession.conf
    if settings.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        settings.set(_ARROW_BATCH_BYTES_KEY, str(4 * BATCH_BYTES))

    def run(batches: Batches) -> Batches:
        yield from work(
            part for batch in batches for part in _split_batch(batch, sized_by)
        )

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Like ``map_partitions``, for work that turns each batch into a dictionary of columns."""

    def run(batches: Batches) -> Batches:
        return (pa.record_batch(work(batch)) for batch in batches)

    run.__name__ = work.__name__
    return map_partitions(rows, run, schema, sized_by)


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """The numbers that a binary or string column holds."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the wanted values."""
        positions = np.flatnonzero(wanted)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def sorted(self) -> "Ragged":
        """Each row in ascending order."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered:
            row.sort()
        return ordered

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """The distinct values of each sorted row, and how often each of them occurs."""
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = self.values[1:] != self.values[:-1]
        is_new[self.offsets] = True
        return self.where(is_new[:-1]), np.diff(np.flatnonzero(is_new))

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """An Arrow list column; 64-bit hashes become Spark's signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, joined."""
    before = np.cumsum(lengths) - lengths
    joined = np.repeat(starts - before, lengths)
    joined += np.arange(len(joined))
    return joined


def _split_batch(batch: pa.RecordBatch, sized_by: str) -> Batches:
    sizes = pc.binary_length(batch[sized_by]).to_numpy()
    total = int(sizes.sum()) + 1
    part = (np.cumsum(sizes) - sizes) * max(round(total / BATCH_BYTES), 1) // total
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    return (batch[start:end] for start, end in zip(cuts, cuts[1:]))
