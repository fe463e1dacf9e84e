"""Shared streaming job infrastructure: state directory, trigger and exactly-once table updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgercast.sources.stored import VersionedTable


def build_partition_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a filter for the partitions affected by a batch; assumes a few thousand at most."""
    return col(column).isin(
        [value for (value,) in batch_df.select(column).distinct().collect()]
    )


class StreamingJob:
    """A job that stores tables and checkpoints in ``folder``, which all executors need access to.

    Without a trigger ``interval``, such as ``"5 minutes"``, the job processes the available data
    and terminates. Table updates are versioned by batch ID, so a batch that is replayed after a
    restart overwrites its earlier attempt.

    In subclasses, ``start`` takes the streams of ``STREAMED_TABLES`` as its first arguments, and
    ``read`` returns the current result.
    """

    STREAMED_TABLES = ("revenue_actuals",)

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the rest and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()

    def _table(
        self, name: str, keys: Sequence[str] = (), partition_by: str = ""
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", keys, partition_by)

    def _for_each_batch(
        self,
        df: DataFrame,
        name: str,
        mode: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Start a query that calls ``handler`` with each micro-batch and its batch ID.

        Evaluating an aggregation's micro-batch updates the state store, so ``handler`` should
        write the batch first and work from the stored rows.
        """
        self.queries.append(
            self._writer(df, name).outputMode(mode).foreachBatch(handler).start()
        )

    def _append(self, df: DataFrame, name: str) -> None:
        """Start a query that appends to a Parquet directory via Spark's exactly-once file sink."""
        self.queries.append(
            self._writer(df, name).start(f"{self.folder}/{name}", "parquet")
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_dir = f"{self.folder}/checkpoints/{name}"
        return df.writeStream.trigger(**self._trigger).option(
            "checkpointLocation", checkpoint_dir
        )
