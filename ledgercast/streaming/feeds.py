"""Streaming jobs in which newer versions supersede older ones: corrections and resent files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgercast.columns import PRODUCT_MONTH, DEPARTMENT_MONTH
from ledgercast.functions.money import cast_to_doubles, sum_amounts
from ledgercast.operators.cleaning import has_non_null_keys
from ledgercast.operators.corrections import (
    get_latest_corrections,
    find_invalid_corrections,
    clean_corrections,
)
from ledgercast.operators.relational import get_latest_per_key, union_by_name
from ledgercast.runtime import new_temp_path, materialize, run_concurrently
from ledgercast.sources.inbox import (
    extract_accepted_records,
    parse_files,
    read_inbox,
    get_rejected_files,
)
from ledgercast.streaming.base import StreamingJob, build_partition_filter


class CorrectionStream(StreamingJob):
    """Maintains the latest correction and the distinct correction count per product-month key.

    Redeliveries are deduplicated against a stored log of processed corrections. Spark's built-in
    streaming deduplication would shuffle all copies of a correction to one task. The log and the
    current corrections are partitioned by month, and a batch reads only the affected months.
    """

    STREAMED_TABLES = ("revenue_corrections",)

    def start(self, feed: DataFrame) -> None:
        """Consume the raw feed; invalid corrections are quarantined with their ``fault``."""
        self._append(find_invalid_corrections(feed), "quarantine")
        self._for_each_batch(clean_corrections(feed), "current", "append", self._upsert)

    def read(self) -> DataFrame:
        return self._table("current", PRODUCT_MONTH).read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = self._table(
            "seen", ("period", "correction_id"), partition_by="period"
        )
        current_table = self._table("current", PRODUCT_MONTH, partition_by="period")
        new_df = materialize(batch_df.distinct())
        period_filter = build_partition_filter(new_df, "period")
        if seen_table.exists(before=batch_id):
            seen_df = seen_table.read(before=batch_id).where(period_filter)
            new_df = materialize(new_df.join(seen_df, seen_table.keys, "left_anti"))
        seen_table.add(new_df.select(*seen_table.keys), batch_id)

        candidates_df = new_df.select(*batch_df.columns, expr("1L AS counted"))
        if current_table.exists(before=batch_id):
            keys_df = candidates_df.select(*PRODUCT_MONTH).distinct()
            affected_df = (
                current_table.read(before=batch_id)
                .where(period_filter)
                .join(keys_df, list(PRODUCT_MONTH))
            )
            candidates_df = union_by_name(
                candidates_df, affected_df.withColumnRenamed("corrections", "counted")
            )
        latest_df = get_latest_corrections(
            candidates_df, expr("sum(counted) AS corrections")
        )
        current_table.add(latest_df.drop("counted"), batch_id)


class InboxStream(StreamingJob):
    """Validates incoming ledger files and stores the records of accepted files.

    Each file's monthly subtotals are stored alongside its records. Totals include only the latest
    accepted file for each file name, so a resent file supersedes its earlier version regardless of
    arrival order, and no stored data is rewritten.
    """

    STREAMED_TABLES = ("ledger_files",)
    FILES_PER_BATCH = 10_000

    def start(self, files: DataFrame) -> None:
        """Consume a stream of inbox files; rejected files are quarantined with their ``status``."""
        self._for_each_batch(files, "inbox", "append", self._store)

    def watch(self, inbox_dir: str) -> None:
        """Poll a directory of CSV files, as an alternative to ``start``.

        Spark's file source tracks files by path, so it misses a file that is resent to the same
        path. This method lists the directory on every trigger and ingests unprocessed deliveries.
        """
        if "availableNow" in self._trigger:
            self._poll(inbox_dir)
        else:
            rate_df = self.spark.readStream.format("rate-micro-batch").load(
                rowsPerBatch=1
            )
            writer = rate_df.writeStream.foreachBatch(lambda *_: self._poll(inbox_dir))
            options = {"checkpointLocation": new_temp_path(self.spark, "inbox-clock")}
            self.queries.append(writer.trigger(**self._trigger).start(**options))

    def read(self) -> DataFrame:
        """Return file, record and revenue totals by month and department for the latest files."""
        accepted_df = self._table("files").read()
        latest_files_df = get_latest_per_key(
            accepted_df, ["file_name"], ["received_at", "file_id"]
        )
        totals_df = sum_amounts(
            self._table("subtotals")
            .read()
            .join(latest_files_df, "file_id", "left_semi"),
            DEPARTMENT_MONTH,
            expr("count(*) AS files"),
            expr("sum(records) AS records"),
            actual_revenue="actual_revenue",
        )
        return cast_to_doubles(totals_df).select(
            *DEPARTMENT_MONTH, "files", "records", "actual_revenue"
        )

    def _poll(self, inbox_dir: str) -> None:
        """Ingest unprocessed files in batches; an interrupted batch is retried and overwritten."""
        status_tables = self._table("files"), self._table("quarantine")
        while True:
            batch_id = max(status_tables[0].versions(), default=-1) + 1
            seen_df = (
                union_by_name(*(table.read(before=batch_id) for table in status_tables))
                if batch_id
                else None
            )
            files_df = materialize(
                read_inbox(self.spark, inbox_dir, seen_df, self.FILES_PER_BATCH)
            )
            if batch_id and files_df.isEmpty():
                return
            self._store(files_df, batch_id)

    def _store(self, files: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_files(files))
        records_df = extract_accepted_records(parsed_df)
        subtotals_df = sum_amounts(
            records_df.where(has_non_null_keys(DEPARTMENT_MONTH)).fillna(
                0, ["actual_revenue"]
            ),
            ["file_id", *DEPARTMENT_MONTH],
            expr("count(*) AS records"),
            actual_revenue="actual_revenue",
        )
        accepted_df = parsed_df.where("status = 'accepted'").select(
            "file_id", "file_name", "received_at"
        )
        run_concurrently(
            self.spark,
            lambda: self._table("quarantine").add(
                get_rejected_files(parsed_df), batch_id
            ),
            lambda: self._table("records").add(records_df, batch_id),
            lambda: self._table("subtotals").add(subtotals_df, batch_id),
        )
        # Commit this table last, so a file supersedes its earlier version only once it is stored.
        self._table("files").add(accepted_df, batch_id)
