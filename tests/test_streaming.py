"""Streaming results match batch results regardless of arrival order, batch size and restarts."""

import os
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from ledgercast.queries import updates, updates_sql
from ledgercast.queries.dates import ALERTS_SINCE
from ledgercast.sources.stored import VersionedTable
from ledgercast.sources.tables import read_table, stream_table
from ledgercast.streaming.actuals import (
    AnomalyAlertStream,
    BudgetVarianceStream,
    ForecastAccuracyStream,
    SeriesFeatureStream,
)
from ledgercast.streaming.feeds import CorrectionStream, InboxStream
from tests import brute_force
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, assert_same_table, run_sql, unreadable


@pytest.fixture
def rough_run(spark, tmp_path, monkeypatch):
    """Run a job on the edge-case tables in three deliveries, restarting it for each.

    The second delivery fails just after ``fail_after_table`` is written, before Spark commits
    the micro-batch, so that batch is replayed.
    """

    def read_stream(name: str):
        return stream_table(spark, f"{tmp_path}/landing", name, files_per_batch=1)

    def run(job_type, start_job, fail_after_table: str | None):
        def run_to_completion():
            job = job_type(spark, f"{tmp_path}/job")
            start_job(job, read_stream)
            job.wait()
            return job

        def add_then_fail(table, *args, original_add=VersionedTable.add):
            original_add(table, *args)
            if Path(table.path).name == fail_after_table:
                raise RuntimeError("stopped")

        for part in (2, 0, 1):
            delivery = {
                name: rows[part::3] for name, rows in make_edge_case_tables().items()
            }
            write_tables(delivery, tmp_path / "landing", f"part-{part}")
            if part == 0 and fail_after_table:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="stopped"
                ):
                    patch.setattr(VersionedTable, "add", add_then_fail)
                    run_to_completion()
            else:
                job = run_to_completion()
        return job

    return run


def expected_inbox_totals(data_dir: str) -> list[tuple]:
    files = brute_force.read_table_rows(data_dir, "ledger_files")
    latest_records_by_file = {}
    groups = defaultdict(list)
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        (status, *_), records = brute_force.validate_file(file["csv_text"])
        if status == "accepted":
            latest_records_by_file[file["file_name"]] = records
    for name, records in latest_records_by_file.items():
        for record in records:
            if record["period"] and record["department"]:
                year, month = map(int, record["period"].split("-"))
                amount = brute_force.number_of(record["actual_revenue"]) or 0
                groups[date(year, month, 1), record["department"]].append(
                    (name, amount)
                )
    return [
        (
            *key,
            len(dict(entries)),
            len(entries),
            float(sum(amount for _, amount in entries)),
        )
        for key, entries in groups.items()
    ]


def wait_for_full_batch(query) -> None:
    def get_last_batch_id() -> int:
        return query.lastProgress.batchId if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_batch_id:
        query.awaitTermination(0.2)


def test_budget_variance(spark, odd_data, rough_run):
    budget_df = read_table(spark, odd_data, "revenue_budget")
    job = rough_run(
        BudgetVarianceStream,
        lambda job, read_stream: job.start(read_stream("revenue_actuals"), budget_df),
        "report",
    )
    assert_same_table(job.read(), run_sql(updates_sql.BOOKED_VARIANCE, odd_data))
    invalid_period_count = sum(
        not brute_force.parse_month_index(row[0])
        for row in make_edge_case_tables()["revenue_actuals"]
    )
    assert (
        spark.read.parquet(f"{job.folder}/quarantine").count()
        == invalid_period_count
        > 0
    )


def test_series_features(odd_data, rough_run):
    job = rough_run(
        SeriesFeatureStream,
        lambda job, read_stream: job.start(read_stream("revenue_actuals")),
        "features",
    )
    assert_same_table(job.read(), run_sql(updates_sql.LATEST_SERIES_FEATURES, odd_data))


def test_forecast_accuracy(odd_data, rough_run):
    def start_job(job, read_stream):
        job.start(read_stream("revenue_actuals"), read_stream("revenue_forecasts"))

    job = rough_run(ForecastAccuracyStream, start_job, "grades")
    assert_same_table(job.read(), run_sql(updates_sql.LATEST_FORECAST_GRADES, odd_data))


def test_alerts_keep_initial_baseline_across_restarts(spark, odd_data, rough_run):
    actuals_df = read_table(spark, odd_data, "revenue_actuals")
    histories = iter([actuals_df, actuals_df.limit(0), actuals_df.limit(50)])

    def start_job(job, read_stream):
        job.store_baseline(next(histories), ALERTS_SINCE)
        job.start(read_stream("revenue_actuals"), ALERTS_SINCE)

    job = rough_run(AnomalyAlertStream, start_job, None)
    assert_same_table(job.read(), run_sql(updates_sql.ANOMALY_ALERTS, odd_data))


def test_corrections(spark, odd_data, rough_run):
    job = rough_run(
        CorrectionStream,
        lambda job, read_stream: job.start(read_stream("revenue_corrections")),
        "current",
    )
    assert_same_table(job.read(), run_sql(updates_sql.CURRENT_CORRECTIONS, odd_data))
    quarantined_ids_df = (
        spark.read.parquet(f"{job.folder}/quarantine")
        .select("correction_id")
        .distinct()
    )
    accepted_count = job.read().selectExpr("sum(corrections)").first()[0]
    input_ids = {row[0] for row in make_edge_case_tables()["revenue_corrections"]}
    assert accepted_count + quarantined_ids_df.count() == len(input_ids)


def test_inbox(spark, odd_data, rough_run):
    job = rough_run(
        InboxStream,
        lambda job, read_stream: job.start(read_stream("ledger_files")),
        "files",
    )
    assert_same_rows(job.read().collect(), expected_inbox_totals(odd_data))
    validation_results = [
        brute_force.validate_file(row[3])
        for row in make_edge_case_tables()["ledger_files"]
    ]
    quarantine_df = VersionedTable(spark, f"{job.folder}/quarantine").read()
    records_df = VersionedTable(spark, f"{job.folder}/records").read()
    assert quarantine_df.count() == sum(
        result[0] != "accepted" for result, _ in validation_results
    )
    assert records_df.count() == sum(
        len(accepted) for _, accepted in validation_results
    )


def test_ingests_inbox_table_in_one_batch(spark, sample_data):
    totals_df = updates.stream_ingest_ledger_files(spark, sample_data)
    assert_same_rows(totals_df.collect(), expected_inbox_totals(sample_data))


def test_watch_ingests_new_files_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = InboxStream(spark, f"{tmp_path}/job", interval="100 milliseconds")
    job.watch(f"{tmp_path}/inbox")
    try:
        for day, amount in (("monday", 1), ("tuesday", 2)):
            (tmp_path / day).mkdir()
            csv_text = f"period,department,region,actual_revenue\n2024-01,A,N,{amount}"
            (tmp_path / day / "imaging.csv").write_text(csv_text)
            (tmp_path / day).rename(tmp_path / "inbox" / day)
            wait_for_full_batch(job.queries[0])
            assert job.read().collect() == [(date(2024, 1, 1), "A", 1, 1, amount)]
    finally:
        job.stop()


def test_file_redelivered_to_same_path_replaces_previous_version(spark, tmp_path):
    (inbox := tmp_path / "in box").mkdir()
    (inbox / "nothing+[1].csv").touch()
    job = InboxStream(spark, f"{tmp_path}/job")
    for mtime, amount in ((1000, 100), (1000, 100), (2000, 250)):
        file = inbox / "UP {a}.CSV"
        file.write_text(
            f"period,department,region,actual_revenue\n2024-01,A,N,{amount}"
        )
        os.utime(file, (mtime, mtime))
        job.watch(str(inbox))
        assert job.read().collect() == [(date(2024, 1, 1), "A", 1, 1, amount)]
    assert VersionedTable(spark, f"{job.folder}/records").read().count() == 2
    quarantine_df = VersionedTable(spark, f"{job.folder}/quarantine").read()
    file_statuses = quarantine_df.select("file_name", "status").collect()
    assert file_statuses == [("nothing+[1].csv", "missing_columns")]


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (SeriesFeatureStream, updates_sql.LATEST_SERIES_FEATURES),
        (ForecastAccuracyStream, updates_sql.LATEST_FORECAST_GRADES),
        (CorrectionStream, updates_sql.CURRENT_CORRECTIONS),
    ],
    ids=["features", "grades", "corrections"],
)
def test_incremental_batch_reads_only_affected_partitions(
    spark, tmp_path, job_type, sql
):
    def ingest(tables: dict, part: str):
        landing_dir = write_tables(tables, tmp_path / "landing", part)
        job = job_type(spark, f"{tmp_path}/job")
        job.start(
            *(stream_table(spark, landing_dir, name) for name in job.STREAMED_TABLES)
        )
        job.wait()
        return job

    ingest(make_edge_case_tables(), "all")
    dimensions = ("Imaging", "North", "Basic")
    now = ALERTS_SINCE
    single_key_update = {
        "revenue_actuals": [("2025-09", 2025, 9, *dimensions, 12.5, 1.0, 1, now)],
        "revenue_corrections": [
            (10**9, now, "upsert", "2025-09", *dimensions, 12.5, 1.0, 1, None)
        ],
    }
    bucket = f"pmod(xxhash64('Imaging', 'North'), {SeriesFeatureStream.BUCKETS})"
    affected_partitions = {
        "period=2025-09-01",
        f"bucket={spark.sql(f'SELECT {bucket}').first()[0]}",
    }
    data_files = tmp_path.glob("job/*/table_version=0/*=*/*.parquet")
    with unreadable(
        [file for file in data_files if file.parent.name not in affected_partitions]
    ):
        job = ingest(single_key_update, "one")
    assert_same_table(job.read(), run_sql(sql, f"{tmp_path}/landing"))
