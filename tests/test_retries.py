"""Tests that job results and counts are unchanged when tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgercast.operators.cleaning import filter_invalid_periods
from ledgercast.plans.intake import prepare
from ledgercast.plans.variance_run import run_variance
from ledgercast.queries import intake_sql, variance_sql
from ledgercast.sources.tables import read_table
from tests.support import assert_same_table, run_sql


def inject_transient_failures(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task fails on its first attempt, after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (prepare, intake_sql.PREPARED_LEDGER),
        (run_variance, variance_sql.DEPARTMENT_SCORECARD),
    ],
    ids=["prepare", "variance"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, long_series_data, tmp_path, caplog, job, sql
):
    raw_df = read_table(spark, long_series_data, "revenue_ledger")
    assert_same_table(
        job(inject_transient_failures(raw_df), str(tmp_path)),
        run_sql(sql, long_series_data),
    )
    assert f"Set aside {filter_invalid_periods(raw_df).count()} rows" in caplog.text
