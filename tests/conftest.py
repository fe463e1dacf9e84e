"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_long_series, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = "-XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"
    java_options += f" -Dderby.stream.error.file={temp_dir}/derby.log"
    session = (
        # Allow one retry per task, since a cluster would also retry failed tasks.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.warehouse.dir", f"{temp_dir}/catalog")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC to expose code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of generated tables with about a hundred ledger series."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties and unparseable values."""
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def long_series_data(tmp_path_factory) -> str:
    """Write the edge-case ledger plus two series that are too large for a single task."""
    ledger_rows = make_edge_case_tables()["revenue_ledger"] + make_long_series()
    return write_tables(
        {"revenue_ledger": ledger_rows}, tmp_path_factory.mktemp("long")
    )


@pytest.fixture(scope="session", params=["sample_data", "odd_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
