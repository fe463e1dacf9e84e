"""Shared test helpers for small ledgers, DuckDB queries, table comparison and query plans."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ledgercast.operators import skew
from ledgercast.sources.tables import SCHEMAS


def ledger(spark, **columns) -> DataFrame:
    """Build a raw ledger DataFrame from lists of column values, repeating scalars on every row."""
    num_rows = max(
        (len(values) for values in columns.values() if isinstance(values, list)),
        default=1,
    )
    defaults = {
        "period": "2024-01",
        "department": "Imaging",
        "region": "North",
        "actual_revenue": 1,
    }
    column_values = {
        name: values if isinstance(values, list) else [values] * num_rows
        for name, values in {**defaults, **columns}.items()
    }
    string_columns = {
        name: pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        for name, values in column_values.items()
    }
    return spark.createDataFrame(
        pa.table({"line_id": pa.array(range(num_rows)), **string_columns})
    )


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails when ``df`` is evaluated, simulating an interrupted job."""
    return df.where("assert_true(spark_partition_id() < 0, 'stopped') IS NULL")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_tuples(actual), _tuples(expected))


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that rows match in any order, with a float tolerance far below any rounding step."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=1e-13, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values into a list, optionally sorted by ``order_by``."""
    return [row[column] for row in (df.orderBy(order_by) if order_by else df).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_groups_per_partition(df: DataFrame, keys) -> int:
    """Return the maximum number of distinct ``keys`` in any partition."""
    groups_df = df.select(*keys, spark_partition_id().alias("task")).distinct()
    return max(collect_column(groups_df.groupBy("task").count(), "count"), default=0)


def force_large_table_aggregation(monkeypatch) -> None:
    """Lower the size thresholds so small tables use the large-table aggregation path."""
    monkeypatch.setattr(skew, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 250)


@contextlib.contextmanager
def session_setting(spark, key: str, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextlib.contextmanager
def unreadable(files: list[Path]):
    """Temporarily corrupt ``files`` so that reading any of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).removeprefix("large_").partition("[")[0])
        for f in table.schema
    ]


def _tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        round(value, 4) if isinstance(value, float) else -math.inf for value in row
    ]
    return exact_values, rounded_floats, [value is None for value in row]
