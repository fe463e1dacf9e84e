"""Tests for file I/O, versioned tables and the folder, JDBC and catalog warehouse backends."""

import logging
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ledgercast.plans import warehouse_run
from ledgercast.sources import stored
from ledgercast.sources import warehouse as warehouses
from ledgercast.sources.files import export, read_ledger
from ledgercast.sources.stored import VersionedTable
from ledgercast.sources.tables import read_table
from ledgercast.sources.warehouse import TableExistsError, jdbc_options, open_warehouse
from tests import brute_force
from tests.support import (
    assert_same_table,
    collect_column,
    inject_task_failure,
    ledger,
    physical_plan,
    session_setting,
)


@pytest.fixture
def derby() -> dict:
    """Return connection settings for a new in-memory Derby database in the test's Spark JVM."""
    return {"url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"}


@pytest.fixture(params=["folder", "jdbc", "catalog"])
def warehouse(request, spark, tmp_path, derby):
    if request.param == "catalog":
        database = f"test_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {database}")
        return open_warehouse(spark, {"catalog": database})
    return open_warehouse(
        spark, derby if request.param == "jdbc" else {"path": str(tmp_path)}
    )


def test_csv_round_trips_edge_case_strings_for_spark_and_external_readers(
    spark, tmp_path
):
    memos = [
        "a,b",
        '"',
        '""',
        "x\\",
        '\\"',
        " pad ",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "é😀",
    ]
    memos.append("z" * 30_000)
    df = ledger(spark, memo=[*memos, "", None]).coalesce(1)
    assert collect_column(export(df, f"{tmp_path}/new/folder", "out"), "memo") == [
        *memos,
        None,
        None,
    ]
    (part_file,) = (tmp_path / "new/folder/out.csv").glob("*.csv")
    records, _ = brute_force.parse_csv(part_file.read_bytes().decode())
    assert [record[-1] for record in records] == ["memo", *memos, "", ""]


def test_csv_writes_large_amounts_in_plain_notation_without_precision_loss(
    spark, tmp_path
):
    amounts = [189232204.03, -1e7, 12345678.123456789, 0.1 + 0.2, 1e-20, 1e300, None]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "id int, amount double"
    ).coalesce(1)
    assert (
        collect_column(export(df, str(tmp_path), "out", spell_out=True), "amount")
        == amounts
    )
    (part_file,) = (tmp_path / "out.csv").glob("*.csv")
    assert part_file.read_text().split()[1:3] == ["0,189232204.03", "1,-10000000.0"]


def test_export_overwrites_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        for regions in (["a", "b"], ["b"]):
            df = ledger(spark, region=regions)
            exported_df = export(df, str(tmp_path), "out", "parquet", ["region"])
    assert (
        collect_column(exported_df, "region") == ["b"]
        and (tmp_path / "notes.txt").exists()
    )
    assert "PartitionFilters: [isnotnull(region" in physical_plan(
        exported_df.where("region = 'b'")
    )


def test_csv_lines_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(
        'period,memo\n2024-02,"two\nlines"\n2024-01,\n'
    )
    rows = read_ledger(spark, f"{tmp_path}/ledger.csv").collect()
    assert rows == [(0, "2024-02", "two\nlines"), (1, "2024-01", None)]


@pytest.mark.parametrize("header", ["period,memo", '"period","memo"'])
def test_reads_csv_with_byte_order_mark_and_crlf(spark, tmp_path, header):
    (tmp_path / "ledger.csv").write_bytes(
        f"{header}\r\n2024-01,é\r\n\r\n".encode("utf-8-sig")
    )
    df = read_ledger(spark, str(tmp_path)).select("period", "memo")
    assert df.collect() == [("2024-01", "é")]


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("record", ["Ear, Nose,5", "Ear,,5"])
def test_csv_record_with_extra_fields_raises(spark, tmp_path, record, line_breaks):
    (tmp_path / "ledger.csv").write_text(
        f"department,actual_revenue\nEye,1\n{record}\nEye,2\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_ledger(spark, str(tmp_path), line_breaks=line_breaks)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_record_with_missing_fields_is_padded_with_nulls(
    spark, tmp_path, line_breaks
):
    (tmp_path / "ledger.csv").write_text(
        'department,region,cost\n"a,b,c,d",N\nEye\nEar,S,1\n'
    )
    rows = (
        read_ledger(spark, str(tmp_path), line_breaks=line_breaks)
        .drop("line_id")
        .collect()
    )
    assert rows == [("a,b,c,d", "N", None), ("Eye", None, None), ("Ear", "S", "1")]


def test_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    memos = [f"line {number}" for number in range(3000)]
    (tmp_path / "ledger.csv").write_text("\n".join(["memo", *memos]))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        df = read_ledger(spark, str(tmp_path), line_breaks=False)
    assert collect_column(df, "memo", "line_id") == memos
    assert len({line_id >> 33 for line_id in collect_column(df, "line_id")}) > 2


def test_csv_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("actual_revenue,cost\n1,2\n")
    (tmp_path / "b.csv").write_text("cost,actual_revenue\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_ledger(spark, str(tmp_path)).collect()


def test_versioned_table_upserts_by_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for rows in ([("a", 9), ("b", 9)], [("b", 5), ("c", 5)], [("c", None)]):
        table.add(spark.createDataFrame(rows, "key string, value int"))
    assert dict(table.read().collect()) == {"a": 9, "b": 5, "c": None}
    assert dict(table.read(before=1).collect()) == {"a": 9, "b": 9}
    table.replace(table.read())
    assert table.versions() == [3] and len(table.superseded()) == 3
    assert dict(table.read().collect()) == {"a": 9, "b": 5, "c": None}


def test_keyed_table_periodically_compacts_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_VERSIONS", 2)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    for version in (0, 1, 2, 2, 3):
        table.add(
            spark.range(version, version + 2).selectExpr("id", f"{version} AS step"),
            version,
        )
    assert table.versions() == [2, 3]
    assert collect_column(table.read(), "step", "id") == [0, 1, 2, 3, 3]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(3))
    for write in (table.replace, table.add):
        with pytest.raises(Exception, match="stopped"):
            write(inject_task_failure(spark.range(10)))
        assert table.read().count() == 3
    for _ in range(2):
        table.add(spark.range(2), version=7)
    assert table.read().count() == 5


def test_load_modes(spark, warehouse):
    for mode, num_rows, expected in [
        ("fail", 2, 2),
        ("replace", 3, 3),
        ("append", 4, 7),
    ]:
        warehouse.load(spark.range(num_rows), "numbers", mode)
        assert warehouse.read("numbers").count() == expected
    with pytest.raises(TableExistsError):
        warehouse.load(spark.range(1), "numbers", "fail")
    with pytest.raises(ValueError, match="Unknown load mode"):
        warehouse.load(spark.range(1), "numbers", "merge")
    assert warehouse.read("numbers").count() == 7


def test_settings_can_override_table_names(spark, tmp_path):
    settings = {"path": str(tmp_path)}
    aliased_warehouse = open_warehouse(
        spark, {**settings, "table_names": {"numbers": "figures"}}
    )
    aliased_warehouse.load(spark.range(2), "numbers")
    assert_same_table(
        aliased_warehouse.read("numbers"),
        open_warehouse(spark, settings).read("figures"),
    )


def test_folder_warehouse_preserves_externally_written_tables(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/numbers.parquet")
    folder_warehouse = open_warehouse(spark, {"path": str(tmp_path)})
    with pytest.raises(TableExistsError):
        folder_warehouse.load(spark.range(1), "numbers", "fail")
    with pytest.raises(ValueError, match="Cannot append"):
        folder_warehouse.load(spark.range(1).toDF("other"), "numbers", "append")
    folder_warehouse.load(spark.range(1), "numbers", "append")
    assert collect_column(folder_warehouse.read("numbers"), "id", "id") == [0, 0, 1]


def test_replace_where_overwrites_only_matching_rows_without_duplicates(
    spark, warehouse
):
    for run_id, num_rows in ((1, 2), (2, 5), (2, 3)):
        df = spark.range(num_rows).withColumn("run", lit(run_id))
        warehouse.replace_where(df, "runs", col("run") == run_id)
    assert collect_column(warehouse.read("runs"), "run", "run") == [1, 1, 2, 2, 2]


def test_external_readers_see_only_current_rows_after_failures_and_recovery(
    spark, tmp_path, monkeypatch
):
    folder_warehouse = open_warehouse(spark, {"path": str(tmp_path)})

    def read_published_ids() -> list[int]:
        return collect_column(
            spark.read.parquet(f"{tmp_path}/numbers.parquet"), "id", "id"
        )

    def fail_on_publish(df, path, overwrite=warehouses._overwrite):
        overwrite(df if "_staging" in path else inject_task_failure(df), path)

    with pytest.raises(Exception, match="stopped"):
        folder_warehouse.load(inject_task_failure(spark.range(9)), "numbers")
    for num_rows, mode in ((4, "fail"), (2, "replace"), (2, "replace")):
        folder_warehouse.load(spark.range(num_rows), "numbers", mode)
    for mode in ("replace", "append"):
        with pytest.raises(Exception, match="stopped"):
            folder_warehouse.load(inject_task_failure(spark.range(9)), "numbers", mode)
        assert read_published_ids() == [0, 1]

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(warehouses, "_overwrite", fail_on_publish)
        folder_warehouse.load(spark.range(3), "numbers")
    assert collect_column(folder_warehouse.read("numbers"), "id", "id") == [0, 1, 2]
    folder_warehouse.load(spark.range(7, 8), "numbers", "append")
    assert read_published_ids() == [0, 1, 2, 7]


def test_jdbc_read_is_partitioned_and_pushes_down_year_filter(
    spark, odd_data, derby, caplog
):
    caplog.set_level(logging.INFO, "ledgercast")
    folder_warehouse = open_warehouse(spark, {"path": odd_data})
    as_of = date(2026, 6, 30)
    partition_options = {
        "partitionColumn": "year",
        "lowerBound": 2020,
        "upperBound": 2028,
        "numPartitions": 4,
    }
    jdbc_warehouse = open_warehouse(
        spark, {**derby, "tables": {"revenue_actuals": partition_options}}
    )
    jdbc_warehouse.load(
        warehouse_run.extract_actuals(folder_warehouse, as_of, years=99),
        "revenue_actuals",
    )
    recent_df = warehouse_run.extract_actuals(jdbc_warehouse, as_of, years=1)
    plan = physical_plan(recent_df)
    assert "numPartitions=4" in plan and "GreaterThanOrEqual(year,2025)" in plan
    assert_same_table(
        recent_df, warehouse_run.extract_actuals(folder_warehouse, as_of, years=1)
    )
    expected_count = (
        read_table(spark, odd_data, "revenue_actuals").where("year >= 2025").count()
    )
    assert f"revenue_actuals gives {expected_count} rows" in caplog.text


def test_connection_settings_are_converted_to_jdbc_options():
    # The host and credentials are dummy test values.
    settings = {
        "host": "db.example.com",
        "port": 1433,
        "database": "finance",
        "user": "reader",
    }
    assert jdbc_options({"dialect": "mssql+pyodbc", **settings}) == {
        "url": "jdbc:sqlserver://db.example.com:1433;databaseName=finance",
        "user": "reader",
    }
    for invalid_settings in (
        {"dialect": "unheard_of", **settings},
        {"host": "db.example.com"},
    ):
        with pytest.raises(ValueError):
            jdbc_options(invalid_settings)
