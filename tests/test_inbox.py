"""Tests for parsing CSV files with per-file headers. The malformed files are synthetic."""

import random

from ledgercast.columns import LEDGER_AMOUNTS, PRODUCT_KEYS
from ledgercast.plans.intake import extract_files
from ledgercast.queries.intake import extract_ledger_files, validate_ledger_files
from ledgercast.sources.inbox import (
    VALIDATION_COLUMNS,
    extract_accepted_records,
    parse_files,
    read_inbox,
)
from ledgercast.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, collect_column

HEADER = "period,department,region,actual_revenue"


def make_ledger_files_df(spark, csv_texts):
    rows = [(file_id, "file.csv", None, text) for file_id, text in enumerate(csv_texts)]
    return spark.createDataFrame(rows, SCHEMAS["ledger_files"])


def cast_record(record: dict) -> tuple:
    month = brute_force.parse_month_index(record["period"])
    count = record.get("transactions") or ""
    amounts = (brute_force.number_of(record.get(name)) for name in LEDGER_AMOUNTS)
    return (
        month and f"{brute_force.format_month(month)}-01",
        *(record.get(name) for name in PRODUCT_KEYS),
        *(None if amount is None else float(amount) for amount in amounts),
        (
            int(count)
            if count.isascii() and count.isdigit() and len(count) <= 18
            else None
        ),
    )


def test_validation_results_and_records_match_reference_parser(spark, any_data):
    validations, records = [], []
    for file in brute_force.read_table_rows(any_data, "ledger_files"):
        validation, accepted = brute_force.validate_file(file["csv_text"])
        validations.append((file["file_id"], file["file_name"], *validation))
        records += [
            (file["file_id"], n, *cast_record(record))
            for n, record in enumerate(accepted, 1)
        ]
    assert len({validation[2] for validation in validations}) == 4
    assert_same_rows(validate_ledger_files(spark, any_data).collect(), validations)
    extracted_df = extract_ledger_files(spark, any_data)
    result_df = extracted_df.withColumn("period", extracted_df.period.cast("string"))
    assert_same_rows(result_df.collect(), records)


def test_parsing_fuzzed_csv_matches_reference_parser(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "\ufeff",
        "\x85",
        "😀",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(4000)]
    csv_texts = [rng.choice(["", f"region,{HEADER}\n"]) + body for body in bodies]
    for row in parse_files(make_ledger_files_df(spark, csv_texts)).collect():
        expected_rows, _ = brute_force.parse_csv(row.csv_text)
        assert [row.header, *row.records] == (expected_rows or [[]]), repr(row.csv_text)
        validation = tuple(row[name] for name in VALIDATION_COLUMNS)
        assert validation == brute_force.validate_file(row.csv_text)[0], repr(
            row.csv_text
        )


def test_large_fields_and_files_are_not_truncated(spark):
    long_name = 'x,"\n' * 200_000
    escaped_name = long_name.replace('"', '""')
    csv_texts = [
        f'{HEADER}\n2024-01,"{escaped_name}",N,1',
        HEADER + "\n2024-01,A,N,1" * 50_000,
    ]
    records_df = extract_accepted_records(
        parse_files(make_ledger_files_df(spark, csv_texts))
    )
    assert records_df.where("file_id = 0").first().department == long_name
    assert records_df.count() == 50_001


def test_parses_inbox_files_independently_and_quarantines_invalid_files(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "plain.csv").write_text(f"{HEADER}\n2024-01,A,N,1\n")
    (inbox / "turned.csv").write_bytes(
        b"region,actual_revenue,department,period\nN,2,\xff,2024-02"
    )
    (inbox / "narrow.csv").write_text("period,department\n2024-01,A\n")
    (inbox / "UP.CSV").write_text(f"{HEADER},cost\n2024-03,A,N,3\n")
    (inbox / "zero bytes 100%.csv").touch()
    (inbox / "notes.txt").write_text("not a ledger")
    records_df = extract_files(read_inbox(spark, str(inbox)), str(tmp_path))
    assert collect_column(records_df, "actual_revenue", "period") == [1, 2, 3]
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/refused_files.parquet")
    assert sorted(rejected_df.select("file_name", "missing_columns").collect()) == [
        ("narrow.csv", "region,actual_revenue"),
        ("zero bytes 100%.csv", HEADER),
    ]
    assert collect_column(read_inbox(spark, f"{inbox}/plain.csv"), "file_name") == [
        "plain.csv"
    ]
