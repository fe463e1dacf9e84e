"""Small source tables with data quality issues. Names, amounts and malformed text are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgercast.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SERIES = [
    ("Imaging", "North"),
    ("Imaging", "South"),
    ("Imaging", None),
    ("imaging", "North"),
    ("Imaging ", "North"),
    ('Walk-In "A", B/C', "Fjörd"),
    ("a_b", "c"),
    ("a", "b_c"),
    ("再診 😀", " "),
    (None, "North"),
    (None, None),
]
BAD_PERIODS = [
    None,
    "2024-13",
    "2024-00",
    "2024-1-1",
    " 2024-01",
    "2024-01\n",
    "1899-12",
    "2024-１",
]
INVALID_NUMBER_STRINGS = [None, "NaN", "inf", "12d", "1,200.50", "-", "1e999"]
EDGE_CASE_STRINGS = [*INVALID_NUMBER_STRINGS, "0", "-40.5", " +1.25E2 ", ".5", "5."]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -250.125, 99999.99]
MEMOS = [
    None,
    None,
    'says "ok", twice',
    "two\nlines",
    "crlf\r\nhere",
    " padded ",
    "back\\slash\\",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all six tables. Amounts are multiples of 0.125, so rounding ties are common."""
    rng = random.Random(seed)
    return {
        "revenue_ledger": _make_ledger_rows(rng),
        "ledger_files": _make_ledger_file_rows(rng),
        "revenue_actuals": _make_actuals_rows(rng),
        "revenue_budget": _make_budget_rows(rng),
        "revenue_forecasts": _forecasts(rng),
        "revenue_corrections": _make_correction_rows(rng),
    }


def make_long_series() -> list[tuple]:
    """Generate ledger lines for a high-volume seasonal series and a series of identical values."""
    rng = random.Random(11)
    lines = [("2025-03", "copies", 77.7)] * 4100
    for month in rng.choices(month_range("2022-01", 54), k=13_000):
        lines.append(
            (
                month,
                "hot",
                _random_amount(rng) + 60 * math.sin(int(month[5:]) * math.pi / 6),
            )
        )
    return [
        (10**6 + n**3, month, None, None, department, "West", None, f"{amount:.3f}")
        for n, (month, department, amount) in enumerate(lines)
    ]


def write_tables(
    tables: dict[str, list[tuple]], data_dir: Path, part_name: str = "part-0"
) -> str:
    """Write one Parquet part file to each table's directory and return the data directory."""
    for name, rows in tables.items():
        fields = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"{part_name}.parquet")
    return str(data_dir)


def month_range(start_month: str, count: int, step: int = 1) -> list[str]:
    """Return ``count`` months as ``YYYY-MM`` strings, starting at ``start_month``."""
    start_index = int(start_month[:4]) * 12 + int(start_month[5:]) - 1
    return [
        f"{n // 12}-{n % 12 + 1:02d}"
        for n in range(start_index, start_index + count * step, step)
    ]


def _random_amount(rng: random.Random, mean: float = 100) -> float:
    return round(rng.gauss(mean, mean / 10) * 8) / 8


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_period(rng: random.Random, month: str) -> str | None:
    return _maybe_inject_edge_case(
        rng,
        _maybe_inject_edge_case(rng, month, [month.replace("-0", "-")]),
        BAD_PERIODS,
        0.03,
    )


def _random_repeat_range(rng: random.Random) -> range:
    return range(rng.choices([0, 1, 2, 3], [5, 88, 5, 2])[0])


def _make_ledger_rows(rng: random.Random) -> list[tuple]:
    lines = []
    for series_key in SERIES:
        for month in month_range("2022-11", 44):
            for _ in _random_repeat_range(rng):
                raw_amounts = [
                    _maybe_inject_edge_case(
                        rng, str(_random_amount(rng)), EDGE_CASE_STRINGS
                    )
                    for _ in range(4)
                ]
                lines.append((_random_period(rng, month), *series_key, *raw_amounts))
    edge_case_series = {
        "constant": [(month, 1234.56) for month in month_range("2023-01", 42)],
        "linear": [
            (month, 100 + 3 * n) for n, month in enumerate(month_range("2023-01", 40))
        ],
        "quarterly": [
            (month, _random_amount(rng)) for month in month_range("2019-03", 29, 3)
        ],
        "half-yearly": [
            (month, _random_amount(rng)) for month in month_range("2011-06", 30, 6)
        ],
        "shortest": [
            (month, _random_amount(rng)) for month in month_range("2022-01", 24)
        ],
        "too short": [
            (month, _random_amount(rng)) for month in month_range("2024-08", 23)
        ],
        "one month": [("2024-05", _random_amount(rng)) for _ in range(30)],
        "one line": [("2026-06", 0.005)],
    }
    for name, points in edge_case_series.items():
        lines += [
            (month, name, "West", str(value), "100", None, "0")
            for month, value in points
        ]
    rng.shuffle(lines)
    return [
        (
            3 * n - 50,
            period,
            rng.choice([2024, None]),
            5,
            department,
            region,
            "Basic",
            *amounts,
        )
        + (rng.choice([7, None]), rng.choice(MEMOS))
        for n, (period, department, region, *amounts) in enumerate(lines)
    ]


def _generate_cells(rng: random.Random, start_month: str, num_months: int):
    for series_key in SERIES:
        for product in ("Basic", "Flex", None):
            for month in month_range(start_month, num_months):
                for _ in _random_repeat_range(rng):
                    yield month, (*series_key, product)


def _make_actuals_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for month, product_key in _generate_cells(rng, "2023-12", 33):
        amounts = [
            _maybe_inject_edge_case(rng, _random_amount(rng, mean), EDGE_CASE_DOUBLES)
            for mean in (100, 60)
        ]
        year = _maybe_inject_edge_case(rng, int(month[:4]), [None, 2021, 2022, 2090])
        loaded_at = datetime.fromisoformat(f"{month}-01T00:00Z")
        loaded_at += timedelta(
            days=_maybe_inject_edge_case(rng, 31, [0, 45, 400], 0.15)
        )
        units = _maybe_inject_edge_case(rng, rng.randint(1, 9), [None, 0], 0.1)
        rows.append(
            (
                _random_period(rng, month),
                year,
                1,
                *product_key,
                *amounts,
                units,
                loaded_at,
            )
        )
    for month in month_range("2025-01", 14):
        loaded_at = datetime.fromisoformat(f"{month}-15T00:00Z")
        rows += [
            (month, 2025, 1, "flat", region, "Basic", 0.1, 0.0, 1, loaded_at)
            for region in "LR"
        ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_budget_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _random_period(rng, month),
            *product_key,
            _maybe_inject_edge_case(rng, 100.0, EDGE_CASE_DOUBLES),
        )
        for month, product_key in _generate_cells(rng, "2024-03", 34)
    ]
    rows.append(("2026-01", "flat", "L", "Basic", 0.0))
    rows.append(("2026-02", "unbooked", "L", "Flex", 5.0))
    return rows


def _forecasts(rng: random.Random) -> list[tuple]:
    rows = {}
    for run_month in ("2025-01", "2025-07", "2026-01"):
        issued_at = datetime.fromisoformat(f"{run_month}-01T00:00Z")
        for series_key in (
            series_key for series_key in SERIES if None not in series_key
        ):
            for month, model in (
                (month, model)
                for month in month_range(run_month, 12)
                for model in "abc"
            ):
                key = (*series_key, _random_period(rng, month) or "soon", model)
                values = [
                    _maybe_inject_edge_case(
                        rng, _random_amount(rng, mean), EDGE_CASE_DOUBLES
                    )
                    for mean in (300, 280, 320)
                ]
                rows[key, issued_at] = (*key, *values, issued_at)
    return rng.choices(list(rows.values()), k=len(rows))


def _make_correction_rows(rng: random.Random) -> list[tuple]:
    corrections = []
    for correction_id in rng.sample(range(1000), 250):
        issued_at = datetime(2026, 7, rng.randint(1, 3), tzinfo=UTC)
        operation = rng.choices(
            ["upsert", "delete", "UPSERT", "hold", None], [12, 4, 1, 1, 1]
        )[0]
        key = (
            _random_period(rng, rng.choice(month_range("2026-07", 3))),
            *rng.choice(SERIES),
            "Basic",
        )
        values = [
            _maybe_inject_edge_case(rng, _random_amount(rng), EDGE_CASE_DOUBLES, 0.2)
            for _ in range(2)
        ]
        corrections.append(
            (
                correction_id,
                issued_at,
                operation,
                *key,
                *values,
                rng.choice([3, None]),
                "recount",
            )
        )
    return rng.choices(corrections, k=400)


def _make_ledger_file_rows(rng: random.Random) -> list[tuple]:
    header = "period,department,region,actual_revenue"
    csv_contents = [
        "",
        header,
        f"\ufeff{header}\r\n2024-1,A,N,1.5\r\n\r\n2024-02,A,N,x\r\n",
        f'\n\n{header},transactions\n2024-01,"B, ""x""\nnext",N,2,0012\n2024-01,5" disk,N,3,-1',
        f"actual_revenue,{header},other\n7,2024-03, padded ,,9,?\n8\n,,,,,\n",
        f'{header}\n2024-01,"cut off',
        f"{header}\n2024-01,A,N,1,surplus\n",
        f"{header}\n2024-13,A,N,1\n2024-01,A,N,1\n",
        header.replace(",", ";"),
        header.title(),
    ]
    csv_contents += [
        f"{header}\n2024-0{n % 3 + 1},A,N,{_random_amount(rng)}\n,A,N,1\n"
        for n in range(10)
    ]
    return [
        (
            n,
            f"{rng.randrange(12)}.csv",
            datetime(2026, 1, rng.randint(1, 3), tzinfo=UTC),
            content,
        )
        for n, content in enumerate(csv_contents * 2)
    ]
