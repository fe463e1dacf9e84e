"""Small test corpora. All texts are synthetic and built from invented words."""

import random
import re
import string
from collections.abc import Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import physical_plan, session_setting

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "document",
    "edit",
    "words",
    "lines",
    "spans",
    "kept",
    "score",
    "start",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne pu ra si to vu zé bar den fol gur hün".split()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_phrase(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def random_prose(count: int, seed: object) -> str:
    """Generate about ``count`` words, including stop words, grouped into sentences and lines."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(["the", "of", "a", "in", "to", "and"])
            if rng.random() < 0.3
            else word
        )
        for word in random_words(count, seed)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = {
    -(2**63): random_prose(70, "first"),
    9001: None,
    9002: "",
    9003: " \t\r\n\v\f\n",
    9004: "x",
    9005: "ÉCOLE École école İ K ß 漢字 😀\u00a0no-break\u2028line \x00nul \x1fsep\x85next",
    9006: "y" * 70_000,
    9007: random_prose(30_000, "long"),
    9008: random_prose(70, "tie"),
    9009: random_prose(70, "tie"),
    9010: "again " * 300,
    2**63 - 1: random_prose(70, "first"),
}


def make_documents_df(
    spark, texts: Mapping[int, str | None], partitions: int = 3
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_dirty_documents_df(spark, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with extra rows and columns that must not affect any result.

    Adds duplicate rows, duplicate ids with null text, and rows with a null id.
    """
    rows = list(texts.items())
    rows += rows[::3] + [(doc_id, None) for doc_id, _ in rows[1::3]]
    rows += [(None, text) for _, text in rows[:2]]
    table = pa.table(
        {
            "source": pa.array(
                [None if i and i % 2 else "web" for i, _ in rows], pa.string()
            ),
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for _, t in rows], pa.int64()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def verify_and_collect_texts(
    result_df: DataFrame, source_df: DataFrame
) -> dict[int, str | None]:
    """Verify the other columns of filtered ``make_dirty_documents_df`` rows; return texts by id."""
    assert result_df.dtypes == source_df.dtypes
    rows = collect_by_id(result_df)
    for row in rows.values():
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)
    return {doc_id: row["text"] for doc_id, row in rows.items()}


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expand_spans(spans: list[dict]) -> list[int]:
    """Return the positions covered by spans, which must be sorted, disjoint and non-adjacent."""
    assert all(left["end"] < right["start"] for left, right in zip(spans, spans[1:]))
    return [pos for span in spans for pos in range(span["start"], span["end"])]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sample_texts(data_dir: str) -> dict[int, str]:
    return dict(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", data_dir)
            .to_pydict()
            .values()
        )
    )


def disable_broadcast_joins(spark):
    """Disable automatic broadcast joins to simulate a corpus too large to broadcast."""
    return session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def assert_efficient_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
    )
