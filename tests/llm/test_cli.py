"""End-to-end tests for each corpus CLI command, using Parquet input and output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgercast.llm.cli import main
from ledgercast.llm.queries import standard_packing
from tests.llm.corpora import random_phrase, random_prose

# The benchmark question, labels and conversation are synthetic.
QUESTION = random_phrase(12, "question")
TEXTS = [
    random_prose(120, 1),
    random_prose(120, 1),
    f"{random_prose(120, 3)} {QUESTION}",
    "too short",
]
TABLES = {
    "documents": {"doc_id": [1, 2, 3, 4], "text": TEXTS},
    "benchmark": {"item_id": [1], "text": [QUESTION]},
    "labels": {"doc_id": [1, 3], "toxic": [0, 1]},
    "turns": {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["a", "b"],
    },
}


@pytest.fixture
def run(spark, tmp_path):
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)

    def run_command(command: str, table: str, *options: str) -> dict[str, list]:
        args = [table, "out", *options]
        main(
            [
                command,
                *(str(tmp_path / a) if a in (*TABLES, "out") else a for a in args),
            ],
            spark,
        )
        output = pq.read_table(tmp_path / "out")
        return output.sort_by(output.column_names[0]).to_pydict()

    return run_command


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("quality documents", "doc_id", [1, 2, 3]),
        ("lines documents", "text", [TEXTS[0], "", *TEXTS[2:]]),
        ("passages documents", "text", [TEXTS[0], "", *TEXTS[2:]]),
        ("duplicates documents --report", "class_id", [1, 1, 3, 4]),
        ("decontaminate documents --benchmark benchmark", "doc_id", [1, 2, 4]),
        (
            "decontaminate documents --benchmark benchmark --report",
            "n_hit",
            [0, 0, 12, 0],
        ),
        ("toxicity documents --labels labels", "doc_id", [1, 2, 3, 4]),
        ("score documents", "n_tokens", [121, 121, 133, 3]),
        ("licenses documents", "n_matches", [0, 0, 0, 0]),
        ("chat turns", "text", ["<s>[INST]a[/INST][REPLY]b</s>"]),
    ],
)
def test_command_writes_operator_output(run, line, column, expected):
    assert run(*line.split())[column] == expected


def test_pack_respects_window_option(run):
    tokenizer = standard_packing().tokenizer_file
    pieces = run(
        "pack", "documents", "--tokenizer", tokenizer, "--end-id", "2", "--window", "64"
    )
    assert max(map(sum, zip(pieces["offset"], pieces["length"]))) == 64


def test_does_not_overwrite_existing_output(run, tmp_path):
    (tmp_path / "out").write_text("earlier work")
    with pytest.raises(SystemExit, match="exists already"):
        run("quality", "documents")
    assert (tmp_path / "out").read_text() == "earlier work"
