"""Tests for chat formatting: exact round trips and turn order checked against a regex.

All conversations are synthetic.
"""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from ledgercast.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    check_turn_order,
    format_conversations,
    parse_turns,
    summarize_examples,
    turn_segments,
)
from tests.llm.corpora import (
    assert_efficient_native_plan,
    collect_by_id,
    disable_broadcast_joins,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
TAGGED_TEMPLATE = replace(
    INSTRUCT_TEMPLATE,
    roles={
        role: RoleFormat(
            f"<|{role}|>\n", "<|end|>", role == "assistant", role == "assistant"
        )
        for role in ROLES.values()
    },
)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(("segments", "block", "valid_order"), lit("clash"))
    )


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = make_turns_df(
        spark, [(1, 7, "assistant", "Hi </s>"), (1, 3, "user", "Hello [there]")]
    )
    examples_df = format_conversations(turns_df)
    assert_efficient_native_plan(summarize_examples(examples_df))
    (example,) = examples_df.collect()
    assert example.text == r"<s>[INST]Hello [there][/INST][REPLY]Hi <\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"Hi <\/s>"
    ]
    with disable_broadcast_joins(spark):
        turn_rows = turn_segments(turns_df).orderBy("turn").collect()
    assert [
        segment for turn in turn_rows for segment in turn.segments
    ] == example.segments[1:]
    assert all(turn.valid_order and turn.complete for turn in turn_rows)

    (tagged,) = format_conversations(turns_df, TAGGED_TEMPLATE).collect()
    assert [segment.text for segment in tagged.segments if segment.loss] == [
        "Hi </s>",
        "<|end|>",
    ]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_text_and_role_cannot_inject_turns(spark, template):
    controls = sorted(template.control_strings())
    rng = random.Random(3)
    parts = [
        *controls,
        *(c[1:] for c in controls),
        "<",
        "[",
        "\\",
        "\\",
        "\n",
        "$1",
        "é😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    expected = {
        conv_id: [
            (rng.choice([*ROLES.values(), fuzz_text()]), fuzz_text()) for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (i, n, *turn) for i, turns in expected.items() for n, turn in enumerate(turns)
    ]
    examples_df = format_conversations(make_turns_df(spark, rows), template)
    parsed = examples_df.select("conv_id", parse_turns(col("text"), template)).collect()
    assert {conv_id: list(map(tuple, turns)) for conv_id, turns in parsed} == expected


def test_state_machine_accepts_only_valid_turn_orders(spark):
    orders = [
        "".join(order) for size in range(1, 6) for order in product(ROLES, repeat=size)
    ]
    # Widely spaced turn numbers spread each conversation across multiple blocks.
    rows = [
        (i, 700 * n - 900, ROLES[r], "")
        for i, o in enumerate(orders)
        for n, r in enumerate(o)
    ]
    actual = collect_by_id(check_turn_order(make_turns_df(spark, rows)), "conv_id")
    for conv_id, order in enumerate(orders):
        expected = [
            bool(re.fullmatch(pattern, order)) for pattern in ("s?(ua)*u?", "s?(ua)+")
        ]
        assert [actual[conv_id]["valid_order"], actual[conv_id]["complete"]] == expected


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    expected = {
        1: [
            (0, "user", "a"),
            (0, "user", "b"),
            (1, "assistant", "c"),
            (1, "assistant", "c"),
        ],
        2: [(0, "user", None), (1, None, "who"), (None, "assistant", "last")],
        3: [(0, "user", ""), (1, "assistant", "[INST]\\" * 50_000)],
        4: [(n, ROLES["ua"[n % 2]], f"turn {n}") for n in range(5000)],
    }
    rows = [(i, *turn) for i, turns in expected.items() for turn in reversed(turns)]
    examples_df = format_conversations(
        make_turns_df(spark, [*rows, (None, 0, "user", "lost")])
    )
    actual = collect_by_id(summarize_examples(examples_df), "conv_id")
    assert [actual[conv_id]["complete"] for conv_id in sorted(actual)] == [
        False,
        False,
        True,
        True,
    ]
    for conv_id, turns in expected.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        row = actual[conv_id]
        assert [row["turns_sha256"], row["loss_sha256"]] == digests
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(replies))


def test_empty_input_returns_no_examples(spark):
    assert (
        summarize_examples(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("beginning", ["", "<", "<<s>>", "[INST", "\\s", "a\\b"])
def test_rejects_ambiguous_markers(beginning):
    with pytest.raises(ValueError, match="could not be told"):
        replace(INSTRUCT_TEMPLATE, beginning=beginning)
