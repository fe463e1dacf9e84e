"""Format conversations for training with a chat template and validate their turn order.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by
``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. A null text
or role is treated as an empty string, and rows with a null ``conv_id`` are dropped. Conversations
with an invalid turn order or an unknown role are flagged but still formatted in full. Other
columns are ignored, and empty input yields empty output. Only built-in Spark functions are used.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgercast.llm.corpus import LookupTable

REJECTED = "rejected"

# Number of consecutive turn numbers that the state machine processes per block.
_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing control strings, with loss flags for its text and closing."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn formats and the state machine that defines valid role sequences.

    ``transitions`` maps each state to its allowed roles and their next states; its first key is
    the initial state. Roles missing from ``roles`` are formatted with the three ``other_role``
    delimiters: before the role name, between the name and the text, and after the text.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    beginning: str
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        controls = self.control_strings()
        reserved = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            others = controls - {control}
            ambiguous = reserved & set(control[1:]) or any(
                c.startswith(control) for c in others
            )
            if len(control) < 2 or control[0] == "\\" or ambiguous:
                raise ValueError(
                    f"{control!r} could not be told from text or another marker"
                )
        openings = {self.other_role[0], *(role.opening for role in self.roles.values())}
        if len(openings) <= len(self.roles):
            raise ValueError("Every role needs an opening of its own")

    def control_strings(self) -> set[str]:
        markers = (
            m for role in self.roles.values() for m in (role.opening, role.closing)
        )
        return {self.beginning, *self.other_role, *markers}

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, escaped or not."""
        return regexp_replace(text, self._break_points(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes inserted by ``escape``."""
        return regexp_replace(text, self._break_points(r"\\"), "")

    def _break_points(self, consumed: str) -> str:
        return "|".join(
            rf"(?<={re.escape(control[0])}){consumed}(?=\\*+{re.escape(control[1:])})"
            for control in sorted(self.control_strings())
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", text_loss=True),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
    beginning="<s>",
)


def check_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return ``valid_order`` and ``complete`` (valid and ends in a final state) per conversation.

    Each block of turns is reduced to a mapping from start state to end state, and the mappings are
    then composed in order. This spreads a very long conversation across many tasks.
    """
    states = [*template.transitions, REJECTED]
    roles = list(template.roles)

    def get_next_states(state: str) -> list[int]:
        allowed = template.transitions.get(state, {})
        return [states.index(allowed.get(role, REJECTED)) for role in (None, *roles)]

    transitions = lit([get_next_states(state) for state in states])

    def run_block(state: Column) -> Column:
        return aggregate(
            "steps", state, lambda acc, step: transitions[acc][step["symbol"]]
        )

    symbol = array_position(lit(roles), col("role")).cast("int").alias("symbol")
    blocks = (
        _clean_turns(turns)
        .groupBy("conv_id", expr(f"turn DIV {_TURNS_PER_BLOCK} AS block"))
        .agg(sort_array(collect_list(struct("turn", "role", symbol))).alias("steps"))
        .withColumn("leads_to", transform(lit(list(range(len(states)))), run_block))
    )
    sorted_blocks = expr(
        "sort_array(collect_list(struct(block IS NULL, block, leads_to)))"
    )
    state = lit(states)[
        aggregate(sorted_blocks, lit(0), lambda acc, x: x["leads_to"][acc])
    ]
    return blocks.groupBy("conv_id").agg(
        (state != REJECTED).alias("valid_order"),
        state.isin(*template.final_states).alias("complete"),
    )


def turn_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return each turn's ``segments`` (``text``, ``loss``) and its conversation's validation flags.

    Conversations are never collected into a single row, so they can be of any length.
    """
    validation_flags = LookupTable(check_turn_order(turns, template))
    return _with_segments(turns, template).join(validation_flags.side(), "conv_id")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation: ``segments``, ``text`` and validation flags.

    Each conversation must fit in a single row; use ``turn_segments`` for longer ones.
    """
    sorted_turns = expr(
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text)))"
    )
    body = transform(
        sorted_turns, lambda t: _build_role_segments(t["role"], t["text"], template)
    )
    segments = concat(array(_make_segment(template.beginning)), flatten(body))
    return (
        _clean_turns(turns)
        .groupBy("conv_id")
        .agg(segments.alias("segments"))
        .withColumn("text", array_join("segments.text", ""))
        .join(LookupTable(check_turn_order(turns, template)).side(), "conv_id")
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a formatted conversation into an array of its original ``role`` and ``text`` pairs."""
    prefix, separator, suffix = map(re.escape, template.other_role)
    openings = "|".join(re.escape(role.opening) for role in template.roles.values())
    closings = "|".join(re.escape(role.closing) for role in template.roles.values())
    pattern = f"(?s)(?:{openings}|{prefix}(.*?){separator})(.*?)(?:{closings}|{suffix})"

    def parse_turn(turn: Column) -> Column:
        name, text = (
            template.unescape(regexp_extract(turn, pattern, group)) for group in (1, 2)
        )
        for known_name, role in template.roles.items():
            name = when(turn.startswith(role.opening), known_name).otherwise(name)
        return struct(name.alias("role"), text.alias("text"))

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


def summarize_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests for auditing formatted examples against their source.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` covers the unescaped text selected by the loss mask.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_text = array_join(transform(loss_segments["text"], template.unescape), "")
    parsed = examples.withColumns(
        {"turns": parse_turns(col("text"), template), "loss_text": loss_text}
    )
    serialized = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid_order",
        "complete",
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )


def _with_segments(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    segments = _build_role_segments(col("role"), col("text"), template)
    return _clean_turns(turns).select(
        "conv_id", "turn", "role", segments.alias("segments")
    )


def _build_role_segments(name: Column, text: Column, template: ChatTemplate) -> Column:
    prefix, separator, suffix = template.other_role
    escaped = template.escape(text)
    segments = array(
        *map(_make_segment, (prefix, template.escape(name), separator, escaped, suffix))
    )
    for known_name, role in template.roles.items():
        role_segments = array(
            _make_segment(role.opening),
            _make_segment(escaped, role.text_loss),
            _make_segment(role.closing, role.closing_loss),
        )
        segments = when(name == known_name, role_segments).otherwise(segments)
    return segments


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))
