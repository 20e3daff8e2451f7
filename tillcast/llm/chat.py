"""Chat formatting from a declarative template, using only native Spark expressions.

A finite-state machine over the roles validates each conversation's turn order. A turn's *effect*
is a transition vector mapping every state to the next. Effects compose associatively, so a
conversation of any length is validated in blocks, without being collected on a single task.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillcast.operators.ordering import with_group_position

# Three aggregation levels with this block size cover conversations of up to 68 billion turns.
_BLOCK_TURNS = 4096
_LEVELS = 3


@dataclass(frozen=True)
class RoleStateMachine:
    """Validates turn order. `transitions[state][role]` is the next state; other roles are invalid."""

    start: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: Collection[str]

    @property
    def states(self) -> list[str]:
        """All states, with the start state first. Columns encode a state as its index in this list."""
        targets = chain.from_iterable(
            by_role.values() for by_role in self.transitions.values()
        )
        return list(dict.fromkeys([self.start, *self.transitions, *targets]))

    def verdicts(self, turns_df: DataFrame, key_col: str) -> DataFrame:
        """Return `valid`, `complete` and the `first_bad_turn` position for each conversation."""
        effects_df = turns_df.withColumns(
            {"block": col("position"), "effect": self._effect()}
        )
        for _ in range(_LEVELS):
            sorted_effects = sort_array(collect_list(struct("block", "effect")))[
                "effect"
            ]
            effects_df = effects_df.groupBy(
                key_col, expr(f"block DIV {_BLOCK_TURNS} AS block")
            ).agg(self._composed(sorted_effects).alias("effect"))
        final_state = col("effect")[0]
        accepting_ids = [
            i for i, state in enumerate(self.states) if state in self.accepting
        ]
        return effects_df.select(
            key_col,
            (final_state >= 0).alias("valid"),
            final_state.isin(accepting_ids).alias("complete"),
            when(final_state < 0, -1 - final_state).alias("first_bad_turn"),
        )

    def _effect(self) -> Column:
        """Build a turn's transition vector, encoding invalid transitions as `-1 - position`."""

        def get_next_state(by_role: Mapping[str, str]) -> Column:
            branches = (
                when(col("role") == r, self.states.index(s)) for r, s in by_role.items()
            )
            return coalesce(*branches, -1 - col("position"))

        return array(
            *(get_next_state(self.transitions.get(state, {})) for state in self.states)
        )

    def _composed(self, effects: Column) -> Column:
        def compose(acc: Column, effect: Column) -> Column:
            return transform(
                acc, lambda s: when(s < 0, s).otherwise(effect[s.cast("int")])
            )

        identity = lit(list(range(len(self.states)))).cast("array<long>")
        return aggregate(effects, identity, compose)


# An optional system turn, then alternating user and assistant turns. A tool turn may replace the
# user turn after an assistant turn.
ALTERNATING_ROLES = RoleStateMachine(
    start="opening",
    transitions={
        "opening": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting={"answered"},
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `role_end`, text, `turn_end` and `separator`.

    The loss mask covers the text of `loss_roles`, plus `turn_end` if `loss_on_turn_end` is set.
    Texts and roles are escaped to prevent turn injection: backslashes are doubled, and each control
    string (the two turn markers and `reserved`) gets a backslash after its first character.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: Sequence[str] = ("<|endoftext|>",)
    loss_roles: Collection[str] = ("assistant",)
    loss_on_turn_end: bool = False
    machine: RoleStateMachine = ALTERNATING_ROLES

    def __post_init__(self):
        # If a marker's first character repeats, adjacent text could complete an overlapping match.
        if any(len(c) < 2 or "\\" in c or c[0] in c[1:] for c in self._controls):
            raise ValueError(
                "Control strings need a unique first character, and no backslash"
            )
        if len(self.role_end) != 1 or self.role_end in "\\" + "".join(self._controls):
            raise ValueError(
                "role_end must be one character that no control string holds"
            )

    def segments(self, turns_df: DataFrame) -> DataFrame:
        """Split rows of `conv_id`, `turn`, `role` and `text` into segments with loss flags.

        The result has `conv_id`, a zero-based `segment_no`, `role`, `kind` (header, content, end or
        separator), `text` and `loss`. Concatenating the texts in order gives the formatted
        conversation. Each row also has its conversation's validation result: `valid` if every
        transition is allowed, otherwise the zero-based `first_bad_turn`, and `complete` if it is
        valid and ends in an accepting state. No rows are dropped.

        Turns are ordered by `turn`, nulls last, with ties broken by role and then text; duplicate
        rows are separate turns. A null text or role is treated as empty, and an empty role is
        invalid. Rows with a null `conv_id` form one conversation. Texts and conversations may have
        any length. Other columns are ignored, and empty input gives empty output.
        """
        filled_df = turns_df.selectExpr(
            "struct(conv_id) AS conversation",
            "turn IS NULL AS unnumbered",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        sort_cols = ["unnumbered", "turn", "role", "text"]
        indexed_df = with_group_position(
            filled_df, ["conversation"], sort_cols, "position", "n_turns"
        )
        validated_df = indexed_df.join(
            self.machine.verdicts(indexed_df, "conversation"), "conversation"
        )
        parts = self._parts()
        return validated_df.select(
            "*", posexplode(array(*parts)).alias("part_no", "part")
        ).select(
            "conversation.conv_id",
            (col("position") * len(parts) + col("part_no")).alias("segment_no"),
            "role",
            "part.*",
            "valid",
            "complete",
            "first_bad_turn",
        )

    def escape(self, text: Column, *extra_chars: str) -> Column:
        """Escape control strings, backslashes and any `extra_chars` with a backslash."""
        patterns = [
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in self._controls
        ]
        patterns += [
            f"(?={re.escape(character)})" for character in ("\\", *extra_chars)
        ]
        return regexp_replace(text, "|".join(patterns), r"\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with unescaped `role` and `text`."""
        start, role_end, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = lit(
            rf"(?s){start}((?:[^\\{role_end}]++|\\.)*+){role_end}(.*?){end}"
        )
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    @property
    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]

    def _parts(self) -> list[Column]:
        role = self.escape(col("role"), self.role_end)
        is_loss_role = col("role").isin(list(self.loss_roles))
        parts = {
            "header": (concat(lit(self.turn_start), role, lit(self.role_end)), False),
            "content": (self.escape(col("text")), is_loss_role),
            "end": (self.turn_end, is_loss_role & lit(self.loss_on_turn_end)),
            "separator": (self.separator, False),
        }
        schema = "struct<kind: string, text: string, loss: boolean>"
        return [
            struct(*map(lit, (kind, *part))).cast(schema)
            for kind, part in parts.items()
        ]


def assemble_conversations(segments_df: DataFrame) -> DataFrame:
    """Return one row per conversation: validation result, `formatted` text and sorted `segments`.

    Unlike the segment-level output, this requires each conversation to fit in a single row.
    """
    sorted_segments = sort_array(collect_list(struct("segment_no", "text", "loss")))
    return (
        segments_df.groupBy("conv_id", "valid", "complete", "first_bad_turn")
        .agg(sorted_segments.alias("segments"))
        .withColumn("formatted", array_join("segments.text", ""))
    )
