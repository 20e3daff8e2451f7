"""Tests for chat templating and role validation. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, generate_prose, stored
from tests.support import collect_tuples
from tillcast.llm.chat import (
    ALTERNATING_ROLES,
    ChatTemplate,
    RoleStateMachine,
    assemble_conversations,
)
from tillcast.llm.jobs import chat_digests, chat_segments
from tillcast.session import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALIDATION_COLUMNS = ["conv_id", "valid", "complete", "first_bad_turn"]


def run_state_machine(roles):
    state = ALTERNATING_ROLES.start
    for position, role in enumerate(roles):
        if (state := ALTERNATING_ROLES.transitions[state].get(role)) is None:
            return False, False, position
    return True, state in ALTERNATING_ROLES.accepting, None


def brute_force_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_segments_follow_template(spark):
    state_machine = RoleStateMachine(
        "a", {"a": {"q": "b"}, "b": {"bot": "end"}}, {"end"}
    )
    template = ChatTemplate(
        "[T]",
        ":",
        "[/T]",
        "",
        (),
        ["bot"],
        loss_on_turn_end=True,
        machine=state_machine,
    )
    turns_df = create_small_dataframe(
        spark, [(1, 9, "bot", "no [/T] \\"), (1, 2, "q", "hi")], TURNS_SCHEMA
    )
    (row,) = collect_sorted(
        assemble_conversations(template.segments(turns_df)), "conv_id"
    )
    assert row["formatted"] == r"[T]q:hi[/T][T]bot:no [\/T] \\[/T]"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        r"no [\/T] \\",
        "[/T]",
    ]
    assert row["valid"] and row["complete"]


def test_validation_matches_state_machine_for_all_short_role_sequences(spark):
    roles = ["system", "user", "assistant", "tool", None]
    sequences = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    rows = [
        (i, 3 * turn, role, "")
        for i, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    validation_df = (
        ChatTemplate()
        .segments(create_small_dataframe(spark, rows, TURNS_SCHEMA))
        .select(*VALIDATION_COLUMNS)
        .distinct()
    )
    assert collect_tuples(validation_df) == [
        (i, *run_state_machine(sequence)) for i, sequence in enumerate(sequences)
    ]


def test_conversations_over_task_row_limit_are_validated_in_blocks(
    spark, limit_task_rows
):
    limit_task_rows(1000)
    turns_df = spark.range(30_000).selectExpr(
        "nullif(id % 3, 2) AS conv_id",
        "id DIV 3 AS turn",
        "if(id DIV 3 % 2 = 0 OR id = 27004, 'user', 'assistant') AS role",
        "string(id DIV 3) AS text",
    )
    segments_df = ChatTemplate().segments(turns_df)
    expected = [
        (None, True, True, None),
        (0, True, True, None),
        (1, False, False, 9001),
    ]
    assert (
        collect_tuples(segments_df.select(*VALIDATION_COLUMNS).distinct()) == expected
    )
    assert (
        segments_df.filter(
            "kind = 'content' AND string(segment_no DIV 4) = text"
        ).count()
        == 30_000
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    fragments = [
        "\\",
        "<",
        "|",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "im_end|>",
        "$1",
    ]
    texts = [
        *map("".join, product(fragments, repeat=3)),
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
        "\\" * 100_001,
    ]
    rows = [(i, 0, text, text) for i, text in enumerate(texts[:-2])]
    rows += [
        (i, turn, "assistant", text) for i, text in enumerate(texts) for turn in (1, 2)
    ]
    rows += [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
    ] * 2
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {"position": lit("x"), "valid": lit(0)}
    )
    digests_df = chat_digests(turns_df)
    assert {row[:5] for row in digests_df.collect()} == set(brute_force_digests(rows))
    content_df = ChatTemplate().segments(turns_df).filter("kind = 'content'")
    assert content_df.filter(
        col("text").rlike(r"<\|(im_start|im_end|endoftext)\|>")
    ).isEmpty()


def test_stored_conversations_are_valid_and_formatted_without_python_udfs(
    spark, medium_dir
):
    segments_df = chat_segments(spark, medium_dir)
    assert not re.search(
        "Python|Arrow", segments_df._jdf.queryExecution().executedPlan().toString()
    )
    assert segments_df.filter("NOT valid").isEmpty()
    rows = [tuple(row.values()) for row in stored(medium_dir, "conversations")]
    digests = chat_digests(create_small_dataframe(spark, rows, TURNS_SCHEMA)).collect()
    assert {row[:5] for row in digests} == set(brute_force_digests(rows))
    assert sum(row.formatted_chars for row in digests) == sum(
        24 + len(r[2] + r[3]) for r in rows
    )


def test_handles_empty_input_and_rejects_unsafe_templates(spark):
    assert chat_digests(create_small_dataframe(spark, [], TURNS_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end="###")
