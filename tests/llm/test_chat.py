"""Tests for chat transcript formatting. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from shiftlake.llm.chat import conversation_digests, format_conversations, parse_turns
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    PYTHON_NODE_PATTERN,
    get_executed_plan,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "😀",
    "$1",
    "ok",
    " ",
]


def test_transcript_merges_consecutive_same_role_turns_and_marks_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "é<|x"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", "yes"),
        (1, 1, "user", "?"),
    ]
    formatted = format_conversations(table(spark, TURNS_SCHEMA, rows))
    [row] = formatted.collect()
    assert row.transcript == (
        "<|im_start|>user\nhi<|im_sep|>?<|im_end|>\n"
        "<|im_start|>assistant\nyes<|im_sep|>é<\\|x<|im_end|>\n"
    )
    assert row.n_messages == 2
    assert [row.transcript[start:end] for start, end in row.loss_spans] == [
        "yes",
        "é<\\|x",
    ]
    assert not PYTHON_NODE_PATTERN.search(
        get_executed_plan(conversation_digests(formatted))
    )


def test_loss_spans_can_include_closing_markers(spark):
    turns = table(spark, TURNS_SCHEMA, [(1, 0, "model", "a"), (1, 1, "model", "b")])
    [row] = format_conversations(
        turns, trained_role="model", train_on_markers=True
    ).collect()
    assert [row.transcript[start:end] for start, end in row.loss_spans] == [
        "a<|im_sep|>",
        "b<|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_part", [1000, 4])
def test_adversarial_turns_round_trip(spark, tiny_partitions, turns_per_part):
    rng, rows, expected = Random(2), [], []
    for conv_id in [None, *range(60)]:
        roles = rng.choices(
            ["user", "assistant", "assistant", None, "a b\n<|+%"], k=rng.randint(1, 14)
        )
        texts = [
            rng.choice(
                [
                    None,
                    *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6)))]
                    * 9,
                ]
            )
            for _ in roles
        ]
        rows += [
            (conv_id, turn, *message) for turn, message in enumerate(zip(roles, texts))
        ]
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in zip(roles, texts)
        )
        assistant_text = "".join(
            text or "" for role, text in zip(roles, texts) if role == "assistant"
        )
        digests = [
            sha256(value.encode()).hexdigest() for value in (full_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(roles), digests[0], len(assistant_text), digests[1])
        )
    rng.shuffle(rows)
    formatted = format_conversations(
        table(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    assert_same_rows(
        conversation_digests(formatted).drop("formatted_chars", "n_messages"), expected
    )
    assert (
        formatted.agg(F.max(F.size(parse_turns(F.col("transcript"))))).first()[0]
        <= turns_per_part
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    long_text = "long " * 200_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
    ]
    turns = with_clashing_columns(
        table(spark, TURNS_SCHEMA, rows), "part", "turns", "transcript"
    )
    [[parsed_turns]] = (
        format_conversations(turns).select(parse_turns(F.col("transcript"))).collect()
    )
    assert [turn.text for turn in parsed_turns] == ["a", "b", "b", long_text]


def test_many_duplicate_turns_are_split_into_parts(spark, tiny_partitions):
    formatted = format_conversations(
        table(spark, TURNS_SCHEMA, [(1, 0, "user", "x")] * 250), turns_per_part=100
    )
    assert_same_rows(
        formatted.select("part", F.size(parse_turns(F.col("transcript")))),
        [(0, 100), (1, 100), (2, 50)],
    )


@pytest.mark.parametrize("turns_per_part, markers", [(1, True), (3, False)])
def test_concatenated_parts_match_unsplit_transcript(
    spark, tiny_partitions, turns_per_part, markers
):
    # Synthetic test turns.
    roles = ["user", *["assistant"] * 6, "a b%", "a b%", "a b%", None, None]
    texts = [
        "hi",
        "<",
        "",
        "100%\n",
        "<|im_sep|>",
        "😀",
        None,
        "x",
        "|",
        "<|im_start|>",
        "y",
        "",
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(zip(roles, texts))],
    )
    unsplit = format_conversations(turns, train_on_markers=markers)
    parts = format_conversations(
        turns, train_on_markers=markers, turns_per_part=turns_per_part
    )
    concatenated, spans = "", []
    for row in sorted(parts.collect(), key=lambda row: row.part):
        spans += [
            (len(concatenated) + start, len(concatenated) + end)
            for start, end in row.loss_spans
        ]
        concatenated += row.transcript
    [expected] = unsplit.collect()
    assert (concatenated, spans) == (expected.transcript, expected.loss_spans)
    assert (
        conversation_digests(parts).collect() == conversation_digests(unsplit).collect()
    )


def test_empty_input_produces_no_transcripts(spark):
    assert conversation_digests(
        format_conversations(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()
