"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, length, lit

from wardline.llm.chat import (
    digest_conversations,
    format_conversations,
    join_segments,
    parse_turns,
)

_SCHEMA = "conv_id long, turn long, role string, text string"
_PIECES = [
    "[INST]",
    "[/INST]",
    "</s>",
    "[NEXT]",
    "[ANSWER]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
    "\\",
    "[",
    "$0",
    "\n",
    "😀",
]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_merges_same_role_turns_and_marks_assistant_loss_spans(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>"),
        ("assistant", "a\\b"),
        ("assistant", None),
    ]
    turns = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)][::-1], _SCHEMA
    )

    formatted = format_conversations(
        turns.withColumns({"segment": lit("x"), "turns": lit(1)})
    )

    (row,) = formatted.collect()
    assert (
        row.text
        == r"[ROLE]system[TEXT]Be brief.[/TEXT][INST]Hi[NEXT]<\/s>[/INST][ANSWER]a\\b[NEXT]</s>"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [r"a\\b", ""]
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.partition("Initial Plan")[2].count("Exchange") <= 4
    )


@pytest.mark.parametrize("segment_turns", [256, 2])
def test_adversarial_conversations_round_trip(spark, segment_turns):
    rng = random.Random(0)

    def make_text() -> str | None:
        return (
            "".join(rng.choices(_PIECES, k=rng.randrange(6)))
            if rng.random() < 0.9
            else None
        )

    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]\\"]
    rows = [
        (
            rng.randrange(30),
            rng.choice([None, *range(-3, 9)]),
            rng.choice(roles),
            make_text(),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        *((99, i, roles[i % 3], f"{i} é") for i in range(700)),
        (98, 0, "assistant", "ü" * 10**6),
    ]
    segments = format_conversations(
        spark.createDataFrame([*rows, (None, 0, "user", "lost")], _SCHEMA),
        segment_turns,
    )

    expected = {}
    for conv_id, _, _, role, text in sorted(
        (c, t is None, t or 0, r or "", s or "") for c, t, r, s in rows
    ):
        expected.setdefault(conv_id, []).append((role, text))
    conversations = join_segments(segments)
    assert (
        dict(conversations.select("conv_id", parse_turns(col("text"))).collect())
        == expected
    )

    sizes = dict(conversations.select("conv_id", length("text")).collect())
    for conv_id, *digest in digest_conversations(segments).collect():
        lines = "".join(f"{role}\n{text}\n" for role, text in expected[conv_id])
        loss_text = "".join(
            text for role, text in expected[conv_id] if role == "assistant"
        )
        assert digest == [
            len(expected[conv_id]),
            _sha256(lines),
            len(loss_text),
            _sha256(loss_text),
            sizes.pop(conv_id),
        ]
    assert not sizes


def test_segment_size_does_not_affect_joined_text(spark):
    roles = random.Random(0).choices(["user", "assistant"], k=40)
    turns = spark.createDataFrame(
        [(1, i, role, str(i)) for i, role in enumerate(roles)], _SCHEMA
    )

    small_segments = format_conversations(turns, 3)
    large_segments = format_conversations(turns, 100)

    assert (small_segments.count(), large_segments.count()) == (14, 1)
    assert (
        join_segments(small_segments).collect()
        == join_segments(large_segments).collect()
    )


@pytest.mark.parametrize("turn", [None, 7])
def test_duplicate_or_null_turn_numbers_are_segmented_by_rank(spark, turn):
    messages = sorted(
        [("user", "Again.")] * 6_000
        + [(["assistant", "user"][i % 2], str(i)) for i in range(10_000)]
    )
    turns = spark.createDataFrame([(1, turn, *row) for row in messages[::-1]], _SCHEMA)

    segments = format_conversations(turns)

    assert segments.count() == 16_000 // 256 + 1
    lines = "".join(f"{role}\n{text}\n" for role, text in messages)
    assert digest_conversations(segments).first()[:3] == (1, 16_000, _sha256(lines))


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(spark.createDataFrame([], _SCHEMA))
        ).collect()
        == []
    )
