"""Tests for conversation repair. All conversations are synthetic and deliberately malformed."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import array, lit

from tests.llm.plain_repair import (
    find_min_cost_repair,
    group_by_conversation,
    build_repair_reports,
)
from wardline.llm.repair import (
    SLICE_TURNS,
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from wardline.llm.repair_grammar import START, Chart, EditCosts, best_root, replay_edits

_SCHEMA = "conv_id long, turn long, role string, text string"
_ROLES = ["user", "assistant"] * 4 + [
    "system",
    "supervisor",
    "tool",
    "User",
    " ",
    "",
    None,
]
_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Same.",
    "same",
    "Why? \n",
    " ",
    "好。",
    "😀!",
    ".\u0085",
]
_CONFLICTING_COLUMNS = "slice row rows seen before fault copy_no count digest cost audit turns terminals a.b".split()


def _make_turns(terminals: str) -> list[tuple[str, str]]:
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}
    texts = [
        "" if terminal == "-" else f"{i}{'' if terminal.isupper() else '.'}"
        for i, terminal in enumerate(terminals)
    ]
    return [(roles[terminal.lower()], text) for terminal, text in zip(terminals, texts)]


def _assert_parse_matches_reference(
    chart: Chart, terminals: str, costs: EditCosts
) -> None:
    cell = chart.parse(terminals)
    turns = _make_turns(terminals)
    cost, audit = cell[best_root(cell)]
    edits = replay_edits(audit, terminals, START)
    repaired_turns = [
        (role or turns[index][0], "" if index is None else turns[index][1])
        for index, role in edits
    ]
    assert (cost, audit, repaired_turns) == find_min_cost_repair(
        turns, costs
    ), terminals


def _make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)

    def make_row(conv_id: int, turn: int | None) -> tuple:
        text = f"Line {rng.randrange(10**6)}{rng.choice('..!?x')}"
        return (
            conv_id,
            turn,
            rng.choice(_ROLES),
            text if rng.random() < 0.7 else rng.choice(_TEXTS),
        )

    rows = [
        make_row(rng.randrange(60), rng.choice([None, *range(-3, 12)]))
        for _ in range(300)
    ]
    rows += [
        *rows[:25],
        *(make_row(100, rng.choice([None, 7, i, 2 * i])) for i in range(170)),
    ]
    rows += [(101, 5, "user", "Again.")] * 30 + [
        (102, i, "user", "") for i in range(15)
    ]
    return [
        *rows,
        (103, -(2**63), "user", "ü" * 10**6),
        (103, 2**63 - 1, "assistant", "ü" * 10**6 + "."),
    ]


def test_parser_matches_reference_on_all_short_conversations():
    chart = Chart(EditCosts())
    for length in range(1, 5):
        for terminals in product("suaoSUAO-", repeat=length):
            _assert_parse_matches_reference(chart, "".join(terminals), EditCosts())


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(0, 0, 2, 5), EditCosts(9, 7, 1, 2)],
)
def test_parser_matches_reference_on_long_conversations_across_edit_costs(costs):
    chart, rng = Chart(costs), random.Random(1)
    for _ in range(40):
        _assert_parse_matches_reference(
            chart, "".join(rng.choices("suuuaaaoSUAO-", k=rng.randint(5, 60))), costs
        )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Help."),
        (1, "assistant", "Hi!"),
        (4, "user", "Why"),
        (4, "user", "Why"),
        (5, "user", "So."),
    ]
    turns_df = spark.createDataFrame([(1, *turn) for turn in turns][::-1], _SCHEMA)

    (row,) = repair_conversations(turns_df).collect()

    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        2,
        0,
        1,
        1,
        3,
    )
    assert (row.cost, row.audit, row.is_whole) == (13, "KIKKDR", True)
    assert row.turns == [
        ("system", "Help."),
        ("user", ""),
        ("assistant", "Hi!"),
        ("user", "Why"),
        ("assistant", "So."),
    ]


def test_edge_case_conversations_match_reference(spark, corpus_limits):
    rows = _make_edge_case_rows()
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", "Lost."), (None,) * 4], _SCHEMA
    ).coalesce(3)
    conv_ids_df = turns_df.select("conv_id").union(
        spark.createDataFrame([(999,), (999,)])
    )

    repaired_df = repair_conversations(
        turns_df.withColumns({name: array(lit(name)) for name in _CONFLICTING_COLUMNS})
    )

    assert sorted(
        map(tuple, summarize_repairs(repaired_df, conv_ids_df).collect())
    ) == build_repair_reports(rows, [999])
    slices = sorted(repaired_df.collect())
    for conv_id, conv_rows in group_by_conversation(rows).items():
        repaired_turns = [
            turn
            for slice_row in slices
            if slice_row.conv_id == conv_id
            for turn in slice_row.turns
        ]
        assert repaired_turns == find_min_cost_repair([row[1:] for row in conv_rows])[2]
    assert max(
        len(slice_row.audit.replace("I", "")) for slice_row in slices
    ) <= SLICE_TURNS.of(spark)


def test_repaired_turns_are_numbered_without_gaps_across_slices(spark, corpus_limits):
    rows = _make_edge_case_rows()

    result_df = explode_repaired_turns(
        repair_conversations(spark.createDataFrame(rows, _SCHEMA).coalesce(3))
    )

    repairs = {
        conv_id: find_min_cost_repair([row[1:] for row in conv_rows])[2]
        for conv_id, conv_rows in group_by_conversation(rows).items()
    }
    expected = [
        (conv_id, turn, *message)
        for conv_id, messages in repairs.items()
        for turn, message in enumerate(messages)
    ]
    assert (
        result_df.columns == ["conv_id", "turn", "role", "text"]
        and sorted(result_df.collect()) == expected
    )


def test_typical_conversations_need_one_shuffle_and_one_udf_pass(spark):
    repaired_df = repair_conversations(
        spark.createDataFrame([(1, 0, "user", "Hi.")], _SCHEMA)
    )

    plan = (
        summarize_repairs(repaired_df)._jdf.queryExecution().executedPlan().toString()
    )

    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_conversations(spark):
    repaired_df = repair_conversations(spark.createDataFrame([], _SCHEMA))

    assert (
        summarize_repairs(repaired_df).collect()
        == explode_repaired_turns(repaired_df).collect()
        == []
    )


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
