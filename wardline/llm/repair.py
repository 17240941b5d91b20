"""Detect faults in conversations and repair their structure at minimum edit cost; see ``repair_grammar``.

Faults are detected with Spark expressions, and each row is encoded as one terminal for the parser. A conversation
is shuffled once and repaired as one *slice*. Very long conversations are split into slices that are parsed
independently. Only their chart cells are merged, to resolve the grammar state at each slice boundary, and the
result is the same as parsing the whole conversation.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    greatest,
    inline_outer,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from wardline.llm import repair_grammar as grammar
from wardline.llm.repair_grammar import Cell, Chart, EditCosts
from wardline.llm.staging import store, text_or_empty
from wardline.operators.ranking import number_in_order
from wardline.settings import IntSetting

# Maximum rows per slice; longer conversations are split. Also limits how many chart cells are merged at once.
SLICE_TURNS = IntSetting("spark.wardline.llm.sliceTurns", 1_024)

FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SLICE_KEYS = ("conv_id", "slice")
_ORDER_COLUMNS = ("turn", "role", "text")
_REPAIR_SCHEMA = "cost long, audit string, turns array<struct<row: int, role: string>>"
_REPAIR_ARROW_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()})),
    }
)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair ``conv_id, turn, role, text`` rows, returning one row per ``conv_id`` and sequential ``slice``.

    ``turns`` holds the repaired ``(role, text)``: either empty, or an optional system turn followed by
    user/assistant pairs. Roles are identified by their first letter. ``audit`` is the edit script, with one
    letter per edit: Keep, Rerole, Delete, or Insert an empty turn. Ties between minimum-``cost`` repairs
    go to the alphabetically first audit. ``is_whole`` marks a conversation that was not split.

    A row is counted under its first matching fault: ``blank`` if it is only whitespace, ``duplicate`` if its
    role and text appeared earlier in the conversation, ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``.
    Blank and duplicate rows are always deleted. ``gaps`` counts skipped turn numbers, and is null if the
    count overflows a long. ``illegal`` counts invalid role transitions between adjacent rows.

    A null text or role is treated as empty. Rows are ordered by turn (nulls first), then role, then text.
    Repeated rows count as duplicates. Texts of any length are evaluated in full. Rows with a null ``conv_id``
    are dropped, other columns are ignored, and empty input gives an empty result.
    """
    rows = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("long"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    slice_turns = SLICE_TURNS.of(turns.sparkSession)
    long_conversations = store(
        rows.groupBy("conv_id").count().where(col("count") > slice_turns)
    )
    if long_conversations.isEmpty():
        return _repair_whole(rows, costs)
    sliced = _assign_slices(
        store(rows.join(long_conversations, "conv_id", "left_semi")), slice_turns
    )
    return _repair_whole(
        rows.join(long_conversations, "conv_id", "left_anti"), costs
    ).union(_repair_sliced(sliced, costs))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the result of ``repair_conversations`` into ``conv_id, turn, role, text`` rows for formatting.

    Turns are numbered consecutively from 0. Inserted turns have empty text, and a conversation with no turns
    left produces no rows. Very long conversations are numbered in ranges, never in a single task.
    """
    slices = store(repaired.select(*_SLICE_KEYS, "is_whole", "turns"))
    rows = slices.select(
        *_SLICE_KEYS, "is_whole", posexplode("turns").alias("place", "said")
    )
    unsliced = rows.where("is_whole").selectExpr(
        "conv_id", "bigint(place) AS turn", "said.*"
    )
    if (sliced := rows.where("NOT is_whole")).isEmpty():
        return unsliced
    ranked = store(number_in_order(sliced, [*_SLICE_KEYS, "place"]))
    # Materializing both sides lets adaptive execution split a join skewed by a very long conversation.
    start_positions = store(
        ranked.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    return unsliced.union(
        ranked.join(start_positions, "conv_id").selectExpr(
            "conv_id", "position - first AS turn", "said.*"
        )
    )


def summarize_repairs(
    repaired: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's fault counts, cost, audit and the SHA-256 of its repaired ``role:text`` lines.

    If ``conversations`` is given, exactly its ids are reported. An id with no rows gets zero counts, an empty
    audit and the digest of the empty string. Hashing is sequential, so the slices of a long conversation stream
    through one task, which buffers only their audits.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    slices = repaired.withColumn("lines", array_join(lines, "\n"))
    unsliced = slices.where("is_whole").select(
        "conv_id", *_COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    sliced = slices.where("NOT is_whole").select(
        *_SLICE_KEYS, *_COUNT_COLUMNS, "audit", col("lines").cast("binary")
    )
    sorted_slices = sliced.repartition("conv_id").sortWithinPartitions(*_SLICE_KEYS)
    summary = unsliced.union(
        sorted_slices.mapInArrow(_aggregate_slices, unsliced.schema.toNullable())
    )
    if conversations is None:
        return summary
    conv_ids = conversations.select("conv_id").dropna().distinct()
    defaults = {
        **dict.fromkeys(_COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    filled_columns = {
        name: when(isnull("audit"), default).otherwise(col(name))
        for name, default in defaults.items()
    }
    return conv_ids.join(summary, "conv_id", "left").withColumns(filled_columns)


def _repair_whole(rows: DataFrame, costs: EditCosts) -> DataFrame:
    with_empty_context = rows.selectExpr(
        "*", "false AS seen", "CAST(NULL AS struct<turn: long, role: string>) AS before"
    )
    slices = _diagnose_slices(with_empty_context, ["conv_id"]).selectExpr(
        "*", "0L AS slice", "CAST(NULL AS array<int>) AS nonterminal"
    )
    return _apply_edits(slices, costs).withColumn("is_whole", lit(True))


def _repair_sliced(rows: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf("string")
    def parse_slice_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chart = Chart(costs)
        for spans in batches:
            yield pa.array(
                [_serialize_cell(chart.parse(span)) for span in spans.to_pylist()],
                pa.string(),
            )

    slices = store(_diagnose_slices(_with_prior_slice_context(rows), list(_SLICE_KEYS)))
    nonterminals = _choose_nonterminals(
        slices.select(*_SLICE_KEYS, parse_slice_udf("terminals").alias("cell"))
    )
    return _apply_edits(slices.join(nonterminals, list(_SLICE_KEYS)), costs).withColumn(
        "is_whole", lit(False)
    )


def _assign_slices(rows: DataFrame, slice_turns: int) -> DataFrame:
    """Add consecutive ``slice`` numbers. A unique row id breaks ties so identical rows can be partitioned too."""
    ranked = number_in_order(
        rows.withColumn("row", monotonically_increasing_id()),
        ["conv_id", *_ORDER_COLUMNS, "row"],
    )
    return store(
        ranked.selectExpr(*rows.columns, f"position DIV {slice_turns} AS slice")
    )


def _with_prior_slice_context(rows: DataFrame) -> DataFrame:
    """Add ``seen`` (duplicates a row in an earlier slice) and ``before`` (the previous slice's last turn and role)."""
    message_keys = ["conv_id", "role", "digest"]
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    # Both sides of this join are materialized and have at most one row per message and slice, however often it repeats.
    occurrences = store(rows.select(*message_keys, "slice").distinct())
    slice_ranges = occurrences.groupBy(*message_keys).agg(
        F.min("slice").alias("first"), F.max("slice").alias("last")
    )
    repeated_messages = occurrences.join(
        store(slice_ranges.where("first < last")), message_keys
    )
    duplicates = repeated_messages.where("slice > first").select(
        *message_keys, "slice", lit(True).alias("seen")
    )

    next_slice = (col("slice") + 1).alias("slice")
    boundaries = rows.groupBy("conv_id", next_slice).agg(
        F.max(struct("turn", "role")).alias("before")
    )
    return (
        rows.join(duplicates, [*message_keys, "slice"], "left")
        .fillna({"seen": False})
        .join(boundaries, list(_SLICE_KEYS), "left")
    )


def _diagnose_slices(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return each slice's fault counts, its sorted ``rows`` and a ``terminals`` string with one letter per row."""
    occurrence_number = row_number().over(
        Window.partitionBy(*keys, "role", "text").orderBy("turn")
    )
    previous_turn = lag(struct("turn", "role")).over(
        Window.partitionBy(*keys).orderBy(*_ORDER_COLUMNS, "copy_no")
    )
    rows = (
        rows.repartition(*keys)
        .withColumn("copy_no", occurrence_number)
        .withColumn("before", coalesce(previous_turn, "before"))
    )

    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("seen") | (col("copy_no") > 1), "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    role_code = when(
        _role_initial("role").isin(*grammar.INITIALS), _role_initial("role")
    ).otherwise(grammar.OTHER_ROLE)
    terminal = when(isnull("fault"), role_code).when(
        col("fault") == "truncated", upper(role_code)
    )
    row = struct(
        *_ORDER_COLUMNS,
        "copy_no",
        terminal.otherwise(grammar.UNUSABLE).alias("terminal"),
    )

    gap_size = greatest(
        col("turn").cast("decimal(20)") - col("before.turn") - 1, lit(0)
    )
    is_invalid_transition = ~concat(
        _role_initial("before.role"), _role_initial("role")
    ).isin(*_VALID_ROLE_TRANSITIONS)
    slices = rows.withColumn("fault", fault).groupBy(*keys)
    return slices.agg(
        F.sum(gap_size).try_cast("long").alias("gaps"),
        *(count_if(col("fault") == name).alias(name) for name in FAULTS),
        count_if(is_invalid_transition).alias("illegal"),
        sort_array(collect_list(row)).alias("rows"),
    ).withColumn("terminals", array_join("rows.terminal", ""))


def _role_initial(role_col: str) -> Column:
    return substring(role_col, 1, 1)


def _choose_nonterminals(spans: DataFrame) -> DataFrame:
    """Return the ``nonterminal`` that covers each ``conv_id, slice, cell`` row in the minimum-cost repair.

    Adjacent cells are merged in a tree reduction with bounded fan-in until each conversation has one cell.
    A merged cell's audit has one letter per child, which identifies the nonterminal selected for that child.
    """

    @arrow_udf("string")
    def merge_cells_udf(parts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_cell(grammar.merge_cells([*map(_deserialize_cell, cells)]))
                for cells in parts.to_pylist()
            ],
            pa.string(),
        )

    @arrow_udf("array<array<int>>")
    def resolve_nonterminals_udf(parts: pa.Array, nonterminals: pa.Array) -> pa.Array:
        resolved = map(
            _resolve_part_nonterminals, parts.to_pylist(), nonterminals.to_pylist()
        )
        return pa.array(list(resolved), pa.list_(pa.list_(pa.int32())))

    parent_slice = expr(
        f"slice DIV {max(2, SLICE_TURNS.of(spans.sparkSession))} AS slice"
    )
    sorted_cells = sort_array(collect_list(struct("slice", "cell")))
    parent_spans = store(
        spans.groupBy("conv_id", parent_slice).agg(sorted_cells.alias("parts"))
    )
    if parent_spans.groupBy("conv_id").count().where("count > 1").isEmpty():
        parent_spans = parent_spans.withColumn(
            "nonterminal", lit(None).cast("array<int>")
        )
    else:
        parent_nonterminals = _choose_nonterminals(
            parent_spans.select(
                *_SLICE_KEYS, merge_cells_udf("parts.cell").alias("cell")
            )
        )
        parent_spans = parent_spans.join(parent_nonterminals, list(_SLICE_KEYS))
    child_nonterminals = parent_spans.select(
        "conv_id",
        "parts.slice",
        resolve_nonterminals_udf("parts.cell", "nonterminal").alias("nonterminal"),
    )
    return store(
        child_nonterminals.select(
            "conv_id", inline_outer(arrays_zip("slice", "nonterminal"))
        )
    )


def _resolve_part_nonterminals(
    parts: list[str], nonterminal: list[int] | None
) -> list[grammar.Nonterminal]:
    cells = [*map(_deserialize_cell, parts)]
    merged_cell = grammar.merge_cells(cells)
    _, audit_codes = merged_cell[tuple(nonterminal or grammar.best_root(merged_cell))]
    return [
        next(candidate for candidate, entry in cell.items() if entry[1] == code)
        for cell, code in zip(cells, audit_codes)
    ]


def _serialize_cell(cell: Cell) -> str:
    return json.dumps(list(grammar.compact_cell(cell).items()))


def _deserialize_cell(dumped: str) -> Cell:
    return {
        tuple(nonterminal): tuple(entry) for nonterminal, entry in json.loads(dumped)
    }


def _apply_edits(slices: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each slice to match its ``nonterminal``, or as a whole conversation if that is null."""

    def compute_edits(
        chart: Chart, terminals: str, nonterminal: list[int] | None
    ) -> tuple:
        cell = chart.parse(terminals)
        start_state, end_state = nonterminal or grammar.best_root(cell)
        cost, audit = cell[start_state, end_state]
        return cost, audit, list(grammar.replay_edits(audit, terminals, start_state))

    @arrow_udf(_REPAIR_SCHEMA)
    def compute_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        chart = Chart(costs)
        for spans, nonterminals in batches:
            inputs = zip(spans.to_pylist(), nonterminals.to_pylist())
            yield pa.array(
                [compute_edits(chart, *args) for args in inputs], _REPAIR_ARROW_TYPE
            )

    def build_repaired_turn(turn: Column) -> Column:
        row = get("rows", turn["row"])
        role = coalesce(turn["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    repaired = slices.withColumn(
        "repair", compute_edits_udf("terminals", "nonterminal")
    )
    turns = transform("repair.turns", build_repaired_turn).alias("turns")
    return repaired.select(
        *_SLICE_KEYS, *_COUNT_COLUMNS[:-1], "repair.cost", "repair.audit", turns
    )


def _aggregate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for _, parts in groupby(slices, lambda part: part["conv_id"][0]):
        counts, audits, digest, separator = (
            [0] * len(_COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in parts:
            (row,) = part.to_pylist()
            counts = [
                total + (math.inf if row[name] is None else row[name])
                for total, name in zip(counts, _COUNT_COLUMNS)
            ]
            audits.append(row["audit"])
            if row["lines"]:
                digest.update(separator + row["lines"])
                separator = b"\n"
        count_columns = {
            name: pa.array([total if total < 2**63 else None], pa.int64())
            for name, total in zip(_COUNT_COLUMNS, counts)
        }
        audit_columns = {
            "audit": ["".join(audits)],
            "repaired_sha256": [digest.hexdigest()],
        }
        yield pa.record_batch(
            {"conv_id": part["conv_id"], **count_columns, **audit_columns}
        )
