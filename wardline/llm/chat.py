"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block, separated by ``[NEXT]``::

    [ROLE]system[TEXT]Be brief.[/TEXT][INST]Hello[NEXT]Anyone?[/INST][ANSWER]Yes.</s>

Texts and role names are escaped by doubling backslashes and inserting one after the first character of every
marker. Escaped text cannot be mistaken for a marker, and removing the escape characters restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from wardline.llm.staging import bind, store, text_or_empty
from wardline.operators.ranking import number_in_order

_USER, _ASSISTANT = "user", "assistant"
_USER_START, _USER_END = "[INST]", "[/INST]"
_ANSWER_START, _ANSWER_END = "[ANSWER]", "</s>"
_ROLE = "[ROLE]"
_OTHER_START = "[TEXT]"
_OTHER_END = "[/TEXT]"
_NEXT = "[NEXT]"
_START_MARKERS = (_USER_START, _ANSWER_START, _OTHER_START)
_END_MARKERS = (_USER_END, _ANSWER_END, _OTHER_END)

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_LAST_SEGMENT = 2**63 - 1
_SEGMENT_KEYS = ("segment", "part")


def format_conversations(turns: DataFrame, turns_per_segment: int = 256) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, segment, part, text, loss_spans``.

    A segment covers ``turns_per_segment`` turn numbers. A segment with more rows than that, due to duplicate
    or null turn numbers, is split by rank into ordered parts, so no task collects an entire long conversation.
    Concatenating the parts in order gives the same text regardless of their size. ``loss_spans`` holds the
    zero-based code point range of each assistant text within its part, with ``stop`` exclusive.

    A null text or role is treated as empty, and long texts are never split. Null turns sort last, and ties
    are broken by role, then text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
    are dropped. Other columns are ignored, and empty input gives an empty result.
    """
    segment = coalesce(
        call_function("div", col("turn"), lit(turns_per_segment)), lit(_LAST_SEGMENT)
    )
    turns = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _split_oversized_segments(turns, turns_per_segment)
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    segment_keys = [name for name in _SEGMENT_KEYS if name in turns.columns]
    segments = turns.groupBy("conv_id", *segment_keys).agg(sorted_turns.alias("turns"))
    pieces = bind(_merge_roles(col("turns")), _format_turns)
    formatted = transform(array(pieces), _concatenate)
    part = col("part") if "part" in segment_keys else lit(0).cast("long").alias("part")
    joined = segments.join(
        _find_segment_continuations(turns, segment_keys), ["conv_id", *segment_keys]
    )
    return joined.select("conv_id", "segment", part, inline(formatted))


def join_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one ``conv_id, text, loss_spans`` row, for consumers that need whole conversations."""

    def append_shifted_spans(acc: Column, part: Column) -> Column:
        offset = acc["size"]
        shifted_spans = transform(
            part["loss_spans"],
            lambda span: _span(span["start"] + offset, span["stop"] + offset),
        )
        return _span_accumulator(
            offset + length(part["text"]), concat(acc["spans"], shifted_spans)
        )

    parts = sort_array(collect_list(struct(*_SEGMENT_KEYS, "text", "loss_spans")))
    spans = aggregate(
        "parts",
        _span_accumulator(lit(0), array().cast(_SPANS_TYPE)),
        append_shifted_spans,
    )["spans"]
    conversations = segments.groupBy("conv_id").agg(parts.alias("parts"))
    return conversations.select(
        "conv_id", array_join("parts.text", "").alias("text"), spans.alias("loss_spans")
    )


def parse_turns(text: Column) -> Column:
    """Parse a complete formatted conversation into an array of ``(role, text)`` turns."""

    def extract_turns(header_and_body: Column, block: Column) -> Column:
        custom_role = _unescape(substr(header_and_body[0], lit(len(_ROLE) + 1)))
        role = when(block.startswith(_USER_START), _USER).when(
            block.startswith(_ANSWER_START), _ASSISTANT
        )
        return transform(
            split(header_and_body[1], _markers_to_regex(_NEXT)),
            lambda turn_text: struct(
                role.otherwise(custom_role).alias("role"),
                _unescape(turn_text).alias("text"),
            ),
        )

    def parse_block(block: Column) -> Column:
        return bind(
            split(block, _markers_to_regex(*_START_MARKERS), 2),
            lambda fields: extract_turns(fields, block),
        )

    return flatten(
        transform(
            array_remove(split(text, _markers_to_regex(*_END_MARKERS)), ""), parse_block
        )
    )


def masked_text(text: Column, spans: Column) -> Column:
    """Extract the text covered by the loss mask, unescaped and concatenated without a separator."""
    parts = transform(
        spans,
        lambda span: _unescape(
            text.substr(span["start"] + 1, span["stop"] - span["start"])
        ),
    )
    return array_join(parts, "")


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests of their turns and masked text.

    Hashing is sequential, so unlike formatting this requires each conversation to fit in one row.
    """
    part = struct(
        *_SEGMENT_KEYS,
        "text",
        masked_text(col("text"), col("loss_spans")).alias("loss"),
    )
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    text = array_join("parts.text", "")
    parsed = conversations.select(
        "conv_id",
        parse_turns(text).alias("turns"),
        array_join("parts.loss", "").alias("loss"),
        length(text).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_oversized_segments(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add ``part`` only if a segment exceeds ``max_rows``, since a constant key would needlessly reshuffle the text."""
    join_keys = ["conv_id", "segment"]
    oversized = store(turns.groupBy(*join_keys).count().where(col("count") > max_rows))
    if oversized.isEmpty():
        return turns
    # The row id is a tiebreaker, so that duplicate rows can also be split across parts.
    oversized_turns = store(turns.join(oversized, join_keys, "left_semi")).withColumn(
        "row", monotonically_increasing_id()
    )
    ranked = number_in_order(oversized_turns, oversized_turns.columns).selectExpr(
        *turns.columns, f"position DIV {max_rows} AS part"
    )
    return (
        turns.join(oversized, join_keys, "left_anti")
        .selectExpr("*", "0L AS part")
        .unionByName(store(ranked))
    )


def _find_segment_continuations(turns: DataFrame, segment_keys: list[str]) -> DataFrame:
    """Flag whether each segment's first block starts in the previous segment and its last continues in the next."""
    sort_key = struct("turn", "role")
    boundaries = turns.groupBy("conv_id", *segment_keys).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy(*segment_keys)
    return boundaries.select(
        "conv_id",
        *segment_keys,
        lag("last.role").over(window).eqNullSafe(col("first.role")).alias("resumes"),
        lead("first.role").over(window).eqNullSafe(col("last.role")).alias("goes_on"),
    )


def _merge_roles(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` blocks. The turns must be sorted."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last = try_element_at(blocks, lit(-1))
        extended = concat(
            F.slice(blocks, 1, F.size(blocks) - 1),
            make_block(array_append(last["texts"], turn["text"])),
        )
        return when(last["role"] == turn["role"], extended).otherwise(
            concat(blocks, make_block(array(turn["text"])))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _format_turns(blocks: Column) -> Column:
    """Format each turn as ``(before, text, after, learnt)``: escaped text, surrounding markers and a loss flag."""

    def format_block(block: Column, block_idx: Column) -> Column:
        role, texts = block["role"], block["texts"]
        custom_header = concat(lit(_ROLE), _escape(role), lit(_OTHER_START))
        start_marker = (
            when(role == _USER, _USER_START)
            .when(role == _ASSISTANT, _ANSWER_START)
            .otherwise(custom_header)
        )
        end_marker = (
            when(role == _USER, _USER_END)
            .when(role == _ASSISTANT, _ANSWER_END)
            .otherwise(_OTHER_END)
        )
        opens_block = (block_idx > 0) | ~col("resumes")
        closes_block = (block_idx < F.size(blocks) - 1) | ~col("goes_on")
        return transform(
            texts,
            lambda text, i: struct(
                when(opens_block & (i == 0), start_marker)
                .otherwise(_NEXT)
                .alias("before"),
                _escape(text).alias("text"),
                when(closes_block & (i == F.size(texts) - 1), end_marker)
                .otherwise("")
                .alias("after"),
                (role == _ASSISTANT).alias("learnt"),
            ),
        )

    return flatten(transform(blocks, format_block))


def _concatenate(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["size"] + length(piece["before"])
        stop = start + length(piece["text"])
        spans = when(piece["learnt"], concat(acc["spans"], array(_span(start, stop))))
        return _span_accumulator(
            stop + length(piece["after"]), spans.otherwise(acc["spans"])
        )

    text = array_join(
        transform(
            pieces, lambda piece: concat(piece["before"], piece["text"], piece["after"])
        ),
        "",
    )
    spans = aggregate(
        pieces, _span_accumulator(lit(0), array().cast(_SPANS_TYPE)), accumulate_spans
    )["spans"]
    return struct(text.alias("text"), spans.alias("loss_spans"))


def _span_accumulator(size: Column, spans: Column) -> Column:
    return struct(size.alias("size"), spans.alias("spans"))


def _span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _markers_to_regex(*markers: str) -> str:
    return "|".join(map(re.escape, markers))


def _escape(text: Column) -> Column:
    return regexp_replace(
        text,
        rf"\\|(?={_markers_to_regex(*_START_MARKERS, *_END_MARKERS, _ROLE, _NEXT)}).",
        r"$0\\",
    )


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
