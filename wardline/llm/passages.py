"""Exact duplicate passage detection, independent of line boundaries.

A *window* is a fixed number of consecutive words. A duplicate passage is the union of its duplicate
windows, so comparing all windows finds its exact word boundaries.

Only a few windows need to be shuffled. A window's *anchor* is its half-length shingle with the minimum
hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, and adjacent
windows usually share one. Duplicate anchors are therefore found first, and only their windows are
compared, using the 64-bit hashes of both the window and the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, length

from wardline.llm.batches import (
    flatten_bytes,
    flatten_values,
    concat_ranges,
    lengths_to_run_ids,
    sliding_min,
    split_batches,
    run_start_mask,
)
from wardline.llm.repeated_keys import Entries, find_repeated_keys
from wardline.llm.shingles import Words
from wardline.llm.staging import disable_broadcast, store

_CANDIDATE_SPANS_SCHEMA = (
    "doc_id long, start int, stop int, anchor long, hash long, settled boolean"
)
_WORD_BYTES = 6


def find_duplicate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc_id, start, stop`` spans covering duplicates of ``window_size`` words in ``text_bytes`` rows.

    The first occurrence, ordered by id and then position, is excluded, as are occurrences that overlap it.
    """
    with_anchors = texts.join(
        disable_broadcast(_find_shared_anchors(texts, window_size)), "doc_id", "left"
    )
    candidates = with_anchors.mapInArrow(
        lambda batches: (
            _find_candidate_spans(batch, window_size)
            for batch in split_batches(batches)
        ),
        _CANDIDATE_SPANS_SCHEMA,
    )
    window_spec = (
        Window.partitionBy("hash", "anchor")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = (col("doc_id") > first("doc_id").over(window_spec)) | (
        col("start") >= first("stop").over(window_spec)
    )
    return store(
        candidates.withColumn("later", is_duplicate)
        .where("settled OR later")
        .select("doc_id", "start", "stop")
    )


def _select_anchors(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index of each window and of its anchor, and the shingle hash at each word."""
    shingle_size = (window_size + 1) // 2
    shingles = words.shingles(shingle_size)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    packed_minima = sliding_min(
        (shingles << 32) | np.arange(len(shingles), dtype=np.uint64),
        window_size - shingle_size + 1,
    )
    return (
        window_starts,
        packed_minima[window_starts].astype(np.uint32).astype(np.int64),
        shingles,
    )


def _find_shared_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """For each ``doc_id``, return the word indices of anchors that may be ``shared`` with another document."""

    def extract_anchor_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in split_batches(batches):
            words = Words.of(*flatten_bytes(batch["text"]))
            _, anchors, shingles = _select_anchors(words, window_size)
            anchors = anchors[run_start_mask(anchors)]
            rows = np.searchsorted(words.bounds, anchors, "right") - 1
            yield shingles[anchors], batch["doc_id"].to_numpy()[
                rows
            ], anchors - words.bounds[rows]

    def to_record_batch(doc_ids: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "place": positions})

    estimated_words = (texts.agg(F.sum(length("text"))).first()[0] or 0) // _WORD_BYTES
    repeated_anchors = find_repeated_keys(
        texts,
        extract_anchor_entries,
        4 * estimated_words // (window_size + 3),
        to_record_batch,
        "doc_id long, place int",
    )
    return store(
        repeated_anchors.groupBy("doc_id").agg(collect_list("place").alias("shared"))
    )


def _find_candidate_spans(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the windows whose anchor is repeated within this batch or in another.

    Windows that duplicate an earlier one in the batch are marked ``settled``. They are merged into
    contiguous spans and keyed by position, so a very common passage does not cause partition skew.
    """
    data, offsets = flatten_bytes(batch["text"])
    words = Words.of(data, offsets)
    window_starts, anchors, shingles = _select_anchors(words, window_size)
    is_repeated = np.zeros(len(shingles), bool)
    distinct_anchors = anchors[run_start_mask(anchors)]
    _, inverse, counts = np.unique(
        shingles[distinct_anchors], return_inverse=True, return_counts=True
    )
    is_repeated[distinct_anchors] = counts[inverse] > 1
    shared_anchors, shared_offsets = flatten_values(batch["shared"])
    is_repeated[
        words.bounds[lengths_to_run_ids(np.diff(shared_offsets))] + shared_anchors
    ] = True

    is_candidate = is_repeated[anchors]
    window_starts = window_starts[is_candidate]
    anchors = shingles[anchors[is_candidate]].view(np.int64)
    hashes = words.shingles(window_size)[window_starts].view(np.int64)
    rows, starts, stops = words.spans(
        window_starts, window_starts + window_size, offsets
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]

    order = np.lexsort((doc_ids, anchors, hashes))
    is_group_start = run_start_mask(hashes[order]) | run_start_mask(anchors[order])
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    is_duplicate = (doc_ids > doc_ids[first_occurrence]) | (
        starts >= stops[first_occurrence]
    )
    extends_span = is_duplicate & ~(
        run_start_mask(is_duplicate)
        | run_start_mask(rows)
        | run_start_mask(window_starts - np.arange(len(window_starts)))
    )
    is_span_start = ~extends_span
    is_span_end = ~np.roll(extends_span, -1)
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_span_start],
            "start": starts[is_span_start],
            "stop": stops[is_span_end],
            "anchor": np.where(is_duplicate, doc_ids, anchors)[is_span_start],
            "hash": np.where(is_duplicate, starts, hashes)[is_span_start],
            "settled": is_duplicate[is_span_start],
        }
    )
