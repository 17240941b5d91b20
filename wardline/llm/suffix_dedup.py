"""Remove long substrings that already occur in an earlier document, using a partitioned suffix array.

A single suffix array would shuffle many times the corpus size. However, only suffixes that share
their first ``min_bytes`` matter, and those have the same *anchor* (minimizer): the minimum hash of
the shorter substrings within these bytes. Adjacent suffixes usually share an anchor and are shuffled
together as one *fragment* of text. The steps are:

1. Find the anchors that occur in multiple documents, since only these can be part of a match. Exact
   duplicates of an earlier text are excluded first: each is one previous factor and adds no new matches.
2. Partition the fragments of those anchors by anchor, and sort the suffixes within each anchor.
3. Remove each suffix's longest previous factor, if it is long enough.

Hashes are used only for partitioning. Matches compare the actual bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, sort_array

from wardline.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    flatten_values,
    mix,
    concat_ranges,
    lengths_to_run_ids,
    sliding_min,
    split_batches,
    run_start_mask,
    to_binary_array,
)
from wardline.llm.key_filter import join_suspected
from wardline.llm.previous_factors import longest_previous_factors
from wardline.llm.repeated_keys import Entries, find_repeated_keys
from wardline.llm.spans import remove_spans
from wardline.llm.staging import map_groups, store, text_bytes
from wardline.settings import GROUP_ROWS

# A null text marks a fragment already known to be an exact duplicate of an earlier one.
_FRAGMENT_SCHEMA = "anchor long, doc_id long, start int, stop int, text binary"
_SPAN_SCHEMA = "doc_id long, start int, stop int"
_BATCH_BYTES = 8 << 20
_HASH_CHUNK_SIZE = 1 << 15
_FRAGMENTS_PER_BATCH = 1 << 15


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Returns every document in the format of ``remove_spans``. Substrings are matched against the original
    input, never cross documents and may overlap. Repeats within a single document are retained. A span
    boundary may split a multi-byte character, so the remaining text is returned as bytes.

    Null text is treated as empty, and very long texts are searched in full. Null and duplicate ids are handled
    as in ``deduplicate_by_id``. Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    texts = text_bytes(docs)
    digests = store(
        texts.selectExpr(
            "doc_id",
            "0 AS start",
            "length(text) AS stop",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    duplicates = _find_duplicate_spans(
        digests.where(col("stop") >= min_bytes), "digest"
    )
    n_bytes = digests.agg(F.sum("stop")).first()[0] or 0

    candidates = _find_candidate_fragments(
        join_suspected(texts, duplicates, "doc_id", "left_anti"), n_bytes, min_bytes
    )
    candidate_docs = texts.join(store(candidates), "doc_id")
    fragments = store(
        candidate_docs.mapInArrow(
            lambda batches: _extract_fragments(batches, min_bytes), _FRAGMENT_SCHEMA
        )
    )
    unresolved = fragments.where(col("text").isNotNull())
    spans = duplicates.union(_select_resolved_spans(fragments))

    suffix_counts = unresolved.groupBy("anchor").agg(
        F.sum(col("stop") - col("start") - min_bytes + 1).alias("count")
    )
    skewed_anchors = store(
        suffix_counts.where(col("count") > GROUP_ROWS.of(docs.sparkSession))
    )
    if not skewed_anchors.isEmpty():
        spans = spans.union(
            _match_skewed_anchors(
                unresolved.join(skewed_anchors, "anchor", "left_semi"), min_bytes
            )
        )
        unresolved = unresolved.join(skewed_anchors, "anchor", "left_anti")
    matched = map_groups(
        unresolved,
        "anchor",
        lambda batch: _find_matched_spans(batch, min_bytes),
        _SPAN_SCHEMA,
        2_048,
    )
    return remove_spans(texts, matched.union(spans), filtered=True)


def _select_resolved_spans(fragments: DataFrame) -> DataFrame:
    return fragments.where(isnull("text")).select("doc_id", "start", "stop")


def _find_duplicate_spans(spans: DataFrame, content_col: str) -> DataFrame:
    """Return the spans of a materialized table whose content also occurs in a document with a smaller id."""
    id_ranges = spans.groupBy(content_col).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    # Materialize the aggregate so adaptive query execution can split skewed join partitions.
    duplicates = spans.join(store(id_ranges.where("first < last")), content_col).where(
        "doc_id > first"
    )
    return store(duplicates.select("doc_id", "start", "stop"))


def _find_candidate_fragments(
    texts: DataFrame, n_bytes: int, min_bytes: int
) -> DataFrame:
    """Return, per document, the indices of fragments whose anchor may occur in another document."""

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in split_batches(batches, _BATCH_BYTES):
            anchors, rows, _, _ = _locate_fragments(
                *flatten_bytes(batch["text"]), min_bytes
            )
            yield anchors, batch["doc_id"].to_numpy()[rows], concat_ranges(
                0, np.bincount(rows)
            )

    def build_result(
        doc_ids: np.ndarray, fragment_indices: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "number": fragment_indices})

    n_fragments = 2 * n_bytes // (_count_anchor_positions(min_bytes) + 1)
    candidates = find_repeated_keys(
        texts, extract_entries, n_fragments, build_result, "doc_id long, number int"
    )
    return candidates.groupBy("doc_id").agg(
        sort_array(collect_list("number")).alias("numbers")
    )


def _match_skewed_anchors(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the matched spans for anchors with too many suffixes to sort in one task.

    Suffixes with the same prefix form a contiguous range of the suffix array, and all except those in the
    earliest document have a previous factor. The minimum id supports partial aggregation, so any range size works.
    """

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES // min_bytes):
            data, offsets = flatten_bytes(batch["text"])
            suffix_counts = np.diff(offsets) - min_bytes + 1
            rows, suffix_offsets = lengths_to_run_ids(suffix_counts), concat_ranges(
                0, suffix_counts
            )
            anchors, doc_ids, starts = (
                batch[name].to_numpy()[rows] for name in ("anchor", "doc_id", "start")
            )
            starts, stops = starts + suffix_offsets, starts + suffix_offsets + min_bytes
            texts = _gather_bytes(
                data, offsets[rows] + suffix_offsets, np.full(len(rows), min_bytes)
            )
            dups = _is_duplicate(texts, doc_ids)
            yield _build_fragment_batch(anchors, doc_ids, starts, stops, texts).filter(
                ~dups
            )

            # A fragment's resolved suffixes overlap, so merge them into a single span.
            dups = np.flatnonzero(dups)
            first_idx = dups[run_start_mask(rows[dups])]
            last_idx = dups[np.roll(run_start_mask(rows[dups]), -1)]
            nulls = pa.nulls(len(first_idx), pa.binary())
            yield _build_fragment_batch(
                anchors[first_idx],
                doc_ids[first_idx],
                starts[first_idx],
                stops[last_idx],
                nulls,
            )

    prefixes = store(fragments.mapInArrow(explode_prefixes, _FRAGMENT_SCHEMA))
    return _find_duplicate_spans(prefixes.where(col("text").isNotNull()), "text").union(
        _select_resolved_spans(prefixes)
    )


def _count_anchor_positions(min_bytes: int) -> int:
    """Count the anchor positions in a ``min_bytes`` window. Anchors are about half as long, in multiples of 8 bytes."""
    return min_bytes - 8 * (min_bytes // 16) + 1


def _find_anchor_runs(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of equal anchors."""
    n_positions = _count_anchor_positions(min_bytes)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - min_bytes + 1, _HASH_CHUNK_SIZE):
        blocks = (
            sliding_uint64(
                data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + min_bytes - 1]
            )
            * GOLDEN_RATIO_64
        )
        blocks ^= blocks >> 32
        n_hashes = len(blocks) - min_bytes + n_positions
        hashes = np.zeros(n_hashes, np.uint64)
        for shift in range(0, min_bytes - n_positions, 8):
            hashes += blocks[shift : shift + n_hashes]
            hashes *= GOLDEN_RATIO_64
        minimizers = sliding_min(hashes, n_positions)
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        starts.append(chunk_start + run_starts)
        anchors.append(minimizers[run_starts])
    anchors = np.concatenate(anchors)
    run_starts = run_start_mask(anchors)
    return np.concatenate(starts)[run_starts], mix(anchors[run_starts])


def _locate_fragments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor, row index, start offset and size. A text's fragments depend only on that text."""
    run_starts, anchors = _find_anchor_runs(data, min_bytes)
    starts = np.sort(np.concatenate([run_starts, offsets]))
    starts = starts[run_start_mask(starts)]
    rows = lengths_to_run_ids(np.diff(np.searchsorted(starts, offsets)))
    suffix_counts = np.maximum(
        np.minimum(starts[1:], offsets[rows + 1] - min_bytes + 1) - starts[:-1], 0
    )

    # Periodic text can keep the same anchor indefinitely, so split long runs.
    max_suffixes = _count_anchor_positions(min_bytes)
    fragment_counts = -(-suffix_counts // max_suffixes)
    run_ids = lengths_to_run_ids(fragment_counts)
    shifts = concat_ranges(0, fragment_counts) * max_suffixes
    positions = starts[run_ids] + shifts
    sizes = np.minimum(suffix_counts[run_ids] - shifts, max_suffixes) + min_bytes - 1
    return (
        anchors[np.searchsorted(run_starts, positions, "right") - 1],
        rows[run_ids],
        positions,
        sizes,
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract candidate fragments, resolving in-batch duplicates so a common passage is shuffled once per batch."""
    for batch in split_batches(batches, _BATCH_BYTES):
        (data, offsets), (indices, index_offsets) = flatten_bytes(
            batch["text"]
        ), flatten_values(batch["numbers"])
        fragments = _locate_fragments(data, offsets, min_bytes)
        selected = (
            np.repeat(
                np.searchsorted(fragments[1], np.arange(len(batch))),
                np.diff(index_offsets),
            )
            + indices
        )
        for i in range(0, len(selected), _FRAGMENTS_PER_BATCH):
            anchors, rows, positions, sizes = (
                values[selected[i : i + _FRAGMENTS_PER_BATCH]] for values in fragments
            )
            doc_ids = batch["doc_id"].to_numpy()[rows]
            starts = positions - offsets[rows]
            texts = _gather_bytes(data, positions, sizes)
            unresolved = texts.take(
                pa.array(np.arange(len(texts)), mask=_is_duplicate(texts, doc_ids))
            )
            yield _build_fragment_batch(
                anchors, doc_ids, starts, starts + sizes, unresolved
            )


def _gather_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _build_fragment_batch(
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    columns = [
        anchors.view(np.int64),
        doc_ids,
        starts.astype(np.int32),
        stops.astype(np.int32),
        texts,
    ]
    return pa.record_batch(columns, ["anchor", "doc_id", "start", "stop", "text"])


def _is_duplicate(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    codes = texts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_matched_spans(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the span of each fragment found in earlier documents. Its matches overlap, so they merge into one span."""
    is_duplicate = _is_duplicate(batch["text"], batch["doc_id"].to_numpy())
    dups = batch.select(["doc_id", "start", "stop"]).filter(is_duplicate)
    batch = batch.filter(~is_duplicate)
    (data, offsets), doc_ids = flatten_bytes(batch["text"]), batch["doc_id"].to_numpy()
    factors = longest_previous_factors(data, np.diff(offsets), doc_ids, min_bytes)

    counts = np.diff(offsets) - min_bytes + 1
    matched = factors > 0
    rows = lengths_to_run_ids(counts)[matched]
    starts = concat_ranges(batch["start"].to_numpy(), counts)[matched]
    first_idx = np.flatnonzero(run_start_mask(rows))
    stops = np.maximum.reduceat(starts + factors[matched], first_idx)
    return pa.concat_batches(
        [
            dups,
            pa.record_batch(
                [doc_ids[rows[first_idx]], starts[first_idx], stops], dups.schema
            ),
        ]
    )
