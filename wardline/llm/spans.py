"""Remove byte spans from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, shiftleft

from wardline.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_values,
    lengths_to_run_ids,
    split_batches,
    to_binary_array,
    list_array_from_offsets,
)
from wardline.llm.key_filter import join_suspected
from wardline.llm.staging import store

_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_spans(
    texts: DataFrame, spans: DataFrame, filtered: bool = False
) -> DataFrame:
    """Remove possibly overlapping ``doc_id, start, stop`` spans from the output of ``text_bytes``.

    Returns one row per document with ``doc_id, n_bytes, n_removed``, the merged removed ranges in
    ``spans`` and the remaining bytes in ``kept``. Offsets are zero-based and ``stop`` is exclusive.
    If ``filtered`` is set, the texts are scanned twice, but most texts without a span skip the shuffle.
    """
    packed = shiftleft(col("start").cast("long"), 32) + col("stop")
    spans_by_doc = store(
        spans.groupBy("doc_id").agg(collect_list(packed).alias("spans"))
    )
    join = join_suspected if filtered else DataFrame.join
    joined = join(texts, spans_by_doc, "doc_id", "left")
    return joined.mapInArrow(
        lambda batches: map(_remove_batch_spans, split_batches(batches)), _RESULT_SCHEMA
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    packed, span_offsets = flatten_values(batch["spans"])
    # Put the row index in the upper 32 bits so the whole batch's offsets can be sorted at once.
    row_bits = lengths_to_run_ids(np.diff(span_offsets)) << 32
    starts = np.sort(row_bits + (packed >> 32))
    stops = np.sort(row_bits + (packed & 0xFFFFFFFF))
    is_first = starts > np.append(-1, stops)[:-1]
    rows = starts[is_first] >> 32
    starts = starts[is_first] & 0xFFFFFFFF
    stops = stops[np.roll(is_first, -1)] & 0xFFFFFFFF

    run_lengths = np.diff(
        np.concatenate([[0], (offsets[rows] + [starts, stops]).T.ravel(), [len(data)]])
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(stops - starts)[span_offsets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": list_array_from_offsets(
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                span_offsets,
            ),
            "kept": to_binary_array(retained_bytes, offsets - cumulative_removed),
        }
    )
