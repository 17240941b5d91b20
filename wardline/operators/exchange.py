"""Helpers for collecting model-sized results, never full tables, to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.settings import MAX_COLLECT_VALUES

_MAX_MODEL_ROWS = 5_000_000

# Chunk size decreases as the partition count grows, so all partial results for a chunk fit in one reduce task.
_LEAST_PIECE = 256
_MOST_PIECE = 65_536
_SUMMED_AT_ONCE = 1 << 21
_CHUNKS_PER_BATCH = 16
_CHUNK_SCHEMA = "piece int, numbers binary, weight double"

# Training computes hundreds of averages, so at most this many partitions send partial results to the driver for each.
_MAX_AVERAGED_ON_DRIVER = 8


def collect_model(df: DataFrame, description: str) -> pa.Table:
    """Collect one model's rows. Raise ``ValueError`` if the table is empty or too large; it is never truncated."""
    table = df.limit(_MAX_MODEL_ROWS + 1).toArrow()
    if not 0 < len(table) <= _MAX_MODEL_ROWS:
        raise ValueError(
            f"{description} must have between 1 and {_MAX_MODEL_ROWS} rows"
        )
    return table


def sum_over_partitions(
    df: DataFrame,
    shapes: Sequence[tuple[int, ...]],
    map_fn: Callable[[pa.Table], Sequence[np.ndarray]],
) -> list[np.ndarray]:
    """Apply ``map_fn`` to each partition of a persisted table and sum the resulting arrays of the given shapes."""
    n_partitions = df.rdd.getNumPartitions()
    return sum_over_batches(
        df, shapes, lambda batches: map_fn(pa.Table.from_batches(batches)), n_partitions
    )


def sum_over_batches(
    df: DataFrame,
    shapes: Sequence[tuple[int, ...]],
    map_fn: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
    n_partitions: int,
    dtypes: Sequence[type] | None = None,
    average: bool = False,
    apart_by: str | None = None,
) -> list[np.ndarray]:
    """Sum arrays like ``sum_over_partitions``, but stream batches to ``map_fn`` so a partition need not fit in memory.

    Arrays are serialized in chunks, as doubles or in their ``dtypes``. If the partial results of all
    ``n_partitions`` exceed the collect limit, each chunk is first reduced on the executors. If the reduced
    arrays still exceed the limit, they are streamed to the driver and kept in their ``dtypes``.

    If ``average`` is set, the first sum is divided by the total of the last, unless that is 0. With more than a few
    partitions this happens on the executors, before any rounding, so only one copy is collected.

    If partitions are sorted by the ``apart_by`` column, each of its values is mapped and counted as a partition.
    Each task sums its groups and emits one partial result as doubles, so sharing a task adds no rounding error.
    """
    dtypes, n_values = dtypes or [np.float64] * len(shapes), sum(map(math.prod, shapes))
    limit = MAX_COLLECT_VALUES.of(df.sparkSession)
    totals = [
        np.zeros(shape, dtype if n_values > limit else np.float64)
        for shape, dtype in zip(shapes, dtypes)
    ]
    chunk_size = max(
        _LEAST_PIECE, min(_MOST_PIECE, _SUMMED_AT_ONCE // max(n_partitions, 1))
    )
    chunks = [
        (i, slice(start, start + chunk_size))
        for i, total in enumerate(totals)
        for start in range(0, total.size, chunk_size)
    ]
    average_on_executors = average and n_partitions > _MAX_AVERAGED_ON_DRIVER
    partial_dtypes = [np.float64] * len(shapes) if apart_by else dtypes

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        return [
            np.asarray(array, dtype).ravel()
            for array, dtype in zip(map_fn(batches), dtypes)
        ]

    def sum_group_partials(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        sums = [np.zeros(math.prod(shape)) for shape in shapes]
        for group in _group_consecutive(batches, apart_by):
            for total, array in zip(sums, compute_partials(group)):
                total += array
        return sums

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = filter(len, batches)
        if (first_batch := next(non_empty_batches, None)) is not None:
            arrays = (sum_group_partials if apart_by else compute_partials)(
                chain([first_batch], non_empty_batches)
            )
            for chunk_batch in batched(enumerate(chunks), _CHUNKS_PER_BATCH):
                payloads = [
                    arrays[array_idx][chunk_slice].tobytes()
                    for _, (array_idx, chunk_slice) in chunk_batch
                ]
                columns = {
                    "piece": np.int32([chunk_id for chunk_id, _ in chunk_batch]),
                    "numbers": payloads,
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "weight": [float(arrays[-1].sum()) if average else 0.0]
                        * len(chunk_batch),
                    }
                )

    def reduce_chunk(partials: pa.Table) -> pa.Table:
        # Sum in sorted order so floating-point rounding does not depend on arrival order.
        array_idx = chunks[partials["piece"][0].as_py()][0]
        weight = partials["weight"].to_numpy().sum()
        dtype = partial_dtypes[array_idx]
        total = sum(
            np.frombuffer(buf, dtype).astype(np.float64)
            for buf in sorted(partials["numbers"].to_pylist())
        )
        if average_on_executors and array_idx == 0 and weight:
            total /= weight
        payloads = [total.astype(dtypes[array_idx]).tobytes()]
        return pa.table(
            {"piece": partials["piece"][:1], "numbers": payloads, "weight": [weight]}
        )

    chunks_df = df.mapInArrow(emit_chunks, _CHUNK_SCHEMA)
    collected_dtypes = partial_dtypes
    if n_values > limit:
        chunks_df = chunks_df.repartitionById(
            math.ceil(n_values / _SUMMED_AT_ONCE), chunks_df["piece"]
        )
    if average_on_executors or n_partitions * n_values > limit:
        chunks_df = chunks_df.groupBy("piece").applyInArrow(reduce_chunk, _CHUNK_SCHEMA)
        collected_dtypes = dtypes
    for chunk_id, payload, _ in (
        chunks_df.collect()
        if n_values <= limit
        else chunks_df.toLocalIterator(prefetchPartitions=True)
    ):
        array_idx, chunk_slice = chunks[chunk_id]
        totals[array_idx].reshape(-1)[chunk_slice] += np.frombuffer(
            payload, collected_dtypes[array_idx]
        )
    if average and not average_on_executors and (weight := totals[-1].sum()):
        totals[0] /= weight
    return totals


def _group_consecutive(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one batch iterator for each run of consecutive equal values in a numeric column."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
        return (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )

    return (
        group
        for _, group in groupby(
            chain.from_iterable(map(split_batch, batches)),
            lambda batch: batch[column][0].as_py(),
        )
    )
