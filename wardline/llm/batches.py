"""NumPy views of Arrow batches, for use inside tasks.

Ragged data is held as one flat array and its *bounds*: run ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Each byte, with A to Z lower-cased.
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for each pair."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the run that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list array, and their bounds. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array_from_offsets(
    values: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[slice]:
    """Cut an array into slices of about ``most_bytes``, which only a single longer text exceeds."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(run_start_mask(ends // most_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most_bytes`` in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], most_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], least_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows with batches put together until they have ``least_rows``, or none is left."""
    held, n_rows = [], 0
    for batch in batches:
        held.append(batch)
        n_rows += len(batch)
        if n_rows >= least_rows:
            yield pa.concat_batches(held)
            held, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` to about ``rows`` each, never parting the rows of a key."""
    rest = None
    for batch in filter(len, batches):
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        cuts = starts[run_start_mask(starts // rows)].tolist()
        yield from (batch[start:stop] for start, stop in pairwise(cuts))
        rest = batch[cuts[-1] :]
    if rest is not None:
        yield rest
