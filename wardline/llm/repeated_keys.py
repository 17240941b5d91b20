"""Detect duplicate hash keys at a scale where one row per key would cost more than the texts themselves."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.batches import flatten_values, run_start_mask, list_array_from_offsets
from wardline.llm.staging import map_groups
from wardline.settings import IntSetting

# Target number of keys per bucket. Each bucket is sorted as a unit.
BUCKET_KEYS = IntSetting("spark.wardline.llm.bucketKeys", 1 << 18)

_PACKED_SCHEMA = "bucket long, keys array<int>, owners array<long>, places array<int>"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_repeated_keys(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
    n_keys: int,
    build_result: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``build_result(owners, positions)`` on batches of entries whose key has multiple owners.

    ``extract_entries`` converts a partition into arrays of uniformly distributed 64-bit keys, their
    owners and their positions within those owners. ``n_keys`` is the estimated total key count.
    Entries are shuffled as arrays, one row per bucket. Buckets store 31 bits of each key, giving
    about one false positive per 10,000 keys and no false negatives. A key with multiple owners within
    a batch is flagged immediately, and all but one of its entries are spread across buckets so that
    hot keys do not cause skew.
    """
    n_buckets = 1 + n_keys // BUCKET_KEYS.of(df.sparkSession)

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_buckets(*entries, n_buckets) for entries in extract_entries(batches)
        )

    def search_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
        keys, owners, positions = (
            flatten_values(bucket[name])[0] for name in ("keys", "owners", "places")
        )
        is_repeated = _mark_duplicates(keys >> 1, owners)[0] | (keys & 1 == 1)
        return build_result(owners[is_repeated], positions[is_repeated])

    return map_groups(
        df.mapInArrow(bucket_entries, _PACKED_SCHEMA),
        "bucket",
        search_bucket,
        schema,
        batch_rows=1,
    )


def _mark_duplicates(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key has multiple owners, and the same excluding one entry per key."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    run_ids = np.cumsum(is_first) - 1
    is_shared = np.zeros(len(keys), bool)
    is_shared[run_ids[run_start_mask(owners[order]) & ~is_first]] = True
    is_repeated, is_redundant = np.empty((2, len(keys)), bool)
    is_repeated[order], is_redundant[order] = (
        is_shared[run_ids],
        is_shared[run_ids] & ~is_first,
    )
    return is_repeated, is_redundant


def _pack_buckets(
    keys: np.ndarray, owners: np.ndarray, positions: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    is_repeated, is_redundant = _mark_duplicates(keys, owners)
    buckets = (
        np.where(is_redundant, np.arange(len(keys)), (keys >> 32).astype(np.int64))
        % n_buckets
    )
    # The lowest bit flags keys that are already known to be duplicates.
    flagged_keys = (keys.astype(np.int32) & -2) | is_repeated
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(starts, len(keys))
    columns = {
        "keys": flagged_keys,
        "owners": owners,
        "places": positions.astype(np.int32),
    }
    packed = {
        name: list_array_from_offsets(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **packed})
