"""Compute many exact quantiles per feature without exploding the vectors into one Spark row per value.

Each task sorts its feature columns and splits them into value ranges. The range sizes determine which range holds
each requested rank, and each range is then merged by a single task. Sampling only affects the range boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wardline.functions.arrays import to_matrix
from wardline.operators.vectors import FeatureVectors
from wardline.settings import COUNTED_VALUES, compute_task_count

_SAMPLES_PER_RANGE = 32
_MIN_VALUES_PER_TASK = 500_000
_RUN_SCHEMA = (
    "place int, range_no int, size long, values array<double>, counts array<int>"
)


def vector_quantiles(vectors: FeatureVectors, probabilities: np.ndarray) -> np.ndarray:
    """Return linearly interpolated quantiles, indexed by feature and probability.

    The input must be materialized, non-empty and free of nulls.
    """
    n_rows = vectors.rows.count()
    positions = (n_rows - 1) * probabilities
    lower_ranks = np.floor(positions)
    upper_ranks = np.ceil(positions)
    low, high = np.hsplit(
        _values_at_ranks(
            vectors, np.concatenate([lower_ranks, upper_ranks]).astype(np.int64), n_rows
        ),
        2,
    )
    with np.errstate(invalid="ignore"):
        return np.where(
            low == high,
            low,
            (upper_ranks - positions) * low + (positions - lower_ranks) * high,
        )


def _values_at_ranks(
    vectors: FeatureVectors, ranks: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each feature's values at the given zero-based ranks, where rank 0 is the smallest value."""
    spark = vectors.rows.sparkSession
    n_features = len(vectors.features)
    upper_bounds = _range_upper_bounds(vectors, n_rows)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            runs = []
            for feature_idx, column in enumerate(
                to_matrix(batch["vector"], n_features).T
            ):
                values, counts = np.unique(column, return_counts=True)
                split_points = values.searchsorted(upper_bounds[feature_idx], "right")
                ranges = enumerate(
                    zip(
                        np.split(values, split_points),
                        np.split(counts.astype(np.int32), split_points),
                    )
                )
                runs += [
                    (
                        np.int32(feature_idx),
                        np.int32(range_idx),
                        freqs.sum(),
                        vals,
                        freqs,
                    )
                    for range_idx, (vals, freqs) in ranges
                    if len(freqs)
                ]
            yield pa.record_batch(
                list(map(list, zip(*runs))),
                ["place", "range_no", "size", "values", "counts"],
            )

    runs_df = vectors.rows.select("vector").mapInArrow(build_sorted_runs, _RUN_SCHEMA)
    range_sizes = np.zeros((n_features, upper_bounds.shape[1] + 1))
    if upper_bounds.size:
        for feature_idx, range_idx, size in (
            runs_df.groupBy("place", "range_no").agg(F.sum("size")).collect()
        ):
            range_sizes[feature_idx, range_idx] = size
    range_starts = range_sizes.cumsum(axis=1) - range_sizes

    def select_ranks_in_range(group: pa.Table) -> pa.Table:
        feature_idx, range_idx = (
            group[name][0].as_py() for name in ("place", "range_no")
        )
        values, counts = (
            group[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        )
        order = np.argsort(values)
        local_ranks = ranks - range_starts[feature_idx, range_idx]
        cumulative_counts = counts[order].cumsum()
        rank_indices = np.flatnonzero(
            (local_ranks >= 0) & (local_ranks < cumulative_counts[-1])
        )
        rank_values = values[
            order[cumulative_counts.searchsorted(local_ranks[rank_indices], "right")]
        ]
        return pa.table(
            {
                "place": np.full(len(rank_indices), feature_idx),
                "rank_no": rank_indices,
                "value": rank_values,
            }
        )

    n_tasks = compute_task_count(
        spark,
        n_rows * n_features,
        _MIN_VALUES_PER_TASK,
        max(COUNTED_VALUES.of(spark), _MIN_VALUES_PER_TASK),
    )
    by_range = runs_df.repartition(n_tasks, "place", "range_no").groupBy(
        "place", "range_no"
    )
    result = np.full((n_features, len(ranks)), np.nan)
    for feature_idx, rank_idx, value in by_range.applyInArrow(
        select_ranks_in_range, "place long, rank_no long, value double"
    ).collect():
        result[feature_idx, rank_idx] = value
    return result


def _range_upper_bounds(vectors: FeatureVectors, n_rows: int) -> np.ndarray:
    """Return each feature's inclusive upper bounds for all ranges except the last.

    Each range holds at most roughly ``COUNTED_VALUES`` values.
    """
    n_features = len(vectors.features)
    n_ranges = math.ceil(n_rows / COUNTED_VALUES.of(vectors.rows.sparkSession))
    if n_ranges < 2:
        return np.empty((n_features, 0))
    sample = (
        vectors.rows.select("vector")
        .sample(min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0)
        .toArrow()
    )
    step = max(1, len(sample) // n_ranges)
    return np.sort(to_matrix(sample["vector"], n_features), axis=0)[step - 1 :: step].T
