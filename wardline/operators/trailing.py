"""Rolling statistics for every hour of a stay, computed without duplicating each row into every window."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from wardline.functions.columns import quoted, extend_schema, with_columns
from wardline.schema import PanelSpec


def summarize_trailing(
    df: DataFrame,
    spec: PanelSpec,
    statistics: Mapping[str, Sequence[str]],
    lookback: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``summarize_stays`` statistics over a trailing window for each stay and recorded hour.

    The window covers the current hour and the preceding ``lookback`` hours. Columns in ``keep`` are taken from
    the hour's last row. Every row must have a non-null hour, and every stay must fit in a single task.
    """
    passthrough_cols = [spec.key, spec.time, *keep]
    cols_by_stat = {
        stat: [name for name in statistics if stat in statistics[name]]
        for stat in _STATISTICS
    }
    stat_cols = {
        f"{name}__{stat}": (name, stat)
        for stat in cols_by_stat
        for name in cols_by_stat[stat]
    }

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_stay(batches):
            starts, sizes = _compute_frame_bounds(
                batch[spec.time].to_numpy(), batch["_step"].to_numpy() == 1, lookback
            )
            arrays = batch.select(passthrough_cols).take(starts + sizes - 1).columns
            for stat in filter(cols_by_stat.get, cols_by_stat):
                values = [
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in cols_by_stat[stat]
                ]
                with np.errstate(invalid="ignore", divide="ignore"):
                    summary = _STATISTICS[stat](
                        np.stack(values, axis=1, dtype=np.float64), starts, sizes
                    )
                arrays += [pa.array(column, from_pandas=True) for column in summary.T]
            yield pa.record_batch(arrays, [*passthrough_cols, *stat_cols])

    step = row_number().over(Window.partitionBy(spec.key).orderBy(*spec.order))
    sorted_df = df.withColumn("_step", step).sortWithinPartitions(spec.key, *spec.order)
    schema = extend_schema(
        df.select(*map(quoted, passthrough_cols)),
        ", ".join(f"{quoted(name)} double" for name in stat_cols),
    )
    stats_df = sorted_df.select(
        *map(quoted, dict.fromkeys([*passthrough_cols, "_step", *statistics]))
    ).mapInArrow(summarize_partition, schema)
    source_types = {
        stat_col: dict(df.dtypes)[name]
        for stat_col, (name, stat) in stat_cols.items()
        if stat in ("min", "max")
    }
    return with_columns(
        stats_df,
        {
            name: f"CAST({quoted(name)} AS {dtype})"
            for name, dtype in source_types.items()
        },
    )


def _rebatch_by_stay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no stay is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        last_stay_start = max(0, len(batch) - batch["_step"][-1].as_py())
        if last_stay_start or (buffered and batch["_step"][0].as_py() == 1):
            yield pa.concat_batches([*buffered, batch[:last_stay_start]])
            buffered = []
        buffered.append(batch[last_stay_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _compute_frame_bounds(
    hours: np.ndarray, is_stay_start: np.ndarray, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and row count of the window frame for each stay and hour, largest frames first."""
    timeline = np.cumsum(
        np.where(
            is_stay_start, lookback + 1, np.diff(hours.astype(np.int64), prepend=0)
        )
    )
    ends = np.flatnonzero(np.diff(timeline, append=-1))
    starts = timeline.searchsorted(timeline[ends] - lookback)
    order = np.argsort(starts - ends, kind="stable")
    return starts[order], (ends + 1 - starts)[order]


def _iter_frame_rows(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For each row offset, yield the slice of frames that have a row at that offset, along with those rows."""
    for offset, n_frames in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        yield slice(n_frames), values.take(starts[:n_frames] + offset, axis=0)


def _reduce_frames(
    fold: np.ufunc, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    result = values.take(starts, axis=0)
    for frames, rows in _iter_frame_rows(values, starts + 1, sizes - 1):
        fold(result[frames], rows, out=result[frames])
    return result


def _rolling_mean(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    is_valid = ~np.isnan(values)
    total, count = (
        _reduce_frames(np.add, terms, starts, sizes)
        for terms in (np.where(is_valid, values, 0), is_valid.astype(np.int32))
    )
    return total / count


def _rolling_std(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute sample standard deviations with Welford's algorithm, which gives exactly 0 for constant values."""
    count, mean, m2 = np.zeros((3, len(starts), values.shape[1]))
    for frames, rows in _iter_frame_rows(values, starts, sizes):
        count[frames] += (is_valid := ~np.isnan(rows))
        delta = np.where(is_valid, rows - mean[frames], 0)
        mean_update = delta / np.maximum(count[frames], 1)
        mean[frames] += mean_update
        m2[frames] += delta * (delta - mean_update)
    return np.where(count > 1, np.sqrt(m2 / (count - 1)), np.nan)


def _rolling_median(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute medians, bucketing frames by size before sorting so that padding at most doubles their length."""
    medians = np.empty((len(starts), values.shape[1]))
    size_buckets = np.ceil(np.log2(sizes))
    for bucket in np.unique(size_buckets):
        frames = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[frames[0]])
        row_indices = np.where(
            offsets < sizes[frames, None], starts[frames, None] + offsets, len(values)
        )
        for col_idx, column in enumerate(values.T):
            sorted_values = np.sort(np.append(column, np.nan).take(row_indices))
            count = np.count_nonzero(~np.isnan(sorted_values), axis=1, keepdims=True)
            medians[frames, col_idx] = (
                np.take_along_axis(sorted_values, (count - [1, 0]) // 2, axis=1) / 2
            ).sum(axis=1)
    return medians


_STATISTICS = {
    "mean": _rolling_mean,
    "min": partial(_reduce_frames, np.fmin),
    "max": partial(_reduce_frames, np.fmax),
    "std": _rolling_std,
    "median": _rolling_median,
}
