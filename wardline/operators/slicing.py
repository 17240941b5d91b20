"""Detects stays too long for a single task (skewed keys) and splits them into contiguous slices.

Sampling affects only how the work is partitioned. Results are the same for any choice of long stays and boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    exists,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from wardline.schema import PanelSpec
from wardline.settings import GROUP_ROWS

# Caps the number of sliced stays (longest first). Slice size grows with the table, so this is also roughly
# the maximum number of slice boundaries. This bounds the size of every broadcast table for long stays.
MAX_SLICES = 65_536

# Keep slices smaller than the per-stay row limit so that hash partitioning distributes them evenly.
_SLICES_PER_LIMIT = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """Slicing expressions: ``is_long`` flags long-stay rows, and ``slice_no`` is non-decreasing within a long stay.

    ``n_rows`` is the estimated total row count of the long stays.
    """

    is_long: Column
    slice_no: Column
    n_rows: int


def find_slicing(df: DataFrame, spec: PanelSpec) -> Slicing | None:
    """Scan the key column for long stays and their order columns for boundaries. Return None if no stay is long."""
    max_rows = GROUP_ROWS.of(df.sparkSession)
    stay_lengths = _estimate_long_stays(df.select(spec.key), max_rows)
    if not stay_lengths:
        return None

    is_long = col(spec.key).isin(list(stay_lengths))
    sort_keys_df = df.where(is_long).select(spec.key, *spec.order)
    n_rows = sum(stay_lengths.values())
    rows_per_slice = max(max_rows // _SLICES_PER_LIMIT, math.ceil(n_rows / MAX_SLICES))
    json_boundaries = _slice_boundaries_as_json(sort_keys_df, spec, rows_per_slice)
    boundaries = sort_array(
        from_json(lit(f"[{','.join(json_boundaries)}]"), ArrayType(sort_keys_df.schema))
    )
    return Slicing(
        is_long,
        _count_below(boundaries, len(json_boundaries), sort_keys_df.columns),
        n_rows,
    )


def _estimate_long_stays(keys_df: DataFrame, max_rows: int) -> dict[object, int]:
    """Estimate row counts per stay from a sample and return those above ``max_rows``."""
    fraction = min(1.0, _SAMPLES_PER_SLICE * _SLICES_PER_LIMIT / max_rows)
    counts_df = keys_df.sample(fraction, seed=0).groupBy(*keys_df.columns).count()
    longest_df = (
        counts_df.where(col("count") > max_rows * fraction)
        .orderBy(desc("count"))
        .limit(MAX_SLICES)
    )
    return {key: round(count / fraction) for key, count in longest_df.collect()}


def _slice_boundaries_as_json(
    sort_keys_df: DataFrame, spec: PanelSpec, rows_per_slice: int
) -> list[str]:
    """Sample boundary rows about ``rows_per_slice`` apart within each stay and return them as JSON strings."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    row_number = F.row_number().over(Window.partitionBy(spec.key).orderBy(*spec.order))
    sampled_df = sort_keys_df.sample(stride / rows_per_slice, seed=0)
    numbered_df = sampled_df.select(
        to_json(struct("*")).alias("place"), row_number.alias("position")
    )
    return [
        row.place for row in numbered_df.where(col("position") % stride == 0).collect()
    ]


def _count_below(
    boundaries: Column, n_boundaries: int, columns: Sequence[str]
) -> Column:
    """Use binary search to count the structs in a sorted array that sort before the current row."""

    def precedes_row(boundary: Column, names: Sequence[str]) -> Column:
        # Without codegen, Spark compares individual fields much faster than whole structs.
        name, *rest = names
        is_less = boundary[name] < col(name)
        return (
            is_less | ((boundary[name] == col(name)) & precedes_row(boundary, rest))
            if rest
            else is_less
        )

    def advance(index: Column, step: Column) -> Column:
        probe = array(try_element_at(boundaries, index + step))
        return when(
            exists(probe, lambda boundary: precedes_row(boundary, columns)),
            index + step,
        ).otherwise(index)

    steps = lit(
        [1 << power for power in reversed(range(n_boundaries.bit_length() or 1))]
    )
    # Make the result non-nullable, or a join on it would add a null check that repeats the search for every row.
    return coalesce(aggregate(steps, lit(0), advance), lit(0))
