"""Lab measurement frequency features. Staff order more tests when they are concerned, so the counts carry signal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.columns import (
    aggregate_features,
    unpivot_features,
    aliased_columns,
    quoted,
)
from wardline.operators.stays import Stays
from wardline.schema import DEFAULT_WINDOW, FEED_SPEC, PanelSpec


def count_name(column: str, window: int = DEFAULT_WINDOW) -> str:
    return f"{window}w_sum_{column}"


def rate_name(column: str) -> str:
    return f"freq_{column}"


def with_rolling_counts(
    stays: Stays, columns: Sequence[str], window: int = DEFAULT_WINDOW
) -> Stays:
    """Count each column's observations over the current row and the preceding ``window`` rows.

    Spark recomputes a sliding window sum for every row. The counts are small, so several are
    bit-packed into one integer and computed with a single sum.
    """
    bits = (window + 1).bit_length()
    packed_sums, count_exprs = {}, {}
    for group_idx, group in enumerate(batched(columns, 63 // bits)):
        name, shifts = f"_packed_{group_idx}", dict(zip(group, range(0, 63, bits)))
        packed_sums[name] = (
            "sum",
            " | ".join(
                f"shiftleft({stays.observed(column)}, {shifts[column]})"
                for column in group
            ),
        )
        for column in group:
            count_exprs[count_name(column, window)] = (
                f"int(shiftright({name}, {shifts[column]}) & {2**bits - 1})"
            )
    return (
        stays.with_trailing(packed_sums, window)
        .with_columns(count_exprs)
        .drop(*packed_sums)
    )


def with_running_rates(stays: Stays, columns: Sequence[str]) -> Stays:
    """Divide each column's cumulative observation count by the row's hour. The rate is null at hour 0."""
    count_aggs = {
        rate_name(column): ("sum", stays.observed(column)) for column in columns
    }
    rate_exprs = {
        name: f"try_divide({quoted(name)}, {stays.spec.time})" for name in count_aggs
    }
    return stays.with_running(count_aggs).with_columns(rate_exprs)


def observation_counts(
    df: DataFrame, columns: Sequence[str], spec: PanelSpec = FEED_SPEC
) -> DataFrame:
    """Return the row count (``n_rows``) and each column's non-null count (``n_COLUMN``) per stay."""
    count_exprs = {
        "n_rows": "count(*)",
        **{f"n_{column}": f"count({quoted(column)})" for column in columns},
    }
    return df.groupBy(spec.key).agg(*aliased_columns(count_exprs))


def last_observed(
    df: DataFrame, columns: Sequence[str], spec: PanelSpec = FEED_SPEC
) -> DataFrame:
    """Return the latest non-null value (``last_seen``) and its hour for each stay and observed ``measure``."""
    latest_expr = f"max(struct({', '.join(spec.order)}, {{c}} AS last_seen)) FILTER (WHERE {{c}} IS NOT NULL)"
    stays = Stays.of(df, replace(spec, sparse=())).in_bounded_tasks()
    latest_df = stays.map(
        lambda part: aggregate_features(
            part, columns, {"latest": latest_expr}, by=[spec.key]
        )
    ).rows()
    latest_df = latest_df.where("latest IS NOT NULL")
    return latest_df.selectExpr(
        spec.key, "feature AS measure", "latest.last_seen", f"latest.{spec.time}"
    )


def patients_measured_by_day(
    df: DataFrame, columns: Sequence[str], spec: PanelSpec = FEED_SPEC
) -> DataFrame:
    """Return the observation count and approximate distinct patient count per ``feature`` and day of stay.

    The Theta sketch keeps the 16,384 smallest key hashes. It is exact up to that many patients,
    has a standard error of 0.8% above that, and is unaffected by duplicates or row order.
    """
    patient_count_expr = f"theta_sketch_estimate(theta_sketch_agg({spec.key}, 14))"
    return (
        unpivot_features(df, columns, keep=[spec.key, spec.time])
        .groupBy("feature", expr(f"int(floor({spec.time} / 24)) AS stay_day"))
        .agg(
            *aliased_columns({"n_values": "count(*)", "n_patients": patient_count_expr})
        )
    )
