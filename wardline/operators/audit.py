"""Data quality checks for hourly rows that violate feature engineering assumptions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from wardline.functions.columns import aliased_columns
from wardline.operators.stays import Stays
from wardline.schema import FEED_SPEC, RECORD_FIELDS

# Sort by hour, then by arrival time, both descending. In this order a row is late-arriving
# if and only if a preceding row arrived earlier.
_REVERSE_ORDER_SPEC = replace(
    FEED_SPEC, order=("hours_back", "arrival_back", "row_id"), sparse=()
)


def audit_hours(hours_df: DataFrame) -> DataFrame:
    """Report gaps, duplicates, conflicting duplicates, late rows, label reversals and distinct genders per patient.

    Each record is hashed to a 64-bit fingerprint before the shuffle. Fingerprints are only compared
    within the same patient and hour, so a hash collision hides a conflict with probability 1 in 2**64.
    """
    hash_inputs = ", ".join(
        f"coalesce(double({name}), double('NaN'))" for name in RECORD_FIELDS
    )
    projected_df = hours_df.selectExpr(
        "id",
        "row_id",
        "iculos",
        "sepsislabel",
        "gender",
        "-bigint(iculos) AS hours_back",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' - received_at AS arrival_back",
        f"xxhash64({hash_inputs}) AS fingerprint",
    )
    hourly_summary = (
        Stays.of(projected_df, _REVERSE_ORDER_SPEC)
        .with_running({"earliest_so_far": ("max", "arrival_back")})
        .map(_summarize_hours)
    )
    return hourly_summary.aggregate(
        {
            "n_rows": "sum(n_rows)",
            "first_hour": "min(iculos)",
            "last_hour": "max(iculos)",
            "skipped_hours": "bigint(max(iculos)) - min(iculos) + 1 - count(*)",
            "repeated_rows": "sum(n_rows) - count(*)",
            "conflicting_hours": "count_if(conflicting)",
            "late_rows": "sum(late_rows)",
            "label_reverts": "coalesce(max(if(any_clear, iculos, NULL)) > min(if(any_septic, iculos, NULL)), false)",
            "n_genders": "bigint(size(array_distinct(flatten(collect_set(genders)))))",
        }
    )


def _summarize_hours(rows: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_rows": "count(*)",
        "conflicting": "min(fingerprint) != max(fingerprint)",
        "late_rows": "count_if(earliest_so_far > arrival_back)",
        "any_clear": "bool_or(sepsislabel = 0)",
        "any_septic": "bool_or(sepsislabel = 1)",
        "genders": "collect_set(gender)",
    }
    return rows.groupBy("id", "iculos").agg(*aliased_columns(agg_exprs))
