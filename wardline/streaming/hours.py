"""Incremental tables over the hourly feed. Late rows are never dropped, and results don't depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from wardline.functions.clinical import RISK_FLAG, WARD_NAME
from wardline.functions.columns import aliased_columns
from wardline.operators.activity import count_name, rate_name
from wardline.operators.stays import Stays
from wardline.schema import (
    ANCHOR,
    DEFAULT_WINDOW,
    LABEL,
    LABS,
    RECORD_FIELDS,
    WINDOW_LABS,
)
from wardline.streaming.sink import IncrementalTable

_VERSION_COLUMNS = ("row_id", "id", *RECORD_FIELDS, "received_at")


def _prepare_versions(hours: DataFrame) -> DataFrame:
    return hours.selectExpr(*_VERSION_COLUMNS, "1L AS n_versions")


def _select_latest_version(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version per patient and hour.

    ``max_by`` over whole rows requires a sort, so repartition first to bound the size of each task.
    """
    latest_expr = (
        f"max_by(struct({', '.join(_VERSION_COLUMNS)}), struct(received_at, row_id))"
    )
    partitioned_stays = Stays.of(versions).in_bounded_tasks()
    merged_df = partitioned_stays.aggregate(
        {"newest": latest_expr, "n_versions": "sum(n_versions)"}, by=["iculos"]
    )
    return merged_df.select("newest.*", "n_versions")


# The most recently received record per patient and hour, with its version count.
CURRENT_HOURS = IncrementalTable(
    _prepare_versions, _select_latest_version, lambda df: df
)


def _prepare_onset_state(hours: DataFrame) -> DataFrame:
    return hours.selectExpr(
        "id",
        "if(sepsislabel = 1, struct(iculos, row_id), NULL) AS onset",
        "iculos AS last_hour",
        "1L AS n_rows",
        "bigint(sepsislabel = 0) AS clear_rows",
    )


def _merge_onset_state(states: DataFrame) -> DataFrame:
    agg_exprs = {
        "onset": "min(onset)",
        "last_hour": "max(last_hour)",
        "n_rows": "sum(n_rows)",
        "clear_rows": "sum(clear_rows)",
    }
    return states.groupBy("id").agg(*aliased_columns(agg_exprs))


def _finalize_onset_state(states: DataFrame) -> DataFrame:
    return states.selectExpr(
        "id",
        f"int(onset IS NOT NULL) AS {LABEL}",
        f"coalesce(onset.iculos, last_hour) AS {ANCHOR}",
        "onset.row_id AS onset_row_id",
        "n_rows",
        "clear_rows + int(onset IS NOT NULL) AS panel_rows",
    )


# Each patient's label and anchor hour. A late row can move the onset earlier.
ONSET_STATE = IncrementalTable(
    _prepare_onset_state, _merge_onset_state, _finalize_onset_state
)


_RECENT_ROWS = DEFAULT_WINDOW + 1


def _prepare_lab_state(hours: DataFrame) -> DataFrame:
    """Compute lab totals and the latest rows as separate partial results, so both are reduced before the shuffle."""
    totals_df = hours.groupBy("id").agg(
        *aliased_columns({lab: f"count({lab})" for lab in LABS})
    )
    is_measured_expr = (
        f"array({', '.join(f'{lab} IS NOT NULL' for lab in WINDOW_LABS)})"
    )
    recency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("iculos"), desc("row_id"))
    )
    recent_df = (
        hours.selectExpr("id", "iculos", "row_id", f"{is_measured_expr} AS taken")
        .withColumn("from_end", recency_rank)
        .where(f"from_end <= {_RECENT_ROWS}")
        .selectExpr("id", "array(struct(iculos, row_id, taken)) AS recent")
    )
    return totals_df.unionByName(recent_df, allowMissingColumns=True)


def _merge_lab_state(states: DataFrame) -> DataFrame:
    recent_expr = (
        f"slice(sort_array(flatten(collect_list(recent)), false), 1, {_RECENT_ROWS})"
    )
    return states.groupBy("id").agg(
        *aliased_columns(
            {**{lab: f"sum({lab})" for lab in LABS}, "recent": recent_expr}
        )
    )


def _finalize_lab_state(states: DataFrame) -> DataFrame:
    counts = {
        count_name(lab): f"size(filter(recent, row -> row.taken[{idx}]))"
        for idx, lab in enumerate(WINDOW_LABS)
    }
    rates = {rate_name(lab): f"try_divide({lab}, recent[0].iculos)" for lab in LABS}
    return states.select(
        "id", *aliased_columns({"last_iculos": "recent[0].iculos", **counts, **rates})
    )


# Each patient's cumulative lab rates, and lab counts over their latest rows ordered by hour.
LAB_ACTIVITY = IncrementalTable(
    _prepare_lab_state, _merge_lab_state, _finalize_lab_state
)


def _prepare_flag_counts(hours: DataFrame) -> DataFrame:
    """Key flagged rows by patient to keep the distinct count exact. Unflagged rows share a null key."""
    return hours.selectExpr(
        "CAST(received_at AS date) AS day",
        f"{WARD_NAME} AS unit",
        f"if({RISK_FLAG} = 1, id, NULL) AS flagged_id",
        "1L AS n",
    )


def _merge_flag_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "unit", "flagged_id").agg(F.sum("n").alias("n"))


def _finalize_flag_counts(counts: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_rows": "sum(n)",
        "flagged_rows": "sum(if(flagged_id IS NULL, 0, n))",
        "flagged_patients": "count(flagged_id)",
    }
    return counts.groupBy("day", "unit").agg(*aliased_columns(agg_exprs))


# Counts of records and patients with low blood pressure or a high respiratory rate, by arrival date and ward.
DAILY_RISK_FLAGS = IncrementalTable(
    _prepare_flag_counts, _merge_flag_counts, _finalize_flag_counts
)
