"""Queries that audit, truncate, filter and write hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.audit import audit_hours
from wardline.operators.cohorts import (
    filter_by_dataset,
    select_cohort,
    listed_histories,
    exclude_listed_patients,
)
from wardline.operators.panel import with_hours_to_last, truncate_and_align
from wardline.plans.prepare import export_panel, store_in_order
from wardline.queries.inputs import load_panel, load_sets, load_stays
from wardline.schema import ALIGNMENT, DEFAULT_LOOKBACK, OFFSET, RECORD_FIELDS
from wardline.sources.tables import read_hours, read_table
from wardline.sources.workspace import new_scratch_path

_PANEL_OUTPUT_COLUMNS = ["row_id", "id", *RECORD_FIELDS, *ALIGNMENT]


def audit_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each patient's feed for gaps, duplicates, conflicts, late rows, label reversals and gender consistency."""
    return audit_hours(read_hours(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each stay at sepsis onset, label it, and align it to the onset or its last hour."""
    return load_panel(spark, data_dir).rows(*_PANEL_OUTPUT_COLUMNS)


def cut_strictly_at_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with all post-onset rows dropped, even if the label reverts to 0."""
    return truncate_and_align(load_stays(spark, data_dir), strict=True).rows(
        *_PANEL_OUTPUT_COLUMNS
    )


def align_to_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row with the patient's last recorded hour and the row's offset from that hour."""
    aligned = with_hours_to_last(load_panel(spark, data_dir))
    return aligned.rows("row_id", "id", "iculos", "last_iculos", "hours_to_last")


def lookback_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return septic patients' lactate results in the lookback window up to onset."""
    cohort = select_cohort(
        load_panel(spark, data_dir),
        label=1,
        offsets=(-DEFAULT_LOOKBACK, 0),
        having=["lactate"],
    )
    return cohort.rows("row_id", "id", "iculos", OFFSET, "lactate", "hr", "sbp", "resp")


def listed_patient_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed patient's full history once per list entry, for all lists except the exclusion list."""
    entries = read_table(spark, data_dir, "patient_lists").where(
        "list_name != 'excluded'"
    )
    histories = listed_histories(load_stays(spark, data_dir), entries)
    return histories.select("list_name", "copy_no", "row_id", "id", *RECORD_FIELDS)


def drop_excluded_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows of training and validation patients who are not on the exclusion list."""
    excluded = read_table(spark, data_dir, "patient_lists").where(
        "list_name = 'excluded'"
    )
    patients = exclude_listed_patients(
        filter_by_dataset(load_sets(spark, data_dir), "train", "val"), excluded
    )
    return (
        load_stays(spark, data_dir)
        .join(patients)
        .rows("row_id", "id", "dataset", *RECORD_FIELDS)
    )


def panel_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as CSV partitioned by dataset and read it back with its original column types."""
    return export_panel(
        load_panel(spark, data_dir),
        load_sets(spark, data_dir),
        _PANEL_OUTPUT_COLUMNS,
        new_scratch_path(spark, "panel"),
    )


def store_ordered_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed sorted by patient and time, with a row number within each stay."""
    return store_in_order(
        load_stays(spark, data_dir),
        ["row_id", "id", "step_no", *RECORD_FIELDS],
        new_scratch_path(spark, "stays"),
    )
