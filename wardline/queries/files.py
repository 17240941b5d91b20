"""Queries over the bundled patient files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.panel import union_sources
from wardline.plans.loading import validate_files
from wardline.schema import RECORD_FIELDS
from wardline.sources.patient_files import good_records, parse_files
from wardline.sources.tables import read_hours, read_table
from wardline.sources.workspace import new_scratch_path


def validate_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each input file and quarantine invalid files and lines."""
    return validate_files(
        read_table(spark, data_dir, "patient_files"),
        new_scratch_path(spark, "quarantine"),
    )


def union_hour_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the hourly feed with the valid patient file records by column name."""
    valid_df = good_records(parse_files(read_table(spark, data_dir, "patient_files")))
    combined_df = union_sources(feed=read_hours(spark, data_dir), file=valid_df)
    return combined_df.select(
        "origin", "row_id", "file_path", "line_no", "id", *RECORD_FIELDS
    )
