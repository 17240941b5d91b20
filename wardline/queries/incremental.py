"""Queries that update tables incrementally. Each creates a new table and returns its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardline.models.trees import SavedTrees
from wardline.operators.features import nest_features
from wardline.plans.refresh import FeatureStore
from wardline.queries.inputs import load_tree_tables
from wardline.sources.patient_files import stream_folder
from wardline.sources.tables import read_hours, stream_hours, table_path
from wardline.sources.workspace import new_scratch_path
from wardline.streaming.features import (
    read_features,
    read_scores,
    start_features,
    start_scores,
)
from wardline.streaming.files import build_latest_predictions_table
from wardline.streaming.hours import (
    CURRENT_HOURS,
    DAILY_RISK_FLAGS,
    LAB_ACTIVITY,
    ONSET_STATE,
)
from wardline.streaming.sink import IncrementalTable

REFRESH_CUTOFF = "2024-03-01 00:00:00"


def _run_hours_stream(
    spark: SparkSession, data_dir: str, table: IncrementalTable
) -> DataFrame:
    return table.catch_up(
        stream_hours(spark, table_path(data_dir, "icu_hours")),
        new_scratch_path(spark, "live"),
    )


def stream_upsert_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per patient and hour from a stream with duplicates, corrections and late rows."""
    return _run_hours_stream(spark, data_dir, CURRENT_HOURS)


def stream_onset_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each patient's label and anchor hour as rows arrive."""
    return _run_hours_stream(spark, data_dir, ONSET_STATE)


def stream_lab_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each patient's lab rates and rolling lab counts, handling out-of-order rows."""
    return _run_hours_stream(spark, data_dir, LAB_ACTIVITY)


def stream_daily_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed records and patients with low systolic pressure or high respiratory rate, by day and ward."""
    return _run_hours_stream(spark, data_dir, DAILY_RISK_FLAGS)


def stream_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each patient's 81 features as rows arrive, including late and duplicate rows."""
    output_path = new_scratch_path(spark, "live")
    start_features(
        stream_hours(spark, table_path(data_dir, "icu_hours")), output_path
    ).awaitTermination()
    return nest_features(read_features(spark, output_path))


def stream_patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally score each patient's streamed features with the saved boosted tree model."""
    output_path = new_scratch_path(spark, "live")
    model = SavedTrees.load(*load_tree_tables(spark, data_dir))
    start_scores(
        stream_hours(spark, table_path(data_dir, "icu_hours")), output_path, model
    ).awaitTermination()
    return read_scores(spark, output_path)


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score files as they arrive and return the latest prediction for each patient."""
    output_path = new_scratch_path(spark, "live")
    predictions = build_latest_predictions_table(
        SavedTrees.load(*load_tree_tables(spark, data_dir))
    )
    return predictions.catch_up(
        stream_folder(
            spark, table_path(data_dir, "patient_files"), f"{output_path}/arrivals"
        ),
        output_path,
    )


def refresh_patient_features(
    spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF
) -> DataFrame:
    """Write the feature table as of ``cutoff``, then refresh it incrementally with the rows received since."""
    hours_df = read_hours(spark, data_dir)
    is_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.apply(1, hours_df.where(is_before_cutoff))
    store.apply(
        2, hours_df.where(~is_before_cutoff), earlier=hours_df.where(is_before_cutoff)
    )
    return nest_features(store.read())
