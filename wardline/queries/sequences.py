"""Queries that prepare the inputs of the recurrent models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.packing import pack_by_length
from wardline.operators.sequences import (
    InputChoice,
    hourly_inputs,
    pad_in_batches,
    to_chunks,
    assemble_sequences,
)
from wardline.plans.prepare import network_inputs, write_sequence_tables
from wardline.queries.inputs import load_hours_and_sets, load_panel
from wardline.schema import LABEL, WINDOW_LABS
from wardline.sources.workspace import materialize, new_scratch_path


def prepare_sequence_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last hours of each stay to CSV as 35 network inputs, including lab rates and mean-imputed vitals."""
    return write_sequence_tables(
        *load_hours_and_sets(spark, data_dir),
        new_scratch_path(spark, "sequence-tables"),
    )


def sequence_features_with_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly inputs with rolling lab counts, without imputing missing values."""
    input_settings = InputChoice(counted=WINDOW_LABS)
    return hourly_inputs(load_panel(spark, data_dir), input_settings).rows(
        "row_id", "id", *input_settings.inputs, LABEL
    )


def patient_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each patient's last hours into one time-ordered matrix of network inputs."""
    return assemble_sequences(
        to_chunks(
            network_inputs(*load_hours_and_sets(spark, data_dir)), ["dataset", LABEL]
        )
    )


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sequences into batches of 64, each padded to a common length, with unpadded lengths and masks."""
    sequences = materialize(patient_sequences(spark, data_dir).drop("dataset"))
    return pad_in_batches(sequences).select(
        "id", "batch_no", LABEL, "n_steps", "padded_steps", "inputs", "mask"
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sequences into chunks of up to 256 steps and pack them by length into padded batches of up to 1,024 steps."""
    return pack_by_length(
        network_inputs(*load_hours_and_sets(spark, data_dir)), [LABEL]
    )
