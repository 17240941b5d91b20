"""Jobs that transform hourly records into the input tables for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from wardline.operators.cohorts import DATASET_OR_NONE, filter_by_dataset, with_dataset
from wardline.operators.impute import Means, fit_means
from wardline.operators.panel import truncate_and_align, number_steps
from wardline.operators.profile import column_means
from wardline.operators.sampling import split_at_random
from wardline.operators.sequences import (
    INPUTS_WITH_GAPS,
    NETWORK_INPUTS,
    InputChoice,
    fill_null_inputs,
    hourly_inputs,
)
from wardline.operators.stays import Stays
from wardline.schema import DEFAULT_LOOKBACK, LABEL, PANEL_FIELDS
from wardline.sources.exports import read_csv, write_csv
from wardline.sources.stored import replace_table
from wardline.sources.tables import create_small_table
from wardline.sources.workspace import materialize


def network_inputs(
    hours: DataFrame,
    splits: DataFrame,
    means: Means | None = None,
    lookback: int = DEFAULT_LOOKBACK,
    datasets: Sequence[str] | None = None,
) -> Stays:
    """Build the 35 network inputs and ``dataset`` over the lookback window, for all patients or those in ``datasets``.

    Missing values are imputed with ``means``, which default to the training set means.
    """
    means = fit_means(hours, splits, INPUTS_WITH_GAPS) if means is None else means
    panel = truncate_and_align(with_dataset(Stays.of(hours), splits, datasets))
    return fill_null_inputs(hourly_inputs(panel, InputChoice(lookback=lookback)), means)


def write_sequence_tables(
    hours: DataFrame, splits: DataFrame, output: str, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Write the training ``means`` and each dataset's ``sequences`` as CSV, and return the sequences."""
    means = fit_means(hours, splits, INPUTS_WITH_GAPS)
    inputs = network_inputs(hours, splits, means, lookback)
    sequences = materialize(
        inputs.rows("row_id", "id", "dataset", *NETWORK_INPUTS, LABEL)
    )
    write_csv(means_table(hours.sparkSession, means), f"{output}/means")
    write_csv(
        sequences.withColumn("dataset", expr(DATASET_OR_NONE)),
        f"{output}/sequences",
        ["dataset"],
    )
    return sequences


def write_training_means(panel: Stays, splits: DataFrame, path: str) -> DataFrame:
    """Write the training set mean of every panel column as CSV, and return the means."""
    means = materialize(
        column_means(
            panel.join(filter_by_dataset(splits, "train"), "left_semi").rows(),
            PANEL_FIELDS,
        )
    )
    write_csv(means.select("feature", "mean"), path)
    return means


def means_table(spark: SparkSession, means: Means) -> DataFrame:
    return create_small_table(spark, list(means.items()), "feature string, mean double")


def export_panel(
    panel: Stays, splits: DataFrame, columns: list[str], path: str
) -> DataFrame:
    """Write the panel as CSV partitioned by dataset, then read it back and return it."""
    panel_df = (
        with_dataset(panel, splits)
        .with_columns({"dataset": DATASET_OR_NONE})
        .rows(*columns, "dataset")
    )
    write_csv(panel_df, path, ["dataset"])
    return read_csv(panel_df.sparkSession, path, panel_df.schema)


def store_in_order(stays: Stays, columns: list[str], path: str) -> DataFrame:
    """Add step numbers and overwrite the table at ``path``, sorting each file by stay and step."""
    return replace_table(
        number_steps(stays)
        .rows(*columns)
        .sortWithinPartitions(stays.spec.key, "step_no"),
        path,
    )


def split_and_store(
    hours: DataFrame, path: str, train_fraction: float = 0.8, seed: int = 0
) -> DataFrame:
    """Randomly split by patient, write the rows partitioned by dataset and return the split assignments."""
    patients = materialize(hours.groupBy("id").agg(count("*").alias("n_rows")))
    splits = materialize(split_at_random(patients, "id", train_fraction, seed))
    assigned_stays = (
        Stays.of(hours).in_bounded_tasks().join(splits.select("id", "dataset"))
    )
    assigned_stays.rows().write.partitionBy("dataset").parquet(path)
    return splits.select("id", "dataset", "n_rows")
