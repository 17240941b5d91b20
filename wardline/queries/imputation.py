"""Queries that impute missing values. Cross-patient imputation only uses data from the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.features import nest_features
from wardline.operators.impute import fill_empty_columns, fill_with_means, fit_means
from wardline.operators.inverted_file import ProbeSettings
from wardline.operators.panel import filter_to_lookback, truncate_at_onset
from wardline.operators.sequences import (
    INPUTS_WITH_GAPS,
    InputChoice,
    build_imputed_inputs,
)
from wardline.plans.prepare import write_training_means
from wardline.plans.tabular import Patients
from wardline.queries.inputs import load_hours_and_sets, load_panel, load_sets
from wardline.schema import MEASURES
from wardline.sources.workspace import new_scratch_path

# The approximate nearest-neighbour search increases its probe count if recall on a sample is below this threshold.
TARGET_RECALL = 0.95

_IMPUTED_COLUMNS = ("row_id", "id", "iculos", *MEASURES, "n_filled")


def training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training-set mean of each panel column and save the means for later imputation."""
    return write_training_means(
        load_panel(spark, data_dir),
        load_sets(spark, data_dir),
        new_scratch_path(spark, "means"),
    )


def impute_training_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vitals and labs in the panel with their training-set means."""
    hours_df, splits_df = load_hours_and_sets(spark, data_dir)
    return fill_with_means(
        truncate_at_onset(hours_df), fit_means(hours_df, splits_df, MEASURES)
    ).select(*_IMPUTED_COLUMNS)


def impute_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's lookback window, imputing only its all-null measures with training-set means."""
    means = fit_means(*load_hours_and_sets(spark, data_dir), MEASURES)
    return fill_empty_columns(
        filter_to_lookback(load_panel(spark, data_dir)), means
    ).rows(*_IMPUTED_COLUMNS)


def impute_iterative_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the lookback window by iterative regression on the same patient's other inputs."""
    means = fit_means(*load_hours_and_sets(spark, data_dir), INPUTS_WITH_GAPS)
    imputed_df = build_imputed_inputs(
        load_panel(spark, data_dir),
        means,
        InputChoice(filling="regression"),
        keep=["row_id"],
    )
    return imputed_df.selectExpr(
        "row_id", "id", "int(iculos) AS iculos", *INPUTS_WITH_GAPS, "n_filled"
    )


def impute_nearest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing feature from the three nearest training patients with a non-null value (KNN)."""
    patients = Patients.of(*load_hours_and_sets(spark, data_dir))
    patients.imputer.save(new_scratch_path(spark, "imputer"))
    return nest_features(patients.imputer.fill(patients.table).flat().drop("dataset"))


def approx_nearest_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest donors and their mean for each missing feature value, using an IVF index."""
    patients = Patients.of(*load_hours_and_sets(spark, data_dir))
    imputations_df = patients.imputer.probed(
        ProbeSettings.probes, TARGET_RECALL
    ).gap_fills(patients.table)
    return imputations_df.selectExpr(
        "id", "feature", "size(donor_ids) AS n_donors", "donor_ids", "filled"
    )
