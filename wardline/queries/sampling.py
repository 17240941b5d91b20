"""Queries for patient-level dataset splitting and class rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.models.tabular import TabularSettings
from wardline.models.training_state import SequenceSettings
from wardline.operators.cohorts import filter_by_dataset
from wardline.operators.features import nest_features, stay_maxima
from wardline.operators.neighbours import find_nearest_neighbours
from wardline.operators.sampling import (
    NEIGHBOURS,
    sample_copy_counts,
    interpolate_minority,
)
from wardline.plans.prepare import split_and_store
from wardline.plans.recurrent import store_rebalanced
from wardline.plans.tabular import Patients
from wardline.queries.inputs import load_hours_and_sets
from wardline.schema import LABEL
from wardline.sources.tables import read_hours
from wardline.sources.workspace import materialize, new_scratch_path


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    hours, sets = load_hours_and_sets(spark, data_dir)
    return materialize(
        stay_maxima(hours).join(filter_by_dataset(sets, "train"), "id", "left_semi")
    )


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, by_graph: bool
) -> DataFrame:
    minority, _ = Patients.of(
        *load_hours_and_sets(spark, data_dir), datasets=["train"]
    ).filled_minority()
    return find_nearest_neighbours(minority, NEIGHBOURS, by_graph=by_graph).drop("slot")


def split_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the patients, 80% for training, and write each split's rows to its own directory."""
    return split_and_store(
        read_hours(spark, data_dir), new_scratch_path(spark, "split")
    )


def oversample_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training patient's copy count after oversampling the minority class to the configured rate."""
    return sample_copy_counts(
        _load_training_labels(spark, data_dir), SequenceSettings().over_rate, None
    )


def undersample_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the training patients retained after undersampling the majority class to the configured rate."""
    copy_counts = sample_copy_counts(
        _load_training_labels(spark, data_dir), None, SequenceSettings().under_rate
    )
    return copy_counts.selectExpr("id", LABEL, "copies > 0 AS kept")


def rebalance_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recurrent model's training set: oversample patients, then undersample, and store each copy."""
    return store_rebalanced(
        *load_hours_and_sets(spark, data_dir), new_scratch_path(spark, "rebalanced")
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training patient."""
    return _find_minority_neighbours(spark, data_dir, by_graph=False)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each minority-class training patient's five nearest neighbours using a neighbour graph."""
    return _find_minority_neighbours(spark, data_dir, by_graph=True)


def synthesize_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize minority-class patients by interpolating between real ones and their nearest neighbours (SMOTE)."""
    minority, class_counts = Patients.of(
        *load_hours_and_sets(spark, data_dir), datasets=["train"]
    ).filled_minority()
    n_synthetic = (
        class_counts.interpolated(TabularSettings().over_rate, None).rare
        - class_counts.rare
    )
    return nest_features(
        interpolate_minority(minority, class_counts, n_synthetic, [minority.features])
        .flat()
        .drop("slot")
    )
