"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.features import FEATURES, stay_features
from wardline.operators.panel import truncate_and_align
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.sources.tables import read_hours, read_table


def load_stays(spark: SparkSession, data_dir: str) -> Stays:
    return Stays.of(read_hours(spark, data_dir))


def load_panel(spark: SparkSession, data_dir: str) -> Stays:
    return truncate_and_align(load_stays(spark, data_dir))


def load_vectors(spark: SparkSession, data_dir: str) -> FeatureVectors:
    return FeatureVectors.of(stay_features(load_stays(spark, data_dir)), FEATURES)


def load_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_sets")


def load_hours_and_sets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_hours(spark, data_dir), load_sets(spark, data_dir)


def load_tree_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_features"), read_table(
        spark, data_dir, "tree_nodes"
    )
