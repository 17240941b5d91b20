"""Helpers to load saved models from a data directory's input tables and score patients with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.models.recurrent import Network
from wardline.models.trees import BOOSTED, FOREST, SavedTrees, score_with_models
from wardline.operators.cohorts import filter_by_dataset
from wardline.operators.features import FEATURES, stay_features
from wardline.operators.impute import fit_means
from wardline.operators.panel import truncate_and_align
from wardline.operators.sequences import (
    INPUTS_WITH_GAPS,
    fill_null_inputs,
    hourly_inputs,
    materialize_chunks,
    to_chunks,
)
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.queries.inputs import (
    load_hours_and_sets,
    load_sets,
    load_stays,
    load_tree_tables,
)
from wardline.schema import LABEL
from wardline.sources.tables import read_table


def load_saved_trees(spark: SparkSession, data_dir: str) -> list[SavedTrees]:
    return [
        SavedTrees.load(*load_tree_tables(spark, data_dir), name)
        for name in (BOOSTED, FOREST)
    ]


def load_saved_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    return Network.load(read_table(spark, data_dir, "rnn_weights"), name)


def load_sequences(spark: SparkSession, data_dir: str, stays: Stays) -> Stays:
    means = fit_means(*load_hours_and_sets(spark, data_dir), INPUTS_WITH_GAPS)
    return to_chunks(
        fill_null_inputs(hourly_inputs(truncate_and_align(stays)), means), [LABEL]
    )


def score_held_out_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and test patients with all four models, including each patient's ``dataset``."""
    held_out = filter_by_dataset(load_sets(spark, data_dir), "val", "test")
    stays = load_stays(spark, data_dir).join(held_out, "left_semi")
    sequences = materialize_chunks(load_sequences(spark, data_dir, stays))
    scores = [
        score_with_models(
            FeatureVectors.of(stay_features(stays), FEATURES),
            *load_saved_trees(spark, data_dir),
        ),
        *(
            load_saved_network(spark, data_dir, name)
            .score(sequences)
            .drop("n_steps")
            .withColumn("model_name", lit(name))
            for name in ("gru", "bilstm")
        ),
    ]
    return reduce(DataFrame.unionByName, scores).join(held_out, "id")
