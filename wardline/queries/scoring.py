"""Queries that apply, explain and evaluate the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.models.attribution import explain_scores
from wardline.models.metrics import classification_metrics
from wardline.models.trees import (
    SavedTrees,
    compute_feature_importances,
    model_inputs,
    score_with_models,
)
from wardline.operators.cohorts import DATASET_OR_NONE, filter_by_dataset
from wardline.operators.features import (
    FEATURES,
    features_ahead_of_anchor,
    stay_features,
)
from wardline.operators.vectors import FeatureVectors
from wardline.plans.alarms import backtest, choose_thresholds
from wardline.plans.tabular import Patients
from wardline.queries.inputs import (
    load_hours_and_sets,
    load_sets,
    load_stays,
    load_vectors,
    load_tree_tables,
)
from wardline.queries.saved_models import (
    score_held_out_patients,
    load_sequences,
    load_saved_network,
    load_saved_trees,
)
from wardline.schema import ANCHOR, LABEL
from wardline.sources.exports import write_predictions
from wardline.sources.tables import read_hours, read_table
from wardline.sources.workspace import materialize, new_scratch_path

LEAD_HOURS = (0, 3, 6)


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and order each patient's features to match the inputs of each saved tree model."""
    inputs = model_inputs(
        load_vectors(spark, data_dir), read_table(spark, data_dir, "model_features")
    )
    return inputs.select("id", "model_name", LABEL, "inputs", "n_missing")


def explain_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved tree model's features by importance and flag those used by both models."""
    return compute_feature_importances(*load_tree_tables(spark, data_dir))


def explain_patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each patient's log-odds from the saved boosted trees to features, with training patients as baseline."""
    model = SavedTrees.load(*load_tree_tables(spark, data_dir))
    patients = Patients.of(*load_hours_and_sets(spark, data_dir))
    imputed = patients.imputer.fill(patients.table, wanted=model.features).map(
        materialize
    )
    return explain_scores(
        model, imputed, imputed.map(lambda df: filter_by_dataset(df, "train"))
    )


def score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient with both saved tree models, without imputation, and write the predictions."""
    scores = materialize(
        score_with_models(
            load_vectors(spark, data_dir), *load_saved_trees(spark, data_dir)
        )
    )
    write_predictions(
        scores,
        new_scratch_path(spark, "predictions"),
        header=False,
        apart_by=["model_name"],
    )
    return scores.select("id", "model_name", LABEL, "probability", "predicted")


def score_at_earlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the boosted trees' lead time by scoring features as of 0, 3 and 6 hours before the anchor."""
    features = FeatureVectors.of(
        features_ahead_of_anchor(load_stays(spark, data_dir), LEAD_HOURS), FEATURES
    )
    features = features.map(
        lambda df: df.withColumn(ANCHOR, features.pick([ANCHOR])[0].cast("int"))
    )
    return SavedTrees.load(*load_tree_tables(spark, data_dir)).score(features)


def score_sequences_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient's hourly sequence with the saved three-layer GRU."""
    return load_saved_network(spark, data_dir, "gru").score(
        load_sequences(spark, data_dir, load_stays(spark, data_dir))
    )


def score_sequences_bilstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient's hourly sequence with the saved bidirectional LSTM."""
    return load_saved_network(spark, data_dir, "bilstm").score(
        load_sequences(spark, data_dir, load_stays(spark, data_dir))
    )


def risk_flag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the blood pressure or respiratory rate risk flag as the baseline classifier for the models."""
    flags = stay_features(load_stays(spark, data_dir)).selectExpr(
        "id", LABEL, "sofa__max AS predicted"
    )
    flags_with_dataset = flags.join(
        load_sets(spark, data_dir), "id", "left"
    ).withColumn("dataset", expr(DATASET_OR_NONE))
    return classification_metrics(flags_with_dataset, ["dataset"])


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for all four saved models on the validation and test sets."""
    return classification_metrics(
        score_held_out_patients(spark, data_dir), ["model_name", "dataset"]
    )


def choose_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each saved model's threshold on the validation set, then evaluate it and the ranking on the test set."""
    return choose_thresholds(
        score_held_out_patients(spark, data_dir), new_scratch_path(spark, "thresholds")
    )


def backtest_hourly_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved boosted trees on every stay, hour by hour, reporting alarm frequency and lead time."""
    model = SavedTrees.load(*load_tree_tables(spark, data_dir))
    return backtest(
        read_hours(spark, data_dir), model, new_scratch_path(spark, "backtest")
    )
