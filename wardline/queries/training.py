"""Queries that fit, select and tune models on the training patients."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.models.tabular import LOGISTIC, FittedModel, TabularSettings
from wardline.models.training_state import SequenceSettings
from wardline.models.trees import BOOSTED, FOREST, feature_lists
from wardline.operators.cohorts import filter_by_dataset
from wardline.operators.impute import NearestImputer
from wardline.operators.inverted_file import ProbeSettings
from wardline.operators.sequences import InputChoice
from wardline.plans.deployment import (
    publish_network,
    publish_trees,
    published_nodes,
    published_weights,
)
from wardline.plans.loading import import_from_files, prepare_from_files
from wardline.plans.prepared import table_paths, train_on_panels, train_on_sequences
from wardline.plans.recurrent import (
    train_and_score,
    train_and_val,
    train_network,
    train_on_inputs,
    training_sequences,
)
from wardline.plans.scoring import score_folder_with_features
from wardline.plans.selection import (
    forward_select,
    selected_features,
    store_feature_lists,
)
from wardline.plans.tabular import (
    Patients,
    impute_patients,
    fit_and_evaluate,
    rank_by_fitted_importance,
    train_and_evaluate,
)
from wardline.plans.tuning import search_settings
from wardline.queries.inputs import load_hours_and_sets
from wardline.schema import WINDOW_LABS
from wardline.session import run_concurrently
from wardline.sources.stored import read_latest_version
from wardline.sources.tables import read_table, table_path
from wardline.sources.workspace import new_scratch_path


def _train_tabular_model(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    return train_and_evaluate(
        *load_hours_and_sets(spark, data_dir),
        new_scratch_path(spark, model_type),
        TabularSettings(model_type),
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on imputed, rebalanced features and score every patient assigned to a dataset."""
    return _train_tabular_model(spark, data_dir, BOOSTED)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on imputed, rebalanced features and score every patient assigned to a dataset."""
    return _train_tabular_model(spark, data_dir, FOREST)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on imputed, rebalanced features and score every patient assigned to a dataset."""
    return _train_tabular_model(spark, data_dir, LOGISTIC)


def train_with_approximate_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale ``train_boosted_trees`` to large tables: impute with an IVF index and rebalance with a neighbour graph."""
    settings = TabularSettings(probes=ProbeSettings.probes, by_graph=True)
    return train_and_evaluate(
        *load_hours_and_sets(spark, data_dir),
        new_scratch_path(spark, BOOSTED),
        settings,
    )


def deploy_fitted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish boosted trees and a random forest, then read their nodes back from the bundle."""
    patients = Patients.of(*load_hours_and_sets(spark, data_dir))
    bundle = publish_trees(
        new_scratch_path(spark, "bundle"),
        patients.fit_trees(TabularSettings()),
        patients,
    )
    return published_nodes(bundle.trees)


def deploy_fitted_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a GRU, then read its weights back from the bundle, including those of its best epochs."""
    (hours, sets), network_dir = load_hours_and_sets(spark, data_dir), new_scratch_path(
        spark, "network"
    )
    train_and_score(hours, sets, network_dir)
    return published_weights(
        publish_network(new_scratch_path(spark, "bundle"), network_dir, hours).networks
    )


def train_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression using only the patient files and score every labelled file."""
    import_dir = new_scratch_path(spark, "imported")
    stays = import_from_files(spark, table_path(data_dir, "patient_files"), import_dir)
    scores = _train_tabular_model(spark, import_dir, LOGISTIC).join(
        stays.drop("dataset"), "id"
    )
    return scores.selectExpr(
        "file_path", "patient_id AS id", "dataset", "label", "probability", "predicted"
    )


def score_files_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression, save and reload it with its imputer, and score the patient files."""
    output_dir = new_scratch_path(spark, LOGISTIC)
    train_and_evaluate(
        *load_hours_and_sets(spark, data_dir),
        output_dir,
        TabularSettings(LOGISTIC),
        save_model=True,
    )
    model = FittedModel.load(spark, f"{output_dir}/model")
    imputer = NearestImputer.load(spark, f"{output_dir}/imputer")
    return score_folder_with_features(
        spark,
        table_path(data_dir, "patient_files"),
        f"{output_dir}/scored",
        model,
        imputer,
    )


def fitted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and a random forest, and rank all features by importance."""
    return rank_by_fitted_importance(*load_hours_and_sets(spark, data_dir))


def forward_select_features(
    spark: SparkSession,
    data_dir: str,
    model_type: str = BOOSTED,
    max_features: int | None = None,
) -> DataFrame:
    """Return every trial of a forward feature selection, by default for boosted trees and over all 81 features."""
    output_dir = new_scratch_path(spark, "selection")
    return forward_select(
        *load_hours_and_sets(spark, data_dir),
        output_dir,
        TabularSettings(model_type),
        max_features=max_features,
    )


def train_on_selection_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models on the first 23 or 43 features of the saved selections and score every patient assigned to a dataset."""
    output_dir = new_scratch_path(spark, "selected")
    model_specs = [(BOOSTED, 23), (BOOSTED, 43), (FOREST, 23)]
    for model_type, features in feature_lists(
        read_table(spark, data_dir, "model_features")
    ).items():
        store_feature_lists(spark, features, f"{output_dir}/{model_type}")
    features_by_spec = {
        (model_type, n_features): selected_features(
            spark, f"{output_dir}/{model_type}", n_features
        )
        for model_type, n_features in model_specs
    }
    imputed = impute_patients(
        *load_hours_and_sets(spark, data_dir),
        output_dir,
        wanted=sum(features_by_spec.values(), []),
    )

    def fit_and_score(model_type: str, n_features: int) -> DataFrame:
        inputs = imputed.only(features_by_spec[model_type, n_features])
        scores = fit_and_evaluate(
            inputs,
            f"{output_dir}/{model_type}-{n_features}",
            TabularSettings(model_type),
            save_model=False,
        )
        return scores.select(
            lit(model_type).alias("model_name"), lit(n_features).alias("round_no"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(fit_and_score, *spec) for spec in model_specs]
        ),
    )


def train_from_prepared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and a GRU using only CSV tables prepared from the patient files, and return test set scores."""
    prepared_dir = new_scratch_path(spark, "datasets")
    output_dir = new_scratch_path(spark, "models")
    prepare_from_files(spark, table_path(data_dir, "patient_files"), prepared_dir)
    panel_paths, sequence_paths = (
        table_paths(prepared_dir, table_type) for table_type in ("panels", "sequences")
    )
    jobs = {
        BOOSTED: partial(
            train_on_panels, spark, panel_paths, f"{output_dir}/{BOOSTED}"
        ),
        "gru": partial(
            train_on_sequences,
            spark,
            sequence_paths,
            f"{prepared_dir}/means",
            f"{output_dir}/gru",
        ),
    }
    results = zip(jobs, run_concurrently(spark, jobs.values()))
    model_scores = [
        scores.withColumn("model_name", lit(name)) for name, scores in results
    ]
    test_scores = filter_by_dataset(reduce(DataFrame.union, model_scores), "test")
    return test_scores.select("model_name", "id", "label", "probability", "predicted")


def train_on_chosen_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GRU with added rolling lab counts and regression-imputed vitals, and score every patient assigned to a dataset."""
    input_settings = InputChoice(counted=WINDOW_LABS, filling="regression")
    return train_on_inputs(
        *load_hours_and_sets(spark, data_dir),
        new_scratch_path(spark, "network"),
        input_settings,
    )


def train_sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GRU and score the training and validation patients with its last checkpoint."""
    return train_and_score(
        *load_hours_and_sets(spark, data_dir), new_scratch_path(spark, "network")
    )


def resume_sequence_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bidirectional LSTM for two epochs, resume from the checkpoint, and return the training history."""
    datasets = train_and_val(training_sequences(*load_hours_and_sets(spark, data_dir)))
    output_dir = new_scratch_path(spark, "network")
    settings = SequenceSettings(
        "LSTM", n_layers=2, n_units=64, bidirectional=True, dropout=0.4
    )
    train_network(*datasets, output_dir, settings, stop_after=2)
    train_network(*datasets, output_dir, settings)
    return read_latest_version(spark, f"{output_dir}/history")


def tune_sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five trials, one per network size, pruning twice by validation F1 and training the last two to completion."""
    return search_settings(
        *load_hours_and_sets(spark, data_dir),
        new_scratch_path(spark, "tuning"),
        n_trials=5,
    )
