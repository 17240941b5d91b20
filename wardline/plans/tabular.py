"""Build the feature table from hourly records, then fit and evaluate a classifier on it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from wardline.models.metrics import classification_metrics
from wardline.models.tabular import FittedModel, TabularSettings, TrainingRows
from wardline.models.trees import BOOSTED, FOREST
from wardline.operators.cohorts import filter_by_dataset
from wardline.operators.features import feature_names, stay_features
from wardline.operators.impute import NearestImputer
from wardline.operators.ranking import rank_features
from wardline.operators.sampling import ClassCounts
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.schema import DATASETS, DEFAULT_LOOKBACK, DEFAULT_WINDOW, LABEL
from wardline.session import run_concurrently
from wardline.sources.exports import write_csv
from wardline.sources.tables import create_small_table
from wardline.sources.workspace import materialize


@dataclass(frozen=True)
class Patients:
    """Each patient's label, ``dataset`` and features before imputation, along with the imputer to apply."""

    table: FeatureVectors
    imputer: NearestImputer

    @classmethod
    def of(
        cls,
        hours: DataFrame,
        splits: DataFrame,
        window: int = DEFAULT_WINDOW,
        lookback: int = DEFAULT_LOOKBACK,
        imputer_path: str | None = None,
        datasets: Sequence[str] | None = None,
    ) -> Patients:
        """Build and materialize the features for all patients or for those in the given ``datasets``.

        The training patients are the imputation donors, unless ``imputer_path`` points to a saved imputer.
        """
        selected_splits, join_type = (
            (splits, "left")
            if datasets is None
            else (filter_by_dataset(splits, *datasets), "inner")
        )
        stays = Stays.of(hours).join_in_bounded_tasks(selected_splits, join_type)
        features = stay_features(stays, window, lookback, keep=["dataset"])
        vectors = FeatureVectors.of(features, feature_names(window)).map(materialize)
        if imputer_path:
            return cls(vectors, NearestImputer.load(hours.sparkSession, imputer_path))
        return cls(
            vectors,
            NearestImputer(vectors.map(lambda df: filter_by_dataset(df, "train"))),
        )

    @classmethod
    def for_fitting(
        cls,
        hours: DataFrame,
        splits: DataFrame,
        settings: TabularSettings,
        datasets: Sequence[str] | None = DATASETS,
        imputer_path: str | None = None,
    ) -> Patients:
        """Build the features like ``of``, using the window, lookback and neighbor search mode from ``settings``."""
        patients = cls.of(
            hours, splits, settings.window, settings.lookback, imputer_path, datasets
        )
        return replace(patients, imputer=patients.imputer.probed(settings.probes))

    def fit_trees(self, settings: TabularSettings) -> list[FittedModel]:
        """Fit boosted trees and a random forest concurrently on the same rebalanced training set."""
        training_rows = TrainingRows.rebalance(
            self.filled("train"), [self.table.features], settings
        )
        fit_jobs = [
            partial(FittedModel.fit, training_rows, replace(settings, kind=kind))
            for kind in (BOOSTED, FOREST)
        ]
        return run_concurrently(self.table.rows.sparkSession, fit_jobs)

    def filled(
        self, *datasets: str, wanted: Sequence[str] | None = None
    ) -> FeatureVectors:
        """Impute and materialize the given datasets, with all features or only those in ``wanted``."""
        if unknown := set(wanted or ()) - set(self.table.features):
            raise ValueError(f"no such features: {sorted(unknown)}")
        patients = self.table.map(lambda df: filter_by_dataset(df, *datasets))
        return self.imputer.fill(patients, wanted=wanted).map(materialize)

    def filled_minority(self) -> tuple[FeatureVectors, ClassCounts]:
        """Impute and materialize the training set's minority class, and return it with both class counts."""
        train = self.table.map(lambda df: filter_by_dataset(df, "train"))
        class_counts = ClassCounts.of(train.rows)
        return (
            self.imputer.fill(train.map(lambda df: df.where(class_counts.is_rare))).map(
                materialize
            ),
            class_counts,
        )


def train_and_evaluate(
    hours: DataFrame,
    splits: DataFrame,
    output: str,
    settings: TabularSettings = TabularSettings(),
    features: Sequence[str] | None = None,
    imputer_path: str | None = None,
    save_model: bool = False,
) -> DataFrame:
    """Impute, rebalance the training set, fit a model and score every patient assigned to a dataset.

    Writes ``metrics`` for validation and test, the fitted ``imputer`` unless ``imputer_path`` is given
    and, if ``save_model`` is set, the ``model`` with its ordered features.
    """
    imputed = impute_patients(hours, splits, output, settings, features, imputer_path)
    return fit_and_evaluate(
        imputed.only(features or imputed.features), output, settings, save_model
    ).drop("inputs")


def impute_patients(
    hours: DataFrame,
    splits: DataFrame,
    output: str,
    settings: TabularSettings = TabularSettings(),
    wanted: Sequence[str] | None = None,
    imputer_path: str | None = None,
) -> FeatureVectors:
    """Return imputed features for every patient assigned to a dataset.

    Writes the fitted ``imputer`` unless ``imputer_path`` is given.
    """
    patients = Patients.for_fitting(hours, splits, settings, imputer_path=imputer_path)
    if not imputer_path:
        patients.imputer.save(f"{output}/imputer")
    return patients.filled(*DATASETS, wanted=wanted)


def fit_and_evaluate(
    filled: FeatureVectors, output: str, settings: TabularSettings, save_model: bool
) -> DataFrame:
    """Rebalance and fit on only the features in ``filled``, and return all its patients with ``inputs`` and scores."""
    train = filled.map(lambda df: filter_by_dataset(df, "train"))
    model = FittedModel.fit(
        TrainingRows.rebalance(train, [train.features], settings), settings
    )
    if save_model:
        model.save(filled.rows.sparkSession, f"{output}/model")

    scores = model.score(filled.map(lambda df: df.withColumn("inputs", df["vector"])))
    scores = materialize(
        scores.select("id", "dataset", LABEL, "inputs", "probability", "predicted")
    )
    write_csv(
        classification_metrics(filter_by_dataset(scores, "val", "test"), ["dataset"]),
        f"{output}/metrics",
    )
    return scores


def rank_by_fitted_importance(
    hours: DataFrame, splits: DataFrame, settings: TabularSettings = TabularSettings()
) -> DataFrame:
    """Fit both tree models on the same rebalanced training set and rank all features by importance for each."""
    spark = hours.sparkSession
    models = Patients.for_fitting(hours, splits, settings, ["train"]).fit_trees(
        settings
    )
    importances = {model.settings.kind: model.importances() for model in models}
    rows = [
        (kind, name, importance)
        for kind in importances
        for name, importance in importances[kind].items()
    ]
    importance_df = create_small_table(
        spark, rows, "model_name string, feature string, importance double"
    )
    return rank_features(
        importance_df, "importance", "importance_rank", by=["model_name"]
    )
