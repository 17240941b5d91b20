"""Tests for tabular model metrics, training, persistence and feature selection."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows, read_csv_folder, roc_auc
from wardline.models.logistic import evaluate_logistic, fit_logistic
from wardline.models.metrics import ConfusionMatrix, classification_metrics
from wardline.models.tabular import (
    MODEL_KINDS,
    FittedModel,
    TabularSettings,
    TrainingRows,
)
from wardline.operators.sampling import ClassCounts
from wardline.operators.vectors import FeatureVectors
from wardline.plans.tabular import (
    impute_patients,
    fit_and_evaluate,
    rank_by_fitted_importance,
    train_and_evaluate,
)
from wardline.queries.inputs import load_hours_and_sets
from wardline.session import run_concurrently

FEATURE_NAMES = ("noise", "signal", "flat", "large")
LOGISTIC = TabularSettings("logistic")


def make_synthetic_vectors(spark, seed: int) -> FeatureVectors:
    rng = np.random.default_rng(seed)
    label = (np.arange(440) < 40).astype("int32")
    columns = {
        "noise": rng.normal(size=440),
        "signal": rng.normal(size=440) + 3 * label,
        "flat": 1.0,
    }
    pdf = pd.DataFrame(
        {
            "id": np.arange(440),
            "label": label,
            **columns,
            "large": rng.lognormal(5, 1, 440),
        }
    )
    return FeatureVectors.of(spark.createDataFrame(pdf), FEATURE_NAMES)


@pytest.fixture(scope="module")
def training(spark) -> TrainingRows:
    settings = TabularSettings(over_rate=0.4, under_rate=0.5)
    return TrainingRows.rebalance(
        make_synthetic_vectors(spark, 0),
        [FEATURE_NAMES[:3], FEATURE_NAMES[1:]],
        settings,
    )


def test_classification_metrics(spark):
    rows = (
        [("both", 1, 1)] * 3
        + [("both", 0, 1)]
        + [("both", 1, 0)] * 2
        + [("both", 0, 0)] * 14
    )
    rows += [("both", None, 1), ("one", 0, 0)]
    scores_df = spark.createDataFrame(rows, "classes string, label int, predicted int")
    metrics = {
        row[0]: row[1:]
        for row in classification_metrics(scores_df, ["classes"]).collect()
    }
    assert metrics["both"] == pytest.approx(
        (3, 1, 2, 14, 0.85, 0.75, 0.6, 2 / 3, 23 / 30)
    )
    assert metrics["one"] == (0, 0, 0, 1, 1, 0, 0, 0, None)


def test_each_feature_subset_is_rebalanced(training):
    for slot in (0, 1):
        assert dict(training.of_slot(slot).rows.groupBy("label").count().collect()) == {
            0: 320,
            1: 160,
        }


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_models_learn_signal_and_score_identically_after_reload(
    spark, training, tmp_path, kind
):
    model = FittedModel.fit(training, TabularSettings(kind, n_trees=5))
    model.save(spark, str(tmp_path))
    held_out = make_synthetic_vectors(spark, 1)
    scores = model.score(held_out).toArrow()
    assert roc_auc(scores["label"].to_numpy(), scores["probability"].to_numpy()) > 0.85
    assert_same_rows(
        FittedModel.load(spark, str(tmp_path)).score(
            held_out.only(FEATURE_NAMES[::-1])
        ),
        scores,
    )
    if kind != "logistic":
        importances = model.importances()
        assert (
            importances["signal"] > 0.5
            and importances["flat"] == 0
            and sum(importances.values()) == pytest.approx(1)
        )


def test_batched_newton_solver_matches_mllib(training, any_limits):
    weights = fit_logistic(training.table, training.subspaces, training.classes)
    confusion_matrices = evaluate_logistic(training.table, training.subspaces, weights)
    for slot, names in enumerate(training.subspaces):
        vectors = training.of_slot(slot)
        estimator = LogisticRegression(
            regParam=1 / training.classes.total, standardization=False
        )
        mllib_model = estimator.fit(
            vectors.rows.withColumn("features", array_to_vector("vector"))
        )
        np.testing.assert_allclose(
            weights[slot], [*mllib_model.coefficients, mllib_model.intercept], atol=0.01
        )
        assert (
            ConfusionMatrix.of(
                FittedModel.from_weights(LOGISTIC, names, weights[slot]).score(vectors)
            )
            == confusion_matrices[slot]
        )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, label):
    vectors = make_synthetic_vectors(spark, 0)
    single_class = TrainingRows.rebalance(
        vectors.map(lambda df: df.where(f"label = {label}")),
        [FEATURE_NAMES],
        TabularSettings(),
    )
    weights = fit_logistic(single_class.table, [FEATURE_NAMES], single_class.classes)[0]
    for model in (
        FittedModel.fit(single_class, TabularSettings()),
        FittedModel.from_weights(LOGISTIC, FEATURE_NAMES, weights),
    ):
        assert model.score(vectors).select(
            "probability", "predicted"
        ).distinct().collect() == [(label, label)]


def test_held_out_patients_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    hours_df, splits_df = load_hours_and_sets(spark, awkward_dir)
    settings = TabularSettings("forest", n_trees=10)
    scores_df = train_and_evaluate(
        hours_df, splits_df, str(tmp_path / "first"), settings
    )
    assert sorted(read_csv_folder(tmp_path / "first" / "metrics").dataset) == [
        "test",
        "val",
    ]

    held_out_ids = [row.id for row in splits_df.where("dataset != 'train'").collect()]
    modified_df = hours_df.withColumn(
        "hr", when(col("id").isin(held_out_ids), 0.0).otherwise(col("hr"))
    )
    imputer_path = str(tmp_path / "first" / "imputer")
    rerun_df = train_and_evaluate(
        modified_df,
        splits_df,
        str(tmp_path / "second"),
        settings,
        imputer_path=imputer_path,
    )
    assert_same_rows(
        rerun_df.where("dataset = 'train'"), scores_df.where("dataset = 'train'")
    )


def test_fitted_importances_cover_all_features(spark, awkward_dir):
    ranked_pdf = rank_by_fitted_importance(
        *load_hours_and_sets(spark, awkward_dir), TabularSettings(n_trees=3)
    ).toPandas()
    for _, group in ranked_pdf.sort_values("importance_rank").groupby("model_name"):
        assert group.importance_rank.tolist() == list(range(1, 82))
        assert (
            group.importance.is_monotonic_decreasing
            and group.importance.sum() == pytest.approx(1)
        )
        assert group.set_index("feature").importance["etco2__mean"] == 0


def test_forest_keeps_params_at_any_size_and_caps_sample(training):
    def fit_forest(n_rows: int, max_forest_rows: int):
        with_fake_counts = replace(
            training, classes=ClassCounts(1, n_rows // 3, n_rows - n_rows // 3)
        )
        settings = TabularSettings("forest", n_trees=3, max_forest_rows=max_forest_rows)
        return FittedModel.fit(with_fake_counts, settings).stages.stages[0]

    small = fit_forest(1_000, 1_000)
    large = fit_forest(10_000_000, 1_000_000)
    sampled = fit_forest(480, 48)
    assert small.explainParams() == large.explainParams()
    assert sampled.totalNumNodes < small.totalNumNodes / 2


def test_forest_is_independent_of_parallelism(spark, monkeypatch):
    scores = []
    settings = TabularSettings("forest", n_trees=5)
    for cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        train = make_synthetic_vectors(spark, 0).map(lambda df: df.repartition(cores))
        model = FittedModel.fit(
            TrainingRows.rebalance(train, [FEATURE_NAMES], settings), settings
        )
        scores.append(model.score(make_synthetic_vectors(spark, 1)))
    assert_same_rows(*scores)


def test_default_models_meet_auc_threshold_and_rank_lactate_highly(
    spark, data_root, tmp_path
):
    imputed = impute_patients(
        *load_hours_and_sets(spark, str(data_root / "sf0.1")), str(tmp_path)
    )
    fit = partial(fit_and_evaluate, imputed, save_model=True)
    jobs = [
        partial(fit, str(tmp_path / kind), TabularSettings(kind))
        for kind in MODEL_KINDS
    ]
    for kind, scores_df in zip(MODEL_KINDS, run_concurrently(spark, jobs)):
        held_out = scores_df.where("dataset != 'train'").toArrow()
        assert (
            roc_auc(held_out["label"].to_numpy(), held_out["probability"].to_numpy())
            >= 0.78
        ), kind
        if kind != "logistic":
            importances = FittedModel.load(
                spark, str(tmp_path / kind / "model")
            ).importances()
            assert {"freq_lactate", "5w_sum_lactate__mean"} & set(
                sorted(importances, key=importances.get)[-10:]
            ), kind
