"""Test batched random forest training against a recursive reference tree and node-table scoring."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from tests.comparing import roc_auc
from wardline.functions.groves import accumulate_leaf_probabilities, grow_trees
from wardline.models.forests import Bagging, ForestLearner
from wardline.models.metrics import ConfusionMatrix
from wardline.models.tabular import FittedModel, TabularSettings, TrainingRows
from wardline.operators.vectors import FeatureVectors
from wardline.plans.tabular import Patients

FEATURE_NAMES = ("level", "flag", "flat", "noise")
FEATURE_SETS = [FEATURE_NAMES, ("flag", "level"), ("flat",)]
SETTINGS = TabularSettings("forest", n_trees=10)
BAGGING_PARAMS = Bagging(n_trees=10, grove_rows=2_500)


def make_synthetic_vectors(spark, seed: int) -> FeatureVectors:
    """Generate feature vectors in which ``flag`` flips the sign of the effect of ``level`` on the label."""
    rng = np.random.default_rng(seed)
    level = rng.normal(size=600)
    flag = rng.integers(2, size=600)
    columns = {
        "level": level,
        "flag": flag,
        "flat": 7,
        "noise": rng.lognormal(size=600),
    }
    label = ((2 * flag - 1) * level + 0.4 * rng.normal(size=600) > 1.1).astype("int32")
    return FeatureVectors.of(
        spark.createDataFrame(
            pd.DataFrame({"id": range(600), "label": label, **columns})
        ),
        FEATURE_NAMES,
    )


@pytest.fixture(scope="module")
def training(spark) -> TrainingRows:
    return TrainingRows.rebalance(
        make_synthetic_vectors(spark, 0), FEATURE_SETS, SETTINGS
    )


@pytest.fixture(scope="module")
def forester(training) -> ForestLearner:
    return ForestLearner.for_rows(training.real, BAGGING_PARAMS)


def reference_leaf_probabilities(
    bins: np.ndarray, labels: np.ndarray, test_bins: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree recursively by exhaustive split search and return the leaf probability of each test row."""

    def split_score(masks: list[np.ndarray]) -> float:
        return sum(labels[mask].sum() ** 2 / mask.sum() for mask in masks)

    def child_masks(split: tuple[int, int]) -> list[np.ndarray]:
        return [bins[:, split[0]] <= split[1], bins[:, split[0]] > split[1]]

    occupied_bins = [np.unique(column) for column in bins.T]
    splits = [
        (feature, threshold)
        for feature, values in enumerate(occupied_bins)
        for threshold in (values[:-1] + values[1:] - 1) // 2
    ]
    best = max(
        splits if depth else [],
        key=lambda split: split_score(child_masks(split)),
        default=None,
    )
    if (
        best is None
        or 2 * (split_score(child_masks(best)) - labels.sum() ** 2 / len(labels))
        <= 1e-9
    ):
        return np.full(len(test_bins), labels.mean())
    left, right = (
        reference_leaf_probabilities(bins[mask], labels[mask], test_bins, depth - 1)
        for mask in child_masks(best)
    )
    return np.where(test_bins[:, best[0]] <= best[1], left, right)


@pytest.mark.parametrize(
    ("n_rows", "n_bins", "depth"),
    [(1, 64, 30), (200, 64, 30), (200, 64, 3), (200, 2, 30)],
)
def test_batched_trees_match_reference(n_rows, n_bins, depth):
    rng = np.random.default_rng(n_rows + n_bins)
    bins = rng.integers(n_bins, size=(n_rows, 3))
    test_bins = rng.integers(n_bins, size=(500, 3))
    labels = (bins[:, 0] + n_bins * rng.random(n_rows) > n_bins).astype(int)
    bootstrap_samples = rng.integers(n_rows, size=(5, n_rows))
    totals = np.zeros(len(test_bins))
    sample_counts = np.array(
        [np.bincount(rows, minlength=n_rows) for rows in bootstrap_samples]
    )

    accumulate_leaf_probabilities(
        grow_trees(bins.astype(np.uint8), labels, sample_counts, 3, depth, rng),
        test_bins,
        totals,
    )

    np.testing.assert_array_equal(
        totals,
        sum(
            reference_leaf_probabilities(bins[rows], labels[rows], test_bins, depth)
            for rows in bootstrap_samples
        ),
    )


def test_confusion_matrices_match_node_table_scoring(
    spark, training, forester, any_limits
):
    held_out = make_synthetic_vectors(spark, 1)
    forests = forester.fit(training.table, FEATURE_SETS, training.classes.total)
    train_metrics, val_metrics = (
        forester.evaluate(table, FEATURE_SETS, forests)
        for table in (training.table, held_out)
    )

    assert forests.count() == 4 * len(FEATURE_SETS)
    for slot, features in enumerate(FEATURE_SETS):
        model = FittedModel(
            SETTINGS, features, nodes=forester.nodes_of(forests, slot, features)
        )
        assert sorted(model.nodes["tree_no"].unique().to_pylist()) == list(range(10))
        assert (
            ConfusionMatrix.of(model.score(training.of_slot(slot)))
            == train_metrics[slot]
        )
        assert ConfusionMatrix.of(model.score(held_out)) == val_metrics[slot]
    assert val_metrics[1].f1 > 0.6 and val_metrics[2].f1 == 0
    assert (
        forester.evaluate(held_out.map(lambda df: df.limit(0)), FEATURE_SETS, forests)
        == [ConfusionMatrix()] * 3
    )


def test_forests_are_independent_of_parallelism(training, forester, monkeypatch):
    results = []
    for cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        table = training.table.map(lambda df: df.repartition(cores))
        results.append(
            sorted(forester.fit(table, FEATURE_SETS, training.classes.total).collect())
        )
    assert results[0] == results[1]


def test_forest_trains_on_bounded_sample_and_evaluates_on_all_rows(training, forester):
    forester = replace(forester, recipe=replace(BAGGING_PARAMS, max_rows=30))
    forests = forester.fit(training.table, FEATURE_SETS[:1], training.classes.total)
    assert len(forester.nodes_of(forests, 0, FEATURE_NAMES)) < 10 * 30
    assert (
        sum(forester.evaluate(training.table, FEATURE_SETS[:1], forests)[0])
        == training.classes.total
    )
    with pytest.raises(ValueError, match="empty"):
        forester.fit(training.table, FEATURE_SETS, 10**12)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(spark, forester, label):
    table = make_synthetic_vectors(spark, 0)
    single_class = TrainingRows.rebalance(
        table.map(lambda df: df.where(f"label = {label}")), [FEATURE_NAMES], SETTINGS
    )
    nodes = forester.nodes_of(
        forester.fit(single_class.table, [FEATURE_NAMES], single_class.classes.total),
        0,
        FEATURE_NAMES,
    )
    assert nodes["leaf_value"].to_pylist() == [label] * 10


def test_held_out_auc_is_comparable_to_mllib(spark, training, forester):
    settings = TabularSettings("forest", n_trees=50)
    held_out = make_synthetic_vectors(spark, 1)
    forester = replace(forester, recipe=settings.bagging)
    nodes = forester.nodes_of(
        forester.fit(training.table, FEATURE_SETS[:1], training.classes.total),
        0,
        FEATURE_NAMES,
    )
    models = FittedModel(settings, FEATURE_NAMES, nodes=nodes), FittedModel.fit(
        training, settings
    )
    scores = [model.score(held_out).toPandas() for model in models]
    batched_auc, mllib_auc = (
        roc_auc(pdf.label.to_numpy(), pdf.probability.to_numpy()) for pdf in scores
    )
    assert batched_auc >= mllib_auc - 0.02 and batched_auc > 0.9
