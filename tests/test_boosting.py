"""Test histogram boosting against a recursive reference, and check that single-task and distributed fits agree."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.measuring import count_tasks_by_stage
from wardline.functions.arrays import to_matrix
from wardline.functions.histograms import BoostingParams, Ensemble, histograms
from wardline.models.boosting import Booster
from wardline.models.metrics import ConfusionMatrix
from wardline.models.tabular import FittedModel, TabularSettings, TrainingRows
from wardline.operators.vectors import FeatureVectors
from wardline.plans.tabular import train_and_evaluate
from wardline.settings import BOOSTED_VALUES

FEATURE_NAMES = ("level", "flag", "flat", "noise", "rare")
FEATURE_SETS = [FEATURE_NAMES, ("flag", "level"), ("flat",)]
BOOSTING_PARAMS = BoostingParams(n_trees=12, depth=3)


@pytest.fixture(scope="module")
def training(spark) -> TrainingRows:
    """Training data with a feature interaction: `flag` reverses the effect of `level` on the label."""
    rng = np.random.default_rng(0)
    level = rng.normal(size=600)
    flag = rng.integers(2, size=600)
    columns = {
        "level": level,
        "flag": flag,
        "flat": 7,
        "noise": rng.lognormal(size=600),
        "rare": np.arange(600) < 6,
    }
    label = ((2 * flag - 1) * level + 0.4 * rng.normal(size=600) > 1.1).astype("int32")
    df = spark.createDataFrame(
        pd.DataFrame({"id": np.arange(600), "label": label, **columns})
    )
    return TrainingRows.rebalance(
        FeatureVectors.of(df, FEATURE_NAMES), FEATURE_SETS, TabularSettings()
    )


@pytest.fixture(scope="module")
def booster(training) -> Booster:
    return Booster.for_rows(training.real, BOOSTING_PARAMS)


def reference_probabilities(
    values: np.ndarray,
    labels: np.ndarray,
    bin_edges: list[np.ndarray],
    params: BoostingParams,
) -> np.ndarray:
    """Return probabilities from boosted trees fitted by trying every split at each node, without histograms."""

    def score_node(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2)

    def grow_tree(mask: np.ndarray, depth: int) -> None:
        splits = [
            (mask & (col < edge), mask & (col >= edge))
            for col, edges in zip(values.T, bin_edges)
            for edge in edges
        ]
        valid_splits = [
            s
            for s in splits
            if min(hessian[child].sum() for child in s) >= params.least_weight
        ]
        best_split = max(
            valid_splits if depth else [],
            key=lambda s: score_node(s[0]) + score_node(s[1]),
            default=None,
        )
        if (
            best_split
            and (
                score_node(best_split[0]) + score_node(best_split[1]) - score_node(mask)
            )
            / 2
            > 1e-6
        ):
            for child in best_split:
                grow_tree(child, depth - 1)
        else:
            margins[mask] -= (
                params.rate * gradient[mask].sum() / (hessian[mask].sum() + params.l2)
            )

    margins = np.zeros(len(labels))
    for _ in range(params.n_trees):
        probs = 1 / (1 + np.exp(-margins))
        gradient, hessian = (
            np.rint(np.array([probs - labels, probs * (1 - probs)]) * 2**20) / 2**20
        )
        grow_tree(np.ones(len(labels), bool), params.depth)
    return 1 / (1 + np.exp(-margins))


def test_bin_edges_separate_rare_values(booster):
    bin_edges = dict(zip(FEATURE_NAMES, booster.cuts))
    assert [len(bin_edges[name]) for name in FEATURE_NAMES] == [
        63,
        1,
        0,
        63,
        1,
    ] and bin_edges["rare"] == [0.5]


def test_batched_feature_sets_match_individual_reference_fits(training, booster):
    booster = replace(booster, recipe=BoostingParams(n_trees=20))
    ensembles = booster.fit(training.table, FEATURE_SETS, training.classes.total)
    metrics = booster.evaluate(training.table, FEATURE_SETS, ensembles)
    for i, names in enumerate(FEATURE_SETS):
        vectors = training.of_slot(i).map(
            lambda df: df.withColumn("inputs", df["vector"])
        )
        scores_df = FittedModel.from_ensemble(
            TabularSettings(), names, booster, ensembles[i]
        ).score(vectors)
        table = scores_df.toArrow()
        bin_edges = [booster.cuts[FEATURE_NAMES.index(name)] for name in names]
        values = to_matrix(table["inputs"], len(names))
        labels = table["label"].to_numpy()
        np.testing.assert_allclose(
            table["probability"],
            reference_probabilities(values, labels, bin_edges, booster.recipe),
        )
        assert ConfusionMatrix.of(scores_df) == metrics[i]
    assert metrics[1].f1 > 0.85 and metrics[2].f1 == 0


@pytest.mark.parametrize("n_lists", [1, 3])
def test_distributed_fit_matches_single_task_fit(spark, training, booster, n_lists):
    booster = (
        booster if n_lists == 3 else replace(booster, recipe=BoostingParams(n_trees=1))
    )
    single_task_fits = booster.fit(
        training.table, FEATURE_SETS[:n_lists], training.classes.total
    )
    spark.conf.set(BOOSTED_VALUES.key, "1")
    try:
        distributed_fits = booster.fit(
            training.table.map(lambda df: df.repartition(5)),
            FEATURE_SETS[:n_lists],
            600,
        )
    finally:
        spark.conf.unset(BOOSTED_VALUES.key)
    for single_task, distributed in zip(
        single_task_fits, distributed_fits, strict=True
    ):
        np.testing.assert_array_equal(single_task.nodes, distributed.nodes)


def test_tasks_per_tree_level_depend_on_row_count_not_shuffle_partitions(
    spark, training, booster
):
    booster = replace(booster, recipe=BoostingParams(n_trees=1, depth=2))
    conf = {BOOSTED_VALUES.key: 1, "spark.sql.shuffle.partitions": 40}
    assert (
        max(
            count_tasks_by_stage(
                spark, lambda: booster.fit(training.table, FEATURE_SETS[:1], 600), conf
            )
        )
        == 2
    )


def test_small_feature_sets_of_wide_table_avoid_per_level_jobs(
    spark, training, booster
):
    feature_sets = [("level",), ("flag", "level")]
    n_rows = training.classes.total
    ensembles = []
    conf = {BOOSTED_VALUES.key: 2 * n_rows}
    assert (
        len(
            count_tasks_by_stage(
                spark,
                lambda: ensembles.extend(
                    booster.fit(training.table, feature_sets, n_rows)
                ),
                conf,
            )
        )
        <= 3
    )
    for actual, expected in zip(
        ensembles, booster.fit(training.table, feature_sets, n_rows), strict=True
    ):
        np.testing.assert_array_equal(actual.nodes, expected.nodes)


def test_histograms_below_root_aggregate_at_most_half_the_rows(monkeypatch):
    rng, row_counts = np.random.default_rng(0), []

    def histograms_spy(bins, weights, row_nodes, nodes):
        row_counts.append(np.isin(row_nodes, nodes).sum())
        return histograms(bins, weights, row_nodes, nodes)

    monkeypatch.setattr("wardline.functions.histograms.histograms", histograms_spy)
    dataset = rng.integers(64, size=(2_000, 4), dtype=np.uint8), rng.integers(
        2, size=2_000
    )
    Ensemble.fit_together([dataset], BoostingParams(n_trees=1))
    assert (
        len(row_counts) == 6 and row_counts[0] == 2_000 and max(row_counts[1:]) <= 1_000
    )
