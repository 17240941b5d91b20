"""Test saved trees, explanations and summaries against values computed by hand or from their definitions."""

import math

import numpy as np
import pytest

from tests.made_up import make_hours_df
from wardline.models.trees import SavedTrees, compute_feature_importances
from wardline.operators.activity import last_observed
from wardline.operators.comparison import mean_trajectories
from wardline.operators.distributions import class_box_stats
from wardline.operators.sequences import pad_in_batches
from wardline.operators.vectors import FeatureVectors
from wardline.queries.scoring import explain_patient_scores
from wardline.sources.tables import SCHEMAS

FEATURE_NAMES = ("a", "b", "c", "unused")
# A split node is (feature index, threshold, missing_left, gain, left, right); a leaf node is just its value.
TREES = [
    (
        0,
        5.0,
        True,
        6.0,
        (
            1,
            1.0,
            False,
            3.0,
            0.1,
            (0, 2.0, True, 2.0, 0.2, (2, 0.0, True, 1.0, 0.9, 0.4)),
        ),
        0.7,
    ),
    (1, 9.0, True, 1.0, 0.3, (2, 1.0, False, 3.0, 0.0, 1.0)),
]
PATIENTS = [
    (1, 5.0, 0.0, 0.0, 1.0),
    (2, 3.0, 1.0, -1.0, 1.0),
    (3, None, None, None, None),
    (4, 2.0, 9.0, None, 7.0),
]


def _model_tables(spark, name):
    def flatten_tree(tree_no, node, node_id=0):
        if isinstance(node, float):
            return [(name, tree_no, node_id, -1, 0.0, -1, -1, False, node, 0.0)]
        (feature, threshold, missing_left, gain, left, right), left_id = (
            node,
            2 * node_id + 1,
        )
        node_row = (
            name,
            tree_no,
            node_id,
            feature,
            threshold,
            left_id,
            left_id + 1,
            missing_left,
            0.0,
            gain,
        )
        return [
            node_row,
            *flatten_tree(tree_no, left, left_id),
            *flatten_tree(tree_no, right, left_id + 1),
        ]

    features_df = spark.createDataFrame(
        [(name, *entry) for entry in enumerate(FEATURE_NAMES)],
        SCHEMAS["model_features"],
    )
    return features_df, spark.createDataFrame(
        flatten_tree(0, TREES[0]) + flatten_tree(1, TREES[1]), SCHEMAS["tree_nodes"]
    )


def _vectors(spark, patients):
    df = spark.createDataFrame(
        patients, "id long, a double, b double, c double, unused double"
    )
    return FeatureVectors.of(df, FEATURE_NAMES)


@pytest.mark.parametrize(
    ("name", "link"),
    [("boosted", lambda x: 1 / (1 + math.exp(-x))), ("forest", lambda x: x / 2)],
)
def test_tree_scores(spark, name, link):
    scores_df = SavedTrees.load(*_model_tables(spark, name), name).score(
        _vectors(spark, PATIENTS)
    )
    leaf_sums = {1: 0.7 + 0.3, 2: 0.9 + 0.3, 3: 0.2 + 0.3, 4: 0.9 + 1.0}
    expected = {patient: link(leaf_sum) for patient, leaf_sum in leaf_sums.items()}
    assert dict(scores_df.select("id", "probability").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("name", "twelfths"), [("boosted", [6, 3, 3, 0]), ("forest", [4, 3, 5, 0])]
)
def test_saved_model_feature_importances(spark, name, twelfths):
    importances = (
        compute_feature_importances(*_model_tables(spark, name))
        .orderBy("feature_pos")
        .toPandas()
    )
    assert (12 * importances.importance).tolist() == pytest.approx(twelfths)
    assert importances.importance_rank.tolist() == (
        [1, 2, 3, 4] if name == "boosted" else [2, 3, 1, 4]
    )


def test_baseline_and_contributions_sum_to_log_odds(spark, awkward_dir):
    by_patient = explain_patient_scores(spark, awkward_dir).toPandas().groupby("id")
    assert set(by_patient.size()) == {43}
    totals = by_patient.baseline.max() + by_patient.contribution.sum()
    np.testing.assert_allclose(totals, by_patient.log_odds.max(), atol=1e-7)


def test_box_plot_statistics(spark):
    df = spark.createDataFrame(
        [(0, x) for x in (-9.0, 1.0, 2.0, 3.0, 4.0, 7.5, 8.0, None)],
        "label int, x double",
    )
    assert class_box_stats(df, ["x"]).collect() == [("x", 0, 7, 1.5, 3, 5.75, 1, 8, 1)]


def test_sequence_padding(spark):
    rows = [
        (7, 1, [[1.0, 0.0]]),
        (3, 2, [[2.0, 3.0], [4.0, 5.0]]),
        (9, 1, [[6.0, 7.0]]),
    ]
    sequences_df = spark.createDataFrame(
        rows, "id long, n_steps int, inputs array<array<double>>"
    )
    padded_df = pad_in_batches(sequences_df, 2)
    assert sorted(
        padded_df.select("id", "batch_no", "padded_steps", "inputs", "mask").collect()
    ) == [
        (3, 0, 2, [[2, 3], [4, 5]], [[True, True], [True, True]]),
        (7, 0, 2, [[1, 0], [0, 0]], [[True, False], [False, False]]),
        (9, 1, 1, [[6, 7]], [[True, True]]),
    ]


def test_mean_trajectories(spark):
    rows = [(0, -1, 60.0), (0, -1, 90.0), (0, -1, None), (1, -1, 100.0), (1, 0, None)]
    means_df = mean_trajectories(
        spark.createDataFrame(rows, "label int, time_bm int, hr double"), ["hr"]
    )
    assert sorted(means_df.collect()) == [
        (0, -1, "hr", 3, 75),
        (1, -1, "hr", 1, 100),
        (1, 0, "hr", 1, None),
    ]


def test_last_observed_values(spark):
    rows = [
        {"iculos": 9, "hr": 70},
        {"iculos": 2, "hr": 50, "ph": 7.4},
        {"iculos": 9, "hr": 80},
        {"iculos": 10},
    ]
    latest_df = last_observed(
        make_hours_df(spark, [{"id": 1, **row} for row in rows]), ["hr", "ph", "ptt"]
    )
    assert sorted(latest_df.collect()) == [(1, "hr", 80, 9), (1, "ph", 7.4, 2)]
