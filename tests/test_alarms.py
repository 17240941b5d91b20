"""Test threshold selection against a brute-force search, and alarm episodes against hand-computed values."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import roc_auc
from tests.made_up import make_hours_df
from wardline.cli import main
from wardline.operators.features import features_at_every_hour
from wardline.operators.stays import Stays
from wardline.plans.alarms import choose_thresholds, summarize_alarms
from wardline.queries.saved_models import score_held_out_patients
from wardline.queries.scoring import choose_alarm_thresholds


def reference_alarm_outcomes(scores: pd.DataFrame) -> dict[tuple[str, str], tuple]:
    def compute_metrics(rows: pd.DataFrame, cutoff: float) -> tuple:
        pairs = list(zip(rows.probability >= cutoff, rows.label))
        tp, fp, fn, tn = map(pairs.count, [(1, 1), (1, 0), (0, 1), (0, 0)])
        return tp, fp, fn, tn, 2 * tp / (2 * tp + fp + fn) if tp else 0

    expected = {}
    for (name, dataset), rows in scores.query("dataset in ('val', 'test')").groupby(
        ["model_name", "dataset"]
    ):
        val = scores[(scores.model_name == name) & (scores.dataset == "val")]
        threshold = (
            max(val.probability, key=lambda p: (compute_metrics(val, p)[-1], p))
            if val.label.any()
            else 0.5
        )
        ranking_metrics = (None, None)
        if rows.label.nunique() == 2:
            precisions = [
                rows.label[rows.probability >= p].mean()
                for p in rows.probability[rows.label == 1]
            ]
            ranking_metrics = roc_auc(
                rows.label.to_numpy(), rows.probability.to_numpy()
            ), np.mean(precisions)
        expected[name, dataset] = pytest.approx(
            (threshold, *compute_metrics(rows, threshold), *ranking_metrics)
        )
    return expected


def test_thresholds_with_ties_and_missing_classes(spark, tmp_path, any_limits):
    rng = np.random.default_rng(0)
    probs = rng.random(900).round(3) ** 2
    datasets = rng.choice(["val", "test", "train", "Val"], 900).tolist()
    rows = [
        ("fine", *row)
        for row in zip(datasets, (rng.random(900) < probs).tolist(), probs.tolist())
    ]
    rows += [
        ("coarse", dataset, label, round(prob, 1)) for _, dataset, label, prob in rows
    ]
    rows += [
        ("tied", "val", label, prob)
        for label, prob in [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (0, 0.0)]
    ]
    rows += [
        ("blind", "val", 0, 0.7),
        ("blind", "test", 1, 0.5),
        *(("unseen", "test", label, 0.2) for label in (0, 1)),
    ]
    scores = pd.DataFrame(
        rows, columns=["model_name", "dataset", "label", "probability"]
    ).astype({"label": "int32"})

    actual = {
        row[:2]: row[2:]
        for row in choose_thresholds(
            spark.createDataFrame(scores), str(tmp_path)
        ).collect()
    }

    assert actual == reference_alarm_outcomes(scores)
    saved_thresholds = (
        pd.read_parquet(tmp_path / "thresholds").set_index("model_name").threshold
    )
    assert saved_thresholds[["tied", "blind", "unseen"]].tolist() == [0.9, 0.5, 0.5]
    curve = (
        pd.read_parquet(tmp_path / "curves")
        .query("model_name == 'tied'")
        .sort_values("probability")
    )
    np.testing.assert_allclose(curve.recall, [1, 1, 0.5, 0.5, 0.5])
    np.testing.assert_allclose(curve.false_alarm_rate, [1, 2 / 3, 2 / 3, 1 / 3, 0])


def test_saved_model_thresholds_match_reference(spark, awkward_dir):
    actual = {
        row[:2]: row[2:]
        for row in choose_alarm_thresholds(spark, awkward_dir).collect()
    }
    assert len(actual) == 8 and actual == reference_alarm_outcomes(
        score_held_out_patients(spark, awkward_dir).toPandas()
    )


def test_alarm_episodes_span_missing_hours(spark):
    probs_by_stay = {
        1: {1: 0.9, 2: 0.5, 4: 0.6, 9: 0.7},
        2: {1: 0.8, 2: 0.1},
        3: {5: 0.8},
        4: {1: 0.9},
    }
    scores = [
        (stay_id, hour, prob)
        for stay_id, probs in probs_by_stay.items()
        for hour, prob in probs.items()
    ]
    anchors = [(1, 1, 9), (2, 1, 2), (3, 0, 5), (4, 1, 30), (5, 1, 3)]

    summary_df = summarize_alarms(
        spark.createDataFrame(scores, "id long, iculos int, probability double"),
        spark.createDataFrame(anchors, "id long, label int, max_iculos int"),
    )

    assert [row[3:] for row in sorted(summary_df.collect())] == [
        (4, 3, 2, 0.9, 1, 5),
        (2, 1, 1, 0.8, 1, None),
        (1, 1, 1, 0.8, 5, None),
        (1, 1, 1, 0.9, 1, None),
        (0, 0, 0, None, None, None),
    ]


def test_null_gender_row_contributes_only_its_hour_and_lab_counts(spark):
    rows = [
        {"iculos": 1, "hr": 70},
        {"iculos": 4, "hr": 200, "lactate": 3, "gender": None},
    ]
    rows += [
        {"iculos": 12, "gender": None},
        {"iculos": 20, "hr": 90, "sepsislabel": 1},
        {"iculos": 21, "hr": 300},
    ]

    features_df = features_at_every_hour(
        Stays.of(make_hours_df(spark, [{"id": 1, **row} for row in rows]))
    )

    actual = sorted(
        features_df.select(
            "iculos", "hr__max", "lactate__mean", "freq_lactate"
        ).collect()
    )
    assert actual == [(1, 70, None, 0), (4, 70, None, 0.25), (20, 90, None, 0.05)]


def test_backtest_writes_scores_and_applies_threshold(spark, awkward_dir, tmp_path):
    main(["backtest", awkward_dir, str(tmp_path), "--name=forest", "--threshold=0.2"])
    scores, alarms = (
        pd.read_parquet(tmp_path / name) for name in ("hourly_scores", "alarms")
    )
    assert (alarms.scored_hours.sum(), alarms.alarm_hours.sum()) == (
        len(scores),
        (scores.probability > 0.2).sum(),
    )
