"""Test RNN scoring and metrics against a step-by-step reference, and gradients against finite differences."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from tests.made_up import POOLED_ID
from tests.plain_network import ReferenceNetwork
from wardline.models.network import Architecture, PackedBatch, NetworkPass
from wardline.queries.scoring import (
    saved_model_metrics,
    score_sequences_bilstm,
    score_sequences_gru,
)
from wardline.queries.scoring_sql import SCORE_SAVED_TREES
from wardline.queries.sequences_sql import PATIENT_SEQUENCES
from wardline.settings import CHUNK_STEPS, COUNTED_VALUES


@pytest.fixture(scope="module")
def plain_scores(awkward_dir) -> dict[str, pd.DataFrame]:
    sequences = (
        run_sql(PATIENT_SEQUENCES, awkward_dir)
        .to_pandas()
        .sort_values("id", ignore_index=True)
    )
    scores = {}
    for name in ("gru", "bilstm"):
        probability = sequences.inputs.map(
            ReferenceNetwork(awkward_dir, name).probability
        )
        predicted = (probability > 0.5).astype("int32")
        scores[name] = sequences[["id", "label", "n_steps"]].assign(
            probability=probability, predicted=predicted
        )
    return scores


@pytest.mark.parametrize(
    ("name", "query"),
    [("gru", score_sequences_gru), ("bilstm", score_sequences_bilstm)],
)
def test_saved_network_scores_match_reference(
    spark, awkward_dir, plain_scores, any_limits, name, query
):
    scores = query(spark, awkward_dir).toPandas().sort_values("id", ignore_index=True)
    assert scores.set_index("id").n_steps[POOLED_ID] > 300
    pd.testing.assert_frame_equal(scores, plain_scores[name], rtol=1e-9, atol=0)


def test_saved_model_metrics_match_reference(spark, awkward_dir, plain_scores):
    network_scores = [
        scores.assign(model_name=name) for name, scores in plain_scores.items()
    ]
    held_out = pd.read_parquet(f"{awkward_dir}/patient_sets.parquet").query(
        "dataset in ('val', 'test')"
    )
    scores = pd.concat(
        [run_sql(SCORE_SAVED_TREES, awkward_dir).to_pandas(), *network_scores]
    ).merge(held_out)
    expected = {
        key: tuple(
            list(zip(group.predicted, group.label)).count(pair)
            for pair in [(1, 1), (1, 0), (0, 1), (0, 0)]
        )
        for key, group in scores.groupby(["model_name", "dataset"])
    }
    assert {
        row[:2]: row[2:6] for row in saved_model_metrics(spark, awkward_dir).collect()
    } == expected


@pytest.mark.parametrize("cell", ["GRU", "LSTM"])
@pytest.mark.parametrize("directions", [1, 2])
def test_gradient_matches_finite_differences(cell, directions):
    rng = np.random.default_rng(0)
    architecture = Architecture(cell, 3, 2, 2, directions)
    lengths = np.array([2, 5, 1, 5])
    labels = np.array([1, 0, 0, 1])
    batch = PackedBatch(rng.normal(size=(13, 3)), np.cumsum(lengths) - lengths, lengths)
    weights = rng.normal(size=architecture.size)
    initial_states = rng.normal(size=(4, *architecture.state_shape))

    def forward(params: np.ndarray) -> NetworkPass:
        return NetworkPass(
            architecture,
            params,
            batch,
            initial_states,
            dropout=0.3,
            random=np.random.default_rng(1),
        )

    def loss(params: np.ndarray) -> float:
        return np.logaddexp(0, forward(params).margin * (1 - 2 * labels)).sum()

    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in np.eye(architecture.size) * 1e-6
    ]
    np.testing.assert_allclose(
        forward(weights).backward(labels)[0], numerical_gradient, atol=1e-8
    )
