"""Tests for jobs that read upstream outputs: bundles, prepared tables, input settings and feature selections."""

import shutil

import numpy as np
import pytest

from tests.comparing import assert_same_rows, roc_auc
from tests.made_up import make_hours_df
from wardline.models.trees import feature_lists
from wardline.operators.features import panel_features, stay_features
from wardline.operators.panel import truncate_and_align
from wardline.operators.sequences import InputChoice
from wardline.operators.stays import Stays
from wardline.plans.loading import prepare_from_files
from wardline.plans.prepared import table_paths, train_on_panels, train_on_sequences
from wardline.plans.tabular import Patients
from wardline.queries.imputation import impute_iterative_per_patient
from wardline.queries.inputs import load_hours_and_sets, load_stays
from wardline.queries.sequences import sequence_features_with_windows
from wardline.queries.training import (
    score_files_with_new_model,
    train_from_files,
    train_on_selection_round,
    train_with_approximate_searches,
)
from wardline.schema import FILES_SPEC
from wardline.sources.tables import read_table


def test_panel_features_match_stay_features(spark, awkward_dir):
    stays = load_stays(spark, awkward_dir)
    assert_same_rows(
        panel_features(Stays.of(truncate_and_align(stays).rows())), stay_features(stays)
    )


def test_stays_with_same_id_aggregate_to_one_patient(spark):
    rows = [
        {"id": 1, "iculos": 3, "sepsislabel": 1, "hr": 100},
        {"id": 1, "iculos": 1, "hr": 999, "lactate": 2},
    ]
    hours_df = make_hours_df(spark, [*rows, {"id": 1, "iculos": 20, "hr": 60}])
    files_df = hours_df.selectExpr("*", "row_id = 0 AS file_path", "row_id AS line_no")
    features_df = panel_features(
        Stays.of(truncate_and_align(Stays.bounded(files_df, FILES_SPEC)).rows())
    )
    assert features_df.select(
        "label", "max_iculos", "hr__median", "freq_lactate"
    ).collect() == [(1, 20, 80, 0.05)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"plain": ["sepsislabel"]},
        {"counted": ["age"]},
        {"rated": ["ph", "ph"]},
        {"filling": "zero"},
    ],
)
def test_rejects_invalid_input_settings(wrong):
    with pytest.raises(ValueError):
        InputChoice(**wrong)


@pytest.mark.parametrize(
    ("query", "size"),
    [(train_from_files, "sf0.1"), (score_files_with_new_model, "sf0.01")],
)
def test_models_meet_auc_threshold_on_held_out_files(spark, data_root, query, size):
    scores = query(spark, str(data_root / size)).where("label IS NOT NULL").toPandas()
    held_out = scores[scores.dataset != "train"] if "dataset" in scores else scores
    assert scores.file_path.is_unique
    assert roc_auc(held_out.label.to_numpy(), held_out.probability.to_numpy()) >= 0.7


def held_out_auc(scores) -> float:
    held_out = scores[scores.dataset != "train"]
    return roc_auc(held_out.label.to_numpy(), held_out.probability.to_numpy())


def test_models_from_saved_feature_lists_use_imputed_inputs_and_meet_auc_threshold(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    features_by_model = feature_lists(read_table(spark, data_dir, "model_features"))
    imputed_pdf = (
        Patients.of(*load_hours_and_sets(spark, data_dir))
        .filled("val")
        .flat()
        .toPandas()
        .set_index("id")
    )

    results = dict(
        list(
            train_on_selection_round(spark, data_dir)
            .toPandas()
            .groupby(["model_name", "round_no"])
        )
    )

    for (kind, n_features), scores in results.items():
        val = scores[scores.dataset == "val"]
        np.testing.assert_allclose(
            np.stack(val.inputs),
            imputed_pdf.loc[val.id, list(features_by_model[kind][:n_features])],
            atol=1e-12,
        )
    assert (
        len(results) == 3
        and min(
            held_out_auc(results["boosted", 43]), held_out_auc(results["forest", 23])
        )
        >= 0.78
    )


def test_boosted_trees_meet_auc_threshold_with_approximate_search(spark, data_root):
    assert (
        held_out_auc(
            train_with_approximate_searches(spark, str(data_root / "sf0.1")).toPandas()
        )
        >= 0.78
    )
