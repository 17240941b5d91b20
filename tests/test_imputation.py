"""Test mean, KNN and regression imputation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from tests.made_up import make_hours_df
from wardline.operators.impute import (
    NearestImputer,
    fill_empty_columns,
    fill_with_means,
    fit_means,
)
from wardline.operators.panel import truncate_and_align
from wardline.operators.sequences import (
    INPUTS_WITH_GAPS,
    InputChoice,
    build_imputed_inputs,
)
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.queries.imputation import impute_iterative_per_patient
from wardline.queries.inputs import load_hours_and_sets
from wardline.schema import PanelSpec

SERIES = PanelSpec("id", ("t",))


def test_mean_imputation_fills_all_nulls_or_only_empty_columns(spark):
    readings = [(1, 1, 80), (1, 2, None), (2, 1, None), (2, 2, None)]
    hours = make_hours_df(
        spark,
        [
            {"id": patient_id, "iculos": hour, "hr": hr}
            for patient_id, hour, hr in readings
        ],
    )
    means = {"hr": 84.0, "sbp": None}

    def collect_sorted(df) -> list:
        return df.orderBy("row_id").select("hr", "sbp", "n_filled").collect()

    assert collect_sorted(fill_with_means(hours, means)) == [
        (80, None, 0),
        *[(84, None, 1)] * 3,
    ]
    empty_filled_df = fill_empty_columns(Stays.of(hours), means).rows()
    assert collect_sorted(empty_filled_df) == [
        (80, None, 0),
        (None, None, 0),
        *[(84, None, 1)] * 2,
    ]


def test_knn_imputer_before_and_after_save_and_load(spark, tmp_path):
    def make_vectors(rows: list[tuple]) -> FeatureVectors:
        df = spark.createDataFrame(rows, "id long, a int, b int, c int, unseen int")
        return FeatureVectors.of(df, df.columns[1:])

    donors = [
        (1, 1, 1, 10, None),
        (2, 2, 2, None, None),
        (3, 3, None, 30, None),
        (4, 4, 4, 40, None),
        (5, 9, 9, 90, None),
    ]
    imputer = NearestImputer(make_vectors(donors))
    imputer.save(str(tmp_path / "imputer"))
    for fitted in (imputer, NearestImputer.load(spark, str(tmp_path / "imputer"))):
        imputed = dict(
            fitted.fill(
                make_vectors([(1, 2, 2, None, None), (2, None, None, None, None)])
            ).rows.collect()
        )
        # Row 1's nearest donor is also missing the value. Row 2 is all null, so its distances are undefined.
        assert imputed == {
            1: pytest.approx([2, 2, 80 / 3, None]),
            2: pytest.approx([3.8, 4, 42.5, None]),
        }


def reference_bayesian_ridge(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit Bayesian ridge regression using explicit matrix inverses and return predictions for ``x_test``."""
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    noise_precision = 1 / y.var()
    weight_precision = 1.0
    for _ in range(300):
        covariance = np.linalg.inv(
            weight_precision * np.eye(x.shape[1])
            + noise_precision * x_centred.T @ x_centred
        )
        weights = noise_precision * covariance @ x_centred.T @ y_centred
        effective_dof = x.shape[1] - weight_precision * covariance.trace()
        weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y_centred - x_centred @ weights) ** 2).sum() + 2e-6
        )
    return (x_test - x.mean(axis=0)) @ weights + y.mean()


def test_regression_preserves_observed_values_and_imputes_all_nulls(
    spark, awkward_dir, any_limits
):
    hours, sets = load_hours_and_sets(spark, awkward_dir)
    columns = list(INPUTS_WITH_GAPS)
    imputed = (
        impute_iterative_per_patient(spark, awkward_dir).toPandas().set_index("row_id")
    )
    source = hours.toPandas().set_index("row_id").loc[imputed.index]
    assert np.isfinite(imputed[columns]).all(axis=None)
    assert ((imputed[columns] == source[columns]) | source[columns].isna()).all(
        axis=None
    )
    assert (imputed.n_filled == source[columns].isna().sum(axis=1)).all()
    assert imputed[imputed.id == 78].hr.tolist() == pytest.approx(
        [fit_means(hours, sets, ["hr"])["hr"]] * 3
    )


def test_regression_outperforms_training_mean_on_masked_values(spark, data_root):
    hours, sets = load_hours_and_sets(spark, str(data_root / "sf0.01"))
    means = fit_means(hours, sets, INPUTS_WITH_GAPS)
    is_masked = pmod(xxhash64("row_id"), 10) == 0
    masked_df = hours.withColumns(
        {"truth": when(is_masked, col("hr")), "hr": when(~is_masked, col("hr"))}
    )
    imputed_df = build_imputed_inputs(
        truncate_and_align(Stays.of(masked_df)),
        means,
        InputChoice(filling="regression"),
        keep=["truth"],
    )
    held_out = imputed_df.select("hr", "truth").dropna().toPandas()
    assert ((held_out.hr - held_out.truth) ** 2).mean() < (
        (means["hr"] - held_out.truth) ** 2
    ).mean() / 2
