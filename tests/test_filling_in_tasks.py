"""Test that KNN imputation runs inside the neighbour search tasks and matches the values from `gap_fills`."""

import numpy as np
import pytest

from tests.test_neighbours import as_vectors, make_edge_case_points
from wardline.operators.impute import NearestImputer


@pytest.mark.parametrize("probes", [0, 400])
def test_rows_are_imputed_without_join(spark, any_limits, probes):
    imputer = NearestImputer(as_vectors(spark, make_edge_case_points(100, 3))).probed(
        probes
    )
    vectors = as_vectors(spark, make_edge_case_points(40, 2)).map(
        lambda df: df.selectExpr("-id AS other", "vector", "id")
    )

    imputed_df = imputer.fill(vectors).rows

    assert "Join" not in imputed_df._jdf.queryExecution().optimizedPlan().toString()
    assert imputed_df.columns == ["id", "other", "vector"]
    fill_values = {
        (row.id, row.slot): row.filled for row in imputer.gap_fills(vectors).collect()
    }
    means = list(imputer.means.values())
    expected = [
        (
            key,
            other,
            [
                fill_values.get((key, i), means[i]) if value is None else value
                for i, value in enumerate(vector)
            ],
        )
        for other, vector, key in vectors.rows.collect()
    ]
    assert fill_values and sorted(imputed_df.collect()) == sorted(expected)


def test_imputing_files_returns_only_requested_features_in_one_shuffle(spark):
    donors = as_vectors(
        spark, np.array([[0.0, 1, 10], [0, 2, 20], [0, 6, 60], [50, 7, 70]])
    )
    rows = [
        ("a", 1, [1.0, None, None]),
        ("b", 1, [None, None, None]),
        ("c", None, [0.0, 0.0, 5.0]),
    ]
    file_vectors = donors.map(
        lambda _: spark.createDataFrame(
            rows, "file_path string, id bigint, vector array<double>"
        )
    )

    imputed = NearestImputer(donors).fill(
        file_vectors, "file_path", wanted=donors.features[2:]
    )

    assert (
        imputed.rows._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert imputed.features == donors.features[2:]
    assert sorted(imputed.rows.collect()) == [
        ("a", 1, [30]),
        ("b", 1, [40]),
        ("c", None, [5]),
    ]
