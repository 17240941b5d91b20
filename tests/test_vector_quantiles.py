"""Tests that the quantiles used for tree binning are exact and need one shuffle regardless of input size."""

import numpy as np
import pytest
from pyspark.sql.functions import col, percentile

from tests.measuring import count_tasks_by_stage
from tests.test_neighbours import as_vectors
from wardline.functions.histograms import BINS, BoostingParams
from wardline.models.boosting import Booster
from wardline.operators.vector_quantiles import vector_quantiles
from wardline.settings import COUNTED_VALUES

QUANTILE_LEVELS = np.arange(BINS) / (BINS - 1)


def mixed_points(n_rows: int) -> np.ndarray:
    """Return a matrix with four columns: continuous, low-cardinality, constant, and zero with rare infinities."""
    rng = np.random.default_rng(0)
    sparse_inf = np.where(np.arange(n_rows) % 50 == 1, np.inf, 0)
    return np.column_stack(
        [
            rng.normal(size=n_rows),
            rng.integers(4, size=n_rows),
            np.full(n_rows, 0.1),
            sparse_inf,
        ]
    )


@pytest.mark.parametrize("n_rows", [1, 2, 500])
def test_quantiles_match_spark_percentile(spark, any_limits, n_rows):
    vectors = as_vectors(spark, mixed_points(n_rows))
    expected = vectors.rows.select(
        *(percentile(col("vector")[i], QUANTILE_LEVELS.tolist()) for i in range(4))
    ).first()
    np.testing.assert_array_equal(
        vector_quantiles(vectors, QUANTILE_LEVELS), list(expected)
    )


def test_binning_adds_no_stages_above_per_task_value_limit(spark):
    vectors = as_vectors(spark, mixed_points(500))

    def count_stages(limit: int) -> int:
        return len(
            count_tasks_by_stage(
                spark,
                lambda: Booster.for_rows(vectors, BoostingParams()),
                {COUNTED_VALUES.key: limit},
            )
        )

    assert count_stages(1_000) <= count_stages(1_000_000)
