"""Test that the neighbour search prefilter prunes most candidate pairs without dropping true neighbours."""

import numpy as np
import pytest

from tests.test_neighbours import brute_force_knn, search_in_one_block
from wardline.functions import nearest


@pytest.fixture
def measured(monkeypatch) -> list[int]:
    """Record the number of pairs passed to each ``exact_distances`` call."""
    batch_sizes = []
    original = nearest.exact_distances
    monkeypatch.setattr(
        nearest,
        "exact_distances",
        lambda *args: batch_sizes.append(len(args[1])) or original(*args),
    )
    return batch_sizes


def test_sparse_feature_does_not_widen_search_for_donors_missing_it(measured):
    queries, donors = np.split(np.random.default_rng(0).normal(size=(6_100, 6)), [100])
    queries[:, -2:], donors[30:, -1] = np.nan, np.nan
    assert search_in_one_block(queries, donors, 3, True) == brute_force_knn(
        queries, donors, 3, True
    )
    assert sum(measured) < 60 * len(queries)


def test_prefilter_prunes_pairs_in_widely_separated_clusters(measured):
    points = (
        np.random.default_rng(0).normal(size=(4_100, 4))
        + 1e5 * (np.arange(4_100) % 2)[:, None]
    )
    queries, donors = np.split(points, [100])
    assert search_in_one_block(queries, donors, 3, False) == brute_force_knn(
        queries, donors, 3, False
    )
    assert sum(measured) < 300 * len(queries)


@pytest.mark.parametrize("scale", [1e-25, 1, 1e14, 1e30])
@pytest.mark.parametrize("per_gap", [False, True])
def test_search_is_exact_at_extreme_scales_with_many_missing_values(scale, per_gap):
    rng = np.random.default_rng(1)
    points = scale * rng.standard_t(3, size=(5_060, 7))
    points[rng.random(points.shape) < [0, 0.1, 0.5, 0.7, 0.9, 0.99, 0.9995]] = np.nan
    queries, donors = np.split(points, [60])
    assert search_in_one_block(queries, donors, 3, per_gap) == brute_force_knn(
        queries, donors, 3, per_gap
    )


@pytest.mark.parametrize("share", [0, 0.01, 1])
@pytest.mark.parametrize("shape", [(0, 5), (1, 1), (8, 16), (37, 101)])
def test_sparse_flatnonzero_matches_numpy(shape, share):
    mask = np.random.default_rng(0).random(shape) < share
    np.testing.assert_array_equal(
        nearest._sparse_flatnonzero(mask), np.flatnonzero(mask)
    )
