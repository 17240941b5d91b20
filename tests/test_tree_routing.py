"""Tests for vectorized boosted tree traversal against a row-by-row reference."""

import numpy as np
import pytest

from wardline.functions.histograms import BINS, BoostingParams, Ensemble


@pytest.mark.parametrize(
    ("depth", "n_rows", "n_bytes"),
    [(1, 50, 1), (6, 50, 1), (6, 9_000, 1), (8, 3_000, 2)],
)
def test_leaf_indices_match_reference_and_use_smallest_dtype(depth, n_rows, n_bytes):
    rng = np.random.default_rng(0)
    bins = rng.integers(BINS, size=(n_rows, 5), dtype=np.uint8)
    labels = rng.integers(2, size=n_rows)
    (model,) = Ensemble.fit_together(
        [(bins, labels)], BoostingParams(n_trees=3, depth=depth)
    )

    def find_leaf(tree: np.ndarray, row: np.ndarray, index: int = 0) -> int:
        node = tree[index]
        return (
            find_leaf(
                tree, row, 2 * index + 1 + int(row[node["feature"]] > node["cut"])
            )
            if node["splits"]
            else index
        )

    leaf_indices = model.reached(bins)
    assert leaf_indices.tolist() == [
        [find_leaf(tree, row) for row in bins] for tree in model.nodes
    ]
    assert leaf_indices.itemsize == n_bytes and model.reached(bins[:0]).shape == (3, 0)
