"""Task-local nearest-centroid search using distances to fixed pivots (LAESA; Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a vector's and a centroid's distances to any pivot is a lower
bound on their distance. Exact integer distances are computed only for centroids that this bound doesn't prune.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The pivot table is float32. To allow for rounding, bounds are lowered by this fraction of the underlying distances.
_ROUNDING_TOLERANCE = 1e-6


class CentroidAssignment(NamedTuple):
    """Each vector's centroid index and squared distance, plus the total number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: int


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal: each is the vector farthest from those already selected."""
    pivot_indices = []
    min_distances = squared_distances(sample, sample[0])
    for _ in range(min(n_pivots, len(sample))):
        pivot_indices.append(min_distances.argmax())
        distances = squared_distances(sample, sample[pivot_indices[-1]])
        min_distances = (
            np.minimum(min_distances, distances)
            if len(pivot_indices) > 1
            else distances
        )
    return sample[pivot_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.column_stack([squared_distances(vectors, pivot) for pivot in pivots])
    ).astype(np.float32)


def nearest_centroids(
    vectors: np.ndarray,
    distance_table: np.ndarray,
    centroids: np.ndarray,
    pivots: np.ndarray,
) -> CentroidAssignment:
    """Assign each vector to its nearest centroid, breaking ties by the smaller centroid index.

    The centroid with the smallest lower bound is evaluated first, then all whose bound doesn't exceed
    the best distance so far. ``distance_table`` holds the vectors' ``pivot_distances``.
    """
    bounds = _lower_bounds(distance_table, pivot_distances(centroids, pivots))
    initial_ids = bounds.argmin(axis=0)
    cluster_ids = initial_ids.copy()
    min_distances = squared_distances(vectors, centroids[initial_ids])
    n_computed = len(vectors)
    for centroid_id, (centroid, bound) in enumerate(zip(centroids, bounds)):
        rows = np.flatnonzero(
            (bound <= np.sqrt(min_distances)) & (initial_ids != centroid_id)
        )
        distances = squared_distances(vectors[rows], centroid)
        is_better = (distances < min_distances[rows]) | (
            (distances == min_distances[rows]) & (centroid_id < cluster_ids[rows])
        )
        cluster_ids[rows[is_better]], min_distances[rows[is_better]] = (
            centroid_id,
            distances[is_better],
        )
        n_computed += len(rows)
    return CentroidAssignment(cluster_ids.astype(np.int32), min_distances, n_computed)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def _lower_bounds(vector_table: np.ndarray, centroid_table: np.ndarray) -> np.ndarray:
    """Return a distance lower bound per (centroid, vector): the largest difference in their distances to a pivot."""
    bounds = np.zeros((len(centroid_table), len(vector_table)), np.float32)
    for vector_distances, centroid_distances in zip(
        np.ascontiguousarray(vector_table.T), centroid_table.T
    ):
        np.maximum(
            bounds, np.abs(vector_distances - centroid_distances[:, None]), out=bounds
        )
    return bounds - _ROUNDING_TOLERANCE * (
        vector_table.max(axis=1) + centroid_table.max(axis=1, keepdims=True)
    )
