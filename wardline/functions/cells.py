"""Partitions feature space into cells so that a nearest-neighbour search can prune distant ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# A cell's lower bound uses only the few features on which it is farthest from a sample of the queries.
_BOUNDING_FEATURES, _TRIED_QUERIES = 10, 32


@dataclass(frozen=True)
class KDTree:
    """A k-d tree (Bentley, 1975) whose nodes have a third child for missing values.

    A cell's ID is the index of its leaf node. The children of a node have consecutive indices.
    """

    feature: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Split at medians until each cell has at most ``leaf_size`` points or can't be split."""
        node_rows = [np.arange(len(points))]
        nodes = []
        for rows in node_rows:
            split = _choose_split(points[rows]) if len(rows) > leaf_size else None
            if split is None:
                nodes.append((-1, 0.0, -1))
                continue
            feature, threshold = split
            nodes.append((feature, threshold, len(node_rows)))
            branch = _child_index(points[rows, feature], threshold)
            node_rows.extend(rows[branch == child] for child in range(3))
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        cells = np.zeros(len(points), np.int32)
        while len(active := np.flatnonzero(self.feature[cells] >= 0)):
            nodes = cells[active]
            cells[active] = self.first_child[nodes] + _child_index(
                points[active, self.feature[nodes]], self.threshold[nodes]
            )
        return cells


def _child_index(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(values), 2, values > threshold)


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the feature with the largest spread and its threshold, heavily penalizing missing values."""
    present = ~np.isnan(points)
    counts = np.maximum(present.sum(axis=0), 1)
    spread = (
        np.nansum(np.abs(points - np.nansum(points, axis=0) / counts), axis=0) / counts
    )
    varies = np.fmin.reduce(points) < np.fmax.reduce(points)
    if not varies.any():
        return None
    feature = int(np.argmax(np.where(varies, spread * present.mean(axis=0) ** 8, -1)))
    values = points[present[:, feature], feature]
    return feature, float(min(np.median(values), values[values < values.max()].max()))


def distance_lower_bounds(
    queries: np.ndarray, boxes: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    """Yield, for each cell, a lower bound on every query's mean squared difference from its points.

    Each bounding box holds a cell's per-feature minimum and maximum; the minimum is NaN if any value is missing.
    """
    by_feature = np.ascontiguousarray(queries.T)
    weight = (1 - 1e-12) / np.maximum((~np.isnan(queries)).sum(axis=1), 1)
    sample = queries[:: 1 + len(queries) // _TRIED_QUERIES]
    for low, high in boxes:
        separation = np.square(np.fmax(np.maximum(low - sample, sample - high), 0)).sum(
            axis=0
        )
        features = np.flatnonzero(~np.isnan(low))
        features = features[
            np.argsort(-separation[features], kind="stable")[:_BOUNDING_FEATURES]
        ]
        values = by_feature[features]
        distances = np.fmax(
            np.maximum(low[features, None] - values, values - high[features, None]),
            0,
            out=values,
        )
        yield np.einsum("ij,ij->j", distances, distances) * weight


def choose_initial_cells(
    queries: np.ndarray,
    boxes: Sequence[tuple[np.ndarray, np.ndarray]],
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the index of each query's nearest cell among those large enough to give a tight search radius."""
    large_cells = np.flatnonzero(sizes >= sizes.mean() / 2)
    best_cells = np.full(len(queries), large_cells[0])
    best_bounds = np.full(len(queries), np.inf)
    for index, bounds in zip(
        large_cells,
        distance_lower_bounds(queries, (boxes[index] for index in large_cells)),
    ):
        best_cells[bounds < best_bounds], best_bounds = index, np.fmin(
            bounds, best_bounds
        )
    return best_cells
