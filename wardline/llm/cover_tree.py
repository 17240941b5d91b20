"""Cover trees over normalized vectors, with a dual-tree traversal that runs inside a single task.

Distances are between unit vectors, so a minimum cosine similarity corresponds to a maximum distance. A node's
children form an epsilon-net of its points at half its radius: they include its centre, cover the other points,
and are more than epsilon apart (Beygelzimer, Kakade and Langford, 2006). A node pair is pruned if its covering
radii rule out every link, and *settled* (accepted in bulk) if they put every vector pair within that maximum.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from wardline.llm.batches import concat_ranges
from wardline.llm.components import local_connected_components

# Maximum rounding error of distances computed from dot products. Every bound is relaxed by this amount.
ROUNDING_TOLERANCE = 2e-6
# Points within this radius are too close together to separate with further levels.
MIN_RADIUS = 1e-5

_BATCH_SIZE = 384
# Rounding error bounds: per component in the float32 prefilter, and per cosine in float64.
_SCREEN_ERROR, _COSINE_ERROR = 4e-6, 1e-11


def cosine_to_distance(least_cosine: float) -> float:
    return math.sqrt(2 - 2 * least_cosine)


def directions(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(left_points: np.ndarray, right_points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left_points @ right_points.T), 0))


def next_level_radius(radius: float) -> float:
    """Return the next level's radius: the largest power of two below ``radius - ROUNDING_TOLERANCE``."""
    return 2.0 ** (math.ceil(math.log2(radius - ROUNDING_TOLERANCE)) - 1)


def greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's covering centre. A point is a centre if no earlier centre is within ``radius``."""
    least_cosine = 1 - radius * radius / 2
    assignments = np.zeros(len(points), np.intp)
    centres = np.zeros(1, np.intp)
    for start in range(1, len(points), _BATCH_SIZE):
        rows = np.arange(start, min(start + _BATCH_SIZE, len(points)))
        cosines = points[rows] @ points[centres].T
        nearest = cosines.argmax(axis=1)
        assignments[rows] = centres[nearest]
        rows = rows[cosines[np.arange(len(rows)), nearest] < least_cosine]

        assignments[rows] = rows
        covers = np.triu(points[rows] @ points[rows].T >= least_cosine, 1)
        for i in np.flatnonzero(covers.any(axis=1)):
            if assignments[rows[i]] == rows[i]:
                assignments[rows[covers[i] & (assignments[rows] == rows)]] = rows[i]
        centres = np.append(centres, rows[assignments[rows] == rows])
    return assignments


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree rooted at node 0. A node spans ``size`` vectors from ``start``; the first is its centre.

    ``radius`` is the distance from the centre to the farthest of them. Levels where a node doesn't split are omitted.
    """

    items: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, items: np.ndarray, vectors: np.ndarray) -> CoverTree:
        points = directions(vectors)
        order = np.arange(len(items))
        spans, nodes = [(0, len(items))], []
        for start, size in spans:
            if size == 1:
                nodes.append((0.0, 0, 0))
                continue
            members = order[start : start + size]
            radius = distances(points[members], points[members[:1]]).max()
            assignments = (
                greedy_net(points[members], next_level_radius(radius))
                if radius > MIN_RADIUS
                else np.arange(size)
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
            sizes = np.unique(assignments, return_counts=True)[1]
            # Keep leaves contiguous, so most prefilter batches of a high-fanout node contain only leaves.
            size_order = np.argsort(sizes, kind="stable")
            nodes.append((radius, len(spans), len(sizes)))
            spans.extend(
                zip(
                    (start + np.cumsum(sizes) - sizes)[size_order].tolist(),
                    sizes[size_order].tolist(),
                )
            )
        radius, first_child, n_children = zip(*nodes)
        start, size, first_child, n_children = np.array(
            [*zip(*spans), first_child, n_children], np.int32
        )
        return cls(
            items[order],
            vectors[order],
            start,
            size,
            np.array(radius),
            first_child,
            n_children,
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(content)))


class _TraversalState:
    """Traversal state for one tree. ``credit`` counts, per node, the other tree's vectors that link to all of its vectors."""

    def __init__(self, tree: CoverTree, max_distance: float, offset: int) -> None:
        self.tree, self.place = tree, offset + tree.start
        self.points = directions(tree.vectors)[tree.start]
        self.credit = np.zeros(len(tree.start), np.int64)
        # Augment the centres so two nodes' dot product is ((sum of radii + max_distance)^2 - distance^2) / 2.
        padded_radius = tree.radius + max_distance / 2 + ROUNDING_TOLERANCE
        bias = (padded_radius * padded_radius - 1) / 2
        ones = np.ones(len(padded_radius))
        self.terms = np.column_stack(
            [self.points, padded_radius, *((ones, bias) if offset else (bias, ones))]
        ).astype(np.float32)

    def vectors(self, nodes: np.ndarray) -> np.ndarray:
        return self.tree.vectors[self.tree.start[nodes]]

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.tree.n_children[nodes]
        return concat_ranges(self.tree.first_child[nodes], counts), counts

    def per_vector(self, node_values: np.ndarray, skip: int = 0) -> np.ndarray:
        """For each vector, sum the values of the nodes that contain it, excluding each node's first ``skip`` vectors."""
        deltas = np.zeros(len(self.tree.items) + 1, np.int64)
        np.add.at(deltas, self.tree.start + skip, node_values)
        np.add.at(deltas, self.tree.start + self.tree.size, -node_values)
        return np.cumsum(deltas[:-1])


class DualTraversal:
    """Similarity join of two trees that links vectors with cosine at least ``least_cosine``, aggregated per vector.

    Results list the left tree's vectors, then the right's. ``n_links`` counts a vector's links to the other tree, and
    ``component`` is the smallest index in its connected component. ``n_screened`` counts the node pairs examined.
    """

    def __init__(self, left: CoverTree, right: CoverTree, least_cosine: float) -> None:
        self._least_cosine = least_cosine
        self._reach = cosine_to_distance(least_cosine)
        self._left, self._right = states = _TraversalState(
            left, self._reach, 0
        ), _TraversalState(right, self._reach, len(left.items))
        self.component = np.arange(len(left.items) + len(right.items))
        self.n_screened = 0

        root = np.zeros(1, np.intp)
        self._waiting = [(root, root, np.ones((1, 1), bool))]
        while self._waiting:
            left_ids, right_ids, candidates = self._waiting.pop()
            for rows, columns in product(
                _batch_slices(len(left_ids)), _batch_slices(len(right_ids))
            ):
                self._visit(
                    left_ids[rows], right_ids[columns], candidates[rows, columns]
                )

        self.n_links = np.concatenate(
            [state.per_vector(state.credit) for state in states]
        )
        # All vectors of a settled node share a neighbour, so connect each one to its predecessor.
        chained = np.flatnonzero(
            np.concatenate(
                [state.per_vector(np.sign(state.credit), skip=1) for state in states]
            )
        )
        self._connect(chained, chained - 1)

    def _visit(
        self, left_ids: np.ndarray, right_ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Prune or settle each candidate node pair, or else expand the node with the larger radius."""
        left, right = self._left, self._right
        if not candidates.any():
            return
        self.n_screened += candidates.size
        in_range = candidates & (
            left.terms[left_ids] @ right.terms[right_ids].T
            >= -_SCREEN_ERROR * left.terms.shape[1]
        )
        if not in_range.any():
            return

        left_ids, right_ids, in_range = _compact_pairs(left_ids, right_ids, in_range)
        radii = left.tree.radius[left_ids, None], right.tree.radius[right_ids]
        has_children = (
            left.tree.size[left_ids, None] > 1,
            right.tree.size[right_ids] > 1,
        )
        in_range &= ~self._settle(
            left_ids,
            right_ids,
            in_range & (radii[0] <= self._reach) & (radii[1] <= self._reach),
        )

        expand_left = np.where(has_children[0], radii[0], -2) >= np.where(
            has_children[1], radii[1], -1
        )
        if (pair_mask := in_range & expand_left).any():
            parents, neighbours, pair_mask = _compact_pairs(
                left_ids, right_ids, pair_mask
            )
            children, counts = left.children(parents)
            self._waiting.append(
                (children, neighbours, pair_mask.repeat(counts, axis=0))
            )
        if (pair_mask := in_range & ~expand_left & has_children[1]).any():
            neighbours, parents, pair_mask = _compact_pairs(
                left_ids, right_ids, pair_mask
            )
            children, counts = right.children(parents)
            self._waiting.append(
                (neighbours, children, pair_mask.repeat(counts, axis=1))
            )

    def _settle(
        self, left_ids: np.ndarray, right_ids: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Record the node pairs in which every vector pair links, and return them as a mask."""
        left, right = self._left, self._right
        if not candidates.any():
            return candidates
        cosines = left.points[left_ids] @ right.points[right_ids].T
        slack = (
            self._reach
            - 3 * ROUNDING_TOLERANCE
            - left.tree.radius[left_ids, None]
            - right.tree.radius[right_ids]
        )
        leaf_pairs = (
            candidates
            & (left.tree.size[left_ids, None] == 1)
            & (right.tree.size[right_ids] == 1)
        )

        # Rounding in a matrix product depends on the shapes, so recompute borderline pairs individually.
        rows, columns = np.nonzero(
            leaf_pairs & (np.abs(cosines - self._least_cosine) < _COSINE_ERROR)
        )
        cosines[rows, columns] = _cosine_similarities(
            left.vectors(left_ids[rows]), right.vectors(right_ids[columns])
        )
        linked = leaf_pairs & (cosines >= self._least_cosine) | candidates & (
            slack > 0
        ) & (2 - 2 * cosines < slack * slack)

        left.credit[left_ids] += linked @ right.tree.size[right_ids]
        right.credit[right_ids] += left.tree.size[left_ids] @ linked
        left_ids = left.place[left_ids]
        right_ids = right.place[right_ids]
        rows, columns = np.nonzero(
            linked & (self.component[left_ids, None] != self.component[right_ids])
        )
        self._connect(left_ids[rows], right_ids[columns])
        return linked

    def _connect(self, src: np.ndarray, dst: np.ndarray) -> None:
        if len(src):
            merged = local_connected_components(
                self.component[src], self.component[dst]
            )
            label_map = np.arange(len(self.component))
            label_map[merged["item"].to_numpy()] = merged["component"].to_numpy()
            self.component = label_map[self.component]


def _batch_slices(size: int) -> list[slice]:
    return [slice(start, start + _BATCH_SIZE) for start in range(0, size, _BATCH_SIZE)]


def _compact_pairs(
    left_ids: np.ndarray, right_ids: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = pair_mask.any(axis=1)
    columns = pair_mask.any(axis=0)
    return left_ids[rows], right_ids[columns], pair_mask[rows].compress(columns, axis=1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact, so squaring can't overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
