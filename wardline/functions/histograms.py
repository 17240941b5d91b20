"""Building blocks for second-order gradient boosting (Chen and Guestrin, 2016) on binned rows within a task.

Gradients are quantized to a fixed step, so their sums are exact and don't depend on row order or
partitioning. The same rows therefore always produce the same trees.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64

_QUANTIZATION_STEP = 2.0**-20
_MIN_GAIN = 1e-6
_VALUES_IN_CACHE = 16_384
_TESTS_IN_CACHE = 1 << 19

# A row goes left if its bin for ``feature`` is at most ``cut``. The children of node n are 2n + 1 and 2n + 2.
_NODE_DTYPE = np.dtype(
    [
        ("value", "f8"),
        ("gain", "f8"),
        ("feature", "i4"),
        ("cut", "i2"),
        ("splits", "?"),
    ],
    align=True,
)
# A node's best split, with the gradient and Hessian sums for its left child and for all of its rows.
SPLIT_DTYPE = np.dtype(
    [
        ("score", "f8"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("left", "f8", 2),
        ("total", "f8", 2),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    """``rate`` is the learning rate, ``l2`` the leaf regularization, and ``least_weight`` a leaf's minimum Hessian sum."""

    n_trees: int = 100
    depth: int = 6
    rate: float = 0.3
    l2: float = 1.0
    least_weight: float = 1.0

    @property
    def n_nodes(self) -> int:
        return 2 ** (self.depth + 1) - 1


def log_loss_derivatives(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the quantized gradient and Hessian of the log loss at each row's log-odds."""
    probs = 0.5 * np.tanh(0.5 * margins) + 0.5
    return (
        np.rint(np.stack([probs - labels, probs * (1 - probs)]) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def histograms(
    bins: np.ndarray, grad_hess: np.ndarray, row_nodes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Sum gradients and Hessians by node, feature and bin for the rows in ``nodes``, which must be in ascending order."""
    node_positions = np.full(max(row_nodes.max(initial=0), nodes[-1]) + 1, len(nodes))
    n_features = bins.shape[1]
    node_positions[nodes] = np.arange(len(nodes))
    rows = np.flatnonzero(node_positions.take(row_nodes) < len(nodes))
    # If most rows are selected, scan contiguous columns without copying and sum the other rows into a dummy node.
    full_scan = bins.flags.f_contiguous and 2 * len(rows) > len(row_nodes)
    rows, columns = (
        (np.arange(len(row_nodes)), bins.T)
        if full_scan
        else (rows, bins.take(rows, axis=0).T)
    )
    # Pack the gradient and Hessian into one complex number to accumulate both in a single pass.
    sums = np.zeros((len(nodes) + full_scan) * n_features * BINS, complex)
    packed = np.empty(len(rows), complex)
    packed.real, packed.imag = grad_hess.take(rows, axis=1)
    batch_size = min(n_features, 1 + _VALUES_IN_CACHE // max(len(rows), 1))
    offsets = node_positions.take(row_nodes.take(rows)) * (n_features * BINS)
    packed = np.tile(packed, batch_size)
    offsets = offsets + np.arange(batch_size)[:, None] * BINS
    for start in range(0, n_features, batch_size):
        flat_bins = np.add(
            offsets[: n_features - start],
            columns[start : start + batch_size],
            order="C",
        ).ravel()
        np.add.at(sums[start * BINS :], flat_bins, packed[: len(flat_bins)])
    sums = sums.reshape(-1, n_features, BINS)[: len(nodes)]
    return np.stack([sums.real, sums.imag])


def find_best_splits(hists: np.ndarray, recipe: BoostingParams) -> np.ndarray:
    """Return each node's best split as ``SPLIT_DTYPE``. Ties go to the earlier feature and the lower threshold."""
    left = hists.cumsum(axis=3).reshape(2, hists.shape[1], -1)
    total = left[:, :, -1:]
    right = total - left
    scores = left[0] ** 2 / (left[1] + recipe.l2) + right[0] ** 2 / (
        right[1] + recipe.l2
    )
    scores *= np.minimum(left[1], right[1]) >= recipe.least_weight

    splits = np.empty(len(scores), SPLIT_DTYPE)
    nodes = np.arange(len(scores))
    best = scores.argmax(axis=1)
    splits["feature"], splits["cut"] = np.divmod(best, BINS)
    splits["score"], splits["left"], splits["total"] = (
        scores[nodes, best],
        left[:, nodes, best].T,
        total[:, :, 0].T,
    )
    return splits


class Ensemble:
    """A partly or fully trained ensemble of boosted trees, stored as one row of ``nodes`` per tree."""

    def __init__(self, recipe: BoostingParams, nodes: np.ndarray | None = None) -> None:
        self.recipe = recipe
        self.nodes = (
            np.zeros((recipe.n_trees, recipe.n_nodes), _NODE_DTYPE)
            if nodes is None
            else nodes
        )

    @classmethod
    def fit_together(
        cls, datasets: Sequence[tuple[np.ndarray, np.ndarray]], recipe: BoostingParams
    ) -> list[Ensemble]:
        """Fit one ensemble per in-memory ``(bins, labels)`` dataset. All must have the same number of features.

        Their trees are grown as subtrees of one combined tree, to amortize the fixed cost of each step over small datasets.
        """
        bins, labels = map(np.concatenate, zip(*datasets))
        roots = len(datasets) - 1 + np.arange(len(datasets))
        margins = np.zeros(len(labels))
        combined = cls(
            recipe,
            np.zeros(
                (recipe.n_trees, len(datasets) * (recipe.n_nodes + 1) - 1), _NODE_DTYPE
            ),
        )
        for tree in range(recipe.n_trees):
            grad_hess = log_loss_derivatives(margins, labels)
            nodes = roots
            row_nodes = roots.repeat([len(rows) for rows, _ in datasets])
            hists = histograms(bins, grad_hess, row_nodes, nodes)
            while len(parents := nodes):
                nodes = combined.split(tree, parents, find_best_splits(hists, recipe))
                row_nodes = _descend(combined.nodes[tree], row_nodes, bins)
                if len(nodes):
                    hists = _histograms_by_subtraction(
                        bins, grad_hess, row_nodes, nodes, parents, hists
                    )
            margins += combined.nodes["value"][tree, row_nodes]
        level_sizes = 2 ** np.arange(recipe.depth + 1)
        subtrees = np.arange(recipe.n_nodes) + roots[:, None] * level_sizes.repeat(
            level_sizes
        )
        return [
            cls(recipe, combined.nodes.take(subtree, axis=1)) for subtree in subtrees
        ]

    @classmethod
    def unpack(cls, recipe: BoostingParams, packed: bytes) -> Ensemble:
        return cls(
            recipe,
            np.frombuffer(zlib.decompress(packed), _NODE_DTYPE).reshape(
                -1, recipe.n_nodes
            ),
        )

    def pack(self, trees: slice = slice(None)) -> bytes:
        return zlib.compress(self.nodes[trees].tobytes(), 1)

    def split(self, tree: int, nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Apply the splits that reduce the loss, and return the children that can be split further."""
        recipe, tree_nodes, (gradient, hessian) = (
            self.recipe,
            self.nodes[tree],
            splits["total"].T,
        )
        tree_nodes["value"][nodes] = -recipe.rate * gradient / (hessian + recipe.l2)
        gain = (splits["score"] - gradient**2 / (hessian + recipe.l2)) / 2
        nodes, splits, gain = (
            values[gain > _MIN_GAIN] for values in (nodes, splits, gain)
        )
        for field, values in {
            "splits": True,
            "gain": gain,
            "feature": splits["feature"],
            "cut": splits["cut"],
        }.items():
            tree_nodes[field][nodes] = values

        children = (2 * nodes[:, None] + [1, 2]).ravel()
        gradient, hessian = (
            np.hstack([splits["left"], splits["total"] - splits["left"]])
            .reshape(-1, 2)
            .T
        )
        tree_nodes["value"][children] = -recipe.rate * gradient / (hessian + recipe.l2)
        return children[
            (hessian >= 2 * recipe.least_weight) & (children < len(tree_nodes) // 2)
        ]

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row.

        Every split is evaluated on whole byte columns, and the results select among the leaves from the bottom
        up. For trees this shallow, that is much faster than traversing them row by row.
        """
        n_trees = len(self.nodes)
        n_splits = self.recipe.n_nodes // 2
        path_leaves = np.zeros((n_trees, 1, 1), np.intp)
        dtype = np.min_scalar_type(self.recipe.n_nodes)
        for level in range(1, self.recipe.depth + 1):
            is_internal = np.take_along_axis(
                self.nodes["splits"][:, :, None], path_leaves, axis=1
            )
            path_leaves = np.where(
                is_internal, 2 * path_leaves + [1, 2], path_leaves
            ).reshape(n_trees, 2**level, 1)
        features = self.nodes["feature"][:, :n_splits]
        thresholds = self.nodes["cut"][:, :n_splits, None].astype(np.uint8)

        leaf_ids = np.empty((n_trees, len(bins)), dtype)
        rows_per_batch = 1 + _TESTS_IN_CACHE // (n_splits + 1)
        for start in range(0, len(bins), rows_per_batch):
            columns = np.ascontiguousarray(bins[start : start + rows_per_batch].T)
            trees_per_batch = rows_per_batch // columns.shape[1]
            for trees in (
                slice(first, first + trees_per_batch)
                for first in range(0, n_trees, trees_per_batch)
            ):
                goes_right = (columns[features[trees]] > thresholds[trees]).view(
                    np.uint8
                )
                leaves = path_leaves[trees].astype(dtype)
                while size := leaves.shape[1] // 2:
                    leaves = leaves[:, ::2] + goes_right[:, size - 1 : 2 * size - 1] * (
                        leaves[:, 1::2] - leaves[:, ::2]
                    )
                leaf_ids[trees, start : start + rows_per_batch] = leaves[:, 0]
        return leaf_ids

    def margins(
        self, leaf_ids: np.ndarray, base_margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Add the leaf values of the first ``len(leaf_ids)`` trees to ``base_margin``, in the same order as in training."""
        return sum(
            (
                values.take(leaves)
                for values, leaves in zip(self.nodes["value"], leaf_ids)
            ),
            base_margin,
        )


def _descend(nodes: np.ndarray, row_nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Move each row one level down a tree. A leaf acts as its own left child, with a threshold that no bin exceeds."""
    node_ids = np.arange(len(nodes))
    left = np.where(nodes["splits"], 2 * node_ids + 1, node_ids)
    thresholds = np.where(nodes["splits"], nodes["cut"], BINS)
    feature_bins = bins.take(
        np.arange(0, bins.size, bins.shape[1]) + nodes["feature"].take(row_nodes)
    )
    return left.take(row_nodes) + (feature_bins > thresholds.take(row_nodes))


def _histograms_by_subtraction(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    row_nodes: np.ndarray,
    nodes: np.ndarray,
    parents: np.ndarray,
    parent_hists: np.ndarray,
) -> np.ndarray:
    """Build child histograms by scanning only the smaller sibling and subtracting it from the parent to get the larger."""
    split_parents = np.unique((nodes - 1) // 2)
    sizes = np.bincount(row_nodes, minlength=nodes[-1] + 2)
    smaller = (
        2 * split_parents
        + 1
        + (sizes[2 * split_parents + 2] < sizes[2 * split_parents + 1])
    )
    parent_index = split_parents.searchsorted((nodes - 1) // 2)
    hists = histograms(bins, grad_hess, row_nodes, smaller).take(parent_index, axis=1)
    larger = np.flatnonzero(nodes != smaller[parent_index])
    hists[:, larger] = parent_hists.take(
        parents.searchsorted(split_parents[parent_index[larger]]), axis=1
    ) - hists.take(larger, axis=1)
    return hists
