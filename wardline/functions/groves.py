"""Trains a batch of random forest trees (Breiman, 2001) on binned rows within a single task.

A *grove* stores the batch as one ``NODE_DTYPE`` array, with the root nodes first. The trees are grown
together, level by level, to amortize the fixed cost of each step over the many small nodes of deep trees.
"""

from __future__ import annotations

import numpy as np

from wardline.functions.histograms import BINS

# A row goes to node ``left`` if its bin for ``feature`` is at most ``cut``, and otherwise to ``left + 1``.
# Leaves have ``left == 0``. ``share`` is the class 1 fraction; ``gain`` is the Gini decrease times the row count.
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("left", "i4"),
        ("feature", "i2"),
        ("cut", "i2"),
        ("gain", "f4"),
        ("share", "f8"),
    ]
)

_MIN_GAIN = 1e-9
_TRAVERSAL_BATCH_SIZE = 1 << 18


def grow_trees(
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    max_features: int,
    max_depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow one tree per row of ``sample_counts``, which gives how many times that tree samples each training row.

    Each node evaluates ``max_features`` random features. Ties go to the earlier feature and the lower threshold.
    """
    node_ids, rows = np.nonzero(sample_counts)
    weights = np.stack(
        [sample_counts[node_ids, rows], sample_counts[node_ids, rows] * labels[rows]]
    ).astype(np.float64)
    tree_ids, levels, n_nodes = np.arange(len(sample_counts)), [], 0
    while len(tree_ids):
        nodes = np.zeros(len(tree_ids), NODE_DTYPE)
        n_nodes = n_nodes + len(tree_ids)
        totals = np.stack(
            [np.bincount(node_ids, weight, len(tree_ids)) for weight in weights]
        )
        nodes["tree"], nodes["share"] = tree_ids, totals[1] / totals[0]
        can_split = (
            (totals[1] > 0) & (totals[1] < totals[0]) & (len(levels) < max_depth)
        )
        levels.append(nodes)
        if not can_split.any():
            break

        node_ids, rows, weights = _within(can_split, node_ids, rows, weights)
        candidates = np.sort(
            rng.random((can_split.sum(), bins.shape[1])).argpartition(max_features - 1)[
                :, :max_features
            ]
        )
        splits = np.array(
            [
                _find_best_splits(
                    node_ids,
                    bins[rows, feature[node_ids]],
                    weights,
                    totals[:, can_split],
                )
                for feature in candidates.T
            ]
        )
        best = splits[:, 0].argmax(axis=0)
        node_range = np.arange(len(candidates))
        features, (gains, thresholds) = (
            candidates[node_range, best],
            splits[best, :, node_range].T,
        )

        has_gain = gains > _MIN_GAIN
        parents = np.flatnonzero(can_split)[has_gain]
        features = features[has_gain]
        thresholds = thresholds[has_gain]
        updates = {
            "left": n_nodes + 2 * np.arange(len(parents)),
            "feature": features,
            "cut": thresholds,
            "gain": gains[has_gain],
        }
        for field, values in updates.items():
            nodes[field][parents] = values
        node_ids, rows, weights = _within(has_gain, node_ids, rows, weights)
        node_ids, tree_ids = 2 * node_ids + (
            bins[rows, features[node_ids]] > thresholds[node_ids]
        ), tree_ids[parents].repeat(2)
    return np.concatenate(levels)


def accumulate_leaf_probabilities(
    tree_nodes: np.ndarray, bins: np.ndarray, totals: np.ndarray
) -> None:
    """Add each row's leaf probability (``share``) to ``totals`` in place, in tree order."""
    n_trees = tree_nodes["tree"].max() + 1
    batch_size = max(1, _TRAVERSAL_BATCH_SIZE // n_trees)
    for start in range(0, len(bins), batch_size):
        batch = bins[start : start + batch_size]
        node_ids = np.arange(n_trees).repeat(len(batch))
        active = np.arange(len(node_ids))
        while len(active := active[tree_nodes["left"][node_ids[active]] > 0]):
            nodes = tree_nodes.take(node_ids[active])
            node_ids[active] = nodes["left"] + (
                batch[active % len(batch), nodes["feature"]] > nodes["cut"]
            )
        for probabilities in tree_nodes["share"][node_ids].reshape(n_trees, -1):
            totals[start : start + batch_size] += probabilities


def _within(
    node_mask: np.ndarray, node_ids: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter to the rows of the nodes selected by ``node_mask``, and renumber those nodes from zero."""
    selected = np.flatnonzero(node_mask[node_ids])
    return (
        (np.cumsum(node_mask) - 1)[node_ids[selected]],
        rows[selected],
        weights.take(selected, axis=1),
    )


def _find_best_splits(
    node_ids: np.ndarray, bins: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best gain on one feature and its threshold, midway between two non-empty bins."""
    flat_bins = node_ids * BINS + bins
    is_occupied = np.zeros(totals.shape[1] * BINS, bool)
    is_occupied[flat_bins] = True
    occupied = np.flatnonzero(is_occupied)
    dense_index = np.empty(len(is_occupied), np.int32)
    dense_index[occupied] = np.arange(len(occupied))
    nodes, thresholds = np.divmod(occupied, BINS)

    cumulative = np.stack(
        [np.bincount(dense_index[flat_bins], weight).cumsum() for weight in weights]
    )
    right = totals.cumsum(axis=1).take(nodes, axis=1) - cumulative
    left = totals.take(nodes, axis=1) - right
    scores = left[1] ** 2 / left[0] + right[1] ** 2 / np.maximum(right[0], 1)

    node_range = np.arange(totals.shape[1])
    max_scores = np.maximum.reduceat(scores, nodes.searchsorted(node_range))
    max_indices = np.flatnonzero(scores == max_scores[nodes])
    best = max_indices[nodes[max_indices].searchsorted(node_range)]
    return (
        2 * (max_scores - totals[1] ** 2 / totals[0]),
        (thresholds[best] + thresholds.take(best + 1, mode="clip") - 1) // 2,
    )
