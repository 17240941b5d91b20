"""Logistic regression using Newton's method, fitting multiple models in shared passes over the data.

With fewer than a hundred features the Hessian is cheap to compute, and a fit takes about ten passes
versus about a hundred for MLlib's L-BFGS. Feature selection fits all of its candidates at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from wardline.functions.arrays import to_matrix
from wardline.models.metrics import ConfusionMatrix, compute_confusion_counts
from wardline.operators.exchange import sum_over_partitions
from wardline.operators.sampling import ClassCounts
from wardline.operators.vectors import FeatureVectors
from wardline.schema import LABEL

_MAX_ITERATIONS = 100

# A model has converged once a step's predicted decrease in total loss is below this. That step is a small
# fraction of a standard error and the remaining error is about its square, so no further pass is needed.
_TOLERANCE = 1e-3


def fit_logistic(
    table: FeatureVectors,
    subspaces: Sequence[Sequence[str]],
    classes: ClassCounts,
    warm_start: Sequence[float] | None = None,
) -> np.ndarray:
    """Fit one model per feature subset and return each model's weights followed by its intercept.

    All subsets must have the same length. Each model minimizes the total log loss plus an L2 penalty of
    half the squared weights. A step that increases the loss is halved and retried. Rows with a non-null
    ``slot`` are used only for the subset at that index.
    The minimum is unique, so ``warm_start`` weights only reduce the number of passes.
    """
    feature_indices = _places(table, subspaces)
    n_models = len(feature_indices)
    n_params = feature_indices.shape[1] + 1
    weights = np.zeros((n_models, n_params))
    minority_log_odds = (
        np.log(classes.rare / classes.common) if classes.rare else -np.inf
    )
    weights[:, -1] = (
        minority_log_odds if classes.rare_label == 1 else -minority_log_odds
    )
    if warm_start is not None:
        weights[:] = warm_start

    penalty_mask = np.append(np.ones(n_params - 1), 0)
    step = np.zeros_like(weights)
    best_loss = np.full(n_models, np.inf)
    active = np.full(n_models, classes.rare > 0)
    for _ in range(_MAX_ITERATIONS):
        if not active.any():
            break
        candidate = weights - step
        loss, gradient, hessian = _compute_loss_derivatives(
            table, feature_indices, candidate
        )
        loss += (penalty_mask * candidate**2).sum(axis=1) / 2
        gradient += penalty_mask * candidate
        newton_step = np.linalg.solve(
            hessian + np.diag(penalty_mask + 1e-12), gradient[:, :, None]
        )[:, :, 0]

        improved = active & (loss <= best_loss * (1 + 1e-12))
        weights[improved], best_loss[improved] = candidate[improved], loss[improved]
        step = np.where(improved[:, None], newton_step, step / 2)
        converged = improved & ((gradient * newton_step).sum(axis=1) / 2 < _TOLERANCE)
        weights[converged] -= newton_step[converged]
        active &= ~converged
    return weights


def evaluate_logistic(
    table: FeatureVectors, subspaces: Sequence[Sequence[str]], weights: np.ndarray
) -> list[ConfusionMatrix]:
    """Compute each model's confusion matrix in a single pass over the table."""
    feature_indices = _places(table, subspaces)
    n_features = len(table.features)

    def evaluate_partition(partition: pa.Table) -> list[np.ndarray]:
        return [
            np.array(
                [
                    compute_confusion_counts(x @ w, y)
                    for (x, y), w in zip(
                        _iter_design_matrices(partition, feature_indices, n_features),
                        weights,
                    )
                ]
            )
        ]

    (counts,) = sum_over_partitions(
        table.rows, [(len(feature_indices), 4)], evaluate_partition
    )
    return list(map(ConfusionMatrix.from_tally, counts))


def _places(table: FeatureVectors, subspaces: Sequence[Sequence[str]]) -> np.ndarray:
    return np.array(
        [[table.features.index(name) for name in names] for names in subspaces]
    )


def _iter_design_matrices(
    partition: pa.Table, feature_indices: np.ndarray, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the design matrix (with an intercept column) and labels for the rows that apply to each model."""
    vectors = to_matrix(partition["vector"], n_features)
    labels = partition[LABEL].to_numpy()
    slots = (
        partition["slot"].fill_null(-1).to_numpy()
        if "slot" in partition.column_names
        else np.full(len(partition), -1)
    )
    for slot, columns in enumerate(feature_indices):
        rows = np.flatnonzero((slots == slot) | (slots == -1))
        yield np.column_stack(
            [vectors[rows[:, None], columns], np.ones(len(rows))]
        ), labels[rows]


def _compute_loss_derivatives(
    table: FeatureVectors, feature_indices: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Compute each model's total log loss, gradient and Hessian."""
    (n_models, n_params), n_features = weights.shape, len(table.features)
    shapes = [(n_models,), (n_models, n_params), (n_models, n_params, n_params)]

    def aggregate_partition(partition: pa.Table) -> list[np.ndarray]:
        loss, gradient, hessian = map(np.zeros, shapes)
        for model, (x, y) in enumerate(
            _iter_design_matrices(partition, feature_indices, n_features)
        ):
            margin = x @ weights[model]
            softplus = np.logaddexp(0, margin)
            probability = np.exp(margin - softplus)
            loss[model] = (softplus - y * margin).sum()
            gradient[model] = (probability - y) @ x
            hessian[model] = (x.T * (probability * (1 - probability))) @ x
        return [loss, gradient, hessian]

    return sum_over_partitions(table.rows, shapes, aggregate_partition)
