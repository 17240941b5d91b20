"""A convolutional classifier for byte windows: filters of several widths, max pooling and a softmax.

A filter over one-hot bytes is a lookup table with one row per tap and byte, so convolution reduces to
summing table lookups. A batch is a matrix with one window per row, padded with ``PADDING``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 128
# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_WIDTHS = (2, 3, 5)
_NUM_FILTERS = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN. ``filters`` holds a (tap, byte, filter) table per width; other weights apply after pooling."""

    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> ByteCnn:
        def init_weights(*shape: int) -> np.ndarray:
            return 0.1 * rng.standard_normal(shape, np.float32)

        n_features = len(_WIDTHS) * _NUM_FILTERS
        filters = tuple(init_weights(width, 256, _NUM_FILTERS) for width in _WIDTHS)
        return cls(
            filters,
            init_weights(n_features),
            init_weights(n_features, n_classes),
            init_weights(n_classes),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.output, self.output_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window. Small batches keep the activations in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.output.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            inputs = windows[start : start + _BATCH_SIZE].T.astype(np.intp, order="C")
            pooled[start : start + _BATCH_SIZE] = np.hstack(
                [_convolve(kernel, inputs).max(axis=0) for kernel in self.filters]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        activations = [_convolve(kernel, windows.T) for kernel in self.filters]
        features, grad_logits = self._classify(
            np.hstack([activation.max(axis=0) for activation in activations])
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        grad_filters = [np.zeros_like(kernel) for kernel in self.filters]
        for grad_kernel, activation, grad_upstream in zip(
            grad_filters, activations, np.hsplit(grad_pooled, len(activations))
        ):
            max_positions = activation.argmax(axis=0)
            for tap, grad_tap in enumerate(grad_kernel):
                np.add.at(
                    grad_tap,
                    (
                        np.take_along_axis(windows, max_positions + tap, axis=1),
                        np.arange(_NUM_FILTERS),
                    ),
                    grad_upstream,
                )
        return [
            *grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = np.einsum("wf,fc->wc", features, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> ByteCnn:
    """Train with Adam and linear learning rate decay, randomly truncating windows to cover short texts too.

    Classes are sampled in proportion to the square root of their window count to reduce class imbalance.
    """
    rng = np.random.default_rng(seed)
    cum_weights = np.cumsum(np.bincount(labels)[labels] ** -0.5)
    model = ByteCnn.random(n_classes, rng)
    moments = [np.zeros((2, *weight.shape), np.float32) for weight in model.weights]
    for step in range(1, steps + 1):
        rows = cum_weights.searchsorted(rng.random(_BATCH_SIZE) * cum_weights[-1])
        is_truncated = rng.random(_BATCH_SIZE) < _TRUNCATION_RATE
        lengths = np.where(
            is_truncated, rng.integers(1, WINDOW_BYTES, _BATCH_SIZE), WINDOW_BYTES
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths[:, None], windows[rows], PADDING
        )

        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            model.weights, model.gradients(batch, labels[rows]), moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return model


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve bytes of shape (position, window) into activations of shape (position, window, filter)."""
    n_positions = len(inputs) - len(kernel) + 1
    activations = kernel[0].take(inputs[:n_positions], axis=0)
    for tap in range(1, len(kernel)):
        activations += kernel[tap].take(inputs[tap : tap + n_positions], axis=0)
    return activations
