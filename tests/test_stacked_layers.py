"""Narrow one-way layers train side by side, in fewer steps and with the results of one after the other."""

import numpy as np
import pytest

from wardline.models import network
from wardline.models.network import GATES, Architecture, PackedBatch, NetworkPass


@pytest.mark.parametrize("cell", GATES)
@pytest.mark.parametrize("n_layers", [2, 4])
@pytest.mark.parametrize(
    "lengths", [[11] * 8, [3, 40, 1, 12, 11, 2], [1] * 70, [1, 70]]
)
def test_layers_share_their_steps(cell, n_layers, lengths, monkeypatch):
    step, calls = network._CELLS[cell], []
    monkeypatch.setitem(
        network._CELLS, cell, lambda *given: calls.append(cell) or step(*given)
    )

    def run() -> tuple[np.ndarray, ...]:
        random = np.random.default_rng(0)
        shape = Architecture(cell, 3, 5, n_layers)
        sizes = np.array(lengths)
        batch = PackedBatch(
            random.normal(size=(sizes.sum(), 3)), np.cumsum(sizes) - sizes, sizes
        )
        entering, d_leaving = random.normal(size=(2, len(sizes), *shape.state_shape))
        done = NetworkPass(
            shape, random.normal(size=shape.size) / 2, batch, entering, 0.3, random
        )
        return (
            *done.backward(random.integers(2, size=len(sizes)), d_leaving),
            done.leaving,
            done.margin,
        )

    together = run()
    assert len(calls) == max(lengths) + n_layers - 1
    monkeypatch.setattr(network, "_MOST_STACKED_UNITS", 0)
    for one, other in zip(together, run(), strict=True):
        np.testing.assert_allclose(one, other, rtol=1e-10, atol=1e-12)
