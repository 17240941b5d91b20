"""The steps of a network run over contiguous memory, and a batch gives what its sequences give one by one."""

import numpy as np
import pytest

from wardline.models import network
from wardline.models.network import GATES, Architecture, PackedBatch, NetworkPass

LENGTHS = np.array([2, 5, 1, 5])
LABELS = np.array([1, 0, 0, 1])


def run(cell: str, chosen: list[int]) -> tuple[np.ndarray, ...]:
    """The gradient of the weights, and by sequence that of the entering states, the leaving ones and the margin."""
    random = np.random.default_rng(0)
    shape = Architecture(cell, 3, 2, 2, directions=2)
    batch = PackedBatch(
        random.normal(size=(13, 3)),
        (np.cumsum(LENGTHS) - LENGTHS)[chosen],
        LENGTHS[chosen],
    )
    entering, d_leaving = random.normal(size=(2, 4, *shape.state_shape))[:, chosen]
    done = NetworkPass(
        shape, random.normal(size=shape.size), batch, entering, random=random
    )
    return *done.backward(LABELS[chosen], d_leaving), done.leaving, done.margin


@pytest.mark.parametrize("cell", GATES)
def test_a_cell_gets_each_gate_in_contiguous_memory(cell, monkeypatch):
    step, layouts = network._CELLS[cell], set()

    def watched(from_input, from_state, hidden, memory):
        layouts.update(
            gate.shape == hidden.shape and gate.flags.c_contiguous
            for gate in (*from_input, *from_state)
        )
        return step(from_input, from_state, hidden, memory)

    monkeypatch.setitem(network._CELLS, cell, watched)
    run(cell, [0, 1, 2, 3])
    assert layouts == {True}


@pytest.mark.parametrize("cell", GATES)
def test_sequences_of_different_lengths_keep_their_own_states(cell):
    gradient, *together = run(cell, [0, 1, 2, 3])
    gradients, *apart = zip(*(run(cell, [one]) for one in range(4)))
    np.testing.assert_allclose(gradient, sum(gradients), atol=1e-12)
    for whole, parts in zip(together, apart, strict=True):
        np.testing.assert_allclose(whole, np.concatenate(parts), atol=1e-12)
