"""The arithmetic of a stacked GRU or LSTM classifier on one batch of sequences, inside a task."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

GATES = {"GRU": "rzn", "LSTM": "ifgo"}

# Running layers side by side pays off where they are narrow, and where a batch has enough rows to set it up.
_MOST_STACKED_UNITS, _LEAST_STACKED_ROWS = 32, 64


class CellWeights(NamedTuple):
    """The matrices of one direction of one layer: a column per gate and unit, the bias as last row."""

    from_input: np.ndarray
    from_state: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """The sizes of a network, which fix where each matrix lies in its one flat vector of weights."""

    cell: str
    n_inputs: int
    n_units: int
    n_layers: int
    directions: int = 1

    @property
    def size(self) -> int:
        return sum(map(math.prod, self._matrix_shapes()))

    @property
    def state_shape(self) -> tuple[int, int, int, int]:
        """What one sequence remembers: per layer and direction, a hidden state and a memory."""
        return self.n_layers, self.directions, 2, self.n_units

    @property
    def sweeps(self) -> list[int]:
        """The directions in which to go through a sequence's chunks until every entering state is known.

        In a two-way network each layer waits for both directions of the layer below, which takes one
        sweep per layer, in alternating directions and ending forwards.
        """
        return [
            remaining % 2
            for remaining in reversed(
                range(self.n_layers if self.directions == 2 else 1)
            )
        ]

    @property
    def training_sweeps(self) -> list[int]:
        """Those sweeps, and then their mirror image, which takes the gradients back."""
        return [*self.sweeps, *(1 - direction for direction in reversed(self.sweeps))]

    def unpack(
        self, weights: np.ndarray
    ) -> tuple[dict[tuple[int, int], CellWeights], np.ndarray]:
        """Views of the cells' matrices by (layer, direction), and of the output matrix."""
        shapes = self._matrix_shapes()
        edges = [0, *accumulate(map(math.prod, shapes))]
        *matrices, output = (
            weights[start:stop].reshape(shape)
            for start, stop, shape in zip(edges, edges[1:], shapes)
        )
        cells = map(CellWeights, matrices[::2], matrices[1::2])
        return dict(zip(np.ndindex(self.n_layers, self.directions), cells)), output

    def _matrix_shapes(self) -> list[tuple[int, int]]:
        columns = len(GATES[self.cell]) * self.n_units
        n_outputs = self.directions * self.n_units
        shapes = []
        for layer, _ in np.ndindex(self.n_layers, self.directions):
            shapes += [
                ((n_outputs if layer else self.n_inputs) + 1, columns),
                (self.n_units + 1, columns),
            ]
        return [*shapes, (n_outputs + 1, 2)]


class PackedBatch:
    """Sequences laid out step by step, longest first, so that no step computes on padding.

    ``steps`` are the row ranges of the steps, ``reversal`` the row order that turns every sequence
    around, and ``last`` each given sequence's last row.
    """

    def __init__(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        starts = starts[self.order]
        lengths = lengths[self.order]
        still_running = np.searchsorted(-lengths, -np.arange(lengths[0]))
        edges = np.concatenate([[0], np.cumsum(still_running)])
        step = np.arange(lengths[0]).repeat(still_running)
        sequence = np.arange(edges[-1]) - edges[step]

        self.inputs = rows[starts[sequence] + step]
        self.steps = list(map(slice, edges[:-1].tolist(), edges[1:].tolist()))
        self.reversal = edges[lengths[sequence] - 1 - step] + sequence
        self.last = self.reversal[np.argsort(self.order)]


# NumPy converts a Python number anew in every call, which takes as long as the arithmetic of a step.
_HALF = np.array(0.5, np.float32)
_ONE = np.array(1, np.float32)


def _sigmoid(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    result = np.multiply(_HALF, x, out=out)
    np.tanh(result, out=result)
    result *= _HALF
    result += _HALF
    return result


def _affine(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return x @ matrix[:-1] + matrix[-1]


def _split_by_gate(matrix: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    """A cell's matrix and its bias, with the gate as first axis."""
    gates = np.ascontiguousarray(matrix.reshape(len(matrix), -1, units).swapaxes(0, 1))
    return gates[:, :-1], gates[:, -1:]


def _set_affine_gradient(
    gradient: np.ndarray, x: np.ndarray, d_result: np.ndarray
) -> None:
    gradient[:-1], gradient[-1] = x.T @ d_result, d_result.sum(axis=0)


# A cell takes one step. What it gets from the input and from the state comes gate by gate, so that every
# operation runs over contiguous memory. It returns the new hidden state and memory, and a function that takes
# their gradients, fills in those of its first two arguments row by row, and returns those of the other two.


def _gru_step(
    from_input: np.ndarray,
    from_state: np.ndarray,
    hidden: np.ndarray,
    memory: np.ndarray,
):
    gates = _sigmoid(from_input[:2] + from_state[:2])
    reset = gates[0]
    keep = gates[1]
    recalled = from_state[2]
    new = np.tanh(from_input[2] + reset * recalled)
    kept = keep * (hidden - new)

    def backward(
        d_hidden: np.ndarray,
        d_memory: np.ndarray,
        d_from_input: np.ndarray,
        d_from_state: np.ndarray,
    ):
        shut = _ONE - gates
        d_open = d_hidden * shut[1]
        d_new = d_open * (_ONE - new * new)
        d_recalled = d_new * reset
        d_reset = d_recalled * recalled * shut[0]
        d_keep = d_open * kept
        np.concatenate((d_reset, d_keep, d_new), axis=-1, out=d_from_input)
        np.concatenate((d_reset, d_keep, d_recalled), axis=-1, out=d_from_state)
        return d_hidden * keep, d_memory

    return new + kept, memory, backward


def _lstm_step(
    from_input: np.ndarray,
    from_state: np.ndarray,
    hidden: np.ndarray,
    memory: np.ndarray,
):
    by_gate = np.add(from_input, from_state, out=from_state)
    new = np.tanh(by_gate[2])
    opened = _sigmoid(by_gate, out=by_gate)
    gates = opened[:2]
    write = opened[0]
    keep = opened[1]
    show = opened[3]
    kept, written = keep * memory, write * new
    remembered = kept + written
    squashed = np.tanh(remembered)
    shown = show * squashed

    def backward(
        d_hidden: np.ndarray,
        d_memory: np.ndarray,
        d_from_input: np.ndarray,
        d_from_state: np.ndarray,
    ):
        d_memory = d_memory + d_hidden * (show - shown * squashed)
        shut = _ONE - gates
        d_write = d_memory * written * shut[0]
        d_keep = d_memory * kept * shut[1]
        d_new = d_memory * (write - written * new)
        d_show = d_hidden * shown * (_ONE - show)
        d_from_state[:] = np.concatenate(
            (d_write, d_keep, d_new, d_show), axis=-1, out=d_from_input
        )
        return None, d_memory * keep

    return shown, remembered, backward


_CELLS = {"GRU": _gru_step, "LSTM": _lstm_step}

# For a product with more values than this, BLAS copies a transposed matrix anew each time.
_SMALL_PRODUCT = 1_200


class _LayerScan:
    """One direction of one layer, run over rows that are laid out in ``steps``."""

    def __init__(
        self, cell: Callable, weights: CellWeights, x: np.ndarray, steps: list[slice]
    ) -> None:
        self.cell = cell
        self.weights = weights
        self.x = x
        self.steps = steps
        self.tape: list[tuple[np.ndarray, Callable]] = []

    def forward(self, state: np.ndarray, record: bool) -> np.ndarray:
        """The hidden state after every row. ``state`` is advanced in place to each sequence's end."""
        (hidden, memory), outputs = state.copy(), []
        (input_matrix, input_bias), (matrix, bias) = (
            _split_by_gate(own, state.shape[-1]) for own in self.weights
        )
        from_input = self.x @ input_matrix
        bias = bias.repeat(len(hidden), axis=1)
        from_input += input_bias
        for step, going_on in zip(
            self.steps, [*(later.stop - later.start for later in self.steps[1:]), 0]
        ):
            from_state, before = hidden @ matrix, hidden
            from_state += bias
            hidden, memory, backward = self.cell(
                from_input[:, step], from_state, hidden, memory
            )
            outputs.append(hidden)
            if record:
                self.tape.append((before, backward))
            if going_on < len(hidden):
                ended = slice(going_on, len(hidden))
                state[0, ended], state[1, ended] = hidden[ended], memory[ended]
                hidden = hidden[:going_on]
                memory = memory[:going_on]
                bias = bias[:, :going_on]
        return np.concatenate(outputs)

    def backward(
        self, d_outputs: np.ndarray, d_state: np.ndarray, gradients: CellWeights
    ) -> np.ndarray:
        """Fill the gradients of the weights, and return that of what the rows add to the gates.

        ``d_state`` is taken back in place.
        """
        d_from_input = np.empty(
            (len(self.x), gradients.from_input.shape[1]), self.x.dtype
        )
        d_from_state = (
            d_from_input if self.cell is _lstm_step else np.empty_like(d_from_input)
        )
        (d_hidden, d_memory), to_hidden = d_state[:, :0], self.weights.from_state[:-1].T
        copied = np.ascontiguousarray(to_hidden) if len(self.steps) > 1 else to_hidden
        for step, (hidden, backward) in zip(reversed(self.steps), reversed(self.tape)):
            if len(d_hidden) < len(hidden):
                d_state[0, : len(d_hidden)], d_state[1, : len(d_hidden)] = (
                    d_hidden,
                    d_memory,
                )
                d_hidden = d_state[0, : len(hidden)]
                d_memory = d_state[1, : len(hidden)]
            d_gates = d_from_state[step]
            direct, d_memory = backward(
                d_hidden + d_outputs[step], d_memory, d_from_input[step], d_gates
            )
            d_hidden = d_gates @ (copied if hidden.size > _SMALL_PRODUCT else to_hidden)
            if direct is not None:
                d_hidden += direct
        d_state[0], d_state[1] = d_hidden, d_memory
        _set_affine_gradient(gradients.from_input, self.x, d_from_input)
        _set_affine_gradient(
            gradients.from_state,
            np.concatenate([hidden for hidden, _ in self.tape]),
            d_from_state,
        )
        return d_from_input


class _Wavefront(NamedTuple):
    """One step of each of some ``layers``, on equally many ``rows``. The first ``n_single`` have one sequence left."""

    layers: slice
    rows: slice
    width: int
    n_single: int
    is_padded: bool


class _PipelinedStack:
    """A training run of all layers of a one-way network, in which each is one step behind the layer below.

    A step of a narrow layer costs more in calls than in arithmetic. The steps of a wave don't depend on each other,
    so they share those calls (Appleyard et al., 2016). Every value is computed as a ``_Scan`` per layer would.
    """

    def __init__(
        self,
        cell: Callable,
        weights: list[CellWeights],
        batch: PackedBatch,
        masks: list[np.ndarray],
    ) -> None:
        self.cell = cell
        self.weights = weights
        self.batch = batch
        self.tape = []
        sizes = [step.stop - step.start for step in batch.steps]
        depth = len(weights)
        self.waves = []
        edges = [0]
        for number in range(len(sizes) + depth - 1):
            layers = slice(max(0, number + 1 - len(sizes)), min(depth, number + 1))
            own = sizes[number + 1 - layers.stop : number + 1 - layers.start]
            edges.append(edges[-1] + (width := max(2, own[0])))
            self.waves.append(
                _Wavefront(
                    layers, slice(*edges[-2:]), width, own.count(1), own[-1] < width
                )
            )

        # By layer, where each row of the batch lies among the rows of the waves.
        starts = np.array([edges[layer : layer + len(sizes)] for layer in range(depth)])
        self.places = (starts - [step.start for step in batch.steps]).repeat(
            sizes, axis=1
        ) + np.arange(sum(sizes))
        self.masks = np.zeros((depth, edges[-1], masks[0].shape[1]), masks[0].dtype)
        self.is_real = np.zeros((depth, edges[-1], 1), bool)
        for layer, places in enumerate(self.places):
            self.masks[layer, places], self.is_real[layer, places] = masks[layer], True
        self.before, self.outputs = np.empty_like(self.masks), np.empty_like(self.masks)

    def forward(self, state: np.ndarray) -> np.ndarray:
        """The top layer's output for every row. ``state``, by layer, is advanced in place to each sequence's end."""
        size, units = state.shape[-2:]
        bottom_matrix, bottom_bias = _split_by_gate(self.weights[0].from_input, units)
        input_matrix, input_bias = _split_by_gate_and_layer(
            [own.from_input for own in self.weights[1:]], size
        )
        matrix, bias = _split_by_gate_and_layer(
            [own.from_state for own in self.weights], size
        )
        bottom = self.batch.inputs @ bottom_matrix
        below = self.outputs
        bottom += bottom_bias
        for number, (layers, rows, width, n_single, is_padded) in enumerate(self.waves):
            hidden = state[layers, 0, :width]
            memory = state[layers, 1, :width]
            from_state, self.before[layers, rows] = hidden @ matrix[:, layers], hidden
            if n_single:
                # A product of one row is rounded differently from one of several.
                from_state[:, :n_single, :1] = (
                    hidden[:n_single, :1] @ matrix[:, layers][:, :n_single]
                )
            from_state += bias[:, layers, :width]

            from_input = np.empty_like(from_state)
            feeding = slice(max(layers.start - 1, 0), layers.stop - 1)
            fed = from_input if layers.start else from_input[:, 1:]
            np.matmul(below[feeding, :width], input_matrix[:, feeding], out=fed)
            fed += input_bias[:, feeding, :width]
            if not layers.start:
                given = bottom[:, self.batch.steps[number]]
                (
                    from_input[:, 0, : given.shape[1]],
                    from_input[:, 0, given.shape[1] :],
                ) = (given, 0)

            shown, remembered, backward = self.cell(
                from_input, from_state, hidden, memory
            )
            self.tape.append(backward)
            below = self.outputs[:, rows]
            is_real = self.is_real[layers, rows] if is_padded else True
            np.multiply(shown, self.masks[layers, rows], out=below[layers])
            np.copyto(hidden, shown, where=is_real)
            if remembered is not memory:
                np.copyto(memory, remembered, where=is_real)
        return self.outputs[-1].take(self.places[-1], axis=0)

    def backward(
        self, d_top: np.ndarray, d_state: np.ndarray, gradients: list[CellWeights]
    ) -> None:
        """Fill the gradients of the weights. ``d_state`` is taken back in place."""
        to_hidden = np.array([own.from_state[:-1] for own in self.weights]).swapaxes(
            1, 2
        )
        to_below = np.array([own.from_input[:-1].T for own in self.weights[1:]])
        d_from_input = np.empty(
            (*self.masks.shape[:2], to_hidden.shape[1]), self.masks.dtype
        )
        d_from_state = (
            d_from_input if self.cell is _lstm_step else np.empty_like(d_from_input)
        )
        d_outputs = np.zeros_like(self.masks)
        d_outputs[-1, self.places[-1]] = d_top
        for number, (layers, rows, width, n_single, is_padded) in reversed(
            list(enumerate(self.waves))
        ):
            d_hidden = d_state[layers, 0, :width]
            d_memory = d_state[layers, 1, :width]
            d_shown = d_outputs[layers, rows] * self.masks[layers, rows]
            d_gates = d_from_state[layers, rows]
            d_shown += d_hidden
            direct, d_remembered = self.tape[number](
                d_shown, d_memory, d_from_input[layers, rows], d_gates
            )
            d_before = d_gates @ to_hidden[layers]
            if n_single:
                d_before[:n_single, :1] = (
                    d_gates[:n_single, :1] @ to_hidden[layers][:n_single]
                )
            if direct is not None:
                d_before += direct
            is_real = self.is_real[layers, rows] if is_padded else True
            np.copyto(d_hidden, d_before, where=is_real)
            if d_remembered is not d_memory:
                np.copyto(d_memory, d_remembered, where=is_real)
            if number:
                feeding = slice(max(layers.start - 1, 0), layers.stop - 1)
                earlier = self.waves[number - 1].rows
                d_below = d_outputs[feeding, earlier.start : earlier.start + width]
                np.matmul(
                    d_from_input[1:][feeding, rows], to_below[feeding], out=d_below
                )

        for layer, (places, own) in enumerate(zip(self.places, gradients)):
            x = (
                self.outputs[layer - 1].take(self.places[layer - 1], axis=0)
                if layer
                else self.batch.inputs
            )
            before = self.before[layer].take(places, axis=0)
            _set_affine_gradient(
                own.from_input, x, d_from_input[layer].take(places, axis=0)
            )
            _set_affine_gradient(
                own.from_state, before, d_from_state[layer].take(places, axis=0)
            )


def _split_by_gate_and_layer(
    matrices: list[np.ndarray], n_sequences: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_by_gate`` for matrices that read a hidden state, with the bias repeated for each sequence."""
    depth, units = len(matrices), len(matrices[0]) - 1
    gates = np.ascontiguousarray(
        np.array(matrices).reshape(depth, units + 1, -1, units).transpose(2, 0, 1, 3)
    )
    return gates[:, :, :-1], gates[:, :, -1:].repeat(n_sequences, axis=2)


class NetworkPass:
    """One run of a network over a batch: its ``margin`` (logit 1 less logit 0) and ``leaving`` states.

    Sequences start from their ``entering`` states. Given a random generator, this is a training
    pass: it applies dropout after every layer and keeps what ``backward`` needs.
    """

    def __init__(
        self,
        shape: Architecture,
        weights: np.ndarray,
        batch: PackedBatch,
        entering: np.ndarray,
        dropout: float = 0.0,
        random: np.random.Generator | None = None,
    ) -> None:
        self.shape = shape
        self.weights = weights
        self.batch = batch
        self._states = self._as_scanned(entering)
        self._scans = {}
        self._masks = []
        self._stack = None
        self._cells, self._output = shape.unpack(weights)

        x = batch.inputs
        if random is not None:
            draws = random.random(
                (shape.n_layers, len(x), shape.directions * shape.n_units),
                dtype=np.float32,
            )
            self._masks = list(
                (draws >= dropout)
                * (np.ones((), np.result_type(x, weights)) / (1 - dropout or 1))
            )
        is_narrow = (
            shape.directions == 1 < shape.n_layers
            and shape.n_units <= _MOST_STACKED_UNITS
        )
        if (
            self._masks
            and is_narrow
            and len(batch.order) > 1
            and len(x) >= _LEAST_STACKED_ROWS
        ):
            self._stack = _PipelinedStack(
                _CELLS[shape.cell], list(self._cells.values()), batch, self._masks
            )
            x = self._stack.forward(self._states[:, 0])
        else:
            for layer in range(shape.n_layers):
                sides = [
                    self._scan(layer, side, x, random is not None)
                    for side in range(shape.directions)
                ]
                x = np.hstack(sides) if len(sides) > 1 else sides[0]
                if self._masks:
                    x *= self._masks[layer]
        self._top = x[batch.last]
        self.margin = np.diff(_affine(self._top, self._output))[:, 0]

    @property
    def leaving(self) -> np.ndarray:
        return self._as_given(self._states)

    def _as_scanned(self, states: np.ndarray) -> np.ndarray:
        """A copy by layer, direction and kind of state, and only then by sequence, longest first."""
        return (
            states[self.batch.order]
            .transpose(1, 2, 3, 0, 4)
            .astype(self.weights.dtype, order="C")
        )

    def _as_given(self, states: np.ndarray) -> np.ndarray:
        return states.transpose(3, 0, 1, 2, 4).take(
            np.argsort(self.batch.order), axis=0
        )

    def _scan(
        self, layer: int, direction: int, x: np.ndarray, record: bool
    ) -> np.ndarray:
        """Direction 1 reads the sequences turned around. In the top layer only its first step is used."""
        batch = self.batch
        steps = (
            batch.steps[:1]
            if direction and layer == self.shape.n_layers - 1
            else batch.steps
        )
        rows = batch.reversal[: steps[-1].stop] if direction else slice(None)
        scan = _LayerScan(
            _CELLS[self.shape.cell], self._cells[layer, direction], x[rows], steps
        )

        outputs = scanned = scan.forward(self._states[layer, direction], record)
        if direction:
            outputs = np.zeros((len(x), self.shape.n_units), x.dtype)
            outputs[rows] = scanned
        if record:
            self._scans[layer, direction] = scan, rows
        return outputs

    def backward(
        self, labels: np.ndarray | None, d_leaving: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradients of the summed cross-entropy with respect to the weights and the entering states.

        A chunk from within a sequence has no labels. The loss reaches it through ``d_leaving``.
        """
        d_leaving = np.full(
            (len(self.margin), *self.shape.state_shape), d_leaving, self.weights.dtype
        )
        gradient = np.empty_like(self.weights)
        d_states = self._as_scanned(d_leaving)
        d_cells, d_output = self.shape.unpack(gradient)
        d_margin = (
            np.zeros_like(self.margin)
            if labels is None
            else _sigmoid(self.margin) - labels
        )
        d_logits = np.outer(d_margin, [-1, 1]).astype(gradient.dtype)
        _set_affine_gradient(d_output, self._top, d_logits)

        d_x = np.zeros_like(self._masks[-1])
        d_x[self.batch.last] = d_logits @ self._output[:-1].T
        if self._stack:
            self._stack.backward(d_x, d_states[:, 0], list(d_cells.values()))
            return gradient, self._as_given(d_states)
        for layer in reversed(range(self.shape.n_layers)):
            d_outputs = (d_x * self._masks[layer]).reshape(
                len(d_x), self.shape.directions, -1
            )
            for direction in range(self.shape.directions):
                scan, rows = self._scans[at := (layer, direction)]
                d_gates = scan.backward(
                    d_outputs[rows, direction], d_states[at], d_cells[at]
                )
                if layer and direction:
                    d_x[rows] += d_gates @ scan.weights.from_input[:-1].T
                elif layer:
                    d_x = d_gates @ scan.weights.from_input[:-1].T
        return gradient, self._as_given(d_states)
