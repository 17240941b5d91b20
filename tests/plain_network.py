"""Unoptimized reference implementation of a recurrent network (GRU or LSTM) for tests."""

import numpy as np
import pandas as pd


def sigmoid(x):
    return np.exp(-np.logaddexp(0, -x))


class ReferenceNetwork:
    """Runs the forward pass for one sequence, one time step at a time, using the saved weights table."""

    def __init__(self, data_dir: str, name: str) -> None:
        weights = (
            pd.read_parquet(f"{data_dir}/rnn_weights.parquet")
            .query("model_name == @name")
            .sort_values("unit_no")
        )
        self.gates = {
            key: [
                np.stack(gate[column])
                for column in ("in_weights", "in_bias", "state_weights", "state_bias")
            ]
            for key, gate in weights.groupby(["layer_no", "direction_no", "gate"])
        }
        self.output = self.gates.pop(
            next(key for key in self.gates if key[2] == "logit")
        )

    def states(
        self, layer: int, direction: int, inputs: list[np.ndarray]
    ) -> list[np.ndarray]:
        gates = {
            key[2]: gate
            for key, gate in self.gates.items()
            if key[:2] == (layer, direction)
        }
        h = c = np.zeros(len(next(iter(gates.values()))[1]))
        hidden_states = []
        for x in inputs:
            x_proj = {name: gate[0] @ x + gate[1] for name, gate in gates.items()}
            h_proj = {name: gate[2] @ h + gate[3] for name, gate in gates.items()}
            activations = {name: sigmoid(x_proj[name] + h_proj[name]) for name in gates}
            if "z" in gates:
                h = (1 - activations["z"]) * np.tanh(
                    x_proj["n"] + activations["r"] * h_proj["n"]
                ) + activations["z"] * h
            else:
                c = activations["f"] * c + activations["i"] * np.tanh(
                    x_proj["g"] + h_proj["g"]
                )
                h = activations["o"] * np.tanh(c)
            hidden_states.append(h)
        return hidden_states

    def probability(self, inputs: list[np.ndarray]) -> float:
        last_layer, last_direction, _ = max(self.gates)
        for layer in range(last_layer + 1):
            forward = self.states(layer, 0, inputs)
            inputs = (
                np.hstack([forward, self.states(layer, 1, inputs[::-1])[::-1]])
                if last_direction
                else forward
            )
        logits = self.output[0] @ inputs[-1] + self.output[1]
        return sigmoid(logits[1] - logits[0])
