"""A small bidirectional LSTM in NumPy for binary sequence labeling.

The forget gate is the complement of the input gate (Greff et al., 2017). This bounds the cell
state, so behavior is stable on sequences far longer than any seen in training. Sequences are passed
concatenated in one matrix, with their lengths, and are processed in lockstep without padding.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from specsift.llm.logistic import sigmoid

_NUM_GATES = 3


class BiLstm:
    """A bidirectional LSTM with a skip connection from each input to its output."""

    def __init__(self, inputs: int, hidden: int = 12, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._hidden = hidden
        projection_size = 2 * _NUM_GATES * hidden + 1
        self.parameters = {
            "input": self._random.normal(0, 0.01, (inputs, projection_size)),
            "bias": np.zeros(projection_size),
            "recurrent": self._random.normal(0, 0.1, (2, hidden, _NUM_GATES * hidden)),
            "output": self._random.normal(0, 0.3, (2, hidden)),
        }

    def project(self, features: np.ndarray) -> np.ndarray:
        """Project features to both directions' gate inputs, plus a final skip-connection column."""
        return features @ self.parameters["input"] + self.parameters["bias"]

    def margins(
        self,
        projected: np.ndarray,
        lengths: np.ndarray,
        tapes: tuple[list, list] | None = None,
    ) -> np.ndarray:
        """Return the logit of every item. ``tapes`` record activations for :meth:`gradients`."""
        logits = projected[:, -1].copy()
        size = self._hidden
        for direction, gate_inputs in enumerate(np.split(projected[:, :-1], 2, axis=1)):
            state = cell = np.zeros((len(lengths), size))
            for rows in _iter_time_steps(lengths, backwards=bool(direction)):
                prev_state = state[: len(rows)]
                prev_cell = cell[: len(rows)]
                preact = (
                    gate_inputs[rows]
                    + prev_state @ self.parameters["recurrent"][direction]
                )
                gates = sigmoid(preact[:, : 2 * size])
                candidate = np.tanh(preact[:, 2 * size :])
                in_gate = gates[:, :size]
                out_gate = gates[:, size:]
                cell = prev_cell + in_gate * (candidate - prev_cell)
                state = out_gate * (cell_tanh := np.tanh(cell))
                logits[rows] += state @ self.parameters["output"][direction]
                if tapes:
                    step = (
                        rows,
                        prev_state,
                        prev_cell,
                        in_gate,
                        out_gate,
                        candidate,
                        cell_tanh,
                    )
                    tapes[direction].append(step)
        return logits

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        projected = self.project(features)
        tapes = ([], [])
        d_logits = (sigmoid(self.margins(projected, lengths, tapes)) - labels) / len(
            labels
        )
        grads = {
            name: np.zeros_like(self.parameters[name])
            for name in ("recurrent", "output")
        }
        d_gate_inputs = np.zeros((2, len(features), _NUM_GATES * self._hidden))
        for direction, tape in enumerate(tapes):
            d_state_next, d_cell_next = np.zeros((2, len(lengths), self._hidden))
            for (
                rows,
                prev_state,
                prev_cell,
                in_gate,
                out_gate,
                candidate,
                cell_tanh,
            ) in reversed(tape):
                active = slice(len(rows))
                d_output = np.outer(
                    d_logits[rows], self.parameters["output"][direction]
                )
                d_state = d_state_next[active] + d_output
                d_cell = d_cell_next[active] + d_state * out_gate * (1 - cell_tanh**2)
                d_in_gate = d_cell * (candidate - prev_cell) * in_gate * (1 - in_gate)
                d_out_gate = d_state * cell_tanh * out_gate * (1 - out_gate)
                d_preact = np.hstack(
                    [d_in_gate, d_out_gate, d_cell * in_gate * (1 - candidate**2)]
                )
                d_gate_inputs[direction, rows] = d_preact
                grads["output"][direction] += d_logits[rows] @ (out_gate * cell_tanh)
                grads["recurrent"][direction] += prev_state.T @ d_preact
                d_state_next[active] = (
                    d_preact @ self.parameters["recurrent"][direction].T
                )
                d_cell_next[active] = d_cell * (1 - in_gate)
        d_projected = np.column_stack([*d_gate_inputs, d_logits])
        return grads | {
            "input": features.T @ d_projected,
            "bias": d_projected.sum(axis=0),
        }

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        updates: int,
        batch_size: int = 16,
        rate: float = 0.02,
    ) -> None:
        """Train on (features, labels) with Adam, decaying the learning rate linearly to zero."""
        means, variances = ({name: 0.0 for name in self.parameters} for _ in range(2))
        for update in range(1, updates + 1):
            features, labels = zip(
                *(examples[i] for i in self._random.choice(len(examples), batch_size))
            )
            lengths = np.array([len(sequence) for sequence in labels])
            grads = self.gradients(np.vstack(features), lengths, np.concatenate(labels))
            step_size = (
                rate
                * (1 - update / updates)
                * (1 - 0.99**update) ** 0.5
                / (1 - 0.9**update)
            )
            for name, grad in grads.items():
                means[name] = 0.9 * means[name] + 0.1 * grad
                variances[name] = 0.99 * variances[name] + 0.01 * grad**2
                self.parameters[name] -= (
                    step_size * means[name] / (variances[name] ** 0.5 + 1e-4)
                )


def _iter_time_steps(lengths: np.ndarray, backwards: bool) -> Iterator[np.ndarray]:
    """Yield each time step's row indices, longest sequence first so batch positions stay fixed."""
    longest_first = np.argsort(-lengths, kind="stable")
    ends = lengths.cumsum()
    starts = (ends - 1 if backwards else ends - lengths)[longest_first]
    for step, num_active in enumerate(np.bincount(lengths)[:0:-1].cumsum()[::-1]):
        yield starts[:num_active] + (-step if backwards else step)
