"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shiftlake.llm.arrays import Lockstep


class _ForwardCache(NamedTuple):
    """Forward-pass activations for one direction, in traversal order."""

    walk: Lockstep
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """LSTM weights, with direction as the first axis. Features should include a constant for bias.

    Gate weights are concatenated in the order input, forget, output, candidate.
    """

    from_input: np.ndarray
    from_state: np.ndarray
    to_logit: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        shapes = [
            (2, input_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, hidden_size),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.from_input, self.from_state, self.to_logit

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row of ``features`` (concatenated sequences)."""
        return self._read_out(
            [self._run(direction, features, lengths) for direction in (0, 1)]
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``weights``."""
        caches = [self._run(direction, features, lengths) for direction in (0, 1)]
        d_logits = (_sigmoid(self._read_out(caches)) - labels) / len(labels)
        grads = [
            self._run_back(d, cache, features, d_logits)
            for d, cache in enumerate(caches)
        ]
        return [np.stack(pair) for pair in zip(*grads)]

    def _read_out(self, caches: list[_ForwardCache]) -> np.ndarray:
        logits = np.zeros(len(caches[0].states), self.to_logit.dtype)
        for cache, output_weights in zip(caches, self.to_logit):
            logits[cache.walk.order] += cache.states @ output_weights
        return logits

    def _run(
        self, direction: int, features: np.ndarray, lengths: np.ndarray
    ) -> _ForwardCache:
        schedule = Lockstep.over(lengths, backward=bool(direction))
        hidden_size = self.to_logit.shape[1]
        gates = (features @ self.from_input[direction])[schedule.order].reshape(
            -1, 4, hidden_size
        )
        cells, states = np.empty((2, len(gates), hidden_size), gates.dtype)
        cell = state = np.zeros((len(lengths), hidden_size), gates.dtype)
        for step in schedule.steps:
            gates_t = gates[step]
            gates_t += (state[: len(gates_t)] @ self.from_state[direction]).reshape(
                gates_t.shape
            )
            gates_t[:, :3], gates_t[:, 3] = _sigmoid(gates_t[:, :3]), np.tanh(
                gates_t[:, 3]
            )
            cells[step] = cell = (
                gates_t[:, 1] * cell[: len(gates_t)] + gates_t[:, 0] * gates_t[:, 3]
            )
            states[step] = state = gates_t[:, 2] * np.tanh(cell)
        return _ForwardCache(schedule, gates, cells, states)

    def _run_back(
        self,
        direction: int,
        cache: _ForwardCache,
        features: np.ndarray,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute one direction's weight gradients by backpropagation through time."""
        schedule, gates, cells, states = cache
        prev_cells = np.zeros_like(cells)
        prev_states = np.zeros_like(states)
        for prev_step, step in zip(schedule.steps, schedule.steps[1:]):
            active = slice(prev_step.start, prev_step.start + step.stop - step.start)
            prev_cells[step], prev_states[step] = cells[active], states[active]
        input_gate, forget_gate, output_gate, candidate = gates.transpose(1, 0, 2)
        tanh_cells = np.tanh(cells)
        d_logits = d_logits[schedule.order]
        d_gates = np.stack(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=1,
        )
        d_states = np.outer(d_logits, self.to_logit[direction])
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        d_state_next = d_cell_next = states[:0]
        for step in reversed(schedule.steps):
            d_state = d_states[step]
            d_state[: len(d_state_next)] += d_state_next
            d_cell = d_state * d_state_d_cell[step]
            d_cell[: len(d_cell_next)] += d_cell_next
            d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state_next = (
                d_gates[step].reshape(len(d_cell), -1) @ self.from_state[direction].T
            )
            d_cell_next = d_cell * forget_gate[step]
        d_gates_flat = d_gates.reshape(len(gates), -1)
        return (
            features[schedule.order].T @ d_gates_flat,
            prev_states.T @ d_gates_flat,
            d_logits @ states,
        )


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int = 24,
    num_steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> BiLstm:
    """Train on (features, labels) sequences with Adam and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    model = BiLstm.untrained(examples[0][0].shape[1], hidden_size, rng)
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in model.weights]
    for step in range(1, num_steps + 1):
        features, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        grads = model.gradients(np.vstack(features), lengths, np.concatenate(labels))
        step_size = (
            learning_rate
            * (1 - step / (num_steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            model.weights, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
