"""A bidirectional GRU that predicts class probabilities for each byte in a window.

The cell follows Cho et al. (2014). Its two gates use hard sigmoids, which cost a tenth as much as smooth ones. Each
time step is vectorized across both directions and a batch of windows, so it takes only a few NumPy calls.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. It sets the update gate to zero, leaving the hidden state unchanged.
PADDING_ID = 256
_VOCAB_SIZE = 257

_WINDOW_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_GRADIENT_CLIP_THRESHOLD = 1.0


class ByteGru(NamedTuple):
    """GRU weights. Gates are ordered (update, reset, candidate) and directions are ordered (forward, backward)."""

    inputs: np.ndarray  # shape: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    output: np.ndarray  # shape: (direction, class, unit)
    bias: np.ndarray  # shape: (class,)

    @classmethod
    def untrained(
        cls, units: int, num_classes: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(
            [[[0.2]], [[0.7]], [[0.0]]],
            [[[0.05]], [[0.05]], [[0.3]]],
            (3, 2 * _VOCAB_SIZE, units),
        )
        inputs[0, PADDING_ID::_VOCAB_SIZE] = -1e4
        recurrent = rng.normal(
            0, [[[[0.05]]], [[[0.05]]], [[[0.6]]]], (3, 2, units, units)
        ) / np.sqrt(units)
        output = rng.normal(0, 0.5, (2, num_classes, units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros(num_classes))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map symbols of shape (position, window) to probabilities of shape (class, position, window)."""
        states = self._blank_states(windows)
        for t, symbols in enumerate(_bidirectional_indices(windows)):
            self._step(symbols, states[t], states[t + 1])
        return self._read_out(states[1:])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate the mean cross-entropy loss through time. ``labels`` has the same shape as ``windows``."""
        symbols = _bidirectional_indices(windows)
        states = self._blank_states(windows)
        activations = [
            self._step(symbols[t], states[t], states[t + 1])
            for t in range(len(windows))
        ]

        valid_mask = windows != PADDING_ID
        grad_logits = self._read_out(states[1:]) - (
            labels == np.arange(len(self.bias))[:, None, None]
        )
        grad_logits *= valid_mask / valid_mask.sum()
        grad_direction_logits = (
            np.stack((grad_logits, grad_logits[:, ::-1])).transpose(2, 0, 3, 1).copy()
        )
        grad_from_output = grad_direction_logits @ self.output

        grad_gates = np.empty((3, *grad_from_output.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for t, ((update, reset, candidate), candidate_projection) in reversed(
            list(enumerate(activations))
        ):
            grad_state += grad_from_output[t]
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_update = (
                grad_state * (candidate - states[t]) * ((update > 0) & (update < 1))
            )
            grad_reset = (
                grad_candidate * candidate_projection * ((reset > 0) & (reset < 1))
            )
            grad_gates[:, t] = grad_projections = np.stack(
                (grad_update, grad_reset, grad_candidate)
            )
            grad_projections[2] *= reset
            grad_recurrent += states[t].mT @ grad_projections
            grad_state = grad_state * (1 - update) + (
                grad_projections @ self.recurrent.mT
            ).sum(axis=0)

        units = states.shape[-1]
        flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
        grad_inputs = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_gates
            ]
        )
        grad_output = (grad_direction_logits.mT @ states[1:]).sum(axis=0)
        return ByteGru(
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_output,
            grad_logits.sum(axis=(1, 2)),
        )

    def _blank_states(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros(
            (len(windows) + 1, 2, windows.shape[1], self.inputs.shape[-1]),
            self.inputs.dtype,
        )

    def _step(
        self, symbols: np.ndarray, state: np.ndarray, next_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write ``next_state`` in place; return the gates and the candidate's recurrent projection before reset."""
        gates = self.inputs.take(symbols, axis=1)
        projections = state @ self.recurrent
        gates[:2] += projections[:2]
        gates[:2].clip(0, 1, out=gates[:2])
        update, reset, candidate = gates
        candidate += reset * projections[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= update
        next_state += state
        return gates, projections[2]

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states.mT
        logits = (
            direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        ).transpose(1, 0, 2)
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> ByteGru:
    """Train a network with Adam on windows of shape (position, window), with one label per window.

    Sampling is class-balanced. About half of the windows are spliced with another window at a random position, so
    that the network learns to label individual positions and not just whole windows.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteGru.untrained(units, len(class_counts), rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    positions = np.arange(len(windows))[:, None]
    pairs = rng.choice(
        len(labels),
        (steps, 2, _WINDOW_BATCH_SIZE),
        p=1 / (class_counts[labels] * len(class_counts)),
    )

    for step, (prefix_ids, suffix_ids) in enumerate(pairs, 1):
        window_ids = np.where(
            positions < rng.integers(1, 2 * len(windows), _WINDOW_BATCH_SIZE),
            prefix_ids,
            suffix_ids,
        )
        gradients = network.gradients(
            windows[positions, window_ids], labels[window_ids]
        )
        clip_divisor = max(
            1.0,
            np.sqrt(sum(np.vdot(grad, grad) for grad in gradients))
            / _GRADIENT_CLIP_THRESHOLD,
        )
        step_size = (
            _LEARNING_RATE
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input embedding table, with shape (step, direction, window)."""
    return np.stack((windows, windows[::-1] + _VOCAB_SIZE), axis=1).astype(np.intp)
