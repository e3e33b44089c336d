"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Sequences are the columns of a ``(steps, batch_size)`` array of tokens: byte values, or ``PAD``
past the end of a sequence. Gates are stacked in the order reset, update, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
RESET, UPDATE, CANDIDATE = range(3)
DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. All arrays except the bias have one entry per direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize small random weights, with the update gate forced to zero on padding."""
        inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
        inputs[:, UPDATE] -= 0.5
        inputs[:, UPDATE, PAD] = -1e4
        recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((num_classes, 1))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return per-position class probabilities, shaped ``(steps, num_classes, batch_size)``."""
        steps, batch_size = tokens.shape
        logits = np.tile(self.bias, (steps, 1, batch_size))
        for direction, order in enumerate(DIRECTIONS):
            for logit, (_, state) in zip(
                logits[order], self._scan(direction, tokens), strict=True
            ):
                logit += self.outputs[direction] @ state.T
        return _softmax(logits)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-position cross-entropy against the sequence labels."""
        traces = [self._trace(direction, tokens) for direction in range(2)]
        states = [
            traces[direction][1][1:][order]
            for direction, order in enumerate(DIRECTIONS)
        ]
        logits = sum(
            self.outputs[direction] @ states[direction].swapaxes(1, 2)
            for direction in range(2)
        )
        d_logits = _softmax(logits + self.bias)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (tokens != PAD)[:, None] / np.count_nonzero(tokens != PAD)
        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, order in enumerate(DIRECTIONS):
            grads.outputs[direction] = (d_logits @ states[direction]).sum(axis=0)
            d_output = d_logits[order].swapaxes(1, 2) @ self.outputs[direction]
            d_gates, grads.recurrent[direction] = self._unroll(
                direction, *traces[direction], d_output
            )
            grads.inputs[direction] = _sum_by_symbol(tokens[order], d_gates)
        return grads

    def _scan(
        self, direction: int, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the gates and hidden state after each step. The next step overwrites both."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((tokens.shape[1], inputs.shape[-1]), inputs.dtype)
        gates, state_proj = np.empty((2, 3, *state.shape), inputs.dtype)
        (reset, update, candidate), sigmoid_gates, delta = (
            gates,
            gates[:CANDIDATE],
            state_proj[CANDIDATE],
        )
        for step_tokens in tokens[DIRECTIONS[direction]]:
            inputs.take(step_tokens, axis=1, out=gates, mode="clip")
            np.matmul(state, recurrent, out=state_proj)
            sigmoid_gates += state_proj[:CANDIDATE]
            # Compute sigmoid(2x) via tanh, which is faster in NumPy.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            delta *= reset
            candidate += delta
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=delta)
            delta *= update
            state += delta
            yield gates, state

    def _trace(
        self, direction: int, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gates and hidden states of all steps, including the initial state."""
        (steps, batch_size), hidden_size = tokens.shape, self.inputs.shape[-1]
        gates = np.empty((steps, 3, batch_size, hidden_size), self.inputs.dtype)
        states = np.zeros((steps + 1, batch_size, hidden_size), self.inputs.dtype)
        for step, activations in enumerate(self._scan(direction, tokens)):
            gates[step], states[step + 1] = activations
        return gates, states

    def _unroll(
        self,
        direction: int,
        gates: np.ndarray,
        states: np.ndarray,
        d_output: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time; return gradients for gate inputs and recurrent weights."""
        recurrent = self.recurrent[direction]
        prev_states = states[:-1]
        reset, update, candidate = gates.swapaxes(0, 1)
        d_gates = np.empty_like(gates)
        d_gates[:, CANDIDATE] = update * (1 - candidate**2)
        d_gates[:, UPDATE] = (candidate - prev_states) * 2 * update * (1 - update)
        candidate_proj = prev_states @ recurrent[CANDIDATE]
        d_gates[:, RESET] = (
            d_gates[:, CANDIDATE] * candidate_proj * 2 * reset * (1 - reset)
        )
        recurrent_t = np.ascontiguousarray(recurrent.swapaxes(1, 2))
        d_state = np.zeros_like(states[0])
        d_recurrent = np.zeros_like(recurrent)
        for step in reversed(range(len(gates))):
            d_state += d_output[step]
            d_gates[step] *= d_state
            d_state_proj = d_gates[step].copy()
            d_state_proj[CANDIDATE] *= reset[step]
            d_recurrent += prev_states[step].T @ d_state_proj
            d_state = d_state * (1 - update[step]) + (d_state_proj @ recurrent_t).sum(
                axis=0
            )
        return d_gates, d_recurrent


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    rates: Iterable[float],
) -> None:
    """Update the weights in place, with one Adam step per batch of tokens and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, (tokens, labels)) in enumerate(zip(rates, batches, strict=False), 1):
        grads = network.gradients(tokens, labels)
        norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad /= max(norm, 1)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _sum_by_symbol(tokens: np.ndarray, d_gates: np.ndarray) -> np.ndarray:
    unique_tokens, inverse = np.unique(tokens.ravel(), return_inverse=True)
    one_hot = (np.arange(len(unique_tokens))[:, None] == inverse).astype(d_gates.dtype)
    sums = np.zeros((3, PAD + 1, d_gates.shape[-1]), d_gates.dtype)
    sums[:, unique_tokens] = one_hot @ d_gates.swapaxes(0, 1).reshape(
        3, tokens.size, -1
    )
    return sums
