"""A bidirectional GRU with attention pooling, and its gradients.

The recurrence follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Both directions are stacked
along one axis and computed in a single loop. The last axis is the batch dimension, with one entry per window.
"""

import numpy as np

from jobscope.llm.training import Weights, random_weights, sigmoid


def init_weights(rng: np.random.Generator, inputs: int, hidden: int) -> Weights:
    """Initialize the network weights. Gate rows are ordered reset, update, candidate."""
    return {
        "gate_input": random_weights(rng, 2, 3 * hidden, inputs),
        "gate_state": random_weights(rng, 2, 3 * hidden, hidden) / 2,
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention_keys": random_weights(rng, hidden, 2 * hidden),
        "attention_query": random_weights(rng, hidden),
        "output": random_weights(rng, 2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


class GruForwardPass:
    """Forward pass over `inputs` of shape [position, window, feature]. `logits` holds one score per window.

    Attention is restricted to positions set in the [position, window] `word_mask`. The logit of a fully masked
    window is the output bias.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, word_mask: np.ndarray):
        self._weights = weights
        seq_len, batch_size, _ = inputs.shape
        hidden_size = weights["gate_state"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        self._gates = weights["gate_input"] @ self._inputs.swapaxes(2, 3)
        for gates, state, next_state in zip(
            self._gates, self._states, self._states[1:]
        ):
            state_proj = weights["gate_state"] @ state
            gates += weights["gate_bias"]
            gates[:, : 2 * hidden_size] = sigmoid(
                gates[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset, update, candidate = _split_gates(gates)
            np.tanh(candidate + reset * state_proj[:, 2 * hidden_size :], out=candidate)
            np.add(candidate, update * (state - candidate), out=next_state)

        self._read = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["attention_keys"] @ self._read)
        scores = np.where(word_mask, weights["attention_query"] @ self._keys, -60)
        exp_scores = np.exp(scores - scores.max(axis=0)) * word_mask
        self._attention = exp_scores / np.maximum(exp_scores.sum(axis=0), 1)
        self._votes = weights["output"] @ self._read
        self._pooled_vote = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled_vote + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        grad_position_logits = self._attention * grad_logits
        grad_scores = grad_position_logits * (self._votes - self._pooled_vote)
        grad_keys = (
            weights["attention_query"][:, None]
            * grad_scores[:, None]
            * (1 - self._keys**2)
        )
        grad_outputs = (
            weights["output"][:, None] * grad_position_logits[:, None]
            + weights["attention_keys"].T @ grad_keys
        )
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_gates = np.empty_like(self._gates)
        grad_state_proj = np.empty_like(self._gates)
        candidate_proj = weights["gate_state"][:, 2 * hidden_size :] @ self._states[:-1]
        grad_carry = np.zeros_like(grad_states[0])
        for position in reversed(range(len(grad_gates))):
            reset, update, candidate = _split_gates(self._gates[position])
            grad_reset, grad_update, grad_candidate = _split_gates(grad_gates[position])
            grad_state = grad_states[position] + grad_carry
            grad_candidate[:] = grad_state * (1 - update) * (1 - candidate**2)
            grad_update[:] = (
                grad_state
                * (self._states[position] - candidate)
                * update
                * (1 - update)
            )
            grad_reset[:] = (
                grad_candidate * candidate_proj[position] * reset * (1 - reset)
            )
            np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset],
                axis=1,
                out=grad_state_proj[position],
            )
            grad_carry = (
                grad_state * update
                + weights["gate_state"].swapaxes(1, 2) @ grad_state_proj[position]
            )

        grad_inputs = grad_gates.swapaxes(2, 3) @ weights["gate_input"]
        grad_weights = {
            "gate_input": (grad_gates @ self._inputs).sum(axis=0),
            "gate_state": (grad_state_proj @ self._states[:-1].swapaxes(2, 3)).sum(
                axis=0
            ),
            "gate_bias": grad_gates.sum(axis=(0, 3))[..., None],
            "attention_keys": (grad_keys @ self._read.swapaxes(1, 2)).sum(axis=0),
            "attention_query": np.einsum("pw,pkw->k", grad_scores, self._keys),
            "output": np.einsum("pw,phw->h", grad_position_logits, self._read),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden_size = gates.shape[1] // 3
    return (
        gates[:, :hidden_size],
        gates[:, hidden_size : 2 * hidden_size],
        gates[:, 2 * hidden_size :],
    )
