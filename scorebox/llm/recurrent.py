"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The network runs on windows of words. Each window is a column of row indices into an embedding table. Array axes are
ordered as step, direction, gate, window and unit.
"""

from __future__ import annotations

import numpy as np

from scorebox.llm.arrays import sigmoid, softmax

# Embedding index used to pad a window after its last word. Padded steps are masked out of attention.
PADDING = 0

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise both directions' update, reset and candidate gates, and the attention and output layers."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3, 1, hidden_size)),
        "attention": rng.normal(0, 0.1, (2, hidden_size, 1)),
        "output": rng.normal(0, 0.1, (2, hidden_size, 1)),
        "offset": np.zeros(1),
    }
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


def log_odds(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the predicted logit for each window."""
    attention, word_logits = _attention_pool(
        weights, _gru_forward(weights, embeddings, windows), windows
    )
    return (attention * word_logits).sum(0) + weights["offset"]


def compute_gradients(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the weights and the embeddings."""
    cache: list[tuple] = []
    states = _gru_forward(weights, embeddings, windows, cache)
    attention, word_logits = _attention_pool(weights, states, windows)
    pooled = (attention * word_logits).sum(0)
    d_logits = (sigmoid(pooled + weights["offset"]) - labels) / len(labels)
    d_word_logits = _stack_bidirectional(attention * d_logits)[..., None]
    d_attn_scores = _stack_bidirectional(attention * (word_logits - pooled) * d_logits)[
        ..., None
    ]
    d_states = (
        d_word_logits * weights["output"].mT + d_attn_scores * weights["attention"].mT
    )

    d_gates = np.empty((len(windows), 2, 3, *states.shape[2:]), states.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step in reversed(range(len(windows))):
        prev_state, update, reset, candidate_proj, candidate = cache[step]
        d_state = d_state + d_states[step]
        d_gate = d_gates[step]
        d_gate[:, 0] = d_state * (candidate - prev_state) * update * (1 - update)
        d_gate[:, 2] = d_state * update * (1 - candidate**2)
        d_gate[:, 1] = d_gate[:, 2] * candidate_proj * reset * (1 - reset)
        d_hidden_proj = d_gate.copy()
        d_hidden_proj[:, 2] *= reset
        d_recurrent += prev_state.mT[:, None] @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ weights["recurrent"].mT
        ).sum(1)

    d_gates[:, 1] = d_gates[::-1, 1].copy()
    d_input_proj = np.moveaxis(d_gates, 0, 2).reshape(2, 3, windows.size, -1)
    d_weights = {
        "input": embeddings[windows.ravel()].T @ d_input_proj,
        "recurrent": d_recurrent,
        "bias": d_input_proj.sum(2, keepdims=True),
        "attention": (states.mT @ d_attn_scores).sum(0),
        "output": (states.mT @ d_word_logits).sum(0),
        "offset": d_logits.sum(keepdims=True),
    }
    d_inputs = (d_input_proj @ weights["input"].mT).sum((0, 1))
    d_embeddings = np.column_stack(
        [np.bincount(windows.ravel(), grad, len(embeddings)) for grad in d_inputs.T]
    )
    return d_weights, d_embeddings.astype(embeddings.dtype)


def _gru_forward(
    weights: Weights,
    embeddings: np.ndarray,
    windows: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Return each direction's hidden states in processing order, saving activations to ``cache`` for backprop."""
    state = np.zeros((2, windows.shape[1], weights["bias"].shape[-1]), embeddings.dtype)
    states = np.empty((len(windows), *state.shape), state.dtype)
    bias = np.repeat(weights["bias"], windows.shape[1], axis=2)
    for step, word_ids in enumerate(_stack_bidirectional(windows)):
        input_proj = (
            embeddings.take(word_ids, axis=0)[:, None] @ weights["input"] + bias
        )
        hidden_proj = state[:, None] @ weights["recurrent"]
        update, reset = sigmoid(input_proj[:, :2] + hidden_proj[:, :2]).swapaxes(0, 1)
        candidate = np.tanh(input_proj[:, 2] + reset * hidden_proj[:, 2])
        if cache is not None:
            cache.append((state, update, reset, hidden_proj[:, 2], candidate))
        state = states[step] = state + update * (candidate - state)
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's attention weight and output logit, computed from its forward and backward states."""
    projected = states @ np.concatenate(
        [weights["attention"], weights["output"]], axis=-1
    )
    attn_scores, word_logits = np.moveaxis(projected[:, 0] + projected[::-1, 1], -1, 0)
    return (
        softmax(np.where(windows == PADDING, -np.inf, attn_scores), axis=0),
        word_logits,
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
