"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have the axes (step, window, unit). Weights are indexed by direction and then by gate: reset, update
and candidate. The gates' input projections are computed once per distinct word and then looked up.
"""

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = (slice(None), slice(None, None, -1))
_WINDOW_BATCH_SIZE = 512


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize the GRU, attention and output layers with small random weights and zero biases."""
    shapes = {
        "input": (2, 3, input_size, units),
        "recurrent": (2, 3, units, units),
        "heads": (2, units, 2),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-2]), shape)
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3, 1, units)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def window_logits(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute the logit for each column of ``windows``, whose entries are row indices into ``vectors``."""
    input_proj = vectors @ weights["input"] + weights["gate_bias"]
    logits = np.empty(windows.shape[1], input_proj.dtype)
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
        directions = zip(input_proj, weights["recurrent"], _DIRECTIONS)
        states = [
            _recurrent_forward(proj, recurrent, batch[order])[order]
            for proj, recurrent, order in directions
        ]
        logits[start : start + _WINDOW_BATCH_SIZE] = _attention_pool(weights, states)[0]
    return logits


def gradients(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the windows' mean cross-entropy with respect to ``weights`` and ``vectors``."""
    input_proj = vectors @ weights["input"] + weights["gate_bias"]
    caches = ([], [])
    states = [
        _recurrent_forward(
            input_proj[direction],
            weights["recurrent"][direction],
            windows[order],
            caches[direction],
        )[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    logits, attention, step_logits = _attention_pool(weights, states)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_heads = (attention * d_logits)[..., None] * np.stack(
        [step_logits - logits, np.ones_like(step_logits)], axis=-1
    )
    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "heads", "gate_bias")
    }
    d_vectors = np.zeros_like(vectors)
    for direction, order in enumerate(_DIRECTIONS):
        d_states = (d_heads @ weights["heads"][direction].T)[order]
        d_input_proj, grads["recurrent"][direction] = _recurrent_backward(
            weights["recurrent"][direction], caches[direction], d_states
        )
        word_ids = windows[order].ravel()
        grads["heads"][direction] = np.tensordot(
            states[direction], d_heads, axes=([0, 1], [0, 1])
        )
        grads["input"][direction] = vectors[word_ids].T @ d_input_proj
        grads["gate_bias"][direction] = d_input_proj.sum(axis=1, keepdims=True)
        np.add.at(
            d_vectors,
            word_ids,
            (d_input_proj @ weights["input"][direction].transpose(0, 2, 1)).sum(axis=0),
        )
    return grads | {"bias": d_logits.sum(keepdims=True)}, d_vectors


def _recurrent_forward(
    input_proj: np.ndarray,
    recurrent: np.ndarray,
    windows: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    states = np.zeros(
        (len(windows) + 1, windows.shape[1], recurrent.shape[-1]), input_proj.dtype
    )
    for step, word_ids in enumerate(windows):
        state = states[step]
        step_input = input_proj.take(word_ids, axis=1)
        hidden_proj = state @ recurrent
        reset, update = sigmoid(step_input[:2] + hidden_proj[:2])
        candidate = np.tanh(step_input[2] + reset * hidden_proj[2])
        np.add(state, update * (candidate - state), out=states[step + 1])
        if cache is not None:
            cache.append((state, reset, update, candidate, hidden_proj[2]))
    return states[1:]


def _recurrent_backward(
    recurrent: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning gradients for each step's input projections and for ``recurrent``."""
    d_input_proj = []
    d_recurrent = np.zeros_like(recurrent)
    d_next_state = 0
    for (state, reset, update, candidate, hidden_proj), d_output in zip(
        reversed(cache), d_states[::-1]
    ):
        d_state = d_next_state + d_output
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
        d_input_proj.append(np.stack([d_reset, d_update, d_candidate]))
        d_recurrent += state.T @ d_hidden_proj
        d_next_state = d_state * (1 - update) + (
            d_hidden_proj @ recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    return np.concatenate(d_input_proj[::-1], axis=1), d_recurrent


def _attention_pool(
    weights: Weights, states: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-window logits, per-step attention weights and per-step logits.

    The output layer is linear, so applying it before the weighted sum equals applying it to the pooled state.
    """
    heads = sum(
        direction_states @ head
        for direction_states, head in zip(states, weights["heads"])
    )
    attention_scores = heads[..., 0]
    step_logits = heads[..., 1] + weights["bias"]
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * step_logits).sum(axis=0), attention, step_logits
