"""NumPy implementation of a GRU language model (Cho et al., 2014), run by each task on its own documents.

The output is a class-factored softmax (Goodman, 2001): symbol ``s`` is member ``s % width`` of class ``s // width``,
and its probability is P(class) * P(member | class). Each token needs two small softmaxes instead of one large one.

Texts are batched, one per *lane* (batch slot). Symbol windows have shape (steps, lanes) and states (hidden, lanes).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from shelfpress.llm.batches import lengths_to_offsets

END_SYMBOL = 0
_WINDOW_TOKENS = 1 << 14
# Deliberately not a power of two: rows of such a length would all compete for the same CPU cache lines.
_TOKENS_PER_CHUNK = 1200
_MAX_SAFE_LOGIT = 40
_MAX_LANES = 512
_MIN_UPDATES = 300

Weights = dict[str, np.ndarray]


def init_weights(priors: np.ndarray, n_hidden: int, seed: int) -> Weights:
    """Initialize small random weights that predict symbols in proportion to ``priors``, of shape (classes, width).

    The last column of each output matrix is its bias.
    """
    rng = np.random.default_rng(seed)
    n_inputs = max(n_hidden // 2, 1)

    def init_output_layer(prior: np.ndarray) -> np.ndarray:
        bias = np.log(prior / prior.sum(axis=-1, keepdims=True))
        return np.concatenate(
            [rng.normal(0, 0.01, (*prior.shape, n_hidden)), bias[..., None]], axis=-1
        )

    weights = {
        "embedding": rng.normal(0, 0.1, (priors.size, n_inputs)),
        "input": rng.normal(0, n_inputs**-0.5, (3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (3 * n_hidden, n_hidden)),
        # The update gate biases give the units initial memory timescales from one step to about fifty.
        "gate_bias": np.concatenate(
            [np.linspace(-0.5, 2, n_hidden), np.zeros(2 * n_hidden)]
        )[:, None],
        "class": init_output_layer(priors.sum(axis=1)),
        "member": init_output_layer(priors),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _forward_states(
    weights: Weights, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden state after each step as (steps, lanes, hidden + 1), with a trailing 1 for the output bias.

    An ``END_SYMBOL`` input resets the lane's state first. ``tape`` collects the activations for the backward pass.
    """
    n_hidden = len(state)
    input_weights = np.hstack([weights["input"], weights["gate_bias"]])
    embedded = np.hstack(
        [weights["embedding"], np.ones_like(weights["embedding"][:, :1])]
    ).take(inputs, axis=0)
    states = np.ones((*inputs.shape, n_hidden + 1), state.dtype)
    for step, carry_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
        prev_state = state * carry_mask
        input_proj = input_weights @ embedded[step].T
        hidden_proj = weights["recurrent"] @ prev_state
        # Update and reset gates, computed as (1 + tanh(x)) / 2 = sigmoid(2x).
        gates = input_proj[: 2 * n_hidden]
        candidate = input_proj[2 * n_hidden :]
        gates += hidden_proj[: 2 * n_hidden]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[n_hidden:] * hidden_proj[2 * n_hidden :]
        np.tanh(candidate, out=candidate)
        state = prev_state - candidate
        state *= gates[:n_hidden]
        state += candidate
        states[step, :, :n_hidden] = state.T
        if tape is not None:
            tape.append(
                (
                    carry_mask,
                    prev_state,
                    gates,
                    hidden_proj[2 * n_hidden :],
                    candidate,
                    embedded[step],
                )
            )
    return states


def _log_softmax(
    logits: np.ndarray, labels: np.ndarray, with_grads: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probability of each column's label and, optionally, the loss gradient. Overwrites ``logits``."""
    flat_indices = labels * np.intp(len(labels)) + np.arange(len(labels))
    if np.abs(max_logits := logits.max(axis=0)).max() > _MAX_SAFE_LOGIT:
        logits -= max_logits
    label_logits = logits.take(flat_indices)
    exp_logits = np.exp(logits, out=logits)
    normalizers = np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
    if with_grads:
        exp_logits *= 1 / normalizers
        exp_logits.ravel()[flat_indices] -= 1
    return label_logits - np.log(normalizers), exp_logits if with_grads else None


def _target_log_probs(
    weights: Weights, hidden: np.ndarray, targets: np.ndarray, grads: Weights | None
) -> np.ndarray:
    """Return the log probabilities of sorted targets.

    If ``grads`` is given, accumulate into it and overwrite ``hidden`` with its gradient.
    """
    classes, members = np.divmod(targets, weights["member"].shape[1])
    bounds = np.searchsorted(classes, np.arange(len(weights["class"]) + 1)).tolist()
    runs = [
        (class_id, slice(start, stop))
        for class_id, (start, stop) in enumerate(pairwise(bounds))
        if start < stop
    ]
    member_buffer = np.empty((weights["member"].shape[1], len(hidden)), hidden.dtype)
    for class_id, run in runs:
        np.matmul(weights["member"][class_id], hidden[run].T, out=member_buffer[:, run])
    member_log_probs, member_buffer = _log_softmax(
        member_buffer, members, grads is not None
    )
    class_log_probs, d_class_logits = _log_softmax(
        weights["class"] @ hidden.T, classes, grads is not None
    )
    if grads is not None:
        grads["class"] += d_class_logits @ hidden
        for class_id, run in runs:
            grads["member"][class_id] += member_buffer[:, run] @ hidden[run]
            np.matmul(
                member_buffer[:, run].T, weights["member"][class_id], out=hidden[run]
            )
        hidden += d_class_logits.T @ weights["class"]
    return class_log_probs + member_log_probs


def _window_log_probs(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
    grads: Weights | None = None,
) -> np.ndarray:
    """Apply ``_target_log_probs`` to the targets selected by ``mask``, in sorted chunks that fit the CPU cache."""
    indices = np.flatnonzero(mask)
    flat_states = states.reshape(targets.size, -1)
    log_probs = np.zeros(targets.size)
    indices = indices[np.argsort(targets.ravel()[indices], kind="stable")]
    for start in range(0, len(indices), _TOKENS_PER_CHUNK):
        chunk = indices[start : start + _TOKENS_PER_CHUNK]
        hidden = flat_states.take(chunk, axis=0)
        log_probs[chunk] = _target_log_probs(
            weights, hidden, targets.ravel()[chunk], grads
        )
        if grads is not None:
            flat_states[chunk] = hidden
    return log_probs.reshape(targets.shape)


def window_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
    state: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Run truncated backpropagation through time over one window and return the loss, gradients and last state."""
    n_hidden = len(state)
    tape = []
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    states = _forward_states(weights, inputs, state, tape)
    last_state = states[-1, :, :n_hidden].T.copy()
    loss = -_window_log_probs(weights, states, targets, mask, grads).sum()
    states[~mask] = 0

    d_state = np.zeros_like(state)
    d_preact = np.empty((3 * n_hidden, inputs.shape[1]), state.dtype)
    n_inputs = weights["input"].shape[1]
    d_input_weights = np.zeros((3 * n_hidden, n_inputs + 1), state.dtype)
    d_inputs = np.empty((n_inputs, *inputs.shape))
    d_update, d_reset, d_candidate = np.split(d_preact, 3)
    for step in reversed(range(len(inputs))):
        carry_mask, prev_state, gates, hidden_proj, candidate, embedded = tape.pop()
        d_state += states[step, :, :n_hidden].T
        d_prev_direct = d_state * gates[:n_hidden]
        np.multiply(d_state - d_prev_direct, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_state, prev_state - candidate, out=d_update)
        np.multiply(d_candidate, hidden_proj, out=d_reset)
        d_preact[: 2 * n_hidden] *= gates * (2 - 2 * gates)
        d_input_weights += d_preact @ embedded
        d_inputs[:, step] = weights["input"].T @ d_preact
        d_candidate *= gates[n_hidden:]
        grads["recurrent"] += d_preact @ prev_state.T
        d_state = (d_prev_direct + weights["recurrent"].T @ d_preact) * carry_mask

    grads["input"], grads["gate_bias"], ids = (
        d_input_weights[:, :-1],
        d_input_weights[:, -1:],
        inputs.ravel().astype(np.intp),
    )
    for column, values in enumerate(d_inputs):
        grads["embedding"][:, column] = np.bincount(
            ids, values.ravel(), len(grads["embedding"])
        )
    return loss, grads, last_state


def fit(
    weights: Weights, symbols: np.ndarray, window: int, learning_rate: float
) -> Weights:
    """Return the weights after one epoch of Adam over a stream of documents, each terminated by ``END_SYMBOL``."""
    weights = {name: values.copy() for name, values in weights.items()}
    n_lanes = int(np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _MAX_LANES))

    def batchify(values: np.ndarray) -> np.ndarray:
        return np.pad(values, (0, -len(values) % n_lanes)).reshape(n_lanes, -1).T.copy()

    inputs = batchify(np.roll(symbols, 1))
    targets = batchify(symbols)
    mask = batchify(np.ones(len(symbols), bool))
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    state = np.zeros((weights["recurrent"].shape[1], n_lanes), np.float32)
    # Smaller batches give noisier gradients, so scale the learning rate down.
    learning_rate *= (n_lanes / _MAX_LANES) ** 0.25
    for update, start in enumerate(range(0, len(inputs), window), 1):
        steps = slice(start, start + window)
        _, grads, state = window_gradients(
            weights, inputs[steps], targets[steps], mask[steps], state
        )
        grad_norm = sum(float(np.vdot(grad, grad)) for grad in grads.values()) ** 0.5
        step_size = (
            learning_rate
            * (1 - start / len(inputs))
            * (1 - 0.99**update) ** 0.5
            / (1 - 0.9**update)
        )
        for name, grad in grads.items():
            first_moment, second_moment = moments[name]
            # Average the gradient per token and clip its global norm to 1.
            grad /= max(grad_norm, window * n_lanes)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights[name] -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return weights


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each full document in a stream, carrying its state across windows.

    Documents of similar length are batched together, and each is dropped from the batch when it ends.
    """
    starts = lengths_to_offsets(lengths)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), _MAX_LANES):
        active = longest_first[batch_start : batch_start + _MAX_LANES]
        offset = 0
        state = np.zeros((weights["recurrent"].shape[1], len(active)), np.float32)
        while len(active):
            steps = np.arange(
                offset, min(offset + _WINDOW_TOKENS // len(active), lengths[active[0]])
            )[:, None]
            indices = starts[active] + np.minimum(steps, lengths[active] - 1)
            states = _forward_states(weights, symbols[indices - 1], state)
            totals[active] += _window_log_probs(
                weights, states, symbols[indices], steps < lengths[active]
            ).sum(axis=0)
            offset += len(steps)
            active = active[lengths[active] > offset]
            state = states[-1, : len(active), :-1].T.copy()
    return totals
