"""A GRU language model (Cho et al. 2014) over symbols, with a class-factored softmax.

A symbol's probability is its class probability times its probability within the class (Goodman
2001), so ``n`` classes of ``n`` symbols need only ``2 * n`` outputs. Texts are packed into parallel
*lanes*, which form the batch dimension. Each lane is processed in windows. The hidden state carries
over between windows and is reset only at the start of a text.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

from knotwork.llm.kernels.adam import Adam, Weights

# End-of-sequence symbol. As an input, it marks the start of a text.
END_SYMBOL = 0

# Truncation length for backpropagation through time.
_BPTT_STEPS = 16
_TRAINING_LANES = (8, 600)
_UPDATES_PER_BATCH = 64

_MAX_SCORING_LANES = 500
_SCORING_WINDOW_SYMBOLS = 8_000

# A matrix product over this many states fits in the CPU cache and is twice as fast as a larger one.
_PRODUCT_ROWS = 1_000


class _ForwardCache(NamedTuple):
    """Forward-pass activations for one window, each with shape ``(step, ..., unit, lane)``."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_weights(frequencies: np.ndarray, n_units: int, seed: int) -> Weights:
    """Initialize a network that predicts the unigram ``frequencies`` regardless of its input.

    Frequencies must be positive, and their number must be a perfect square. The gate order is
    update, reset, candidate. The last column of each output layer is its bias.
    """
    rng = np.random.default_rng(seed)
    n_classes = math.isqrt(len(frequencies))
    weights = {
        "input": rng.normal(0, 0.1, (len(frequencies), 3, n_units)),
        "recurrent": rng.normal(0, 0.1, (3, n_units, n_units)),
        "classes": np.zeros((n_classes, n_units + 1)),
        "members": np.zeros((n_classes, n_classes, n_units + 1)),
    }
    # Bias the update gates so that initial memory timescales range from one word to dozens.
    weights["input"][:, 0] += np.linspace(-1, 3.5, n_units)
    by_class = frequencies.reshape(n_classes, n_classes)
    weights["classes"][:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
    weights["members"][:, :, -1] = np.log(
        by_class / by_class.sum(axis=1, keepdims=True)
    )
    return {name: param.astype(np.float32) for name, param in weights.items()}


def train_on_symbols(optimizer: Adam, symbols: np.ndarray) -> None:
    """Train on every symbol of concatenated texts using truncated backpropagation through time."""
    n_lanes = int(
        np.clip(len(symbols) // (_BPTT_STEPS * _UPDATES_PER_BATCH), *_TRAINING_LANES)
    )
    shape = (n_lanes, math.ceil(len(symbols) / n_lanes))
    inputs, targets = (
        np.resize(np.roll(symbols, lag), shape).T.copy() for lag in (1, 0)
    )
    state = _zero_state(optimizer.weights, n_lanes)
    for start in range(0, len(inputs), _BPTT_STEPS):
        window = slice(start, start + _BPTT_STEPS)
        grads, state = gradients(
            optimizer.weights, inputs[window], targets[window], state
        )
        optimizer.step(grads)


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-likelihood of each text ``symbols[offsets[i]:offsets[i + 1]]``."""
    lengths = np.diff(offsets)
    n_lanes = min(len(symbols) // lengths.max(), _MAX_SCORING_LANES)
    flat_indices = np.repeat(
        _pack_sequences(lengths, n_lanes) - n_lanes * offsets[:-1], lengths
    )
    flat_indices += n_lanes * np.arange(len(symbols))
    packed = np.full(
        (flat_indices.max() // n_lanes + 2, n_lanes), END_SYMBOL, symbols.dtype
    )
    inputs, targets = packed[:-1], packed[1:]
    targets.ravel()[flat_indices] = symbols

    log_probs = np.empty(targets.shape)
    state = _zero_state(weights, n_lanes)
    n_steps = _SCORING_WINDOW_SYMBOLS // n_lanes
    for start in range(0, len(inputs), n_steps):
        window = slice(start, start + n_steps)
        states = _forward(weights, inputs[window], state).after
        log_probs[window] = (
            _HierarchicalSoftmax(weights, states, targets[window])
            .logs()
            .reshape(-1, n_lanes)
        )
        state = states[-1]
    return np.add.reduceat(log_probs.ravel()[flat_indices], offsets[:-1])


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of a window's mean negative log-likelihood and its final state."""
    h_prev, gates, recurrent_candidate, h_next = _forward(weights, inputs, state)
    update, reset, candidate = gates.swapaxes(0, 1)
    grads, d_output = _HierarchicalSoftmax(weights, h_next, targets).gradients()

    # Derivatives of each step's new state with respect to four pre-activations: the candidate's
    # input term, the update gate, the reset gate, and the candidate's recurrent term.
    n_steps, n_units, n_lanes = h_next.shape
    d_gates = np.empty((n_steps, 4, n_units, n_lanes), h_next.dtype)
    candidate_weight = 1 - update
    np.multiply(candidate_weight, 1 - candidate * candidate, out=d_gates[:, 0])
    np.multiply(candidate_weight, h_next - candidate, out=d_gates[:, 1])
    np.multiply(d_gates[:, 0], reset, out=d_gates[:, 3])
    np.multiply(d_gates[:, 3], recurrent_candidate * (1 - reset), out=d_gates[:, 2])
    d_recurrent = d_gates.reshape(n_steps, -1, n_lanes)[:, n_units:]
    w_recurrent = np.hstack(weights["recurrent"])
    d_state = np.zeros_like(state)
    carry_mask = (inputs != END_SYMBOL).astype(state.dtype)
    for step in reversed(range(n_steps)):
        d_state += d_output[step]
        d_gates[step] *= d_state
        d_state *= update[step]
        d_state += w_recurrent.dot(d_recurrent[step])
        d_state *= carry_mask[step]

    recurrent_grads = (d_recurrent @ h_prev.swapaxes(1, 2)).sum(axis=0)
    grads["recurrent"] = recurrent_grads.reshape(3, n_units, n_units).swapaxes(1, 2)
    grads["input"] = np.zeros_like(weights["input"])
    indices = (
        3 * n_units * inputs[:, None].astype(np.intp) + np.arange(n_units)[:, None]
    ).ravel()
    for gate, term in enumerate((1, 2, 0)):
        np.add.at(
            grads["input"].ravel()[gate * n_units :], indices, d_gates[:, term].ravel()
        )
    return grads, h_next[-1]


def _zero_state(weights: Weights, n_lanes: int) -> np.ndarray:
    return np.zeros((weights["input"].shape[-1], n_lanes), weights["input"].dtype)


def _pack_sequences(lengths: np.ndarray, n_lanes: int) -> np.ndarray:
    """Return each text's flat start index in a ``(step, lane)`` array.

    Texts are assigned greedily, longest first, to the least-loaded lane.
    """
    lane_heap = list(range(n_lanes))
    starts = np.empty(len(lengths), np.int64)
    for text_id in np.argsort(-lengths, kind="stable").tolist():
        starts[text_id] = heapq.heapreplace(
            lane_heap, lane_heap[0] + int(n_lanes * lengths[text_id])
        )
    return starts


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    """Run the forward pass over a window of symbols with shape ``(step, lane)``."""
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so the weights of the update (z) and reset (r) gates
    # are halved.
    one = np.array(1, state.dtype)
    half = np.array(0.5, state.dtype)
    scales = np.repeat([half, half, one], len(state))
    w_recurrent = np.ascontiguousarray((scales * np.hstack(weights["recurrent"])).T)
    embedded = scales * weights["input"].reshape(-1, len(scales)).take(inputs, axis=0)
    gates = np.ascontiguousarray(embedded.swapaxes(1, 2)).reshape(
        len(inputs), 3, *state.shape
    )
    h_proj = np.empty_like(gates)
    h_prev, h_next = np.empty((2, len(inputs), *state.shape), state.dtype)
    stacked = h_proj.reshape(len(inputs), len(scales), -1)
    carry_mask = inputs != END_SYMBOL
    steps = zip(
        gates[:, :2], gates[:, 2], h_proj[:, :2], h_proj[:, 2], stacked, h_prev, h_next
    )
    for mask, (
        zr_gates,
        candidate,
        recurrent_zr,
        recurrent_candidate,
        product,
        h_in,
        h_out,
    ) in zip(carry_mask.astype(state.dtype), steps):
        np.dot(w_recurrent, np.multiply(state, mask, h_in), product)
        zr_gates += recurrent_zr
        np.tanh(zr_gates, zr_gates)
        zr_gates += one
        zr_gates *= half
        candidate += np.multiply(zr_gates[1], recurrent_candidate, h_out)
        np.tanh(candidate, candidate)
        state = np.subtract(h_in, candidate, h_out)
        state *= zr_gates[0]
        state += candidate
    return _ForwardCache(h_prev, gates, h_proj[:, 2], h_next)


class _HierarchicalSoftmax:
    """Two-level softmax over one window. States are sorted by class to batch matrix products.

    States lie between -1 and 1, which keeps the logits far too small to overflow ``exp``.
    """

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        n_classes = len(weights["classes"])
        classes, members = np.divmod(targets.ravel(), n_classes)
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(n_classes + 1)).tolist()
        self._n_steps, n_targets = len(states), len(order)
        self._runs = [
            (class_id, slice(start, min(start + _PRODUCT_ROWS, bounds[class_id + 1])))
            for class_id in range(n_classes)
            for start in range(bounds[class_id], bounds[class_id + 1], _PRODUCT_ROWS)
        ]
        self._places = np.empty_like(order)
        self._places[order] = np.arange(n_targets)
        with_bias = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        with_bias[:, :, :-1] = states.swapaxes(1, 2)
        self._states = with_bias.reshape(n_targets, -1).take(order, axis=0)

        # For each class, stack the shared class layer with that class's member layer.
        self._layers = np.empty(
            (n_classes, 2 * n_classes, states.shape[1] + 1), states.dtype
        )
        self._layers[:, :n_classes] = weights["classes"]
        self._layers[:, n_classes:] = weights["members"]
        logits = np.empty((n_targets, 2 * n_classes), states.dtype)
        w_forward = np.ascontiguousarray(self._layers.swapaxes(1, 2))
        for class_id, rows in self._runs:
            np.matmul(self._states[rows], w_forward[class_id], logits[rows])
        self._odds = np.exp(logits, logits).reshape(-1, n_classes)
        self._totals = self._odds @ np.ones(n_classes, states.dtype)
        labels = np.column_stack([classes[order], members[order]]).ravel()
        self._right = np.arange(0, logits.size, n_classes) + labels

    def logs(self) -> np.ndarray:
        """Return the log-probability of each target."""
        probs = self._odds.take(self._right) / self._totals
        return np.log(probs[::2] * probs[1::2]).take(self._places)

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean loss with respect to both layers and the states.

        This overwrites internal buffers, so call it only once and after any call to `logs`.
        """
        self._odds.ravel()[self._right] -= self._totals
        self._odds *= 1 / (len(self._states) * self._totals[:, None])
        d_logits = self._odds.reshape(len(self._states), -1)
        w_backward = np.ascontiguousarray(self._layers[:, :, :-1])
        d_layers = np.zeros_like(self._layers.swapaxes(1, 2), order="C")
        d_sorted_states = np.empty(
            (len(d_logits), w_backward.shape[-1]), d_logits.dtype
        )
        for class_id, rows in self._runs:
            d_layers[class_id] += self._states[rows].T @ d_logits[rows]
            np.dot(d_logits[rows], w_backward[class_id], d_sorted_states[rows])
        d_classes, d_members = np.split(d_layers.swapaxes(1, 2), 2, axis=1)
        d_states = d_sorted_states.take(self._places.reshape(self._n_steps, -1), axis=0)
        return {
            "classes": d_classes.sum(axis=0),
            "members": d_members,
        }, d_states.swapaxes(1, 2)
