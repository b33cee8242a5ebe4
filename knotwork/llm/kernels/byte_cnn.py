"""A byte-level convolutional network for binary classification of whole texts.

Each text is split into chunks that overlap by the filter width minus one, so every filter is
applied to every byte window. Activations are max-pooled within each chunk. A filter's mean across
chunks measures how much of the text matches its pattern, and its maximum whether any part does.
A logistic output unit combines both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from knotwork.llm.kernels.adam import Weights
from knotwork.llm.kernels.buffers import lengths_to_offsets

CHUNK_BYTES = 128
FILTER_WIDTH = 5
N_FILTERS = 32

_EMBEDDING_SIZE = 8
_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNKS_PER_BATCH = 16

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = b"\xff"


def init_weights(seed: int) -> Weights:
    """Initialize random filters and a zero output layer, which predicts 0.5 for every text."""
    rng = np.random.default_rng(seed)
    n_inputs = FILTER_WIDTH * _EMBEDDING_SIZE
    weights = {
        "embedding": rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        "filters": rng.normal(0, n_inputs**-0.5, (N_FILTERS, n_inputs)),
        "thresholds": np.full(N_FILTERS, 0.5),
        "output": np.zeros(2 * N_FILTERS + 1),
    }
    return {name: param.astype(np.float32) for name, param in weights.items()}


def predict_proba(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks, offsets = _split_into_chunks(texts)
    pooled = np.vstack([conv.max(axis=0) for conv in _convolve(weights, chunks)])
    return _sigmoid_output(weights, _pool_features(_activate(weights, pooled), offsets))


def gradients(weights: Weights, texts: Sequence[bytes], labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    chunks, offsets = _split_into_chunks(texts)
    batches = [
        (conv.max(axis=0), conv.argmax(axis=0)) for conv in _convolve(weights, chunks)
    ]
    pooled, max_positions = map(np.vstack, zip(*batches))
    activations = _activate(weights, pooled)
    features = _pool_features(activations, offsets)
    d_logits = (_sigmoid_output(weights, features) - labels) / len(texts)

    n_chunks = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_chunks)
    max_mask = (activations == features[text_ids, N_FILTERS:-1]).astype(float)
    max_mask /= np.add.reduceat(max_mask, offsets[:-1])[text_ids]
    w_mean, w_max = weights["output"][:-1].reshape(2, N_FILTERS)
    d_pooled = d_logits[text_ids, None] * (
        w_mean / n_chunks[text_ids, None] + w_max * max_mask
    )
    d_pooled = (d_pooled * (activations > 0)).astype(pooled.dtype)
    return {
        **_convolution_gradients(weights, chunks, max_positions, d_pooled),
        "thresholds": -d_pooled.sum(axis=0),
        "output": d_logits @ features,
    }


def _split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk and per-text row offsets. A text's last chunk is right-aligned."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    bounds = lengths_to_offsets(np.array([len(text) for text in padded]))
    n_chunks = 1 + (np.diff(bounds) - FILTER_WIDTH) // _STRIDE
    offsets = lengths_to_offsets(n_chunks)
    text_ids = np.repeat(np.arange(len(texts)), n_chunks)
    starts = bounds[text_ids] + _STRIDE * (np.arange(offsets[-1]) - offsets[text_ids])
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[np.minimum(starts, bounds[text_ids + 1] - CHUNK_BYTES)], offsets


def _convolve(weights: Weights, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the convolution output for each batch of chunks as ``(position, chunk, filter)``."""
    filters = np.ascontiguousarray(weights["filters"].T)
    windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1).transpose(1, 0, 2)
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        embedded = weights["embedding"].take(
            windows[:, start : start + _CHUNKS_PER_BATCH], axis=0
        )
        yield (embedded.reshape(-1, len(filters)) @ filters).reshape(
            _STRIDE, -1, N_FILTERS
        )


def _activate(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled - weights["thresholds"], 0)


def _pool_features(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each filter's mean and maximum activation per text, plus a constant bias feature."""
    means = (
        np.add.reduceat(values, offsets[:-1], dtype=float) / np.diff(offsets)[:, None]
    )
    return np.hstack(
        [means, np.maximum.reduceat(values, offsets[:-1]), np.ones((len(means), 1))]
    )


def _sigmoid_output(weights: Weights, features: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * features @ weights["output"])


def _convolution_gradients(
    weights: Weights,
    chunks: np.ndarray,
    max_positions: np.ndarray,
    d_pooled: np.ndarray,
) -> Weights:
    """Backpropagate through max pooling to the filters and the embeddings at each argmax."""
    windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
    taps = 256 * np.arange(N_FILTERS * FILTER_WIDTH).reshape(N_FILTERS, FILTER_WIDTH)
    bins = windows[np.arange(len(chunks))[:, None], max_positions] + taps
    tap_byte_grads = np.bincount(
        bins.ravel(), d_pooled.repeat(FILTER_WIDTH), 256 * taps.size
    )
    tap_byte_grads = tap_byte_grads.reshape(taps.size, 256)
    return {
        "filters": (tap_byte_grads @ weights["embedding"]).reshape(N_FILTERS, -1),
        "embedding": tap_byte_grads.T @ weights["filters"].reshape(taps.size, -1),
    }
