"""A convolutional classifier over fixed-length byte windows (based on Kim, 2014).

The layers are a byte embedding, convolution filters of several widths, global max pooling and a softmax output.
Narrow filters are zero-padded to the maximum width, so all widths share one matrix multiplication per window
position. Multiplications this small run single-threaded; one large multiplication occupies every CPU core and
is no faster.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gaugebook.llm.arrays import flatten_utf8, segment_ids, concat_ranges
from gaugebook.llm.training import Weights, minimise_with_adam

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for every filter to be applied once at every position of a text.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_TRAINING_BATCH_SIZE = 64
_PREDICTION_BATCH_SIZE = 64


def extract_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded windows that cover the full texts, with A-Z lower-cased, and each window's text index."""
    flat, offsets = flatten_utf8(texts)
    padded = np.frombuffer(flat.tobytes().lower() + bytes(WINDOW_BYTES), np.uint8)
    n_windows = -(-np.diff(offsets) // _STRIDE)
    text_indices = segment_ids(n_windows)
    starts = offsets[text_indices] + concat_ranges(0, n_windows) * _STRIDE
    return (
        _truncate_windows(
            sliding_window_view(padded, WINDOW_BYTES)[starts],
            offsets[text_indices + 1] - starts,
        ),
        text_indices,
    )


def train(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> Weights:
    """Train a network on labelled windows by mini-batch gradient descent on the cross-entropy loss."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    initial_weights = {
        "embedding": rng.normal(0, 1, (256, EMBEDDING_SIZE)),
        "filters": rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        "filter_bias": np.zeros(mask.shape[1]),
        "output": rng.normal(0, 0.1, (mask.shape[1], n_classes)),
        "output_bias": np.zeros(n_classes),
    }

    def compute_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        # Truncate about half the windows to mimic short texts and the ends of texts.
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=_TRAINING_BATCH_SIZE
        )
        return loss_gradients(
            weights, _truncate_windows(windows[batch], lengths), labels[batch]
        )

    return minimise_with_adam(
        {name: values.astype(np.float32) for name, values in initial_weights.items()},
        compute_gradients,
        steps,
        rate=0.02,
    )


def predict(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each window."""
    probabilities = np.empty((len(windows), len(weights["output_bias"])))
    for start in range(0, len(windows), _PREDICTION_BATCH_SIZE):
        batch = slice(start, start + _PREDICTION_BATCH_SIZE)
        probabilities[batch] = _forward(weights, windows[batch]).probabilities
    return probabilities


def loss_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the windows."""
    patches, feature_maps, pooled, d_logits = _forward(weights, windows)
    d_logits[np.arange(len(windows)), labels] -= 1
    d_logits /= len(windows)
    d_pooled = d_logits @ weights["output"].T * (pooled > 0)
    d_feature_maps = np.zeros_like(feature_maps)
    np.put_along_axis(
        d_feature_maps, feature_maps.argmax(axis=0)[None], d_pooled[None], axis=0
    )
    d_patches = (d_feature_maps @ weights["filters"].T).reshape(
        _STRIDE, len(windows), _MAX_FILTER_WIDTH, EMBEDDING_SIZE
    )
    d_embedded = np.zeros((WINDOW_BYTES, len(windows), EMBEDDING_SIZE), patches.dtype)
    for shift in range(_MAX_FILTER_WIDTH):
        d_embedded[shift : shift + _STRIDE] += d_patches[:, :, shift]
    d_embedding_columns = [
        np.bincount(windows.T.ravel(), column, 256)
        for column in d_embedded.reshape(-1, EMBEDDING_SIZE).T
    ]
    return {
        "embedding": np.stack(d_embedding_columns, axis=1),
        "filters": (patches.transpose(0, 2, 1) @ d_feature_maps).sum(axis=0)
        * _filter_mask(),
        "filter_bias": d_pooled.sum(axis=0),
        "output": pooled.T @ d_logits,
        "output_bias": d_logits.sum(axis=0),
    }


class _Activations(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


def _forward(weights: Weights, windows: np.ndarray) -> _Activations:
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    patches_by_window = sliding_window_view(
        embedded, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
    )[:, ::EMBEDDING_SIZE]
    patches = np.ascontiguousarray(patches_by_window.transpose(1, 0, 2))
    feature_maps = patches @ weights["filters"]
    pooled = np.maximum(feature_maps.max(axis=0) + weights["filter_bias"], 0)
    logits = pooled @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return _Activations(
        patches,
        feature_maps,
        pooled,
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
    )


def _filter_mask() -> np.ndarray:
    return np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (np.arange(WINDOW_BYTES) < lengths[:, None])
