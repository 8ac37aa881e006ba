"""A byte-level convolutional network for binary text classification.

Each chunk's byte embeddings pass through a convolution, global max pooling and a hidden layer to
produce a logit. A text's logit is the length-weighted mean over its chunks. Pooling per chunk
also helps detect repetition, since a chunk of one repeated word activates few filters.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.tasks.adam import Weights, minimise, random_weights, table_gradient
from tallyline.llm.tasks.byte_texts import NUM_SYMBOLS, ByteTexts

_EMBEDDING_SIZE = 8
_FILTER_BYTES = 5
_HIDDEN_UNITS = 32
_CHUNK_BYTES, _CHUNKS_AT_ONCE = 96, 48
_TRAINING_TEXTS = 48
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02


class ByteConvNet:
    """Binary text classifier with labels 0 and 1."""

    stretch_bytes, stretches_per_step = _CHUNK_BYTES, _TRAINING_TEXTS * _CHUNKS_PER_TEXT

    def __init__(self, filters: int, rng: np.random.Generator):
        fan_in = _FILTER_BYTES * _EMBEDDING_SIZE
        self.weights = {
            "embedding": random_weights(rng, 1.0, NUM_SYMBOLS, _EMBEDDING_SIZE),
            "filters": random_weights(rng, fan_in**-0.5, fan_in, filters),
            "filter_bias": np.full(filters, -1.0, np.float32),
            "hidden": random_weights(rng, filters**-0.5, filters, _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "output": np.zeros(_HIDDEN_UNITS, np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def fit(
        self, texts: ByteTexts, labels: np.ndarray, steps: int, rng: np.random.Generator
    ):
        """Train on random mini-batches of documents, sampling a few chunks from each."""

        def compute_batch_gradients() -> Weights:
            doc_indices = rng.integers(len(labels), size=_TRAINING_TEXTS)
            chunk_doc_indices = doc_indices.repeat(_CHUNKS_PER_TEXT)
            symbols = texts.random_stretches(
                chunk_doc_indices, len(labels), _CHUNK_BYTES, rng
            )
            return self.gradients(symbols, labels[doc_indices])

        minimise(self.weights, compute_batch_gradients, steps, _LEARNING_RATE)

    def scale_odds(self, factor: float) -> None:
        """Shift the output bias to multiply the odds of label 1 by `factor`."""
        self.weights["bias"] += np.log(factor)

    def probabilities(self, texts: ByteTexts) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        logit_sums = np.zeros(len(texts))
        for chunks in texts.chunks(_CHUNK_BYTES, _FILTER_BYTES - 1, _CHUNKS_AT_ONCE):
            chunk_sizes = np.maximum(chunks.owned.sum(axis=1), 1)
            np.add.at(
                logit_sums, chunks.texts, chunk_sizes * self.log_odds(chunks.symbols)
            )
        return _sigmoid(logit_sums / np.maximum(texts.lengths, 1))

    def log_odds(self, symbols: np.ndarray) -> np.ndarray:
        """Return the logit for each row of `symbols`."""
        _, feature_maps = self._convolve(symbols)
        return self._combine(feature_maps.max(axis=0))[-1]

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss.

        Each label must correspond to the same number of consecutive rows in `symbols`.
        """
        weights = self.weights
        windows, feature_maps = self._convolve(symbols)
        pooled, hidden, logits = self._combine(feature_maps.max(axis=0))
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = errors.repeat(len(symbols) // len(labels)).astype(
            hidden.dtype
        ) / len(symbols)
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        d_pooled = (d_hidden @ weights["hidden"].T) * (pooled > 0)

        chunk_indices = np.arange(len(symbols))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        argmax_bytes = sliding_window_view(symbols, _FILTER_BYTES, axis=1)[
            chunk_indices, max_positions
        ]
        d_windows = d_pooled[:, :, None] * weights["filters"].T
        return {
            "embedding": table_gradient(
                argmax_bytes, d_windows.reshape(-1, _EMBEDDING_SIZE), NUM_SYMBOLS
            ),
            "filters": np.einsum(
                "cfw,cf->wf", windows[max_positions, chunk_indices], d_pooled
            ),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "bias": d_logits.sum(keepdims=True),
        }

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input windows and feature maps, indexed by (position, chunk)."""
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(symbols, axis=0).reshape(len(symbols), -1)
        )
        window_view = sliding_window_view(embedded, len(filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(window_view.swapaxes(0, 1))
        feature_maps = windows.reshape(-1, len(filters)) @ filters
        return windows, feature_maps.reshape(*windows.shape[:2], -1)

    def _combine(
        self, max_activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self.weights
        pooled = np.maximum(max_activations + weights["filter_bias"], 0)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return pooled, hidden, hidden @ weights["output"] + weights["bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
