"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Arrays use the axis order (time, gate, direction, sequence, unit), omitting unused axes.
The gates are reset, update and candidate; the second direction reads the bytes in reverse.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tallyline.llm.tasks.adam import Weights, minimise, random_weights, table_gradient
from tallyline.llm.tasks.byte_texts import PADDING, NUM_SYMBOLS, ByteTexts

_TRAINING_BYTES = 48
_TRAINING_SEQUENCES = 96
_LEARNING_RATE = 0.03
_TRUNCATED_FRACTION = 0.2
_CHUNK_BYTES = 384
_CHUNK_OVERLAP = 32
_CHUNKS_AT_ONCE = 768


class ByteGru:
    """Predicts a probability distribution over `num_classes` labels for each byte."""

    stretch_bytes, stretches_per_step = _TRAINING_BYTES, _TRAINING_SEQUENCES

    def __init__(self, num_classes: int, hidden_size: int, rng: np.random.Generator):
        self.weights = {
            "inputs": random_weights(rng, 0.3, 3, 2 * NUM_SYMBOLS, hidden_size),
            "recurrent": random_weights(
                rng, hidden_size**-0.5, 3, 2, hidden_size, hidden_size
            ),
            "output": random_weights(
                rng, hidden_size**-0.5, 2, num_classes, hidden_size
            ),
            "bias": np.zeros((num_classes, 1, 1), np.float32),
        }
        # A zero state stays zero on zero input, so padding cannot affect the backward direction.
        self.weights["inputs"][:, PADDING::NUM_SYMBOLS] = 0

    def fit(
        self, texts: ByteTexts, labels: np.ndarray, steps: int, rng: np.random.Generator
    ):
        """Train on sampled chunks, using the document's label as the target for every byte."""

        def compute_batch_gradients() -> Weights:
            doc_indices = rng.integers(len(labels), size=_TRAINING_SEQUENCES)
            symbols = texts.random_stretches(
                doc_indices, len(labels), _TRAINING_BYTES, rng
            )
            lengths = rng.integers(
                2, _TRAINING_BYTES / _TRUNCATED_FRACTION, (len(doc_indices), 1)
            )
            symbols[np.arange(_TRAINING_BYTES) >= lengths] = PADDING
            return self.gradients(symbols, labels[doc_indices])

        minimise(self.weights, compute_batch_gradients, steps, _LEARNING_RATE)

    def pool(self, texts: ByteTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, each class's mean probability and fraction of per-byte predictions."""
        sums = np.zeros((2, len(texts), len(self.weights["bias"])))
        for chunks in texts.chunks(_CHUNK_BYTES, _CHUNK_OVERLAP, _CHUNKS_AT_ONCE):
            probabilities = self.label_bytes(chunks.symbols)
            byte_mask = np.ascontiguousarray(chunks.owned.T)
            is_top_class = (probabilities == probabilities.max(axis=0)) & byte_mask
            probabilities *= byte_mask.astype(probabilities.dtype)
            np.add.at(sums[0], chunks.texts, probabilities.sum(axis=1).T)
            np.add.at(sums[1], chunks.texts, is_top_class.sum(axis=1, dtype=np.int16).T)
        return tuple(sums / np.maximum(sums.sum(axis=2, keepdims=True), 1e-9))

    def label_bytes(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, time, sequence) for the rows of `symbols`."""
        return self._probabilities(self._run(_input_rows(symbols)), *symbols.shape)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        rows = _input_rows(symbols)
        activations = [tuple(map(np.copy, step)) for step in self._run(rows)]
        states = np.stack([state for state, *_ in activations], axis=1)
        hidden_size = states.shape[-1]
        d_logits = self._probabilities(activations, *symbols.shape)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        byte_mask = symbols.T != PADDING
        d_logits *= byte_mask / max(byte_mask.sum(), 1)
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_output_states = (
            d_logits_by_direction.swapaxes(1, 2) @ self.weights["output"]
        ).reshape(states.shape)

        recurrent_transposed = self.weights["recurrent"].swapaxes(2, 3).copy()
        d_recurrent = np.zeros_like(recurrent_transposed)
        d_inputs = np.empty((3, *rows.shape, hidden_size), states.dtype)
        d_state = np.zeros_like(states[:, 0])
        for t in reversed(range(len(activations))):
            _, reset, update, candidate, hidden_proj = activations[t]
            prev_state = activations[t - 1][0] if t else np.zeros_like(d_state)
            d_state += d_output_states[:, t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[:, t] = d_gates = np.stack([d_reset, d_update, d_candidate])
            d_gates[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_gates
            d_state = d_state * update + (d_gates @ recurrent_transposed).sum(axis=0)

        d_embedding = np.stack(
            [table_gradient(rows, d_gate, 2 * NUM_SYMBOLS) for d_gate in d_inputs]
        )
        d_embedding[:, PADDING::NUM_SYMBOLS] = 0
        return {
            "inputs": d_embedding,
            "recurrent": d_recurrent,
            "output": d_logits_by_direction @ states.reshape(2, -1, hidden_size),
            "bias": d_logits.sum(axis=(1, 2), keepdims=True),
        }

    def _run(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the hidden state, three gates and the candidate's recurrent term per time step.

        Buffers are reused to stay in the CPU cache, so each step overwrites the previous output.
        """
        inputs = self.weights["inputs"].copy()
        recurrent = self.weights["recurrent"].copy()
        # Compute sigmoid(x) as (1 + tanh(x / 2)) / 2, because tanh is faster.
        inputs[:2] /= 2
        recurrent[:2] /= 2
        gates, hidden_proj = np.empty(
            (2, 3, *rows.shape[1:], inputs.shape[-1]), inputs.dtype
        )
        state = np.zeros_like(gates[0])
        scratch = hidden_proj[0]
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        for row in rows:
            np.matmul(state, recurrent, out=hidden_proj)
            inputs.take(row, axis=1, out=gates, mode="clip")
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(reset, hidden_proj[2], out=scratch)
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= update
            state += candidate
            yield state, reset, update, candidate, hidden_proj[2]

    def _probabilities(
        self, activations: Iterable[tuple], batch_size: int, seq_len: int
    ) -> np.ndarray:
        logits = np.tile(self.weights["bias"], (1, seq_len, batch_size))
        for t, (state, *_) in enumerate(activations):
            forward, backward = self.weights["output"] @ state.swapaxes(1, 2)
            logits[:, t] += forward
            logits[:, -1 - t] += backward
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        return np.divide(logits, logits.sum(axis=0), out=logits)


def _input_rows(symbols: np.ndarray) -> np.ndarray:
    """Return input embedding indices with shape (time, direction, sequence)."""
    time_major = np.ascontiguousarray(symbols.T)
    return np.stack([time_major, time_major[::-1] + NUM_SYMBOLS], axis=1)
