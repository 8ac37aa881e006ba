"""Unit tests for the byte-level GRU and CNN: gradients, forward passes and input coverage."""

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm.tasks.byte_texts import PADDING, NUM_SYMBOLS, ByteTexts
from tallyline.llm.tasks.convnet import ByteConvNet
from tallyline.llm.tasks.gru import ByteGru


def assert_gradients_match(weights, gradients, loss_fn):
    """Assert that the largest entries of each gradient match central differences of the loss."""
    for name, gradient in gradients.items():
        for index in np.argsort(np.abs(gradient), axis=None)[-5:]:
            weights[name].flat[index] += 1e-6
            loss_plus = loss_fn()
            weights[name].flat[index] -= 2e-6
            numerical_grad = (loss_plus - loss_fn()) / 2e-6
            weights[name].flat[index] += 1e-6
            assert gradient.flat[index] == pytest.approx(
                numerical_grad, rel=1e-4, abs=1e-8
            ), name


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 4, rng)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    symbols = rng.integers(5, size=(4, 7))
    labels = np.array([0, 2, 1, 0])
    symbols[1, 4:] = PADDING

    def compute_loss() -> float:
        target_probs = network.label_bytes(symbols)[labels, :, np.arange(4)]
        return -np.log(target_probs[symbols != PADDING]).mean()

    assert_gradients_match(
        network.weights, network.gradients(symbols, labels), compute_loss
    )


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru(2, 4, np.random.default_rng(0))
    symbols = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    unpadded = network.label_bytes(symbols)
    padded = network.label_bytes(
        np.pad(symbols, ((0, 0), (0, 9)), constant_values=PADDING)
    )
    assert len(set(unpadded[0, 1])) == 3
    assert np.allclose(unpadded, padded[:, :3], atol=1e-6)


def test_convnet_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(6, rng)
    network.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in network.weights.items()
    }
    symbols = rng.integers(200, size=(6, 20))
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        logits = network.log_odds(symbols).reshape(3, 2).mean(axis=1)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients_match(
        network.weights, network.gradients(symbols, labels), compute_loss
    )


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def test_gru_matches_reference_forward_pass():
    network = ByteGru(3, 4, np.random.default_rng(0))
    text = "any text, é😀".encode()
    input_weights, recurrent_weights, output_weights, bias = network.weights.values()
    logits = np.tile(bias.ravel(), (len(text), 1))
    for direction, timesteps in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(4)
        for step in timesteps:
            input_proj = input_weights[:, direction * NUM_SYMBOLS + text[step]]
            hidden_proj = state @ recurrent_weights[:, direction]
            reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[step] += output_weights[direction] @ state
    probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    mean_probs, _ = network.pool(ByteTexts(pa.array([text])))
    assert mean_probs[0] == pytest.approx(probs.mean(axis=0), abs=1e-5)


def test_convnet_matches_reference_forward_pass():
    rng = np.random.default_rng(0)
    network = ByteConvNet(6, rng)
    text = rng.bytes(250)
    weights = network.weights = {
        n: rng.normal(0, 0.3, w.shape) for n, w in network.weights.items()
    }

    def compute_logit(chunk: bytes) -> float:
        embedded = weights["embedding"][[*chunk, *[PADDING] * (96 - len(chunk))]]
        conv_outputs = [
            embedded[i : i + 5].ravel() @ weights["filters"] for i in range(92)
        ]
        pooled = np.maximum(np.max(conv_outputs, axis=0) + weights["filter_bias"], 0)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return hidden @ weights["output"] + weights["bias"][0]

    mean = np.average(
        [compute_logit(text[i : i + 96]) for i in (0, 92, 184)], weights=[94, 92, 64]
    )
    assert network.probabilities(ByteTexts(pa.array([text]))) == pytest.approx(
        [sigmoid(mean)]
    )


def test_masks_of_overlapping_chunks_cover_each_byte_exactly_once():
    texts = [bytes(range(length)) for length in range(40)]
    reconstructed = [b""] * len(texts)
    for chunks in ByteTexts(pa.array([b"sliced off", *texts])[1:]).chunks(
        10, 4, at_once=7
    ):
        for text_index, symbols, mask in zip(
            chunks.texts, chunks.symbols, chunks.owned
        ):
            reconstructed[text_index] += bytes(symbols[mask].tolist())
    assert reconstructed == texts
