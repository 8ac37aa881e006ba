"""The Adam optimiser (Kingma and Ba, 2015), with linear learning rate decay to zero."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


def minimise(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update `weights` in place, calling `gradient_fn` for a new batch's gradients each step."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        grads = gradient_fn()
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        clip_factor = _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - (step - 1) / steps)
        for name, grad in grads.items():
            first_moments[name] += (1 - _MEAN_DECAY) * (
                clip_factor * grad - first_moments[name]
            )
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                np.square(clip_factor * grad) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample initial weights from a zero-mean normal distribution."""
    return rng.normal(0, scale, shape).astype(np.float32)


def table_gradient(
    rows: np.ndarray, gradients: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute an embedding table's gradient by scatter-adding `gradients` at indices `rows`."""
    embedding_dim = gradients.shape[-1]
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * embedding_dim + np.arange(
        embedding_dim
    )
    return np.bincount(
        flat_indices.ravel(), gradients.ravel(), num_rows * embedding_dim
    ).reshape(-1, embedding_dim)
