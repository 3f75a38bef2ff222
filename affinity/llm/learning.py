"""Shared utilities for the two small neural classifiers: sigmoid, weight initialization and the training loop."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

MAX_GRADIENT_NORM = 1.0
# Adam decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, fan_in: int, *shape: int) -> np.ndarray:
    """Draw normally distributed weights, scaled to preserve variance when summing over ``fan_in`` inputs."""
    return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)


def train_with_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    learning_rate: float,
) -> None:
    """Train the weights in place using Adam, with gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = gradient_fn()
        grad_norm = (
            sum(float(np.vdot(grad, grad)) for grad in gradients.values()) ** 0.5
        )
        clip_scale = MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for name, grad in gradients.items():
            first_moments[name] += (1 - _MEAN_DECAY) * (
                clip_scale * grad - first_moments[name]
            )
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                (clip_scale * grad) ** 2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )


def accumulate_embedding_gradients(
    indices: np.ndarray, gradients: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum per-lookup gradients by row index to get the gradient of the full embedding table."""
    return np.stack(
        [np.bincount(indices, column, n_rows) for column in gradients.T], axis=1
    ).astype(gradients.dtype)
