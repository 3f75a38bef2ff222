"""Finite-difference gradient checks for neural networks."""

import numpy as np
import pytest


def assert_gradient(loss_fn, weights, gradients):
    """Assert that the gradients match central differences along one random direction per weight array."""
    rng = np.random.default_rng(0)
    assert gradients.keys() == weights.keys()
    for name, value in weights.items():
        step = 1e-6 * rng.standard_normal(value.shape)
        finite_diff = (
            loss_fn(weights | {name: value + step})
            - loss_fn(weights | {name: value - step})
        ) / 2
        assert np.vdot(gradients[name], step) == pytest.approx(
            finite_diff, rel=1e-4, abs=1e-13
        ), name


def to_noisy_float64(weights):
    """Return the weights as float64 with Gaussian noise added so that none is zero."""
    rng = np.random.default_rng(1)
    return {
        name: value + 0.1 * rng.standard_normal(value.shape)
        for name, value in weights.items()
    }
