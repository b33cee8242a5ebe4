"""The Adam optimiser (Kingma and Ba 2015)."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARED_GRAD_DECAY = 0.99

# Large enough that tiny gradients do not cause large updates to rarely used weights.
_EPSILON = 2e-4


class Adam:
    """Adam optimiser that updates its own copy of the given weights."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: param.copy() for name, param in weights.items()}
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self._rate = rate
        self._n_steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step, given the gradients of the loss."""
        self._n_steps += 1
        step_size = self._rate / (1 - _MEAN_DECAY**self._n_steps)
        bias_correction = 1 - _SQUARED_GRAD_DECAY**self._n_steps
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - _SQUARED_GRAD_DECAY) * (
                gradient * gradient - mean_square
            )
            self.weights[name] -= (
                step_size * mean / (np.sqrt(mean_square / bias_correction) + _EPSILON)
            )
