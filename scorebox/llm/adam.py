"""Adam optimiser for the small neural networks in this package (Kingma and Ba, ICLR 2015)."""

from __future__ import annotations

import numpy as np

_MOMENTUM, _MEMORY, _EPSILON = 0.9, 0.999, 1e-8


class Adam:
    """Adam optimiser that updates named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(weight) for name, weight in weights.items()}
        self.squares = {name: np.zeros_like(weight) for name, weight in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one update. The change in each weight is approximately bounded by ``learning_rate``."""
        self.steps += 1
        learning_rate *= (1 - _MEMORY**self.steps) ** 0.5 / (1 - _MOMENTUM**self.steps)
        for name, weight in self.weights.items():
            gradient = gradients[name]
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient * gradient - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
