"""The optimizer used to train the small models in this package."""

import numpy as np


class Adam:
    """Adam optimizer that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, *parameters: np.ndarray, rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Apply one update step, given one gradient per parameter array."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
