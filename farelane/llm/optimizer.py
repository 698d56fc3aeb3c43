"""Numerical utilities shared by the trained models."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer with the standard decay rates. Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        # The 1e-20 terms keep the moment estimates of unused parameters from decaying into slow subnormal floats.
        self.mean += 0.1 * (gradient - self.mean) + 1e-20
        self.square += 0.001 * (gradient * gradient - self.square) + 1e-20
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.parameters -= step_size * self.mean / (np.sqrt(self.square) + 1e-8)
