"""Logistic regression on sparse features, for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def probability(margin):
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(np.asarray(margin, float) / 2)


def fit(rows, columns, values, targets, width: int, decay: float = 1e-4, steps: int = 250, rate: float = 0.3):
    """Weights and bias that best predict ``targets`` (0 to 1) from entries (row, column, value).

    Full gradients with a step size for each weight (Adam): no randomness.
    """
    n = len(targets)
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        margin = weights[width] + np.bincount(rows, values * weights[columns], n)
        error = (probability(margin) - targets) / n
        slope = np.append(np.bincount(columns, values * error[rows], width) + decay * weights[:width], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9) / step ** 0.5
    return weights[:width], weights[width]
