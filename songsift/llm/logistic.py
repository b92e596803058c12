"""Logistic regression on a small, bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 40) -> np.ndarray:
    """Weights, the intercept last, by Newton's method on dense features."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + (penalty + 1e-9) * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights
