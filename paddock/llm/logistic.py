"""A small logistic regression for features gathered from a bounded sample."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients, the constant first, by Newton steps; ``ridge`` holds them small when labels separate."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.ones(len(x)) if weights is None else weights
    hold = np.full(x.shape[1], ridge)
    hold[0] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (w * (labels - p)) - hold * beta
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return beta


def probability(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(beta[0] + features @ beta[1:], -30, 30)))
