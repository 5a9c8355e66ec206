"""Logistic regression on a small sample, and the parts of its steps for data that stay in tasks."""

from __future__ import annotations

import numpy as np


def newton_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood at ``beta`` (intercept first); those of parts add up."""
    x = np.column_stack([np.ones(len(x)), x])
    p = logistic(x @ beta)
    return x.T @ (y - p), (x * (p * (1 - p))[:, None]).T @ x


def newton_step(gradient: np.ndarray, curvature: np.ndarray, beta: np.ndarray, pull: float = 0.05) -> np.ndarray:
    """Change of ``beta``, with a light pull towards zero slopes."""
    pulls = np.append(1e-3, np.full(len(beta) - 1, pull))
    return np.clip(np.linalg.solve(curvature + np.diag(pulls), gradient - pulls * beta), -5, 5)


def fit_logistic(x: np.ndarray, y: np.ndarray, pull: float = 0.05) -> np.ndarray:
    """Newton steps until they are small; returns the intercept, then the slopes."""
    beta = np.zeros(x.shape[1] + 1)
    for _ in range(50):
        step = newton_step(*newton_sums(x, y, beta), beta, pull)
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
