"""A small logistic regression for features gathered from a bounded sample."""

from __future__ import annotations

import numpy as np


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: np.ndarray | float = 0.0, strength: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the intercept last, that best explain ``labels`` (0 or 1).

    Weights are drawn towards ``prior`` as if ``strength`` were their
    precision, so features that the sample lacks keep their prior weight.
    """
    x = np.column_stack([features, np.ones(len(labels))])
    centre = np.append(np.broadcast_to(prior, features.shape[1]).astype(float), 0.0)
    precision = np.append(np.full(features.shape[1], strength), 1e-3)
    weights = centre.copy()
    for _ in range(steps):
        p = probability(x @ weights)
        gradient = x.T @ (labels - p) - precision * (weights - centre)
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(precision)
        step = np.linalg.solve(curvature, gradient)
        weights += step * min(1.0, 5.0 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return weights
