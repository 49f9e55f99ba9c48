"""Small numpy models over feature rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton's method: rows of mean, scale and weight, bias last."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.c_[(features - mean) / scale, np.ones(len(features))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - labels) / len(x) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w)), gradient)
    return np.array([np.r_[mean, 0], np.r_[scale, 1], w])


def logistic(features: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Probabilities of label 1 under a model of ``fit_logistic``."""
    mean, scale, w = fitted
    return sigmoid((features - mean[:-1]) / scale[:-1] @ w[:-1] + w[-1])
