"""Logistic regression for a bounded sample with a small number of features."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> LogisticModel:
    """Fit by Newton's method on standardised features. With no rows, the model predicts 0.5."""
    if not len(labels):
        return LogisticModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.append(np.full(len(scale), ridge), 0.01)
    weights = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        weights += step / max(1.0, np.abs(step).max())
    coefficients = weights[:-1] / scale
    return LogisticModel(coefficients, float(weights[-1] - coefficients @ mean))
