"""Probability calibration for raw classifier scores."""

from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 100


class Calibration(NamedTuple):
    """The logistic curve ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return logistic(self.slope * scores + self.intercept)


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out scores and their boolean labels.

    Add-one smoothing keeps the targets away from 0 and 1, so perfectly separable classes still give a finite slope.
    """
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    weights = np.zeros(2)

    def compute_log_loss(candidate_weights: np.ndarray) -> float:
        logits = inputs @ candidate_weights
        return float((np.logaddexp(0, logits) - targets * logits).sum())

    for _ in range(NEWTON_STEPS):
        predicted = logistic(inputs @ weights)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - predicted))
        while compute_log_loss(weights + step) > compute_log_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(*weights.tolist())
