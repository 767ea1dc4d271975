"""Probability calibration for raw classifier scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class PlattCalibrator:
    """Platt scaling (Platt 1999): a logistic mapping from scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, is_positive: np.ndarray) -> PlattCalibrator:
        """Fit on held-out examples using Newton's method. Label smoothing keeps the slope finite."""
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(scores.size)])

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (np.logaddexp(0, logits) - targets * logits).sum()

        weights = np.array([0, np.log((n_positive + 1) / (n_negative + 1))])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ weights)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs
            step = np.linalg.lstsq(hessian, inputs.T @ (probs - targets))[0]
            while loss(weights - step) > loss(weights):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*weights.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
