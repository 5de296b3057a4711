"""Logistic regression and score calibration on a bounded sample of sparse feature vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix with ``width`` columns. Row i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        num_rows, num_cols = matrix.shape
        return cls(
            np.arange(num_rows + 1) * num_cols,
            np.tile(np.arange(num_cols), num_rows),
            matrix.ravel(),
            num_cols,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self.columns] * self.values, len(self.offsets) - 1
        ).astype(np.float64)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self._rows] * self.values, self.width)

    @cached_property
    def _rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def probability(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    penalty: float,
    centre: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimize log loss plus ``penalty`` / 2 times their squared L2 distance from ``centre``.

    Runs Newton's method with conjugate gradients (Newton-CG) until the gradient is within tolerance.
    """
    centre = np.zeros(features.width) if centre is None else centre

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return np.sum(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalty / 2 * np.sum((weights - centre) ** 2)

    weights = centre
    while True:
        probs = probability(features.times(weights))
        gradient = features.transposed_times(probs - labels) + penalty * (
            weights - centre
        )
        if np.abs(gradient).max() <= _TOLERANCE * max(len(labels), 1):
            return weights
        step = _compute_newton_step(features, probs * (1 - probs), penalty, gradient)
        prev_loss = compute_loss(weights)
        while compute_loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on held-out ``scores``. With few labels, scores barely change."""
    features = SparseRows.from_dense(np.column_stack([scores, np.ones(len(scores))]))
    slope, intercept = fit_logistic(
        features, labels, penalty=2.0, centre=np.array([1.0, 0.0])
    )
    return float(slope), float(intercept)


def _compute_newton_step(
    features: SparseRows, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    step = np.zeros(features.width)
    residual = -gradient
    direction = -gradient
    squared_norm = np.sum(residual**2)
    tolerance = squared_norm / 100
    while squared_norm > tolerance:
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = squared_norm / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        squared_norm, prev_squared_norm = np.sum(residual**2), squared_norm
        direction = residual + squared_norm / prev_squared_norm * direction
    return step
