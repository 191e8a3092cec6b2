"""Bound-constrained logistic regression for an in-memory sample of sparse rows."""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimise log loss plus `penalty * (weight - prior) ** 2 / 2`, subject to `lower_bounds`.

    Features must be non-negative and penalties must be positive. Uses accelerated projected
    gradient descent with restarts. Step sizes come from a curvature bound, ensuring convergence.
    """
    features_t = features.transposed()
    step_sizes = 1 / (features_t @ (features @ np.ones(len(prior))) / 4 + penalty)
    weights = prior
    lookahead = prior
    momentum_steps = 0
    while True:
        gradient = features_t @ (sigmoid(features @ lookahead) - labels) + penalty * (
            lookahead - prior
        )
        new_weights = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        if np.abs(new_weights - lookahead).max() < _TOLERANCE:
            return new_weights
        momentum_steps = (
            0 if gradient @ (new_weights - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
