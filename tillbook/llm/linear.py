"""Solvers for small linear models fitted on bounded samples."""

from typing import NamedTuple

import numpy as np

_SVM_EPOCHS = 15
_LOGISTIC_STEPS = 400


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "Sparse":
        num_rows, num_cols = self.shape
        return Sparse(
            np.concatenate([self.rows, np.arange(num_rows)]),
            np.concatenate([self.columns, np.full(num_rows, num_cols)]),
            np.concatenate([self.values, values]),
            (num_rows, num_cols + 1),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Fit a class-balanced soft-margin SVM and return its weights, followed by the bias.

    Uses dual coordinate descent (Hsieh et al., ICML 2008).
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    class_frequencies = np.where(
        is_positive, is_positive.mean(), 1 - is_positive.mean()
    )
    upper_bounds = (cost / (2 * class_frequencies)).tolist()
    curvatures = (np.einsum("ij,ij->i", features, features) + 1).tolist()
    weights = np.zeros(features.shape[1], features.dtype)
    bias = 0.0
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        for i in rng.permutation(len(features)).tolist():
            margin_violation = 1 - signs[i] * (float(features[i] @ weights) + bias)
            dual = min(
                max(duals[i] + margin_violation / curvatures[i], 0.0), upper_bounds[i]
            )
            if step := (dual - duals[i]) * signs[i]:
                weights += step * features[i]
                bias += step
                duals[i] = dual
    return np.append(weights, bias).astype(features.dtype)


def fit_logistic(
    features: Sparse,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Fit maximum a posteriori logistic regression weights on the rows in ``train_mask``.

    ``features`` must be non-negative. Each weight has a zero-mean Gaussian prior; a variance of 0
    excludes its feature. Uses accelerated gradient descent, with each feature's step size set by a
    bound on its curvature.
    """
    features_t = features.transposed()
    curvatures = features_t.times(train_mask * features.times(variances > 0)) / 4
    weights = lookahead = np.zeros(features.shape[1])
    for step in range(_LOGISTIC_STEPS):
        gradient = features_t.times(
            train_mask * (sigmoid(features.times(lookahead)) - is_positive)
        )
        new_weights = (
            variances
            * (curvatures * lookahead - gradient)
            / (variances * curvatures + 1)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
