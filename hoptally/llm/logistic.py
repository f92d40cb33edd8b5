"""L2-regularised logistic regression on a bounded, sparse sample."""

from __future__ import annotations

import warnings

import numpy as np

_TOLERANCE = 1e-7


def fit_logistic(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    num_features: int,
    regularization: float,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept on a sparse matrix in COO format (rows, columns, values).

    Runs Newton's method, solving each step by conjugate gradients, until the gradient norm is
    within tolerance. Warns if it does not converge in ``max_iterations``.
    """
    rows, columns, values = entries
    penalty = np.append(np.full(num_features, regularization), 0)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def transpose_dot(per_row: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * per_row[rows], num_features), per_row.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * compute_margins(weights)).sum()
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(num_features + 1)
    for _ in range(max_iterations):
        probs = np.exp(-np.logaddexp(0, -compute_margins(weights)))
        residual = transpose_dot(labels - probs) - penalty * weights
        if np.linalg.norm(residual) <= _TOLERANCE * len(labels):
            break
        step = np.zeros_like(weights)
        direction = residual
        squared_norm = residual @ residual
        cg_tolerance = squared_norm / 100
        while squared_norm > cg_tolerance:
            hessian_product = (
                transpose_dot(probs * (1 - probs) * compute_margins(direction))
                + penalty * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / squared_norm * direction
            squared_norm = residual @ residual
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
    else:
        warnings.warn(
            f"the classifier has not converged in {max_iterations} iterations"
        )
    return weights[:-1], weights[-1]
