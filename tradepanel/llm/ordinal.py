"""Cumulative-link ordinal regression: P(grade >= k) = sigmoid(x . weights - threshold k)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_LBFGS_HISTORY_SIZE = 12
_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def predict_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade >= k) per row for each k > 0. Each row sums to its expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    features: SparseRows, grades: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and increasing thresholds by maximising the L2-penalised likelihood."""
    n_weights = features.shape[1]
    max_grade = int(grades.max())
    solution = _minimise_lbfgs(
        lambda params: objective(params, features, grades, ridge),
        lambda params: _estimate_hessian_diagonal(params, features, grades, ridge),
        n_weights + max_grade,
    )
    return solution[:n_weights], _decode_thresholds(solution[n_weights:])


def objective(
    params: np.ndarray, features: SparseRows, grades: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient.

    `params` holds the weights, the first threshold and the log gaps between consecutive thresholds,
    which keeps the thresholds ordered. A grade's probability is a difference of two sigmoids,
    factored into P(above lower threshold) * P(below upper threshold) * a term that depends only on
    the gap.
    """
    weights, threshold_params = np.split(params, [features.shape[1]])
    bounds = np.concatenate([[-np.inf], _decode_thresholds(threshold_params), [np.inf]])
    scores = features.times(weights)
    gaps = np.exp(threshold_params[1:])
    n_grades = len(threshold_params) + 1
    lower_logits = bounds[grades] - scores
    upper_logits = scores - bounds[grades + 1]
    gap_counts = np.bincount(grades, minlength=n_grades)[1:-1]
    gaps = np.maximum(gaps, np.finfo(float).tiny)
    loss = (np.logaddexp(0, lower_logits) + np.logaddexp(0, upper_logits)).sum()
    loss += ridge / 2 * weights @ weights - gap_counts @ np.log(-np.expm1(-gaps))

    p_below = _sigmoid(lower_logits)
    p_above = _sigmoid(upper_logits)
    threshold_grad = (
        np.bincount(grades, p_below, n_grades)[1:]
        - np.bincount(grades, p_above, n_grades)[:-1]
    )
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1]
    threshold_param_grad[1:] = gaps * threshold_param_grad[
        1:
    ] + gap_counts * gaps * np.exp(-gaps) / np.expm1(-gaps)
    return loss, np.concatenate(
        [
            features.transposed_times(p_above - p_below) + ridge * weights,
            threshold_param_grad,
        ]
    )


def _estimate_hessian_diagonal(
    params: np.ndarray, features: SparseRows, grades: np.ndarray, ridge: float
) -> np.ndarray:
    """Approximate the diagonal of the objective's Hessian, adding 1 to keep it positive."""
    weights, threshold_params = np.split(params, [features.shape[1]])
    bounds = np.concatenate([[-np.inf], _decode_thresholds(threshold_params), [np.inf]])
    scores = features.times(weights)
    p_below = _sigmoid(bounds[grades] - scores)
    p_above = _sigmoid(scores - bounds[grades + 1])
    row_curvature = p_below * (1 - p_below) + p_above * (1 - p_above)
    weight_curvature = (
        replace(features, value=features.value**2).transposed_times(row_curvature)
        + ridge
    )
    return 1 + np.concatenate(
        [
            weight_curvature,
            row_curvature.sum() * np.append(1, np.exp(2 * threshold_params[1:])),
        ]
    )


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diagonal_fn: Callable[[np.ndarray], np.ndarray],
    n_params: int,
) -> np.ndarray:
    """Minimise `objective_fn` using L-BFGS with backtracking line search, starting from zero.

    Rare and common terms have very different curvature, so steps are preconditioned with
    `hessian_diagonal_fn`.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective_fn(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history, hessian_diagonal_fn(params))
        step /= max(1.0, np.abs(step).max())
        while (trial := objective_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1.0):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, diagonal: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector / diagonal
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ (grad_diff / diagonal))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
