"""Logistic regression on a sparse matrix of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

from chatweir.llm.labelled import prior_log_odds, sigmoid

_BIAS_PENALTY = 0.01


def fit_logistic(
    coo_entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    num_features: int,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and bias for a feature matrix in COO format (rows, columns, values).

    Minimizes the summed log loss plus ``l2 / 2`` times the squared weights. The bias is weakly
    regularized towards the prior log-odds, which keeps it finite for any labels.
    """
    rows, columns, values = coo_entries
    initial_params = np.append(np.zeros(num_features), prior_log_odds(labels))
    penalty = np.append(np.full(num_features, l2), _BIAS_PENALTY)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, values * params[columns], len(labels)) + params[-1]
        errors = sigmoid(logits) - labels
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum(penalty * (params - initial_params) ** 2) / 2
        )
        gradient = np.append(
            np.bincount(columns, values * errors[rows], num_features), errors.sum()
        )
        return loss, gradient + penalty * (params - initial_params)

    fitted_params = _minimize_lbfgs(objective, initial_params)
    return fitted_params[:-1], float(fitted_params[-1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` returning (loss, gradient)."""
    (loss, gradient), history = objective(params), deque(maxlen=10)
    for _ in range(200):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * np.sum(
            gradient * step
        ):
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return gradient / np.abs(gradient).sum()
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(np.sum(step * direction) / np.sum(step * grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= np.sum(step * grad_delta) / np.sum(grad_delta * grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - np.sum(grad_delta * direction) / np.sum(step * grad_delta)
        ) * step
    return direction
