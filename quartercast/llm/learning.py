"""Numerical helpers for fitting small models on size-limited labelled samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps a weight vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKS = 20
# Maximum change per weight in one step, so that exponentials stay finite during the line search.
_MAX_STEP_SIZE = 4.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax."""
    return normalize_rows(np.exp(logits - logits.max(axis=1, keepdims=True)))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to sum to 1."""
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def prior_log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted log odds of label 1, with a pseudocount of 0.5 per class."""
    return float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))


def minimize(
    objective: Objective, hessian_diag: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimize a smooth convex ``objective`` with L-BFGS, starting from zero.

    ``hessian_diag`` approximates each weight's second derivative, up to a common factor. It acts as
    a preconditioner, so the weights of rare features move as fast as those of common ones.
    """
    weights = np.zeros(len(hessian_diag))
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, hessian_diag, history)
        step /= max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_gradient = objective(weights + step)
            if new_loss < loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the recent (step, gradient difference) pairs."""
    if not history:
        return gradient / hessian_diag
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (
        step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag)) / hessian_diag
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
