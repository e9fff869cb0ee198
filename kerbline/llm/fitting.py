"""Numerical routines for fitting the small models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_MAX_LINE_SEARCH_STEPS = 30


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    steps: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns the value and gradient at a point."""
    point, (value, gradient), history = (
        start,
        objective(start),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            return point
        if (curvature := direction @ (new_gradient - gradient)) > 1e-12:
            history.append((direction, new_gradient - gradient, curvature))
        has_converged = value - new_value <= tolerance * abs(value)
        point = point + direction
        value = new_value
        gradient = new_gradient
        if has_converged:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    result *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += (alpha - gradient_delta @ result / curvature) * step
    return result


def fit_logistic(
    features: np.ndarray,
    is_positive: np.ndarray,
    prior: Sequence[float],
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression weights. The L2 ``penalty`` keeps them near ``prior`` when there are few examples."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = (
            np.logaddexp(0, logits) - is_positive * logits
        ).sum() + penalty * deviation @ deviation / 2
        return loss, (sigmoid(logits) - is_positive) @ features + penalty * deviation

    return minimise(objective, np.array(prior, float), steps=200, tolerance=1e-10)
