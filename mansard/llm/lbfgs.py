"""Minimising a smooth function with limited-memory BFGS (Liu and Nocedal, 1989)."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_EPSILON = 1e-9


def minimize(
    objective: Objective, initial_point: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Return the best point found. ``objective`` returns the value and the gradient at a point."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) < _EPSILON:
            break
        step = -_newton_direction(gradient, history)
        trial_value, trial_gradient = objective(point + step)
        while not trial_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            if np.linalg.norm(step) < _EPSILON:
                return point
            trial_value, trial_gradient = objective(point + step)
        if step @ (trial_gradient - gradient) > _EPSILON:
            history.append((step, trial_gradient - gradient))
        point = point + step
        value = trial_value
        gradient = trial_gradient
    return point


def _newton_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
