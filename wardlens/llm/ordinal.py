"""Cumulative-link (proportional-odds) regression on sparse feature counts.

With ``z`` the sum of an example's feature weights, ``P(level > k) = sigmoid(z - thresholds[k])``
(McCullagh, "Regression models for ordinal data", 1980). All levels share the weights.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from wardlens.llm.ragged import Ragged

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_ordinal(
    examples: Ragged, levels: np.ndarray, prior_sd: np.ndarray, max_steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and ordered thresholds, with normal priors on weights.

    ``examples`` holds each example's feature indices. ``levels`` must contain every value from 0
    to its maximum, which must be at least 1.
    """
    sizes = examples.sizes
    num_thresholds = int(levels.max())
    non_empty = np.flatnonzero(sizes)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Softplus maps unconstrained parameters to positive gaps between the thresholds.
        gaps = np.logaddexp(0, params[1:num_thresholds]) + 1e-9
        return (
            params[num_thresholds:] * prior_sd,
            params[0] + np.append(0, np.cumsum(gaps)),
            gaps,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        z = np.zeros(len(levels))
        z[non_empty] = np.add.reduceat(
            weights[examples.values], examples.bounds[non_empty]
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = z - cutpoints[levels]
        upper_margin = cutpoints[levels + 1] - z
        # P(level) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        interior_counts = np.bincount(levels)[1:-1]
        loss = (
            np.logaddexp(0, -lower_margin).sum() + np.logaddexp(0, -upper_margin).sum()
        )
        loss += params[num_thresholds:] @ params[
            num_thresholds:
        ] / 2 - interior_counts @ np.log(-np.expm1(-gaps))

        p_below = sigmoid(-lower_margin)
        p_above = sigmoid(-upper_margin)
        weight_grad = np.bincount(
            examples.values, np.repeat(p_above - p_below, sizes), len(prior_sd)
        )
        threshold_grad = (
            np.bincount(levels, p_below)[1:] - np.bincount(levels, p_above)[:-1]
        )
        suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad = suffix_sums[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        gap_grad *= sigmoid(params[1:num_thresholds])
        return loss, np.concatenate(
            [
                suffix_sums[:1],
                gap_grad,
                weight_grad * prior_sd + params[num_thresholds:],
            ]
        )

    weights, thresholds, _ = unpack_params(
        minimise(objective, np.zeros(num_thresholds + len(prior_sd)), max_steps)
    )
    return weights, thresholds


def minimise(objective: Objective, params: np.ndarray, max_steps: int) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )

        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not loss - new_loss > 1e-9 * max(loss, 1):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return params
