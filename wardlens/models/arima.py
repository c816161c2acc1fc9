"""Select and fit a low-order ARIMA model for one monthly series inside a Spark task.

A fitted model predicts ``lag_weights`` dot the previous three values (most recent first) plus
``time_weights`` dot (1, t, sin, cos), where t is the month offset from the last observation.
"""

import math
from itertools import product
from typing import Any

import numpy as np

LAGS = 3
RADIANS_PER_MONTH = 2 * math.pi / 12
_MONTHS_FOR_A_WAVE = 24


def fit(values: np.ndarray) -> dict[str, Any]:
    """Fit the ARIMA(p, d, 0), with optional trend and annual seasonality, that minimizes AICc.

    Falls back to a naive last-value forecast if the series is too short for any candidate or is
    unchanged in most months, as with the forward-filled gaps of a rarely ordered test.
    """
    naive_model = (math.inf, 0, 1, [1.0, 0.0, 0.0], [0.0] * 4)
    param_grid = product(range(LAGS), (0, 1), (False, True), (False, True))
    is_informative = np.isfinite(values).all() and 2 * np.count_nonzero(
        np.diff(values)
    ) > len(values)
    candidates = (
        [_fit_least_squares(values, *params) for params in param_grid]
        if is_informative
        else []
    )
    _, order, differences, lag_weights, time_weights = min(
        [naive_model, *filter(None, candidates)]
    )
    return {
        "training_rows": len(values),
        "ar_order": order,
        "differences": differences,
        "lag_weights": lag_weights,
        "time_weights": time_weights,
        "recent": np.resize(values[::-1], LAGS).tolist(),
        "lowest": values.min(),
        "highest": values.max(),
    }


def _fit_least_squares(
    values: np.ndarray, order: int, differences: int, trend: bool, seasonal: bool
) -> tuple | None:
    """Return a candidate's AICc, orders and weights, or None if overparameterized or non-stationary.

    All candidates are scored one step ahead on the same months, so their errors are comparable.
    """
    n_obs = len(values) - LAGS
    # After differencing, the intercept represents the trend (drift).
    term_mask = np.array(
        [trend or not differences, trend and not differences, seasonal, seasonal]
    )
    n_params = order + term_mask.sum() + 1
    if n_obs <= 2 * n_params or (seasonal and len(values) < _MONTHS_FOR_A_WAVE):
        return None

    t = np.arange(1.0 - n_obs, 1)
    angle = t * RADIANS_PER_MONTH
    time_terms = np.column_stack([np.ones(n_obs), t, np.sin(angle), np.cos(angle)])
    # Scale by the maximum absolute value to avoid overflow when squaring.
    scale = np.abs(values).max() or 1.0
    target = np.diff(values / scale, differences)
    lagged = [target[-n_obs - lag : -lag] for lag in range(1, order + 1)]
    design_matrix = np.column_stack([*lagged, time_terms[:, term_mask]])
    weights = np.linalg.lstsq(design_matrix, target[-n_obs:], rcond=None)[0]
    ar_polynomial = np.r_[1, -weights[:order]]
    if np.any(np.abs(np.roots(ar_polynomial)) >= 1):
        return None

    variance = max(np.mean((target[-n_obs:] - design_matrix @ weights) ** 2), 1e-24)
    aicc = n_obs * math.log(variance) + 2 * n_params * n_obs / (n_obs - n_params - 1)
    lag_weights = np.zeros(LAGS)
    time_weights = np.zeros(4)
    lag_weights[: order + 1] = -np.convolve(ar_polynomial, [1, -differences])[1:]
    time_weights[term_mask] = weights[order:] * scale
    return aicc, order, differences, lag_weights.tolist(), time_weights.tolist()
