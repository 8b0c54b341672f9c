"""Three benchmark model families that also serve as minimal plugin examples."""

from __future__ import annotations

import numpy as np

from wardcast.models.base import History


def fit_mean(history: History, horizon: int) -> np.ndarray:
    """Forecast the mean of the training values at every step."""
    return np.full(horizon, history.observed.mean())


def fit_drift(history: History, horizon: int) -> np.ndarray:
    """Extrapolate the line through the first and last training values."""
    y = history.require(2).observed
    return y[-1] + np.arange(1, horizon + 1) * (y[-1] - y[0]) / (len(y) - 1)


def fit_geometric(history: History, horizon: int) -> np.ndarray:
    """Forecast the geometric mean of the training values at every step."""
    if history.observed.min() <= 0:
        raise ValueError("a geometric mean needs positive values")
    return np.full(horizon, np.exp(np.log(history.observed).mean()))


SIMPLE_FAMILIES = {"mean": fit_mean, "drift": fit_drift, "geometric": fit_geometric}
