"""Input and output types for fitting routines."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

DAYS_PER_WEEK = 7
# Two years. A longer gap indicates a mistyped date rather than an outage.
MAX_GAP_WEEKS = 104


@dataclass(frozen=True)
class History:
    """Training data for one series: ascending day numbers and their values, with NaN for missing values."""

    days: np.ndarray
    values: np.ndarray

    @property
    def observed(self) -> np.ndarray:
        """The non-missing values, oldest first."""
        return self.values[~np.isnan(self.values)]

    @property
    def observed_days(self) -> np.ndarray:
        """The day numbers of `observed`."""
        return self.days[~np.isnan(self.values)]

    def require(self, min_count: int) -> History:
        """Raise ValueError unless there are at least `min_count` observations."""
        if len(self.observed) < min_count:
            raise ValueError(
                f"needs {min_count} training values, has {len(self.observed)}"
            )
        return self

    @property
    def trailing_gap(self) -> int:
        """Days from the last observation to the last training day, which a forecast must cover before its first step."""
        return int(self.days[-1] - self.observed_days[-1])

    def daily(self, max_gap_weeks: int = MAX_GAP_WEEKS) -> np.ndarray:
        """Resample to daily frequency between the first and last observation, for methods that need a gap-free series.

        Observations are preserved, and missing days are interpolated with weekday effects. Each gap is capped at
        `max_gap_weeks` whole weeks, so that a single mistyped year cannot add centuries of imputed values.
        """
        observed = self.observed
        weeks, extra_days = np.divmod(np.diff(self.observed_days), DAYS_PER_WEEK)
        positions = np.append(
            0, np.cumsum(DAYS_PER_WEEK * np.minimum(weeks, max_gap_weeks) + extra_days)
        )
        grid = np.arange(positions[-1] + 1)
        if len(grid) == len(observed):
            return observed
        weekdays = positions % DAYS_PER_WEEK
        effects = np.bincount(
            weekdays, observed - observed.mean(), DAYS_PER_WEEK
        ) / np.bincount(weekdays, None, DAYS_PER_WEEK).clip(1)
        filled = (
            np.interp(grid, positions, observed - effects[weekdays])
            + effects[grid % DAYS_PER_WEEK]
        )
        filled[positions] = observed
        return filled.clip(observed.min(), observed.max())


@dataclass(frozen=True)
class Fit:
    """A forecast, the model state needed to reproduce it without refitting, and details of the selected model.

    `state` holds fields of `wardcast.functions.states.MODEL_STATE_SCHEMA`; `details` must be JSON-serialisable.
    """

    yhat: Sequence[float]
    state: Mapping[str, object] | None = None
    details: Mapping[str, object] | None = None


# A routine takes a history and a horizon, and returns a Fit or just the forecast values. It may raise.
Routine = Callable[[History, int], Fit | Sequence[float]]


@dataclass(frozen=True)
class PreparedSeries:
    """A gap-free series, the number of days between its end and the first forecast step, and the forecast horizon."""

    y: np.ndarray
    gap: int
    horizon: int
    # Batching key: series with the same kind can be fitted in one vectorised batch.
    kind: Hashable


@dataclass(frozen=True)
class BatchFitter:
    """A routine that can also fit a batch of series of the same kind, each independently of the others.

    For a single series, NumPy call overhead outweighs the computation. Batching amortises that overhead.
    """

    prepare: Callable[[History, int], PreparedSeries]
    fit_stack: Callable[[Sequence[PreparedSeries]], list[Fit]]

    def __call__(self, history: History, horizon: int) -> Fit:
        return self.fit_stack([self.prepare(history, horizon)])[0]


def decompose_weekly(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the seven weekday effects and the remainder from a classical decomposition of a gap-free series."""
    interior = np.arange(DAYS_PER_WEEK // 2, len(y) - DAYS_PER_WEEK // 2)
    detrended = y[interior] - np.convolve(
        y, np.full(DAYS_PER_WEEK, 1 / DAYS_PER_WEEK), mode="valid"
    )
    effects = np.bincount(interior % DAYS_PER_WEEK, detrended) / np.bincount(
        interior % DAYS_PER_WEEK
    )
    return effects - effects.mean(), detrended - effects[interior % DAYS_PER_WEEK]


def aicc(
    mse: np.ndarray | float, n: int, n_params: np.ndarray | int
) -> np.ndarray | float:
    """Compute AICc for Gaussian errors on unit-scaled data. MSE is floored, so exact fits rank by parameter count."""
    return n * np.log(np.maximum(mse, 1e-18)) + 2 * n_params * n / np.maximum(
        n - n_params - 1, 1e-9
    )
