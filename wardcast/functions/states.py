"""Model state schema and array expressions that forecast from stored states without refitting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All model families share one schema; each populates only the fields it needs.
STATE_FIELDS = {
    "tail": "array<double>",  # most recent observations, oldest first
    "frozen": "array<double>",  # precomputed forecast
    "level": "double",
    "trend": "double",
    "season": "array<double>",  # additive seasonal components, applied cyclically
    "ar": "array<double>",  # autoregressive coefficients for lags 1, 2, ...
    "damping": "double",  # per-step trend damping factor; defaults to 1
    "factors": "array<double>",  # multiplicative seasonal factors, applied cyclically; defaults to 1
    "carry": "array<double>",  # per-step offsets from past errors and drift; the last entry repeats; defaults to 0
}
MODEL_STATE_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in STATE_FIELDS.items())
    + ">"
)


def model_state(**fields: Column) -> Column:
    """Build a model state struct from the given fields, setting the rest to null."""
    return F.struct(
        *[
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in STATE_FIELDS.items()
        ]
    )


def last_values(values: Column, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - count, F.lit(0)) + 1, count)


def repeat_cyclically(values: Column, horizon: Column) -> Column:
    """Repeat `values` cyclically to length `horizon`. All elements are null if `values` is null or empty."""
    return _map_horizon(horizon, lambda step: _get_cyclic(values, step))


def autoregress(
    deviations: Column,
    coefficients: Column,
    horizon: Column,
    offsets: Column | None = None,
    skip: Column | int = 0,
) -> Column:
    """Forecast deviations recursively from AR coefficients, returning `horizon` steps after the first `skip`.

    Lags before the start of the series are treated as 0. Nulls propagate.
    """

    def predict_next(lags: Column, step: Column) -> Column:
        terms = F.transform(
            coefficients, lambda coefficient, index: coefficient * lags[index]
        )
        offset = F.lit(0.0) if offsets is None else _get_or_last(offsets, step)
        recent_lags = F.slice(lags, 1, F.greatest(F.size(coefficients), horizon))
        return F.array_prepend(
            recent_lags, F.aggregate(terms, offset, lambda acc, term: acc + term)
        )

    initial_lags = F.concat(
        F.reverse(deviations), F.array_repeat(F.lit(0.0), F.size(coefficients))
    ).cast("array<double>")
    return F.reverse(
        F.slice(
            F.aggregate(
                _map_horizon(horizon + skip, lambda step: step),
                initial_lags,
                predict_next,
            ),
            1,
            horizon,
        )
    )


def _predict_from_tail(state: Column, horizon: Column) -> Column:
    return repeat_cyclically(state["tail"], horizon)


def _predict_from_frozen(state: Column, horizon: Column) -> Column:
    return _map_horizon(horizon, lambda step: _get_or_last(state["frozen"], step))


def _predict_smoothing(state: Column, horizon: Column) -> Column:
    damping = state["damping"]
    factors = F.coalesce(state["factors"], F.array(F.lit(1.0)))

    def forecast(step: Column) -> Column:
        trend_multiplier = F.when(
            damping != 1, damping * (1 - F.pow(damping, step)) / (1 - damping)
        ).otherwise(step)
        return (state["level"] + trend_multiplier * state["trend"]) * _get_cyclic(
            factors, step
        ) + _get_cyclic(state["season"], step)

    return _map_horizon(horizon, forecast)


def _predict_autoregression(state: Column, horizon: Column) -> Column:
    level = state["level"]
    offsets = F.coalesce(state["carry"], F.array(F.lit(0.0)))
    deviations = autoregress(
        F.transform(state["tail"], lambda value: value - level),
        state["ar"],
        horizon,
        offsets,
    )
    is_complete = (F.size(state["tail"]) > 0) & (F.size(state["ar"]) > 0)
    null_forecast = F.array_repeat(F.lit(None).cast("double"), horizon)
    return F.when(
        is_complete, F.transform(deviations, lambda deviation: level + deviation)
    ).otherwise(null_forecast)


# Maps each model family to a function of (state, horizon) that returns an array of forecasts.
STATE_PREDICTORS: dict[str, Callable[[Column, Column], Column]] = {
    "seasonal_naive": _predict_from_tail,
    "additive": _predict_from_frozen,
    "auto_arima": _predict_autoregression,
    "auto_ets": _predict_smoothing,
    "lag_mlp": _predict_from_frozen,
}


def _map_horizon(horizon: Column, step_fn: Callable[[Column], Column]) -> Column:
    return F.transform(
        F.array_repeat(F.lit(1), horizon),
        lambda first_step, index: step_fn(first_step + index),
    )


def _get_cyclic(values: Column, step: Column) -> Column:
    return F.get(values, F.try_mod(step - 1, F.size(values)))


def _get_or_last(values: Column, step: Column) -> Column:
    return F.get(values, F.least(step, F.size(values)) - 1)
