"""A global autoregressive model pooled across all series (Montero-Manso and Hyndman, 2021).

Each series is normalised first: values are log-scaled with asinh, which also handles zeros and negative values, and
the series' weekday mean is subtracted. The resulting deviations are comparable across series, so one set of lag
weights applies to all of them, including unseen series. Training is a single aggregation of `LAGS + 1` sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.states import autoregress, last_values
from wardcast.models.base import DAYS_PER_WEEK
from wardcast.operators.backtest import BACKTEST_DAYS, with_cutoff
from wardcast.operators.forecasting import HORIZON_DAYS
from wardcast.operators.series import WARD_KEYS, collect_sorted_by_date

LAGS = 28
# By default, values are clipped at about 4.5 times the weekday mean, so that a sensor fault can't distort the weights.
# Pass infinity as `max_deviation` to disable clipping.
MAX_DEVIATION = 1.5


def fit_weights(
    series: DataFrame,
    keys: Sequence[str] = WARD_KEYS,
    lags: int = LAGS,
    max_deviation: float = MAX_DEVIATION,
) -> tuple[float, ...]:
    """Solve the Yule-Walker equations for the autocovariances pooled over all series."""
    series_window = Window.partitionBy(*keys).orderBy("ds")
    x = F.col("deviation")
    lag_products = _with_deviations(series, keys, max_deviation).select(
        *[
            (x * F.lag(x, lag).over(series_window)).alias(f"lag_{lag}")
            for lag in range(lags + 1)
        ]
    )
    covariances = np.array(lag_products.groupBy().sum().fillna(0).first())
    if covariances[0] < 1e-12:
        return (0.0,) * lags
    toeplitz = covariances[np.abs(np.subtract.outer(range(lags), range(lags)))]
    # Floating-point sums vary with task order; round to ten decimal places to keep the forecasts deterministic.
    return tuple(np.linalg.solve(toeplitz, covariances[1:]).round(10).tolist())


def holdout_forecasts(
    series: DataFrame,
    days: int = BACKTEST_DAYS,
    keys: Sequence[str] = WARD_KEYS,
    max_deviation: float = MAX_DEVIATION,
) -> DataFrame:
    """Fit on the training rows of all series and predict `yhat` for each holdout row."""
    split_df = with_cutoff(series, days)
    train_df = split_df.filter(~F.col("is_test"))
    weights = fit_weights(train_df, keys, max_deviation=max_deviation)
    start = F.date_add(F.max("cutoff"), 1)
    projections = _project_deviations(
        _with_deviations(train_df, keys, max_deviation), weights, keys, start, days
    )
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("ds"))
    test_df = split_df.filter("is_test").withColumn("step", step)
    return test_df.join(projections, list(keys), "left").select(
        *keys, "step", "ds", "y", _forecast_expr().alias("yhat")
    )


def forecast_with_weights(
    series: DataFrame,
    start: date,
    weights: Sequence[float],
    horizon: int = HORIZON_DAYS,
    keys: Sequence[str] = WARD_KEYS,
    max_deviation: float = MAX_DEVIATION,
) -> DataFrame:
    """Forecast from `start` using weights fitted on any series. `yhat` is null for a series with no values."""
    steps = (
        _project_deviations(
            _with_deviations(series, keys, max_deviation),
            weights,
            keys,
            F.lit(start),
            horizon,
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("ds", F.date_add("start", F.col("step") - 1))
    )
    return steps.select(*keys, "step", "ds", _forecast_expr().alias("yhat"))


def _with_deviations(
    series: DataFrame, keys: Sequence[str], max_deviation: float
) -> DataFrame:
    # Order the window so that identical series are summed in the same order and get exactly equal means.
    weekday_window = (
        Window.partitionBy(*keys, F.weekday("ds"))
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    scaled = F.asinh("y")
    deviation = F.least(
        F.greatest(F.zeroifnull(scaled - F.col("usual")), F.lit(-max_deviation)),
        F.lit(max_deviation),
    )
    with_weekday_mean = series.repartition(*keys).withColumn(
        "usual", F.avg(scaled).over(weekday_window)
    )
    return with_weekday_mean.withColumn("deviation", deviation)


def _project_deviations(
    deviations: DataFrame,
    weights: Sequence[float],
    keys: Sequence[str],
    start: Column,
    horizon: int,
) -> DataFrame:
    """Return each series' weekday means (`usual`) and forecast deviations (`ahead`) from `start`, after any gap."""
    fallback_mean = (F.min("usual") + F.max("usual")) / 2
    weekday_means = [
        F.coalesce(F.max(F.when(F.weekday("ds") == day, F.col("usual"))), fallback_mean)
        for day in range(DAYS_PER_WEEK)
    ]
    summaries = deviations.groupBy(*keys).agg(
        start.alias("start"),
        F.max("ds").alias("last_day"),
        F.array(*weekday_means).alias("usual"),
        collect_sorted_by_date("deviation")["deviation"].alias("past"),
    )
    recent = last_values(F.col("past"), len(weights))
    gap_days = F.greatest(F.datediff("start", "last_day") - 1, F.lit(0))
    projected = autoregress(
        recent,
        F.lit([float(weight) for weight in weights]),
        F.lit(horizon),
        skip=gap_days,
    )
    return summaries.select(*keys, "start", "usual", projected.alias("ahead"))


def _forecast_expr() -> Column:
    return F.sinh(
        F.get("usual", F.weekday("ds")) + F.get("ahead", F.datediff("ds", "start"))
    )
