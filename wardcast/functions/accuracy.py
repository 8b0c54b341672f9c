"""Forecast error metrics: mean absolute error (MAE) and symmetric mean absolute percentage error (sMAPE)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel score for a failed fit, so that it ranks after every valid score.
FAILED_SCORE = float("inf")


def absolute_error(y: Column, yhat: Column) -> Column:
    """Return the MAE term for a single observation."""
    return F.abs(y - yhat)


def percentage_error(y: Column, yhat: Column) -> Column:
    """Return the sMAPE term (0 to 200) for a single observation, or 0 if both values are 0."""
    denominator = F.abs(y) + F.abs(yhat)
    return F.when(denominator == 0, 0.0).otherwise(
        200 * (absolute_error(y, yhat) / denominator)
    )


def mean_error(
    actuals: Column, predictions: Column, error_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the mean element-wise error of two arrays. Skip pairs containing a null; return null if none remain."""
    errors = F.array_compact(F.zip_with(actuals, predictions, error_fn))
    initial = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))
    return F.aggregate(
        errors,
        initial,
        lambda acc, error: F.struct(
            (acc.total + error).alias("total"), (acc.n + 1).alias("n")
        ),
        lambda acc: F.try_divide(acc.total, acc.n),
    )
