"""Aggregate expressions shared by several monitors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def summary(column: Column, suffix: str) -> list[Column]:
    """Return mean, sample standard deviation, min and max aggregates, with aliases like `mean_<suffix>`."""
    aggregations = {"mean": F.avg, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    return [
        agg_fn(column).alias(f"{name}_{suffix}")
        for name, agg_fn in aggregations.items()
    ]


def approx_quantiles(column: Column, **probabilities: float) -> list[Column]:
    """Return approximate quantiles aliased by keyword name, computed from a single mergeable sketch per group."""
    quantiles = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
