"""Evaluate issued forecasts against actual readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.accuracy import absolute_error, percentage_error
from wardcast.functions.bands import BREACH_BAND, PM25_SCALE, BandScale, band
from wardcast.functions.parsing import finite_or_null


def forecast_accuracy(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compute sMAPE and MAE by model and lead time, across all wards and issue dates."""
    y, yhat = F.col("y"), F.col("yhat_pm25")
    return (
        _join_actuals(forecasts.filter(finite_or_null(yhat).isNotNull()), series)
        .groupBy("model", F.datediff("ds", "issued_on").alias("lead_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(percentage_error(y, yhat)).alias("smape"),
            F.avg(absolute_error(y, yhat)).alias("mae"),
        )
    )


def breach_hit_rate(
    forecasts: DataFrame, series: DataFrame, scale: BandScale = PM25_SCALE
) -> DataFrame:
    """Compute the confusion matrix, hit rate and false alarm ratio of breach forecasts per ward."""
    predicted_breach, actual_breach = (
        band(F.col(name), scale) >= BREACH_BAND for name in ("yhat_pm25", "y")
    )
    hits = F.col("n_hits")
    false_alarms = F.col("n_false_alarms")
    misses = F.col("n_misses")
    return (
        _join_actuals(forecasts, series)
        .groupBy("ward_id")
        .agg(
            F.count_if(predicted_breach & actual_breach).alias("n_hits"),
            F.count_if(predicted_breach & ~actual_breach).alias("n_false_alarms"),
            F.count_if(~predicted_breach & actual_breach).alias("n_misses"),
            F.count_if(~predicted_breach & ~actual_breach).alias("n_quiet"),
        )
        .withColumn("hit_rate", F.try_divide(hits, hits + misses))
        .withColumn(
            "false_alarm_ratio", F.try_divide(false_alarms, hits + false_alarms)
        )
    )


def _join_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    # The series starts long before the forecasts, so filter out the earlier days to avoid shuffling them.
    actuals = series.filter(
        F.isnotnull("y") & (F.col("ds") >= forecasts.agg(F.min("ds")).scalar())
    )
    return forecasts.hint("merge").join(
        actuals.select("ward_id", "ds", "y"), ["ward_id", "ds"]
    )
