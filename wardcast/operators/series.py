"""Build the panel of daily time series and reshape it into model inputs.

A series has `keys`, a date `ds` and a value `y`, with at most one row per day. Its size is therefore bounded by its
date range however often a sensor resends, which makes per-series windows and arrays safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.states import last_values
from wardcast.session import task_count

WARD_KEYS = ("ward_id",)
WARD_POLLUTANT_KEYS = ("ward_id", "pollutant")
# Maps each pollutant to its column in the daily series.
POLLUTANT_COLUMNS = {"pm25": "y", "no2": "no2", "o3": "o3"}


def daily_series(readings: DataFrame) -> DataFrame:
    """Convert cleaned readings to daily series with PM2.5 as the target. Values are not averaged, clipped or imputed."""
    renamed = readings.withColumnsRenamed({"reading_date": "ds", **POLLUTANT_COLUMNS})
    return renamed.select("ward_id", "ds", "ward_name", *POLLUTANT_COLUMNS.values())


def unpivot_pollutants(
    series: DataFrame, pollutants: Sequence[str] = tuple(POLLUTANT_COLUMNS)
) -> DataFrame:
    """Unpivot to one series per ward and pollutant, keyed by `WARD_POLLUTANT_KEYS`."""
    value_columns = [
        F.col(POLLUTANT_COLUMNS[pollutant]).alias(pollutant)
        for pollutant in dict.fromkeys(pollutants)
    ]
    return series.unpivot(["ward_id", "ds"], value_columns, "pollutant", "y")


def latest_day(series: DataFrame) -> Column:
    """Return the latest date across all series as a scalar subquery."""
    return series.agg(F.max("ds")).scalar()


def collect_sorted_by_date(
    *columns: Column | str, where: Column | None = None
) -> Column:
    """Collect a series into an array of `(ds, *columns)` structs, oldest first. Null values are preserved."""
    row = F.struct("ds", *columns)
    return F.sort_array(F.collect_list(row if where is None else F.when(where, row)))


def aggregate_per_series(
    series: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per series, repartitioned for parallel fitting. This is the only shuffle fitting needs."""
    return (
        series.repartition(task_count(series.sparkSession), *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def collect_histories(series: DataFrame, keys: Sequence[str] = WARD_KEYS) -> DataFrame:
    """Return one row per series, with its `ds` and `y` values collected into a `history` array."""
    return aggregate_per_series(
        series, keys, collect_sorted_by_date("y").alias("history")
    )


def series_tail(
    series: DataFrame, length: int, keys: Sequence[str] = WARD_KEYS
) -> DataFrame:
    """Return the last `length` values of each series, oldest first, and their date range."""
    tails = collect_histories(series, keys).select(
        *keys, last_values(F.col("history"), length).alias("rows")
    )
    return tails.select(
        *keys,
        F.array_min("rows.ds").alias("first_day"),
        F.array_max("rows.ds").alias("last_day"),
        F.col("rows.y").alias("tail"),
    )


def lag_samples(
    series: DataFrame, lags: int, horizon: int, keys: Sequence[str] = WARD_KEYS
) -> DataFrame:
    """Build sliding-window samples of `lags` inputs and the next `horizon` targets, by row position rather than date."""
    eligible_histories = collect_histories(series, keys).filter(
        F.size("history") >= lags + horizon
    )
    window_starts = eligible_histories.select(*keys, "history.ds", "history.y").select(
        "*",
        F.explode(F.sequence(F.lit(1), F.size("y") - lags - horizon + 1)).alias(
            "start"
        ),
    )
    return window_starts.select(
        *keys,
        F.element_at("ds", F.col("start") + lags).alias("target_start"),
        F.slice("y", "start", lags).alias("inputs"),
        F.slice("y", F.col("start") + lags, horizon).alias("targets"),
    )


def series_gaps(series: DataFrame, keys: Sequence[str] = WARD_KEYS) -> DataFrame:
    """Find missing date ranges between the first date of each series and the latest date across all series."""
    next_observed_date = F.lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    gap_starts = series.select(
        *keys,
        F.date_add("ds", 1).alias("gap_start"),
        next_observed_date.alias("resumes"),
    )
    gaps = gap_starts.withColumn(
        "gap_end", F.coalesce(F.date_sub("resumes", 1), latest_day(series))
    )
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).select(
        *keys,
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).alias("n_days"),
        F.col("resumes").isNull().alias("ongoing"),
    )
