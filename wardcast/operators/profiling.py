"""Data profiling and monitoring for the sensor feed, the daily series and the issued forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.clock import utc_date
from wardcast.functions.parsing import finite_or_null
from wardcast.functions.statistics import approx_quantiles, summary
from wardcast.operators.cleaning import ARRIVAL_ORDER, POLLUTANTS, READING_KEY
from wardcast.operators.keyed import first_per_key
from wardcast.operators.series import unpivot_pollutants
from wardcast.operators.skew import lookup_join


def series_row_counts(series: DataFrame) -> DataFrame:
    """Count the rows and non-null values in each ward's series."""
    counts = series.groupBy("ward_id").agg(
        F.count("*").alias("n_rows"), F.count("y").alias("n_values")
    )
    return counts.orderBy("ward_id")


def series_coverage(series: DataFrame) -> DataFrame:
    """Return the day count and date range per ward id and name; a renamed ward has several rows."""
    return (
        series.groupBy("ward_id", "ward_name")
        .agg(
            F.count("*").alias("days"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
        )
        .orderBy("ward_id")
    )


def series_distribution(series: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and maximum of PM2.5 per ward name, sorted by descending mean."""
    agg_funcs = {"mean_pm25": F.avg, "sd_pm25": F.stddev_samp, "max_pm25": F.max}
    return (
        series.groupBy("ward_name")
        .agg(
            *[
                F.round(agg_func("y"), 2).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
        .orderBy(F.desc_nulls_last("mean_pm25"))
    )


def worst_wards(
    series: DataFrame, today: date, lookback_days: int = 30, top_n: int = 10
) -> DataFrame:
    """Return the ward names with the highest mean PM2.5 in the lookback period. The mean is rounded before ranking."""
    mean_col = f"avg_pm25_{lookback_days}d"
    return (
        series.filter(F.col("ds") >= today - timedelta(lookback_days))
        .groupBy("ward_name")
        .agg(F.round(F.avg("y"), 1).alias(mean_col))
        .orderBy(F.desc_nulls_last(mean_col), F.asc_nulls_last("ward_name"))
        .limit(top_n)
    )


def readings_profile(series: DataFrame) -> DataFrame:
    """Compute counts and summary statistics per ward, month and pollutant."""
    return (
        unpivot_pollutants(series.repartition("ward_id"))
        .groupBy("ward_id", _month_start(), "pollutant")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("y")).alias("n_null"),
            *summary(F.col("y"), "value"),
        )
    )


def readings_quantiles(series: DataFrame) -> DataFrame:
    """Compute the approximate median and upper quantiles per month and pollutant, across all wards."""
    return (
        unpivot_pollutants(series)
        .filter(F.col("y").isNotNull())
        .groupBy(_month_start(), "pollutant")
        .agg(
            F.count("*").alias("n"),
            *approx_quantiles(F.col("y"), p50=0.5, p90=0.9, p99=0.99),
        )
    )


def readings_drift(series: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between a ward's PM2.5 in each month and the previous month.

    Each value is used in two comparisons: as current in its own month, and as previous in the next. Cumulative
    counts ordered by value then give both empirical CDFs in one pass.
    """
    is_current = F.col("age") == 0
    samples = (
        series.filter(F.col("y").isNotNull())
        .repartition("ward_id")
        .select("ward_id", "y", _month_start(), F.explode(F.lit([0, 1])).alias("age"))
        .withColumn("month_start", F.add_months("month_start", "age"))
    )
    cumulative_window = Window.partitionBy("ward_id", "month_start").orderBy("y")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def ecdf(in_sample: Column) -> Column:
        return F.try_divide(
            F.count_if(in_sample).over(cumulative_window),
            F.count_if(in_sample).over(full_window),
        )

    return (
        samples.withColumn("gap", F.abs(ecdf(is_current) - ecdf(~is_current)))
        .filter(F.col("gap").isNotNull())
        .groupBy("ward_id", "month_start")
        .agg(
            F.count_if(is_current).alias("n_values"),
            F.count_if(~is_current).alias("n_previous"),
            F.avg(F.when(is_current, F.col("y"))).alias("mean_value"),
            F.avg(F.when(~is_current, F.col("y"))).alias("previous_mean"),
            F.max("gap").alias("ks_distance"),
        )
    )


def forecast_profile(forecasts: DataFrame) -> DataFrame:
    """Compute counts and summary statistics of the finite forecasts per ward, model and week."""
    yhat = finite_or_null(F.col("yhat_pm25"))
    return forecasts.groupBy(
        "ward_id", "model", F.trunc("ds", "week").alias("week_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(yhat.isNull()).alias("n_missing"),
        F.count_if(yhat < 0).alias("n_negative"),
        *summary(yhat, "yhat"),
    )


def late_uploads(lines: DataFrame, expected_delay_days: int = 1) -> DataFrame:
    """Count files, lines and late-arriving lines per calendar day of the feed. Days with no upload are zero-filled."""
    with_landing_day = lines.withColumn("landing_day", utc_date(F.col("landed_at")))
    delay_days = F.datediff("landing_day", "reading_date")
    daily_uploads = with_landing_day.groupBy("landing_day").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count_if(delay_days > expected_delay_days).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
    date_range = lines.agg(
        F.sequence(utc_date(F.min("landed_at")), utc_date(F.max("landed_at"))).alias(
            "days"
        )
    )
    calendar = date_range.select(F.explode("days").alias("landing_day"))
    return calendar.join(daily_uploads, "landing_day", "left").fillna(
        0, ["n_files", "n_lines", "n_late"]
    )


def discarded_corrections(
    lines: DataFrame, readings: DataFrame | None = None
) -> DataFrame:
    """Return parsed values that differ from the reading retained for that ward and day (by default, the first arrival)."""
    if readings is None:
        readings = first_per_key(
            lines, READING_KEY, ARRIVAL_ORDER, F.count("*").alias("n_lines")
        ).filter("n_lines > 1")
    retained_readings = readings.select(
        *READING_KEY, F.struct(*POLLUTANTS).alias("kept")
    )
    value_pairs = [
        F.struct(
            F.lit(name).alias("pollutant"),
            F.col("kept")[name].alias("kept_value"),
            F.col(name).alias("offered_value"),
        )
        for name in POLLUTANTS
    ]
    return (
        lookup_join(lines, retained_readings, READING_KEY)
        .select("*", F.inline(F.array(*value_pairs)))
        .filter(~F.col("kept_value").eqNullSafe(F.col("offered_value")))
        .select(
            "line_id",
            "pollutant",
            *READING_KEY,
            "kept_value",
            "offered_value",
            "landed_at",
        )
    )


def _month_start() -> Column:
    return F.trunc("ds", "month").alias("month_start")
