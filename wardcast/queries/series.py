"""Queries that publish, validate, monitor and reshape the daily series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.clock import run_date
from wardcast.models import mlp
from wardcast.operators import profiling, series
from wardcast.operators.forecasting import HORIZON_DAYS
from wardcast.plans.ingest import publish_series
from wardcast.queries import AS_OF, RUN_DATE_SQL
from wardcast.queries.feeds import CLEAN_READINGS_SQL
from wardcast.sources.export import Export


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the per-ward daily series used by all forecasts, and return it sorted by ward and date."""
    export = Export(spark, folder)
    return publish_series(export.sandbox(), export.readings()).orderBy("ward_id", "ds")


DAILY_SERIES_SQL = f"""
SELECT ward_id, reading_date AS ds, ward_name, pm25 AS y, no2, o3 FROM ({CLEAN_READINGS_SQL})"""


def series_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and non-null values available for training per ward."""
    return profiling.series_row_counts(Export(spark, folder).series())


SERIES_ROW_COUNTS_SQL = f"""
SELECT ward_id, count(*) AS n_rows, count(y) AS n_values FROM ({DAILY_SERIES_SQL}) GROUP BY ward_id"""


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day count and date range of each ward's series."""
    return profiling.series_coverage(Export(spark, folder).series())


SERIES_COVERAGE_SQL = f"""
SELECT ward_id, ward_name, count(*) AS days, min(ds) AS first_day, max(ds) AS last_day
FROM ({DAILY_SERIES_SQL})
GROUP BY ward_id, ward_name"""


def series_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation and maximum of PM2.5 per ward name as a check before training."""
    return profiling.series_distribution(Export(spark, folder).series())


SERIES_DISTRIBUTION_SQL = f"""
SELECT ward_name, round(avg(y), 2) AS mean_pm25, round(stddev_samp(y), 2) AS sd_pm25, round(max(y), 2) AS max_pm25
FROM ({DAILY_SERIES_SQL})
GROUP BY ward_name"""


def worst_wards(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the ten ward names with the highest mean PM2.5 over the last 30 days."""
    return profiling.worst_wards(Export(spark, folder).series(), run_date(as_of))


WORST_WARDS_SQL = f"""
SELECT ward_name, round(avg(y), 1) AS avg_pm25_30d
FROM ({DAILY_SERIES_SQL})
WHERE ds >= {RUN_DATE_SQL} - 30
GROUP BY ward_name
ORDER BY avg_pm25_30d DESC NULLS LAST, ward_name NULLS LAST
LIMIT 10"""


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no readings per ward, including ongoing gaps from sensors that are still offline."""
    return series.series_gaps(Export(spark, folder).series())


SERIES_GAPS_SQL = f"""
WITH series AS ({DAILY_SERIES_SQL}),
expected AS (
    SELECT ward_id, CAST(unnest(generate_series(min(ds), (SELECT max(ds) FROM series), INTERVAL 1 DAY)) AS DATE) AS ds
    FROM series
    GROUP BY ward_id
),
missing AS (
    SELECT *, ds - CAST(row_number() OVER (PARTITION BY ward_id ORDER BY ds) AS INT) AS stretch
    FROM expected ANTI JOIN series USING (ward_id, ds)
)
SELECT ward_id, min(ds) AS gap_start, max(ds) AS gap_end, CAST(count(*) AS INT) AS n_days,
    max(ds) = (SELECT max(ds) FROM series) AS ongoing
FROM missing
GROUP BY ward_id, stretch"""


def readings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly summary statistics per ward and pollutant."""
    return profiling.readings_profile(Export(spark, folder).series())


POLLUTANT_SERIES_SQL = f"""
SELECT ward_id, ds, CAST(date_trunc('month', ds) AS DATE) AS month_start,
    unnest(['pm25', 'no2', 'o3']) AS pollutant, unnest([y, no2, o3]) AS value
FROM ({DAILY_SERIES_SQL})"""

READINGS_PROFILE_SQL = f"""
SELECT ward_id, month_start, pollutant, count(*) AS n_rows, count(*) - count(value) AS n_null,
    avg(value) AS mean_value, stddev_samp(value) AS sd_value, min(value) AS min_value, max(value) AS max_value
FROM ({POLLUTANT_SERIES_SQL})
GROUP BY ALL"""


def readings_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month drift in each ward's PM2.5 distribution."""
    return profiling.readings_drift(Export(spark, folder).series())


READINGS_DRIFT_SQL = f"""
WITH months AS (
    SELECT ward_id, CAST(date_trunc('month', ds) AS DATE) AS month_start, list(y) AS ys
    FROM ({DAILY_SERIES_SQL})
    WHERE y IS NOT NULL
    GROUP BY ALL
)
SELECT this.ward_id, this.month_start, len(this.ys) AS n_values, len(earlier.ys) AS n_previous,
    list_avg(this.ys) AS mean_value, list_avg(earlier.ys) AS previous_mean,
    list_max(list_transform(this.ys || earlier.ys, lambda x: abs(
        len(list_filter(this.ys, lambda v: v <= x)) / len(this.ys)
        - len(list_filter(earlier.ys, lambda v: v <= x)) / len(earlier.ys)
    ))) AS ks_distance
FROM months this
JOIN months earlier ON earlier.ward_id = this.ward_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start"""


def readings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate monthly median and upper quantiles of each pollutant across all wards."""
    return profiling.readings_quantiles(Export(spark, folder).series())


def series_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ward's last 28 values (the MLP's input window) and their date range."""
    return series.series_tail(Export(spark, folder).series(), mlp.LAGS)


SERIES_TAIL_SQL = f"""
SELECT ward_id, min(ds) AS first_day, max(ds) AS last_day, list(y ORDER BY ds) AS tail
FROM (FROM ({DAILY_SERIES_SQL}) QUALIFY row_number() OVER (PARTITION BY ward_id ORDER BY ds DESC) <= 28)
GROUP BY ward_id"""


def lag_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build sliding-window training samples from each series, with 28 lagged inputs and 7 targets."""
    return series.lag_samples(Export(spark, folder).series(), mlp.LAGS, HORIZON_DAYS)


LAG_SAMPLES_SQL = f"""
SELECT ward_id, ds AS target_start,
    list(y) OVER (PARTITION BY ward_id ORDER BY ds ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS inputs,
    list(y) OVER (PARTITION BY ward_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS targets
FROM ({DAILY_SERIES_SQL})
QUALIFY len(inputs) = 28 AND len(targets) = 7"""
