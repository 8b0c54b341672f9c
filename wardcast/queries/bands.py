"""Queries that assign air-quality bands to readings and forecasts and evaluate forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.bands import PM25_SCALE, BandScale
from wardcast.operators import banding, evaluation, profiling
from wardcast.operators.alerts import latest_issue
from wardcast.operators.series import POLLUTANT_COLUMNS
from wardcast.plans.scoring import publish_bands
from wardcast.queries.series import DAILY_SERIES_SQL
from wardcast.sources.export import Export


def pm25_band_sql(value_expr: str) -> str:
    upper_bounds = "[11, 23, 35, 41, 47, 53, 58, 64, 70]"
    return f"CAST(1 + len(list_filter({upper_bounds}, lambda bound: coalesce({value_expr}, 0) > bound)) AS INT)"


def named_band_sql(value_expr: str, scale: str) -> str:
    return f"""(SELECT coalesce(min(band), 10) FROM band_scales
        WHERE scale_name = '{scale}' AND upper_bound >= coalesce({value_expr}, 0))"""


LABEL_SQL = "['Low', 'Moderate', 'High', 'Very High'][(daqi_band + 2) // 3]"


def banded_sql(forecasts: str) -> str:
    return f"""
    SELECT *, {LABEL_SQL} AS daqi_label
    FROM (SELECT *, {pm25_band_sql("yhat_pm25")} AS daqi_band FROM {forecasts})"""


def overall_band_sql(source_query: str, pm25: str, no2: str, o3: str) -> str:
    return f"""
    SELECT *, greatest(pm25_band, no2_band, o3_band) AS daqi_band, {LABEL_SQL} AS daqi_label,
        CASE daqi_band WHEN pm25_band THEN 'pm25' WHEN no2_band THEN 'no2' ELSE 'o3' END AS driver
    FROM (
        SELECT *, {pm25_band_sql(pm25)} AS pm25_band, {named_band_sql(no2, "no2")} AS no2_band,
            {named_band_sql(o3, "o3")} AS o3_band
        FROM ({source_query})
    )"""


def percentage_error_sql(y: str, yhat: str) -> str:
    return f"100 * abs({y} - {yhat}) / coalesce(nullif((abs({y}) + abs({yhat})) / 2, 0), 1)"


def band_forecasts(
    spark: SparkSession, folder: str, scale: BandScale = PM25_SCALE
) -> DataFrame:
    """Write every issued PM2.5 forecast with its band (1-10) and band label."""
    export = Export(spark, folder)
    return publish_bands(export.sandbox(), export.forecasts(), scale)


BAND_FORECASTS_SQL = banded_sql("ward_forecasts")


def forecast_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wards and dates banded Moderate or worse in the latest forecast run."""
    return banding.filter_breaches(
        banding.band_forecasts(latest_issue(Export(spark, folder).forecasts()))
    )


FORECAST_BREACHES_SQL = f"""
FROM ({BAND_FORECASTS_SQL}) WHERE daqi_band >= 4 AND issued_on = (SELECT max(issued_on) FROM ward_forecasts)"""


def band_scale_refresh(
    spark: SparkSession, folder: str, revised: str = "pm25_revised"
) -> DataFrame:
    """Summarise how bands and breaches would change if a revised scale were applied to all forecasts."""
    export = Export(spark, folder)
    return banding.compare_scales(
        export.forecasts(),
        banding.load_scales(export.band_scales(), [revised])[revised],
    )


BAND_SCALE_REFRESH_SQL = f"""
SELECT old_band, new_band, count(*) AS n_forecasts, count(DISTINCT ward_id) AS n_wards,
    CASE WHEN old_band < 4 AND new_band >= 4 THEN 'gained' WHEN old_band >= 4 AND new_band < 4 THEN 'lost'
        ELSE 'same' END AS breach_change
FROM (
    SELECT ward_id, {pm25_band_sql("yhat_pm25")} AS old_band, {named_band_sql("yhat_pm25", "pm25_revised")} AS new_band
    FROM ward_forecasts
)
GROUP BY old_band, new_band"""


def multi_pollutant_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overall band per ward and day as the maximum of the PM2.5, NO2 and O3 bands."""
    export = Export(spark, folder)
    banded_df = banding.with_overall_band(
        export.series(), POLLUTANT_COLUMNS, export.pollutant_scales()
    )
    return banded_df.drop("ward_name", *POLLUTANT_COLUMNS.values())


MULTI_POLLUTANT_BAND_SQL = f"""
SELECT * EXCLUDE (ward_name, y, no2, o3) FROM ({overall_band_sql(DAILY_SERIES_SQL, "y", "no2", "o3")})"""


def forecast_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly summary statistics of issued forecasts per ward and model."""
    return profiling.forecast_profile(Export(spark, folder).forecasts())


FORECAST_PROFILE_SQL = """
SELECT ward_id, model, CAST(date_trunc('week', ds) AS DATE) AS week_start, count(*) AS n_rows,
    count(*) - count(yhat) AS n_missing, count(*) FILTER (yhat < 0) AS n_negative,
    avg(yhat) AS mean_yhat, stddev_samp(yhat) AS sd_yhat, min(yhat) AS min_yhat, max(yhat) AS max_yhat
FROM (SELECT *, CASE WHEN isfinite(yhat_pm25) THEN yhat_pm25 END AS yhat FROM ward_forecasts)
GROUP BY ALL"""


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sMAPE and MAE of issued forecasts against actual readings, by model and lead time."""
    export = Export(spark, folder)
    return evaluation.forecast_accuracy(export.forecasts(), export.series())


FORECAST_ACCURACY_SQL = f"""
SELECT model, CAST(ds - issued_on AS INT) AS lead_days, count(*) AS n_pairs,
    avg({percentage_error_sql("y", "yhat_pm25")}) AS smape, avg(abs(y - yhat_pm25)) AS mae
FROM ward_forecasts JOIN ({DAILY_SERIES_SQL}) USING (ward_id, ds)
WHERE y IS NOT NULL AND isfinite(yhat_pm25)
GROUP BY ALL"""


def breach_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, hit rate and false alarm ratio of breach forecasts per ward."""
    export = Export(spark, folder)
    return evaluation.breach_hit_rate(export.forecasts(), export.series())


BREACH_HIT_RATE_SQL = f"""
SELECT ward_id, count(*) FILTER (daqi_band >= 4 AND y > 35) AS n_hits,
    count(*) FILTER (daqi_band >= 4 AND y <= 35) AS n_false_alarms,
    count(*) FILTER (daqi_band < 4 AND y > 35) AS n_misses, count(*) FILTER (daqi_band < 4 AND y <= 35) AS n_quiet,
    n_hits / nullif(n_hits + n_misses, 0) AS hit_rate,
    n_false_alarms / nullif(n_hits + n_false_alarms, 0) AS false_alarm_ratio
FROM ({BAND_FORECASTS_SQL}) JOIN ({DAILY_SERIES_SQL}) USING (ward_id, ds)
WHERE y IS NOT NULL
GROUP BY ward_id"""
