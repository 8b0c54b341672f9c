"""Backtest and forecast queries for the model families."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.clock import run_date
from wardcast.models import BASELINE_ONLY, STANDARD_FAMILIES, Roster
from wardcast.models.simple import SIMPLE_FAMILIES
from wardcast.operators import backtest, forecasting, pooled, pretrained
from wardcast.operators.series import WARD_POLLUTANT_KEYS, unpivot_pollutants
from wardcast.plans import scoring
from wardcast.queries import AS_OF, RUN_DATE_SQL
from wardcast.queries.bands import banded_sql, overall_band_sql, percentage_error_sql
from wardcast.queries.series import DAILY_SERIES_SQL
from wardcast.session import checkpoint
from wardcast.sources.export import Export

_HELD_OUT = ("ward_id", "step", "ds", "y", "yhat")
_SCORES = ("smape_backtest", "mae_backtest", "failed")

# Backtest metrics, aggregated over a group of holdout rows with `y` and `yhat` columns.
_SCORES_SQL = f"""
    CASE WHEN count(y) = 0 OR count(yhat) < count(*) THEN 'inf'::DOUBLE
        ELSE avg({percentage_error_sql("y", "yhat")}) END AS smape_backtest,
    CASE WHEN count(y) = 0 OR count(yhat) < count(*) THEN 'inf'::DOUBLE ELSE avg(abs(y - yhat)) END AS mae_backtest,
    count(y) = 0 OR count(yhat) < count(*) AS failed"""


def tail_sql(column: str) -> str:
    return f"list_reverse(list({column} ORDER BY ds DESC)[:7])"


def cyclic_value_sql(values: str) -> str:
    return f"{values}[(step - 1) % nullif(len({values}), 0) + 1]"


def backtest_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the daily series at a cutoff shared by all wards, holding out the last 28 days."""
    return backtest.backtest_split(Export(spark, folder).series())


BACKTEST_SPLIT_SQL = f"""
SELECT *,
    CAST(CASE WHEN is_test THEN row_number() OVER (PARTITION BY ward_id, is_test ORDER BY ds) END AS INT) AS step,
    CAST(count(*) FILTER (is_test) OVER (PARTITION BY ward_id) AS INT) AS horizon
FROM (SELECT ward_id, ds, y, max(ds) OVER () - 28 AS cutoff, ds > cutoff AS is_test FROM ({DAILY_SERIES_SQL}))"""


def forecast_seasonal_naive(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each ward's next week by repeating its last seven values. Other models must beat this baseline."""
    forecasts = forecasting.forecast_series(
        Export(spark, folder).series(), run_date(as_of)
    )
    return forecasts.select("ward_id", "step", "ds", "yhat")


FORECAST_SEASONAL_NAIVE_SQL = f"""
SELECT ward_id, step, {RUN_DATE_SQL} + step - 1 AS ds, {cyclic_value_sql("tail")} AS yhat
FROM (
    SELECT ward_id, {tail_sql("y")} AS tail, CAST(unnest(range(1, 8)) AS INT) AS step
    FROM ({DAILY_SERIES_SQL})
    GROUP BY ward_id
)"""


def align_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual value and baseline prediction for each holdout day, to help explain a backtest score."""
    return backtest.holdout_forecasts(
        Export(spark, folder).series(), BASELINE_ONLY
    ).select(*_HELD_OUT)


ALIGN_BACKTEST_SQL = f"""
WITH split AS ({BACKTEST_SPLIT_SQL})
SELECT ward_id, step, ds, y, {cyclic_value_sql("tail")} AS yhat
FROM split LEFT JOIN (SELECT ward_id, {tail_sql("y")} AS tail FROM split WHERE NOT is_test GROUP BY ALL) USING (ward_id)
WHERE is_test"""


def backtest_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's sMAPE and MAE over each ward's holdout period."""
    scores = backtest.bakeoff(Export(spark, folder).series(), BASELINE_ONLY)
    return scores.select("ward_id", "n_train", "n_test", *_SCORES)


BACKTEST_BASELINE_SQL = f"""
SELECT ward_id, n_train, count(step) AS n_test, {_SCORES_SQL}
FROM (SELECT ward_id, count(*) FILTER (NOT is_test) AS n_train FROM ({BACKTEST_SPLIT_SQL}) GROUP BY ward_id)
LEFT JOIN ({ALIGN_BACKTEST_SQL}) USING (ward_id)
GROUP BY ward_id, n_train"""


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's seven-day forecast error at each historical weekly cutoff to assess its stability."""
    scores = backtest.rolling_backtest(Export(spark, folder).series())
    return scores.select("ward_id", "cutoff", "n_train", "n_test", *_SCORES)


ROLLING_BACKTEST_SQL = f"""
WITH series AS ({DAILY_SERIES_SQL}),
cutoffs AS (SELECT max(ds) - CAST(unnest(range(7, max(ds) - min(ds) + 1, 7)) AS INT) AS cutoff FROM series),
training AS (
    SELECT ward_id, cutoff, count(*) AS n_train, {tail_sql("y")} AS tail
    FROM series JOIN cutoffs ON ds <= cutoff
    GROUP BY ALL
),
held_out AS (
    SELECT ward_id, cutoff, y, row_number() OVER (PARTITION BY ward_id, cutoff ORDER BY ds) AS step
    FROM series JOIN cutoffs ON ds > cutoff AND ds <= cutoff + 7
)
SELECT ward_id, cutoff, n_train, count(*) AS n_test, {_SCORES_SQL}
FROM (SELECT *, {cyclic_value_sql("tail")} AS yhat FROM training JOIN held_out USING (ward_id, cutoff))
GROUP BY ward_id, cutoff, n_train"""


def custom_family_bakeoff(
    spark: SparkSession, folder: str, families: Roster = SIMPLE_FAMILIES
) -> DataFrame:
    """Run the bake-off with custom model families. An exception in one family marks only its rows as failed."""
    return backtest.bakeoff(Export(spark, folder).series(), families).select(
        "ward_id", "model", *_SCORES, "error"
    )


# SQL equivalent of `custom_family_bakeoff`, excluding the error messages.
SIMPLE_FAMILY_SCORES_SQL = f"""
WITH split AS ({BACKTEST_SPLIT_SQL}),
training AS (
    SELECT ward_id, list(y ORDER BY ds) FILTER (NOT is_test AND y IS NOT NULL) AS ys,
        unnest(['mean', 'drift', 'geometric']) AS model
    FROM split
    GROUP BY ward_id
),
paired AS (
    SELECT training.ward_id, model, y, CASE
        WHEN model = 'mean' THEN list_avg(ys)
        WHEN model = 'drift' AND len(ys) > 1 THEN ys[-1] + step * (ys[-1] - ys[1]) / (len(ys) - 1)
        WHEN model = 'geometric' AND list_min(ys) > 0 THEN exp(list_avg(list_transform(ys, lambda v: ln(v))))
    END AS yhat
    FROM training LEFT JOIN split ON split.ward_id = training.ward_id AND is_test
)
SELECT ward_id, model, {_SCORES_SQL} FROM paired GROUP BY ward_id, model"""


def forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ward's additive-model holdout forecast with its trend, weekly and yearly components."""
    components = ("trend", "weekly", "yearly")
    forecasts = _holdout_forecasts_for_family(
        spark,
        folder,
        "additive",
        ", ".join(f"{name} array<double>" for name in components),
    )
    return forecasts.withColumns(
        {name: F.element_at(name, F.col("step")) for name in components}
    )


def forecast_auto_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout period with a seasonal ARIMA model per ward, including its order [p, d, q, P, D, Q]."""
    return _holdout_forecasts_for_family(
        spark, folder, "auto_arima", "arima_order array<int>"
    )


def forecast_auto_ets(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout period with an exponential smoothing (ETS) model selected per ward."""
    return _holdout_forecasts_for_family(
        spark,
        folder,
        "auto_ets",
        "error_type string, trend_type string, season_type string",
    )


def forecast_lag_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout period with a direct multi-step MLP per ward, using 28 lags."""
    return _holdout_forecasts_for_family(spark, folder, "lag_mlp", "n_params int")


def _holdout_forecasts_for_family(
    spark: SparkSession, folder: str, family: str, details: str
) -> DataFrame:
    series = Export(spark, folder).series()
    families = {family: STANDARD_FAMILIES[family]}
    return backtest.holdout_forecasts(series, families, details=details).select(
        *_HELD_OUT, "model_details.*"
    )


def forecast_global_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each ward's holdout period with a single global model trained on all wards."""
    return pooled.holdout_forecasts(
        checkpoint(Export(spark, folder).series().select("ward_id", "ds", "y"))
    )


def forecast_zero_shot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the next week per ward and pollutant with the exported pretrained network, without training."""
    export = Export(spark, folder)
    network = pretrained.load_network(export.pretrained_weights())
    return pretrained.forecast_zero_shot(
        unpivot_pollutants(export.series()),
        network,
        run_date(as_of),
        WARD_POLLUTANT_KEYS,
    )


def forecast_champions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refit each ward's champion from the latest logged bake-off and publish a seven-day forecast with DAQI bands."""
    export = Export(spark, folder)
    forecast = scoring.publish_forecast(
        export.sandbox(), export.series(), export.champions(), run_date(as_of)
    )
    return forecast.select(
        "ward_id", "ds", "champion", "model", "yhat_pm25", "daqi_band", "daqi_label"
    )


def forecast_all_pollutants(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return baseline PM2.5, NO2 and O3 forecasts with the overall band for each ward and forecast date."""
    export = Export(spark, folder)
    forecasts = forecasting.forecast_all_pollutants(
        export.series(), export.pollutant_scales(), run_date(as_of)
    )
    return forecasts.drop("pm25_band", "no2_band", "o3_band")


_POLLUTANT_FORECASTS_SQL = f"""
SELECT ward_id, {RUN_DATE_SQL} + step - 1 AS ds,
    {cyclic_value_sql("pm25s")} AS yhat_pm25, {cyclic_value_sql("no2s")} AS yhat_no2, {cyclic_value_sql("o3s")} AS yhat_o3
FROM (
    SELECT ward_id, {tail_sql("y")} AS pm25s, {tail_sql("no2")} AS no2s, {tail_sql("o3")} AS o3s,
        CAST(unnest(range(1, 8)) AS INT) AS step
    FROM ({DAILY_SERIES_SQL})
    GROUP BY ward_id
)"""

FORECAST_ALL_POLLUTANTS_SQL = f"""
SELECT * EXCLUDE (pm25_band, no2_band, o3_band)
FROM ({overall_band_sql(_POLLUTANT_FORECASTS_SQL, "yhat_pm25", "yhat_no2", "yhat_o3")})"""


def predict_from_state(
    spark: SparkSession, folder: str, horizon: int = forecasting.HORIZON_DAYS
) -> DataFrame:
    """Forecast from every logged model state without refitting, and report states with an unknown model family."""
    export = Export(spark, folder)
    forecasts = scoring.predict_from_log(export.sandbox(), export.runs(), horizon)
    return forecasts.select("run_id", "step", "ward_id", "model", "yhat")


PREDICT_FROM_STATE_SQL = f"""
WITH RECURSIVE states AS (SELECT run_id, ward_id, model, model_state.* FROM model_runs WHERE model_state IS NOT NULL),
continued AS (
    SELECT run_id, 0 AS step, tail AS path FROM states WHERE model = 'auto_arima' AND len(tail) > 0 AND len(ar) > 0
    UNION ALL
    SELECT run_id, step + 1, list_append(path, level + list_reduce(
        list_transform(ar, lambda weight, i: weight * (CASE WHEN i > len(path) THEN level ELSE path[-i] END - level)),
        lambda total, term: total + term
    ))
    FROM continued JOIN states USING (run_id)
    WHERE step < 7
)
SELECT run_id, step, ward_id, model, CASE model
    WHEN 'seasonal_naive' THEN {cyclic_value_sql("tail")}
    WHEN 'auto_ets' THEN level + step * trend + {cyclic_value_sql("season")}
    WHEN 'auto_arima' THEN path[-1]
    ELSE frozen[least(step, len(frozen))]
END AS yhat
FROM (SELECT *, CAST(unnest(range(1, 8)) AS INT) AS step FROM states) LEFT JOIN continued USING (run_id, step)
WHERE model IN ('seasonal_naive', 'additive', 'auto_arima', 'auto_ets', 'lag_mlp')"""


def score_from_registry(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish a banded seven-day forecast from the saved state of each ward's registered champion, without refitting."""
    export = Export(spark, folder)
    return scoring.score_from_registry(
        export.sandbox(), export.versions(), export.runs(), run_date(as_of)
    )


_REGISTERED_STEPS_SQL = f"""(
SELECT champion.ward_id, {RUN_DATE_SQL} + step - 1 AS ds, version, run_id, run.model, yhat AS yhat_pm25, CASE
    WHEN run.start_time IS NULL THEN 'no_run'
    WHEN model_state IS NULL THEN 'no_state'
    WHEN predicted.model IS NULL THEN 'unknown_family'
    WHEN yhat IS NULL THEN 'no_value'
END AS problem
FROM (
    SELECT ward_id, max(version) AS version, arg_max(run_id, version) AS run_id,
        CAST(unnest(range(1, 8)) AS INT) AS step
    FROM model_versions
    GROUP BY ward_id
) champion
LEFT JOIN model_runs run USING (run_id)
LEFT JOIN ({PREDICT_FROM_STATE_SQL}) predicted USING (run_id, step))"""

SCORE_FROM_REGISTRY_SQL = (
    f"SELECT * EXCLUDE (problem), problem FROM ({banded_sql(_REGISTERED_STEPS_SQL)})"
)
