"""Queries that generate, store, format and dispatch alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.clock import timestamp_literal, run_date
from wardcast.functions.messages import message_body
from wardcast.operators import alerts, dispatch
from wardcast.operators.banding import band_forecasts
from wardcast.operators.forecasting import forecast_series
from wardcast.plans import delivery, maintenance, scoring, training
from wardcast.queries import AS_OF, AS_OF_SQL, RUN_DATE_SQL
from wardcast.queries.bands import FORECAST_BREACHES_SQL, banded_sql
from wardcast.queries.feeds import CLEAN_READINGS_SQL
from wardcast.queries.forecasts import (
    FORECAST_SEASONAL_NAIVE_SQL,
    cyclic_value_sql,
    tail_sql,
)
from wardcast.queries.subscribers import ACTIVE_SUBSCRIPTIONS_SQL
from wardcast.session import checkpoint, new_scratch_path
from wardcast.sources import tables
from wardcast.sources.export import Export
from wardcast.sources.ledger import raise_alerts
from wardcast.sources.transports import FolderTransport, read_envelopes

_ALERT_FACTS = (
    "subscription_id",
    "ward_id",
    "forecast_date",
    "yhat_pm25",
    "daqi_band",
    "daqi_label",
)

MESSAGE_TEXT_SQL = """'Council air quality alert for ' || ward_id || ': DAQI band ' || daqi_band || ' (' || daqi_label
    || ') forecast for ' || forecast_date
    || '. Vulnerable residents: avoid prolonged exposure outdoors. alerts.example/air'"""


def fan_out_sql(banded_query: str) -> str:
    return f"""
    SELECT sha256(concat_ws('|', subscription_id, ward_id, ds, daqi_band)) AS alert_key, subscription_id, resident_id,
        ward_id, ds AS forecast_date, yhat_pm25, daqi_band, daqi_label, phone_e164_raw AS phone_e164,
        phone_e164_masked AS phone_masked, preferred_language, {AS_OF_SQL} AS created_at, issued_on
    FROM ({banded_query}) JOIN ({ACTIVE_SUBSCRIPTIONS_SQL}) USING (ward_id)
    WHERE daqi_band >= 4 AND daqi_band >= daqi_threshold"""


def alert_fanout(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join the latest forecast breaches to the active subscription rows whose threshold they meet."""
    export = Export(spark, folder)
    banded_df = band_forecasts(alerts.latest_issue(export.forecasts()))
    alerts_df = alerts.fan_out(
        banded_df,
        export.active_subscriptions(),
        timestamp_literal(as_of),
        source=export.subscriptions(),
    )
    return alerts_df.drop("issued_on")


ALERT_FANOUT_SQL = (
    f"SELECT * EXCLUDE (issued_on) FROM ({fan_out_sql(FORECAST_BREACHES_SQL)})"
)


def merge_alerts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge alerts from the latest forecast run into the ledger and return the newly inserted rows."""
    export = Export(spark, folder)
    banded_df = band_forecasts(alerts.latest_issue(export.forecasts()))
    warehouse = export.sandbox(tables.ALERT_LEDGER)
    return raise_alerts(
        warehouse, banded_df, export.counted_subscriptions(), timestamp_literal(as_of)
    ).drop("issued_on")


# `merge_alerts` inserts one arbitrary candidate row per alert key.
MERGE_CANDIDATES_SQL = (
    f"FROM ({ALERT_FANOUT_SQL}) ANTI JOIN alert_ledger USING (alert_key)"
)


def baseline_alerts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate alerts for the next seven days using only the raw feeds and the weekly seasonal naive baseline."""
    export = Export(spark, folder)
    today = run_date(as_of)
    forecasts_df = forecast_series(export.series(), today).withColumnRenamed(
        "yhat", "yhat_pm25"
    )
    banded_df = band_forecasts(forecasts_df)
    subscriptions_df = export.counted_subscriptions()
    alerts_df = alerts.distinct_alerts(
        banded_df,
        subscriptions_df,
        timestamp_literal(as_of),
        source=export.subscriptions(),
    )
    return alerts_df.select(*_ALERT_FACTS, "alert_key")


_BASELINE_ISSUE_SQL = f"(SELECT *, yhat AS yhat_pm25, {RUN_DATE_SQL} AS issued_on FROM ({FORECAST_SEASONAL_NAIVE_SQL}))"

BASELINE_ALERTS_SQL = f"""
SELECT DISTINCT subscription_id, ward_id, forecast_date, yhat_pm25, daqi_band, daqi_label, alert_key
FROM ({fan_out_sql(banded_sql(_BASELINE_ISSUE_SQL))})"""


def backfill_alerts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, runs: int = 14
) -> DataFrame:
    """Backfill an empty ledger by replaying recent daily runs, using only the readings landed before each run."""
    export = Export(spark, folder)
    today = run_date(as_of)
    ledger_df = scoring.backfill_alerts(
        export.sandbox(),
        export.readings(),
        export.counted_subscriptions(),
        today - timedelta(runs - 1),
        today,
    )
    return ledger_df.withColumnRenamed("issued_on", "run_date").select(
        "subscription_id",
        "ward_id",
        "forecast_date",
        "daqi_band",
        "alert_key",
        "run_date",
        "yhat_pm25",
    )


_REPLAYED_ISSUES_SQL = f"""(
SELECT ward_id, issued_on, issued_on + step - 1 AS ds, {cyclic_value_sql("tail")} AS yhat_pm25
FROM (
    SELECT ward_id, issued_on, {tail_sql("pm25")} AS tail, CAST(unnest(range(1, 8)) AS INT) AS step
    FROM (SELECT *, reading_date AS ds FROM ({CLEAN_READINGS_SQL}))
    JOIN (SELECT {RUN_DATE_SQL} - CAST(unnest(range(14)) AS INT) AS issued_on)
        ON timezone('UTC', landed_at) < issued_on + INTERVAL 6 HOUR
    GROUP BY ward_id, issued_on
))"""

BACKFILL_ALERTS_SQL = f"""
SELECT subscription_id, ward_id, forecast_date, daqi_band, alert_key, min(issued_on) AS run_date,
    arg_min(yhat_pm25, issued_on) AS yhat_pm25
FROM ({fan_out_sql(banded_sql(_REPLAYED_ISSUES_SQL))})
GROUP BY subscription_id, ward_id, forecast_date, daqi_band, alert_key"""


def score_and_alert(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refit champion models, forecast seven days, and return new alerts and their messages without sending them."""
    export = Export(spark, folder)
    result = scoring.score_and_alert(
        export.sandbox(tables.ALERT_LEDGER),
        export.series(),
        export.champions(),
        export.counted_subscriptions(),
        as_of,
    )
    models_df = result.forecast.select(
        "ward_id", F.col("ds").alias("forecast_date"), "model"
    )
    # Both sides are plain scans of distinct rows, so AQE can split partitions skewed by a populous ward.
    alerts_df = result.inserted.join(models_df, ["ward_id", "forecast_date"])
    return alerts_df.select(
        "alert_key", *_ALERT_FACTS, "model", message_body().alias("body"), "created_at"
    )


def score_all_pollutants(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Select and refit champion models for all three pollutants and count overall-band alerts without sending them."""
    export = Export(spark, folder)
    warehouse = export.sandbox(tables.ALERT_LEDGER)
    series_df = checkpoint(export.series().drop("ward_name"))
    training.train_all_pollutants(warehouse, series_df, as_of)
    champions_df = warehouse.read(tables.POLLUTANT_MODELS.champions)
    subscriptions_df = export.counted_subscriptions()
    result = scoring.score_all_pollutants(
        warehouse,
        series_df,
        champions_df,
        export.pollutant_scales(),
        subscriptions_df,
        as_of,
    )
    return result.summary().drop("issued_on")


def alert_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SMS body and JSON payload for each alert from the latest run."""
    return alerts.alert_payloads(alerts.last_run_alerts(Export(spark, folder).ledger()))


ALERT_PAYLOADS_SQL = f"""
SELECT alert_key, phone_e164 AS to_phone, phone_masked AS to_masked,
    CASE WHEN preferred_language = 'bn' THEN '[BN] ' ELSE '' END || {MESSAGE_TEXT_SQL} AS body,
    CAST(json_object(
        'alert_key', alert_key, 'to', phone_e164, 'to_masked', phone_masked, 'ward_id', ward_id,
        'forecast_date', forecast_date, 'daqi', json_object('band', daqi_band, 'label', daqi_label), 'body', body
    ) AS VARCHAR) AS payload
FROM alert_ledger
WHERE created_at >= (SELECT max(created_at) FROM alert_ledger) - INTERVAL 5 MINUTE"""


def unaudited_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts that have no delivery receipt."""
    unaudited_df = Export(spark, folder).unaudited_alerts()
    return unaudited_df.drop(
        "yhat_pm25", "daqi_label", "phone_e164", "preferred_language", "issued_on"
    )


UNAUDITED_ALERTS_SQL = """
SELECT alert_key, subscription_id, resident_id, ward_id, forecast_date, daqi_band, phone_masked, created_at
FROM alert_ledger ANTI JOIN delivery_receipts USING (alert_key)"""


def sample_pending(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Randomly sample one batch of unaudited alerts so that no ward is consistently prioritised."""
    return dispatch.sample_alerts(Export(spark, folder).unaudited_alerts(), seed=seed)


def dispatch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch unaudited alerts to a scratch folder in batches of 60 and read back the envelopes."""
    export = Export(spark, folder)
    transport = FolderTransport(new_scratch_path(spark, "envelopes"))
    dispatch_config = delivery.Sending(dry_run=False, transport=transport)
    delivery.dispatch_alerts(
        export.sandbox(), export.unaudited_alerts(), dispatch_config
    )
    return read_envelopes(spark, transport.folder)


def dispatch_queue(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the queue of undelivered alerts, allowing up to three retries with exponential backoff."""
    export = Export(spark, folder)
    return dispatch.dispatch_queue(export.ledger(), export.receipts(), as_of)


DISPATCH_QUEUE_SQL = f"""
WITH undelivered AS (
    SELECT alert_key, min(created_at) AS created_at, count(audit_id) AS n_receipts,
        count(DISTINCT audit_id) FILTER (delivery_status = 'FAILED') AS n_failures,
        max(sent_at) FILTER (delivery_status = 'FAILED') AS failed_at
    FROM alert_ledger LEFT JOIN delivery_receipts USING (alert_key)
    GROUP BY alert_key
    HAVING count(*) FILTER (delivery_status = 'DELIVERED') = 0
)
SELECT alert_key,
    CASE WHEN n_receipts = 0 THEN 'new' WHEN n_failures = 0 THEN 'waiting' WHEN n_failures <= 3 THEN 'retry'
        ELSE 'exhausted' END AS queue_state,
    n_failures,
    CASE queue_state WHEN 'new' THEN created_at
        WHEN 'retry' THEN coalesce(failed_at, created_at) + to_minutes([5, 10, 20][n_failures]) END AS due_at,
    coalesce(due_at <= {AS_OF_SQL}, false) AS is_due
FROM undelivered"""


def dispatch_due(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dispatch new alerts and due retries to a scratch folder and read back the envelopes.

    Alerts whose forecast date has passed are skipped.
    """
    warehouse = Export(spark, folder).sandbox(
        tables.ALERT_LEDGER, tables.DELIVERY_AUDIT
    )
    transport = FolderTransport(new_scratch_path(spark, "envelopes"))
    delivery.dispatch_due(
        warehouse, as_of, delivery.Sending(dry_run=False, transport=transport)
    )
    return read_envelopes(spark, transport.folder)


# The alerts that `dispatch_due` sends.
DUE_ALERTS_SQL = f"""
SELECT alert_key FROM ({DISPATCH_QUEUE_SQL}) JOIN alert_ledger USING (alert_key)
WHERE is_due AND forecast_date >= {RUN_DATE_SQL}"""


def redact_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ledger with phone numbers unmasked for the alert service and redacted for analysts."""
    export = Export(spark, folder)
    service_df, analyst_df = maintenance.publish_ledger_copies(
        export.sandbox(), export.ledger()
    )
    return service_df.unionByName(analyst_df)


REDACT_CONTACTS_SQL = """
SELECT unnest(['alert_service', 'analyst']) AS audience, alert_key, resident_id, ward_id, forecast_date, daqi_band,
    unnest([phone_e164, CASE WHEN phone_e164 IS NOT NULL THEN '***' END]) AS phone
FROM alert_ledger"""
