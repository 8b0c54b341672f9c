"""Queries for the delivery audit trail and the operations dashboard."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.clock import timestamp_literal
from wardcast.operators import dashboard, receipts
from wardcast.plans import delivery
from wardcast.queries import AS_OF, AS_OF_SQL, utc_date_sql
from wardcast.queries.alerts import MESSAGE_TEXT_SQL
from wardcast.queries.subscribers import ACTIVE_SUBSCRIPTIONS_SQL
from wardcast.sources import tables
from wardcast.sources.export import Export

# Count column to sum for each dashboard dataset that has one.
_COUNT_COLUMNS = {
    "delivery_kpis": "n_dispatched",
    "delivery_throughput": "n",
    "alerts_by_ward": "n_alerts",
    "alerts_by_threshold": "n_alerts",
}


def record_receipts(
    spark: SparkSession, folder: str, since: datetime = datetime(2026, 1, 8, tzinfo=UTC)
) -> DataFrame:
    """Seed an audit table with receipts sent before `since`, append the rest, and reconcile it with the ledger."""
    export = Export(spark, folder)
    warehouse = export.sandbox()
    is_historical = (F.col("sent_at") < timestamp_literal(since)).eqNullSafe(True)
    for batch_name, predicate in (
        ("history", is_historical),
        ("recent", ~is_historical),
    ):
        delivery.record_receipts(
            warehouse, export.receipts().filter(predicate), batch_name
        )
    return receipts.audit_coverage(
        warehouse.read(tables.DELIVERY_AUDIT), export.ledger()
    )


RECORD_RECEIPTS_SQL = f"""
SELECT nullif(delivery_status, '') AS delivery_status, {utc_date_sql("delivery_ts")} AS delivery_day,
    count(*) AS n_rows, count(DISTINCT alert_key) AS n_alerts, count(*) - count(known_key) AS n_unmatched
FROM delivery_receipts LEFT JOIN (SELECT DISTINCT alert_key AS known_key FROM alert_ledger) ON known_key = alert_key
GROUP BY 1, 2"""


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the audit trail by delivery status."""
    return receipts.delivery_summary(Export(spark, folder).receipts())


DELIVERY_SUMMARY_SQL = """
SELECT delivery_status, count(*) AS n, round(avg(latency_ms)) AS avg_latency_ms,
    min(delivery_ts) AS first_event, max(delivery_ts) AS last_event
FROM delivery_receipts
GROUP BY delivery_status"""


def delivery_kpis(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute delivery KPIs for the last 24 hours."""
    export = Export(spark, folder)
    return dashboard.delivery_kpis(export.receipts(), export.ledger(), as_of)


DELIVERY_KPIS_SQL = f"""
SELECT count(*) AS n_dispatched, count(DISTINCT resident_id) AS n_residents, count(DISTINCT ward_id) AS n_wards,
    round(avg(latency_ms)) AS avg_latency_ms,
    round(1000 * count(*) FILTER (delivery_status = 'DELIVERED') / nullif(count(*), 0)) / 10 AS pct_delivered
FROM delivery_receipts JOIN alert_ledger USING (alert_key)
WHERE delivery_ts >= {AS_OF_SQL} - INTERVAL 24 HOUR"""


def delivery_throughput(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count receipts per minute and status over the last hour."""
    return dashboard.delivery_throughput(Export(spark, folder).receipts(), as_of)


RECEIPTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', delivery_ts) AS minute_start, delivery_status, count(*) AS n
FROM delivery_receipts
WHERE delivery_ts IS NOT NULL
GROUP BY ALL"""

DELIVERY_THROUGHPUT_SQL = f"FROM ({RECEIPTS_PER_MINUTE_SQL}) WHERE minute_start >= {AS_OF_SQL} - INTERVAL 60 MINUTE"


def alerts_by_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time counts of audited alerts and residents per ward, with the highest band."""
    export = Export(spark, folder)
    return dashboard.alerts_by_ward(export.receipts(), export.ledger())


ALERTS_BY_WARD_SQL = """
SELECT ward_id, count(*) AS n_alerts, count(DISTINCT resident_id) AS n_residents, max(daqi_band) AS worst_band
FROM delivery_receipts JOIN alert_ledger USING (alert_key)
GROUP BY ward_id"""


def alerts_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Count audited alerts by the sensitivity threshold of their active subscription."""
    export = Export(spark, folder)
    return dashboard.alerts_by_threshold(
        export.receipts(), export.ledger(), export.counted_subscriptions()
    )


ALERTS_BY_THRESHOLD_SQL = f"""
SELECT daqi_threshold AS sensitivity_threshold, count(DISTINCT alert_key) AS n_alerts
FROM delivery_receipts JOIN alert_ledger USING (alert_key) JOIN ({ACTIVE_SUBSCRIPTIONS_SQL}) USING (subscription_id)
GROUP BY daqi_threshold"""


def message_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 12 latest deliveries with their message text."""
    export = Export(spark, folder)
    return dashboard.message_feed(export.receipts(), export.ledger())


MESSAGE_FEED_SQL = f"""
SELECT strftime(timezone('UTC', delivery_ts), '%H:%M:%S') AS sent, ward_id,
    'Band ' || daqi_band || ' (' || daqi_label || ')' AS daqi, phone_masked AS phone, {MESSAGE_TEXT_SQL} AS body,
    delivery_status AS status
FROM delivery_receipts JOIN alert_ledger USING (alert_key)
ORDER BY delivery_ts DESC NULLS LAST, audit_id, ward_id, daqi, phone NULLS LAST, body
LIMIT 12"""


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 latest audit rows with each alert's ward, band and masked phone number."""
    export = Export(spark, folder)
    return dashboard.audit_log(export.receipts(), export.ledger())


AUDIT_LOG_SQL = """
SELECT delivery_ts, ward_id, daqi_band, daqi_label, phone_masked AS phone, message_id, delivery_status, latency_ms,
    failure_reason
FROM delivery_receipts JOIN alert_ledger USING (alert_key)
ORDER BY delivery_ts DESC NULLS LAST, audit_id, ward_id, daqi_band, daqi_label, phone NULLS LAST
LIMIT 200"""


def refresh_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the six dashboard datasets and return each one's row count and the sum of its count column, if any."""
    export = Export(spark, folder)
    datasets = delivery.refresh_dashboard(
        export.sandbox(),
        export.receipts(),
        export.ledger(),
        export.counted_subscriptions(),
        as_of,
    )

    def summarise_dataset(name: str) -> DataFrame:
        total = (
            F.zeroifnull(F.sum(_COUNT_COLUMNS[name]))
            if name in _COUNT_COLUMNS
            else F.lit(None).cast("bigint")
        )
        return datasets[name].agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("n_rows"),
            total.alias("total"),
        )

    return reduce(DataFrame.unionByName, map(summarise_dataset, datasets))


REFRESH_DASHBOARD_SQL = f"""
SELECT dataset, n_rows, CAST(total AS BIGINT) AS total
FROM (
    SELECT 'delivery_kpis' AS dataset, count(*) AS n_rows, sum(n_dispatched) AS total FROM ({DELIVERY_KPIS_SQL})
    UNION ALL SELECT 'message_feed', count(*), NULL FROM ({MESSAGE_FEED_SQL})
    UNION ALL SELECT 'delivery_throughput', count(*), coalesce(sum(n), 0) FROM ({DELIVERY_THROUGHPUT_SQL})
    UNION ALL SELECT 'alerts_by_ward', count(*), coalesce(sum(n_alerts), 0) FROM ({ALERTS_BY_WARD_SQL})
    UNION ALL SELECT 'alerts_by_threshold', count(*), coalesce(sum(n_alerts), 0) FROM ({ALERTS_BY_THRESHOLD_SQL})
    UNION ALL SELECT 'audit_log', count(*), NULL FROM ({AUDIT_LOG_SQL})
)"""


def ward_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Join each receipt to its alert's resident, ward and band to produce the dashboard's detail rows."""
    export = Export(spark, folder)
    return receipts.join_receipts_to_alerts(export.receipts(), export.ledger())


WARD_DELIVERIES_SQL = """
SELECT audit_id, alert_key, resident_id, ward_id, daqi_band, delivery_status, delivery_ts, latency_ms
FROM delivery_receipts JOIN alert_ledger USING (alert_key)"""


def delivery_state(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each alert's receipts into its current delivery state."""
    return receipts.delivery_state(Export(spark, folder).receipts())


DELIVERY_STATE_SQL = """
SELECT alert_key, count(*) AS n_receipts, count(*) FILTER (delivery_status = 'FAILED') AS n_failures,
    count(*) FILTER (delivery_status = 'DELIVERED') > 0 AS is_delivered,
    min(delivery_ts) FILTER (delivery_status = 'DELIVERED') AS delivered_at,
    first(delivery_status ORDER BY delivery_ts DESC NULLS LAST, audit_id DESC) AS last_status
FROM (SELECT DISTINCT * FROM delivery_receipts)
WHERE alert_key IS NOT NULL
GROUP BY alert_key"""


def delivery_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered, failed, pending and unaudited alerts per run date and ward."""
    export = Export(spark, folder)
    return receipts.delivery_funnel(export.ledger(), export.receipts())


DELIVERY_FUNNEL_SQL = f"""
WITH alerts AS (
    SELECT {utc_date_sql("created_at")} AS run_day, ward_id, alert_key, CASE
        WHEN bool_or(delivery_status = 'DELIVERED') THEN 'delivered'
        WHEN bool_or(delivery_status = 'FAILED') THEN 'failed'
        WHEN count(audit_id) > 0 THEN 'pending'
    END AS outcome
    FROM alert_ledger LEFT JOIN delivery_receipts USING (alert_key)
    GROUP BY run_day, ward_id, alert_key
)
SELECT run_day, ward_id, count(*) AS n_alerts, count(*) FILTER (outcome = 'delivered') AS n_delivered,
    count(*) FILTER (outcome = 'failed') AS n_failed, count(*) FILTER (outcome = 'pending') AS n_pending,
    count(*) FILTER (outcome IS NULL) AS n_unaudited
FROM alerts
GROUP BY run_day, ward_id"""


def reconcile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ledger keys, duplicate deliveries and orphan receipts."""
    export = Export(spark, folder)
    return receipts.reconcile_ledger(export.ledger(), export.receipts())


RECONCILE_LEDGER_SQL = """
SELECT 'repeated_key' AS problem, alert_key, count(*) AS n FROM alert_ledger GROUP BY alert_key HAVING n > 1
UNION ALL
SELECT 'double_delivery', alert_key, count(DISTINCT audit_id) AS n
FROM delivery_receipts SEMI JOIN alert_ledger USING (alert_key)
WHERE delivery_status = 'DELIVERED'
GROUP BY alert_key
HAVING n > 1
UNION ALL
SELECT 'orphan_receipt', alert_key, count(DISTINCT audit_id)
FROM delivery_receipts ANTI JOIN alert_ledger USING (alert_key)
GROUP BY alert_key"""


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find residents who received multiple messages for one forecast date, with counts that indicate the cause."""
    export = Export(spark, folder)
    return receipts.duplicate_messages(export.ledger(), export.receipts())


DUPLICATE_MESSAGES_SQL = """
SELECT resident_id, forecast_date, count(DISTINCT audit_id) AS n_deliveries, count(DISTINCT alert_key) AS n_alerts,
    count(DISTINCT subscription_id) AS n_subscriptions, count(DISTINCT daqi_band) AS n_bands
FROM delivery_receipts JOIN alert_ledger USING (alert_key)
WHERE delivery_status = 'DELIVERED'
GROUP BY resident_id, forecast_date
HAVING n_deliveries > 1"""


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate median and tail gateway latency per day and status."""
    return receipts.latency_quantiles(Export(spark, folder).receipts())


def approx_residents_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct residents reached per day and over a trailing seven-day window."""
    export = Export(spark, folder)
    return receipts.estimate_residents_reached(export.ledger(), export.receipts())


# The exact counts that `approx_residents_reached` estimates.
RESIDENTS_REACHED_SQL = f"""
WITH reached AS (
    SELECT DISTINCT {utc_date_sql("delivery_ts")} AS day, resident_id
    FROM delivery_receipts JOIN alert_ledger USING (alert_key)
    WHERE delivery_status = 'DELIVERED' AND delivery_ts IS NOT NULL
)
SELECT delivery_day, count(*) FILTER (day = delivery_day) AS residents_day,
    count(DISTINCT resident_id) AS residents_week
FROM (SELECT DISTINCT day AS delivery_day FROM reached) JOIN reached ON day BETWEEN delivery_day - 6 AND delivery_day
GROUP BY delivery_day"""
