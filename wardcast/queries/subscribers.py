"""Queries for residents, subscriptions and consent."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.clock import timestamp_literal
from wardcast.operators import subscribers
from wardcast.plans import ingest
from wardcast.queries.feeds import CLEAN_RESIDENTS_SQL, CLEAN_SUBSCRIPTIONS_SQL
from wardcast.sources import tables
from wardcast.sources.export import Export

_MASKED_SQL = r"regexp_replace(phone_e164, '(\+\d{2}[\s\v]?\d{4}[\s\v]?\d{3})\d{3}', '\1***', 'g')"

CURRENT_RESIDENTS_SQL = f"""
SELECT resident_id, ward_id, phone_e164, preferred_language, line_id, landed_at
FROM ({CLEAN_RESIDENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY resident_id ORDER BY landed_at DESC, line_id DESC) = 1"""

CURRENT_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, resident_id, ward_id, opt_in_status, daqi_threshold, landed_at,
    count(*) OVER (PARTITION BY subscription_id) AS n_lines
FROM ({CLEAN_SUBSCRIPTIONS_SQL})
WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY landed_at DESC, line_id DESC) = 1"""


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the opted-in subscriptions with their residents' language and raw and masked phone numbers."""
    export = Export(spark, folder)
    return ingest.publish_subscriptions(
        export.sandbox(), export.subscriptions(), export.residents()
    )


ACTIVE_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, resident_id, ward_id, daqi_threshold, preferred_language, phone_e164 AS phone_e164_raw,
    {_MASKED_SQL} AS phone_e164_masked
FROM ({CLEAN_SUBSCRIPTIONS_SQL}) JOIN ({CLEAN_RESIDENTS_SQL}) USING (resident_id, ward_id)
WHERE opt_in_status = 'ACTIVE'"""


def subscription_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active subscription count, distinct resident count and mean alert threshold per ward."""
    return subscribers.subscription_health(
        Export(spark, folder).counted_subscriptions(), weight="copies"
    )


SUBSCRIPTION_HEALTH_SQL = f"""
SELECT ward_id, count(*) AS active_subs, count(DISTINCT resident_id) AS distinct_residents,
    avg(daqi_threshold) AS mean_threshold
FROM ({ACTIVE_SUBSCRIPTIONS_SQL})
GROUP BY ward_id"""


def upsert_residents(
    spark: SparkSession, folder: str, since: datetime = datetime(2026, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Load the resident snapshot as of `since`, upsert later extracts and return each resident's current record."""
    export = Export(spark, folder)
    warehouse = export.sandbox()
    is_incremental = F.col("landed_at") >= timestamp_literal(since)
    for batch_filter in (~is_incremental, is_incremental):
        ingest.upsert_residents(warehouse, export.residents().filter(batch_filter))
    return warehouse.read(tables.CURRENT_RESIDENTS)


UPSERT_RESIDENTS_SQL = CURRENT_RESIDENTS_SQL


def current_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return currently opted-in subscribers, based on the latest record for each subscription and resident."""
    export = Export(spark, folder)
    current_df = subscribers.current_subscribers(
        export.subscriptions(), export.residents()
    )
    return current_df.drop("phone_e164_raw").withColumnRenamed(
        "phone_e164_masked", "phone_masked"
    )


CURRENT_SUBSCRIBERS_SQL = f"""
SELECT subscription_id, resident_id, ward_id, daqi_threshold, preferred_language,
    CASE WHEN {_MASKED_SQL} = phone_e164 THEN '***' ELSE {_MASKED_SQL} END AS phone_masked
FROM ({CURRENT_SUBSCRIPTIONS_SQL}) JOIN ({CURRENT_RESIDENTS_SQL}) USING (resident_id, ward_id)
WHERE opt_in_status = 'ACTIVE'"""


def consent_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find revoked, paused or moved subscriptions that still receive alerts, and those with no matching resident."""
    export = Export(spark, folder)
    return subscribers.consent_audit(export.subscriptions(), export.residents())


CONSENT_AUDIT_SQL = f"""
WITH active AS (SELECT subscription_id, resident_id, ward_id FROM ({ACTIVE_SUBSCRIPTIONS_SQL})),
residents AS ({CURRENT_RESIDENTS_SQL}),
findings AS (
    SELECT active.*, lower(opt_in_status) AS finding
    FROM active JOIN ({CURRENT_SUBSCRIPTIONS_SQL}) USING (subscription_id)
    WHERE opt_in_status IN ('REVOKED', 'PAUSED')
    UNION
    SELECT active.*, 'moved' FROM active JOIN residents USING (resident_id)
    WHERE residents.ward_id IS DISTINCT FROM active.ward_id
    UNION
    SELECT subscription_id, resident_id, ward_id, 'no_resident'
    FROM ({CLEAN_SUBSCRIPTIONS_SQL}) ANTI JOIN residents USING (resident_id)
    WHERE opt_in_status = 'ACTIVE'
)
FROM findings WHERE subscription_id IS NOT NULL"""


def alerts_without_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Find alerts created while their subscription was not active."""
    export = Export(spark, folder)
    return subscribers.alerts_without_consent(export.ledger(), export.subscriptions())


ALERTS_WITHOUT_CONSENT_SQL = f"""
SELECT alert.*, opt_in_status AS status_in_force, line_id, landed_at AS status_since
FROM (SELECT DISTINCT alert_key, subscription_id, created_at FROM alert_ledger) alert
LEFT JOIN ({CLEAN_SUBSCRIPTIONS_SQL}) line ON line.subscription_id = alert.subscription_id AND landed_at <= created_at
QUALIFY opt_in_status IS DISTINCT FROM 'ACTIVE' AND 1 = row_number() OVER (
    PARTITION BY alert_key, alert.subscription_id, created_at ORDER BY landed_at DESC, line_id DESC
)"""
