"""Resolve opted-in subscribers and audit their consent.

The cleaned feeds retain the full record history. `active_subscriptions` uses every ACTIVE record, even if superseded,
while `current_subscribers` uses only the latest record of each subscription and resident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.contacts import mask_phone
from wardcast.operators.cleaning import ARRIVAL_ORDER
from wardcast.operators.keyed import last_per_key
from wardcast.operators.skew import as_of_join, lookup_join, many_to_many_join

ACTIVE = "ACTIVE"
# A subscription is only valid for the ward in which its resident is registered.
_JOIN_KEYS = ["resident_id", "ward_id"]


def filter_active(subscriptions: DataFrame) -> DataFrame:
    """Filter to ACTIVE records, the only ones that can trigger a message."""
    return subscriptions.filter(F.col("opt_in_status") == ACTIVE)


def active_subscriptions(subscriptions: DataFrame, residents: DataFrame) -> DataFrame:
    """Join ACTIVE records to all resident records on resident and ward. Duplicates on either side fan out."""
    return _select_contact_columns(
        many_to_many_join(filter_active(subscriptions), residents, _JOIN_KEYS)
    )


def counted_subscriptions(subscriptions: DataFrame, residents: DataFrame) -> DataFrame:
    """Return `active_subscriptions` without the join fan-out, for callers that only count or select rows.

    Each ACTIVE record appears once, with the latest matching resident record. `copies` is the number of matches.
    """
    contacts = last_per_key(
        residents, _JOIN_KEYS, ARRIVAL_ORDER, F.count("*").alias("copies")
    )
    return _select_contact_columns(
        lookup_join(filter_active(subscriptions), contacts, _JOIN_KEYS), "copies"
    )


def filter_by_latest_contact(active: DataFrame, residents: DataFrame) -> DataFrame:
    """Keep active rows whose phone and language match the latest record for their resident and ward."""
    latest_contacts = last_per_key(residents, _JOIN_KEYS, ARRIVAL_ORDER).select(
        *_JOIN_KEYS, F.array("phone_e164", "preferred_language").alias("latest")
    )
    is_latest = F.array("phone_e164_raw", "preferred_language") == F.col("latest")
    return (
        lookup_join(active, latest_contacts, _JOIN_KEYS)
        .filter(is_latest)
        .select(active.columns)
    )


def current_residents(residents: DataFrame) -> DataFrame:
    """Return the latest record for each resident."""
    return last_per_key(residents, ["resident_id"], ARRIVAL_ORDER)


def current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the latest record and record count for each subscription. On a stream, this is a stateful aggregation."""
    subscriptions_with_id = subscriptions.filter(F.col("subscription_id").isNotNull())
    return last_per_key(
        subscriptions_with_id,
        ["subscription_id"],
        ARRIVAL_ORDER,
        F.count("*").alias("n_lines"),
    )


def current_subscribers(subscriptions: DataFrame, residents: DataFrame) -> DataFrame:
    """Return currently opted-in subscribers, using strict phone masking.

    Excludes subscriptions that were later paused or revoked, or whose resident moved to another ward.
    """
    active = filter_active(current_subscriptions(subscriptions))
    joined = lookup_join(
        active, current_residents(residents), _JOIN_KEYS, source=subscriptions
    )
    return _select_contact_columns(joined, strict_mask=True)


def subscription_health(active: DataFrame, weight: str | None = None) -> DataFrame:
    """Summarise active subscriptions, distinct residents and mean threshold per ward, most subscriptions first.

    `weight` optionally names a column of frequency weights.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    threshold = F.col("daqi_threshold").cast("double")
    return (
        active.groupBy("ward_id")
        .agg(
            F.sum(row_weight).alias("active_subs"),
            F.count_distinct("resident_id").alias("distinct_residents"),
            (
                F.sum(threshold * row_weight)
                / F.sum(F.when(threshold.isNotNull(), row_weight))
            ).alias("mean_threshold"),
        )
        .orderBy(F.desc("active_subs"))
    )


def consent_audit(subscriptions: DataFrame, residents: DataFrame) -> DataFrame:
    """Return a `finding` for each ACTIVE record that was later revoked or paused, or whose resident moved or is unknown."""
    opt_ins = (
        filter_active(subscriptions)
        .select("subscription_id", *_JOIN_KEYS)
        .dropna()
        .distinct()
    )
    resident_wards = residents.select(
        *_JOIN_KEYS, F.lit(True).alias("is_alerted")
    ).distinct()
    current_wards = current_residents(residents).select(
        "resident_id", F.struct("ward_id").alias("home")
    )
    current_statuses = current_subscriptions(subscriptions).select(
        "subscription_id", "opt_in_status"
    )

    joined = lookup_join(
        opt_ins, resident_wards, _JOIN_KEYS, "left", source=subscriptions
    )
    joined = lookup_join(
        joined, current_wards, ["resident_id"], "left", source=subscriptions
    )
    joined = lookup_join(
        joined, current_statuses, ["subscription_id"], source=subscriptions
    )
    is_alerted = F.col("is_alerted")
    status = F.col("opt_in_status")
    findings = F.array(
        F.when(is_alerted & (status == "REVOKED"), "revoked"),
        F.when(is_alerted & (status == "PAUSED"), "paused"),
        F.when(
            is_alerted & ~F.col("home.ward_id").eqNullSafe(F.col("ward_id")), "moved"
        ),
        F.when(F.col("home").isNull(), "no_resident"),
    )
    return joined.select(*opt_ins.columns, F.explode(findings).alias("finding")).filter(
        F.col("finding").isNotNull()
    )


def alerts_without_consent(ledger: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Find alerts whose subscription was not ACTIVE according to the latest record landed as of `created_at`."""
    alerts = ledger.select("alert_key", "subscription_id", "created_at")
    status_history = subscriptions.select(
        "subscription_id", "opt_in_status", *ARRIVAL_ORDER
    )
    return (
        as_of_join(
            alerts,
            status_history,
            "subscription_id",
            "created_at",
            ARRIVAL_ORDER,
            "in_force",
        )
        .filter(~F.col("in_force.opt_in_status").eqNullSafe(ACTIVE))
        .select(
            *alerts.columns,
            F.col("in_force.opt_in_status").alias("status_in_force"),
            "in_force.line_id",
            F.col("in_force.landed_at").alias("status_since"),
        )
        .distinct()
    )


def _select_contact_columns(
    joined: DataFrame, *extra_columns: str, strict_mask: bool = False
) -> DataFrame:
    return joined.select(
        "subscription_id",
        *_JOIN_KEYS,
        "daqi_threshold",
        "preferred_language",
        F.col("phone_e164").alias("phone_e164_raw"),
        mask_phone(F.col("phone_e164"), strict_mask).alias("phone_e164_masked"),
        *extra_columns,
    )
