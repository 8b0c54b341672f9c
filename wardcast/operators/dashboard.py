"""The six datasets behind the operations dashboard.

They are defined over the join of receipts and ledger rows, so duplicate keys on either side cause fan-out. None computes
the full join: aggregates weight each ledger row by its receipt count, and listings select their receipts before joining.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.clock import is_recent, utc_time_text
from wardcast.functions.messages import STANDARD_WORDING, Wording, message_text
from wardcast.operators.keyed import top_n_per_key
from wardcast.operators.receipts import ALERT_KEY, is_delivered, receipts_per_minute
from wardcast.operators.skew import lookup_join
from wardcast.session import checkpoint


def delivery_kpis(
    receipts: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return a single row of KPIs for recent deliveries."""
    receipt_stats = (
        receipts.filter(is_recent(F.col("delivery_ts"), lookback, as_of))
        .groupBy(ALERT_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_delivered()).alias("n_delivered"),
            F.count("latency_ms").alias("n_timed"),
            F.sum("latency_ms").cast("double").alias("total_ms"),
        )
    )
    return lookup_join(ledger, receipt_stats, ALERT_KEY).agg(
        F.zeroifnull(F.sum("n")).alias("n_dispatched"),
        F.count_distinct("resident_id").alias("n_residents"),
        F.count_distinct("ward_id").alias("n_wards"),
        F.round(F.try_divide(F.sum("total_ms"), F.sum("n_timed"))).alias(
            "avg_latency_ms"
        ),
        F.round(100.0 * F.sum("n_delivered") / F.sum("n"), 1).alias("pct_delivered"),
    )


def delivery_throughput(
    receipts: DataFrame, as_of: datetime, lookback: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Count recent receipts by minute and status, in chronological order."""
    return receipts_per_minute(
        receipts.filter(is_recent(F.col("delivery_ts"), lookback, as_of))
    ).orderBy("minute_start")


def alerts_by_ward(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the audited alert count, resident count and worst band per ward, by descending alert count."""
    return (
        lookup_join(ledger, receipts.groupBy(ALERT_KEY).count(), ALERT_KEY)
        .groupBy("ward_id")
        .agg(
            F.sum("count").alias("n_alerts"),
            F.count_distinct("resident_id").alias("n_residents"),
            F.max("daqi_band").alias("worst_band"),
        )
        .orderBy(F.desc("n_alerts"))
    )


def alerts_by_threshold(
    receipts: DataFrame, ledger: DataFrame, active: DataFrame
) -> DataFrame:
    """Count distinct audited alerts by the threshold of their active subscription."""
    audited = lookup_join(
        ledger, receipts.select(ALERT_KEY).distinct(), ALERT_KEY, "left_semi"
    )
    thresholds = active.select(
        "subscription_id", F.col("daqi_threshold").alias("sensitivity_threshold")
    ).distinct()
    return (
        lookup_join(audited, thresholds, ["subscription_id"], source=ledger)
        .groupBy("sensitivity_threshold")
        .agg(F.count_distinct("alert_key").alias("n_alerts"))
        .orderBy("sensitivity_threshold")
    )


def message_feed(
    receipts: DataFrame,
    ledger: DataFrame,
    count: int = 12,
    wording: Wording = STANDARD_WORDING,
) -> DataFrame:
    """Return the latest deliveries with their message text."""
    alert_cols = {
        "ward_id": F.col("ward_id"),
        "daqi": F.format_string("Band %s (%s)", "daqi_band", "daqi_label"),
        "phone": F.col("phone_masked"),
        "body": message_text(wording),
    }
    return _join_latest_receipts(receipts, ledger, alert_cols, count).select(
        utc_time_text(F.col("delivery_ts")).alias("sent"),
        *alert_cols,
        F.col("delivery_status").alias("status"),
    )


def audit_log(receipts: DataFrame, ledger: DataFrame, count: int = 200) -> DataFrame:
    """Return the latest receipts with the ward, band and masked phone number of their alert."""
    alert_cols = {
        name: F.col(name) for name in ("ward_id", "daqi_band", "daqi_label")
    } | {"phone": F.col("phone_masked")}
    return _join_latest_receipts(receipts, ledger, alert_cols, count).select(
        "delivery_ts",
        *alert_cols,
        "message_id",
        "delivery_status",
        "latency_ms",
        "failure_reason",
    )


def _join_latest_receipts(
    receipts: DataFrame, ledger: DataFrame, alert_cols: dict[str, Column], count: int
) -> DataFrame:
    """Return the latest `count` rows of the receipt-ledger join, breaking ties on `audit_id` and then `alert_cols`.

    Only the latest `count` matched receipts can appear, each with the first `count` ledger rows for its key. These are
    nearly always among the most recent receipts overall, so one scan selects them and another joins them, without
    shuffling either table. If too many are unmatched, fall back to semi-joining all receipts to the ledger first.
    """
    receipt_order = [F.desc_nulls_last("delivery_ts"), F.asc("audit_id")]
    alert_order = [F.asc_nulls_last(name) for name in alert_cols]

    def get_latest_with_alerts(
        candidates: DataFrame, limit: int
    ) -> tuple[DataFrame, DataFrame]:
        latest = checkpoint(candidates.orderBy(*receipt_order).limit(limit))
        alerts = (
            ledger.join(F.broadcast(latest), ALERT_KEY, "left_semi")
            .withColumns(alert_cols)
            .select(*ALERT_KEY, *alert_cols)
        )
        return latest, checkpoint(top_n_per_key(alerts, ALERT_KEY, alert_order, count))

    latest, alerts = get_latest_with_alerts(receipts, 2 * count)
    if latest.join(alerts, ALERT_KEY, "left_semi").count() < count:
        matched = lookup_join(
            receipts, ledger.select(ALERT_KEY).distinct(), ALERT_KEY, "left_semi"
        )
        latest, alerts = get_latest_with_alerts(matched, count)
    return (
        alerts.join(F.broadcast(latest), ALERT_KEY)
        .orderBy(*receipt_order, *alert_order)
        .limit(count)
    )
