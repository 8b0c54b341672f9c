"""Summarise the gateway's delivery receipts and reconcile them with the alert ledger.

Callbacks may be exact duplicates with the same `audit_id`, and the ledger may contain duplicate keys. Reports that
join the two therefore aggregate the receipts to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.clock import utc_date, whole_minute
from wardcast.functions.statistics import approx_quantiles
from wardcast.operators.skew import lookup_join, many_to_many_join

ALERT_KEY = ["alert_key"]
# Columns selected from each side when joining receipts to alerts.
RECEIPT_COLUMNS = ("delivery_status", "delivery_ts", "latency_ms")
ALERT_COLUMNS = ("resident_id", "ward_id", "daqi_band")
# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def is_delivered() -> Column:
    return F.col("delivery_status") == "DELIVERED"


def is_failed() -> Column:
    return F.col("delivery_status") == "FAILED"


def aggregate_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts and aggregate them per alert key. Both steps are stateful in a streaming query."""
    delivered_at = F.when(is_delivered(), F.col("delivery_ts"))
    return (
        receipts.dropDuplicates(["audit_id"])
        .groupBy(ALERT_KEY)
        .agg(
            F.count("*").alias("n_receipts"),
            F.count_if(is_delivered()).alias("n_deliveries"),
            F.count_if(is_failed()).alias("n_failures"),
            F.min(delivered_at).alias("delivered_at"),
            F.max(F.when(is_failed(), F.col("sent_at"))).alias("last_failure_sent_at"),
            F.max_by("delivery_status", F.struct("delivery_ts", "audit_id")).alias(
                "last_status"
            ),
        )
    )


def delivery_state(receipts: DataFrame) -> DataFrame:
    """Return whether and when each alert was delivered, and its latest status."""
    has_delivery = (F.col("n_deliveries") > 0).alias("is_delivered")
    receipt_stats = aggregate_receipts(receipts.filter(F.isnotnull("alert_key")))
    return receipt_stats.select(
        "alert_key",
        "n_receipts",
        "n_failures",
        has_delivery,
        "delivered_at",
        "last_status",
    )


def join_receipts_to_alerts(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join receipts to ledger rows on the alert key (many-to-many)."""
    alerts = ledger.select("alert_key", *ALERT_COLUMNS)
    joined = many_to_many_join(
        receipts.select("audit_id", "alert_key", *RECEIPT_COLUMNS), alerts, ALERT_KEY
    )
    return joined.select("audit_id", "alert_key", *ALERT_COLUMNS, *RECEIPT_COLUMNS)


def receipts_per_minute(receipts: DataFrame) -> DataFrame:
    """Count receipts by delivery minute and status, including duplicates."""
    timestamped = receipts.filter(F.col("delivery_ts").isNotNull())
    minute = whole_minute(F.col("delivery_ts")).alias("minute_start")
    return timestamped.groupBy(minute, "delivery_status").agg(F.count("*").alias("n"))


def delivery_summary(receipts: DataFrame) -> DataFrame:
    """Return the receipt count, mean latency and first and last event times per status."""
    return receipts.groupBy("delivery_status").agg(
        F.count("*").alias("n"),
        F.round(F.avg("latency_ms")).alias("avg_latency_ms"),
        F.min("delivery_ts").alias("first_event"),
        F.max("delivery_ts").alias("last_event"),
    )


def latency_quantiles(receipts: DataFrame) -> DataFrame:
    """Compute the gateway's approximate median and tail latency per day and status."""
    return (
        receipts.filter(F.isnotnull("delivery_ts") & F.isnotnull("latency_ms"))
        .groupBy(_delivery_day(), "delivery_status")
        .agg(
            F.count("*").alias("n"),
            F.max("latency_ms").alias("max_ms"),
            *approx_quantiles(
                F.col("latency_ms"), p50_ms=0.5, p95_ms=0.95, p99_ms=0.99
            ),
        )
    )


def audit_coverage(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count stored receipts, distinct alert keys and receipts with no matching alert, per status and day."""
    counts_per_key = receipts.groupBy(
        "delivery_status", _delivery_day(), "alert_key"
    ).count()
    ledger_keys = ledger.select("alert_key", F.lit(True).alias("is_known")).distinct()
    return (
        counts_per_key.join(ledger_keys, ALERT_KEY, "left")
        .groupBy("delivery_status", "delivery_day")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("alert_key").alias("n_alerts"),
            F.sum(F.when(F.col("is_known"), 0).otherwise(F.col("count"))).alias(
                "n_unmatched"
            ),
        )
    )


def delivery_funnel(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count alerts per run day and ward by their best outcome: delivered, failed, pending or no receipt."""
    outcome_cols = ("n_unaudited", "n_pending", "n_failed", "n_delivered")
    outcome_rank = F.when(is_delivered(), 3).when(is_failed(), 2).otherwise(1)
    best_outcomes = receipts.groupBy(ALERT_KEY).agg(
        F.max(outcome_rank).alias("outcome")
    )
    alerts = ledger.select(
        utc_date(F.col("created_at")).alias("run_day"), "ward_id", "alert_key"
    ).distinct()
    counts = [
        F.count_if(F.zeroifnull("outcome") == rank).alias(name)
        for rank, name in enumerate(outcome_cols)
    ]
    return (
        lookup_join(alerts, best_outcomes, ALERT_KEY, "left", source=ledger)
        .groupBy("run_day", "ward_id")
        .agg(F.count("*").alias("n_alerts"), *reversed(counts))
    )


def reconcile_ledger(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Report duplicate ledger keys, duplicate deliveries and orphan receipts, each with its row count."""
    ledger_counts = ledger.groupBy(ALERT_KEY).agg(F.count("*").alias("n_rows"))
    joined = ledger_counts.join(aggregate_receipts(receipts), ALERT_KEY, "full")
    n_rows = F.col("n_rows")
    n_deliveries = F.col("n_deliveries")
    problems = joined.select(
        "alert_key",
        F.when(n_rows > 1, n_rows).alias("repeated_key"),
        F.when(n_rows.isNotNull() & (n_deliveries > 1), n_deliveries).alias(
            "double_delivery"
        ),
        F.when(n_rows.isNull(), F.col("n_receipts")).alias("orphan_receipt"),
    )
    return (
        problems.unpivot(ALERT_KEY, None, "problem", "n")
        .filter(F.isnotnull("n"))
        .select("problem", "alert_key", "n")
    )


def duplicate_messages(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find residents texted more than once for a forecast date, with counts of the alerts, subscriptions and bands."""
    delivery_counts = aggregate_receipts(receipts.filter(is_delivered())).select(
        "alert_key", "n_deliveries"
    )
    group_keys = ["resident_id", "forecast_date"]
    count_aliases = {
        "alert_key": "n_alerts",
        "subscription_id": "n_subscriptions",
        "daqi_band": "n_bands",
    }
    # Produce one row per distinct value of each counted column, so that an alert's deliveries are summed only once.
    distinct_values = (
        lookup_join(ledger, delivery_counts, ALERT_KEY)
        .groupingSets(
            [[*group_keys, column] for column in count_aliases],
            *group_keys,
            *count_aliases,
        )
        .agg(F.max("n_deliveries").alias("n_deliveries"))
    )
    return (
        distinct_values.groupBy(group_keys)
        .agg(
            F.sum(F.when(F.isnotnull("alert_key"), F.col("n_deliveries"))).alias(
                "n_deliveries"
            ),
            *[F.count(column).alias(alias) for column, alias in count_aliases.items()],
        )
        .filter(F.col("n_deliveries") > 1)
    )


def estimate_residents_reached(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Estimate the distinct residents reached per day and over the trailing seven days.

    Each day is aggregated once into a HyperLogLog sketch, and the weekly estimate is the union of seven sketches.
    """
    deliveries = receipts.filter(is_delivered() & F.isnotnull("delivery_ts")).select(
        "alert_key", _delivery_day()
    )
    recipients = ledger.select("alert_key", F.xxhash64("resident_id").alias("resident"))
    daily_sketches = (
        lookup_join(recipients, deliveries.distinct(), ALERT_KEY)
        .groupBy("delivery_day")
        .agg(F.hll_sketch_agg("resident", _SKETCH_BITS).alias("sketch"))
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("delivery_day", "age").alias("delivery_day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "residents_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("residents_week"),
        )
        .filter(F.isnotnull("residents_day"))
    )


def _delivery_day() -> Column:
    return utc_date(F.col("delivery_ts")).alias("delivery_day")
