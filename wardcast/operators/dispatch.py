"""Select pending alerts and batch them into JSON envelopes for dispatch."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.clock import timestamp_literal, run_date
from wardcast.functions.messages import STANDARD_WORDING, Wording, envelope, message
from wardcast.operators.keyed import top_n_per_key
from wardcast.operators.receipts import ALERT_KEY, aggregate_receipts
from wardcast.operators.skew import lookup_join, with_row_number

BATCH_SIZE = 60
MAX_RETRIES = 3
INITIAL_BACKOFF = timedelta(minutes=5)


def unaudited_alerts(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return ledger rows that have no receipt of any status."""
    return lookup_join(
        ledger, receipts.select(ALERT_KEY).distinct(), ALERT_KEY, "left_anti"
    )


def sample_alerts(
    alerts: DataFrame, sample_size: int = BATCH_SIZE, seed: int = 42
) -> DataFrame:
    """Sample distinct alerts uniformly, so that no ward is always prioritised. Deterministic for a given seed."""
    distinct = alerts.groupBy(ALERT_KEY).agg(F.min("ward_id").alias("ward_id"))
    return distinct.orderBy(F.xxhash64(F.lit(seed), "alert_key"), "alert_key").limit(
        sample_size
    )


def dispatch_queue(
    ledger: DataFrame,
    receipts: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
    first_backoff: timedelta = INITIAL_BACKOFF,
) -> DataFrame:
    """Return the queue state and due time of each undelivered alert. Retry backoff doubles with every failure."""
    n_failures = F.col("n_failures")
    state = F.col("queue_state")
    undelivered = (
        ledger.groupBy(ALERT_KEY)
        .agg(F.min("created_at").alias("created_at"))
        .join(aggregate_receipts(receipts), ALERT_KEY, "left")
        .fillna(0, ["n_receipts", "n_deliveries", "n_failures"])
        .filter(F.col("n_deliveries") == 0)
    )
    queue_state = (
        F.when(F.col("n_receipts") == 0, "new")
        .when(n_failures == 0, "waiting")
        .when(n_failures <= max_retries, "retry")
        .otherwise("exhausted")
    )
    retry_at = F.coalesce("last_failure_sent_at", "created_at") + F.lit(
        first_backoff
    ) * F.pow(2, n_failures - 1)
    due_at = F.when(state == "new", F.col("created_at")).when(
        state == "retry", retry_at
    )
    is_due = (due_at <= timestamp_literal(as_of)).eqNullSafe(True)
    return undelivered.withColumn("queue_state", queue_state).select(
        "alert_key", state, n_failures, due_at.alias("due_at"), is_due.alias("is_due")
    )


def unsent_alerts(alerts: DataFrame, dispatch_log: DataFrame) -> DataFrame:
    """Return one row per alert that is not marked as sent in `dispatch_log`."""
    return deduplicate_alerts(alerts).join(
        _get_last_sent_times(dispatch_log), ALERT_KEY, "left_anti"
    )


def due_alerts(
    ledger: DataFrame, receipts: DataFrame, dispatch_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per alert not sent since it became due in `dispatch_queue`, excluding past forecast dates."""
    due = (
        dispatch_queue(ledger, receipts, as_of)
        .filter("is_due")
        .join(_get_last_sent_times(dispatch_log), ALERT_KEY, "left")
    )
    is_retry = (F.col("queue_state") == "retry") & (
        F.col("last_sent_at") < F.col("due_at")
    )
    unexpired = deduplicate_alerts(
        ledger.filter(F.col("forecast_date") >= run_date(as_of))
    )
    return unexpired.join(
        due.filter(F.isnull("last_sent_at") | is_retry), ALERT_KEY, "left_semi"
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Deterministically keep one ledger row per alert key, preferring rows with a phone number."""
    order_by = [
        F.asc_nulls_last(name)
        for name in ("phone_e164", *alerts.drop("alert_key", "phone_e164").columns)
    ]
    return top_n_per_key(alerts, ALERT_KEY, order_by)


def assign_batches(alerts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a 1-based `batch_no`. Only the last batch may be smaller than `batch_size`."""
    return (
        with_row_number(alerts, "number")
        .withColumn("batch_no", F.ceil(F.col("number") / batch_size))
        .drop("number")
    )


def build_envelopes(
    alerts: DataFrame, batch_size: int = BATCH_SIZE, wording: Wording = STANDARD_WORDING
) -> DataFrame:
    """Build one JSON `envelope` per batch. Empty input produces no rows."""
    return (
        assign_batches(alerts, batch_size)
        .groupBy("batch_no")
        .agg(
            F.count("*").cast("int").alias("batch_size"),
            envelope(F.sort_array(F.collect_list(message(wording)))).alias("envelope"),
        )
    )


def build_dispatch_log(responses: DataFrame, dispatched_at: Column) -> DataFrame:
    """Explode envelopes, with their `response_status` and `error`, into one dispatch log row per message."""
    payloads = F.from_json("envelope", "alerts array<string>")["alerts"]
    return (
        responses.withColumn("payload", F.explode(payloads))
        .drop("envelope")
        .withColumns(
            {
                "alert_key": F.get_json_object("payload", "$.alert_key"),
                "dispatched_at": dispatched_at,
                "is_sent": F.isnull("error"),
            }
        )
    )


def _get_last_sent_times(dispatch_log: DataFrame) -> DataFrame:
    return (
        dispatch_log.filter("is_sent")
        .groupBy(ALERT_KEY)
        .agg(F.max("dispatched_at").alias("last_sent_at"))
    )
