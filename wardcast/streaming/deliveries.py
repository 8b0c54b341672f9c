"""Streaming aggregations and joins over SMS gateway delivery receipts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardcast.operators.receipts import (
    ALERT_COLUMNS,
    RECEIPT_COLUMNS,
    delivery_state,
    receipts_per_minute,
    join_receipts_to_alerts,
)
from wardcast.operators.skew import prefilter_by_keys
from wardcast.session import held
from wardcast.sources import tables
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import start_stream, upsert_stream


def stream_delivery_throughput(
    warehouse: Warehouse, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert receipt counts per minute and status. Late receipts are counted in their event-time minute."""
    return upsert_stream(
        warehouse, tables.RECEIPTS_PER_MINUTE, receipts_per_minute(receipts), every
    )


def stream_delivery_state(
    warehouse: Warehouse, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each alert's delivery state, handling duplicate callbacks, retries and late arrivals."""
    projected_df = receipts.select(
        "audit_id", "alert_key", "delivery_status", "delivery_ts", "sent_at"
    )
    deduplicated_df = projected_df.mapInArrow(_deduplicate_locally, projected_df.schema)
    return upsert_stream(
        warehouse, tables.DELIVERY_STATE, delivery_state(deduplicated_df), every
    )


def stream_ward_deliveries(
    warehouse: Warehouse,
    receipts: DataFrame,
    alerts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join receipts to alerts on `alert_key` and append the matches, regardless of arrival order or delay.

    A match can arrive arbitrarily late, so a stream-stream join would have to keep both full histories in state, with
    all rows of a hot key in one partition. Instead, inputs are stored in a history table, and each batch emits only the
    matches that involve its own rows. The history is prefiltered by the batch's keys without a shuffle, so only the
    batch and its matching rows are shuffled.
    """
    events_df = receipts.select(
        "audit_id", "alert_key", *RECEIPT_COLUMNS, F.lit(True).alias("is_receipt")
    ).unionByName(
        alerts.select("alert_key", *ALERT_COLUMNS, F.lit(False).alias("is_receipt")),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, load: str) -> None:
        history_df = warehouse.read(tables.PAIRING_HISTORY)
        is_receipt = F.col("is_receipt")
        with held(batch_df) as new_df, held(
            prefilter_by_keys(history_df, new_df, ["alert_key"])
        ) as prior_df:
            new_receipt_matches = join_receipts_to_alerts(
                new_df.filter(is_receipt),
                prior_df.unionByName(new_df).filter(~is_receipt),
            )
            prior_receipt_matches = join_receipts_to_alerts(
                prior_df.filter(is_receipt), new_df.filter(~is_receipt)
            )
            # Write the matches first: once the batch is in the history, a replay would treat it as an earlier batch.
            warehouse.append(
                tables.WARD_DELIVERIES,
                new_receipt_matches.unionByName(prior_receipt_matches),
                load,
            )
            warehouse.append(tables.PAIRING_HISTORY, new_df, load)

    return start_stream(
        warehouse,
        tables.WARD_DELIVERIES,
        events_df.filter(F.isnotnull("alert_key")),
        write_batch,
        every,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each Arrow batch before the shuffle.

    Streaming `dropDuplicates` has no map-side aggregation, so a burst of identical callbacks would overload one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
