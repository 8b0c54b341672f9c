"""Check that streams over the odd export match the batch results after one failure between a write and its commit."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, stopped_at
from wardcast import cli
from wardcast.queries import alerts as alert_queries
from wardcast.queries.bands import BAND_FORECASTS_SQL
from wardcast.queries.deliveries import (
    DELIVERY_STATE_SQL,
    RECEIPTS_PER_MINUTE_SQL,
    WARD_DELIVERIES_SQL,
)
from wardcast.queries.feeds import CLEAN_READINGS_SQL
from wardcast.sources import tables
from wardcast.sources.export import Export
from wardcast.sources.tables import Table
from wardcast.streaming import alerts, deliveries

NUM_BATCHES = 3


class MicroBatchSource:
    """Replay an exported table in micro-batches, sorted by `sort_columns` or in random order if none are given."""

    def __init__(
        self, spark, export: str, scratch_dir: Path, name: str, *sort_columns: str
    ):
        table = pq.read_table(f"{export}/{name}.parquet")
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        table = (
            table.sort_by([(column, "ascending") for column in sort_columns])
            if sort_columns
            else table
        )
        self._batches = [
            table.take(indices)
            for indices in np.array_split(np.arange(len(table)), NUM_BATCHES)
        ]
        self._folder = scratch_dir / name
        self._folder.mkdir()
        schema = spark.read.parquet(f"{export}/{name}.parquet").schema
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def arrive(self) -> None:
        pq.write_table(
            self._batches.pop(0), self._folder / f"{len(self._batches)}.parquet"
        )


def replay_batches(
    failure_table: Table, start_query: Callable, *sources: MicroBatchSource
) -> None:
    for batch_index in range(NUM_BATCHES):
        for source in sources:
            source.arrive()
        if batch_index == 1:
            with stopped_at(failure_table, after_write=True):
                start_query(*[source.stream for source in sources]).awaitTermination()
        start_query(*[source.stream for source in sources]).awaitTermination()


@pytest.fixture
def source(spark, exports, tmp_path):
    return partial(MicroBatchSource, spark, exports["odd"], tmp_path)


@pytest.fixture
def sql(exports):
    return partial(run_sql, exports["odd"])


def test_delivery_throughput(warehouse, source, sql):
    job = partial(deliveries.stream_delivery_throughput, warehouse)
    replay_batches(tables.RECEIPTS_PER_MINUTE, job, source("delivery_receipts"))
    assert_same_rows(
        warehouse.read(tables.RECEIPTS_PER_MINUTE), sql(RECEIPTS_PER_MINUTE_SQL)
    )


def test_compaction_between_stream_runs_preserves_counts(spark, exports, sql):
    export = Export(spark, exports["odd"])
    warehouse = export.sandbox()
    for predicate in ("hash(audit_id) < 0", "hash(audit_id) >= 0"):
        warehouse.append(tables.DELIVERY_AUDIT, export.receipts().filter(predicate))
    for _ in range(2):
        receipts_stream = warehouse.read_stream(tables.DELIVERY_AUDIT)
        deliveries.stream_delivery_throughput(
            warehouse, receipts_stream
        ).awaitTermination()
        cli.main(["compact", "--warehouse", warehouse.root])
    expected = sql(
        RECEIPTS_PER_MINUTE_SQL,
        delivery_receipts=warehouse.read(tables.DELIVERY_AUDIT).toArrow(),
    )
    assert_same_rows(warehouse.read(tables.RECEIPTS_PER_MINUTE), expected)


def test_delivery_state(warehouse, source, sql):
    replay_batches(
        tables.DELIVERY_STATE,
        partial(deliveries.stream_delivery_state, warehouse),
        source("delivery_receipts"),
    )
    assert_same_rows(warehouse.read(tables.DELIVERY_STATE), sql(DELIVERY_STATE_SQL))


@pytest.mark.parametrize(
    "dies_at",
    [tables.WARD_DELIVERIES, tables.PAIRING_HISTORY],
    ids=lambda table: table.name,
)
def test_ward_deliveries(warehouse, source, sql, dies_at):
    job = partial(deliveries.stream_ward_deliveries, warehouse)
    replay_batches(dies_at, job, source("delivery_receipts"), source("alert_ledger"))
    assert_same_rows(warehouse.read(tables.WARD_DELIVERIES), sql(WARD_DELIVERIES_SQL))


def test_alerts_use_earliest_forecast_and_preserve_existing_ledger_rows(
    spark, exports, source, sql
):
    export = Export(spark, exports["odd"])
    warehouse = export.sandbox(tables.ALERT_LEDGER)
    job = partial(alerts.stream_alerts, warehouse, active=export.active_subscriptions())
    replay_batches(tables.ALERT_LEDGER, job, source("ward_forecasts", "issued_on"))
    expected = sql(f"""
        SELECT alert_key, min(issued_on) AS issued_on, arg_min(yhat_pm25, issued_on) AS yhat_pm25
        FROM ({alert_queries.fan_out_sql(BAND_FORECASTS_SQL)}) ANTI JOIN alert_ledger USING (alert_key)
        GROUP BY alert_key""")
    ledger_df = warehouse.read(tables.ALERT_LEDGER)
    assert_same_rows(
        ledger_df.filter("issued_on IS NOT NULL").select(expected.column_names),
        expected,
    )
    assert_same_rows(ledger_df.filter("issued_on IS NULL"), export.ledger())


def test_stream_with_trigger_interval_stays_active(warehouse, source, sql):
    receipts_source = source("delivery_receipts")
    for _ in range(NUM_BATCHES):
        receipts_source.arrive()
    query = deliveries.stream_delivery_throughput(
        warehouse, receipts_source.stream, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(tables.RECEIPTS_PER_MINUTE), sql(RECEIPTS_PER_MINUTE_SQL)
    )
