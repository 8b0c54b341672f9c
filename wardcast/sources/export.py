"""Read-only access to an export: a snapshot of the service's tables, stored as `<folder>/<table>.parquet`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.bands import PM25_SCALE, BandScale
from wardcast.operators import cleaning, dispatch, registry, run_log, subscribers
from wardcast.operators.banding import load_scales
from wardcast.operators.series import daily_series
from wardcast.session import new_scratch_path, run_concurrently
from wardcast.sources import tables
from wardcast.sources.feeds import READINGS, RESIDENTS, SUBSCRIPTIONS, Feed
from wardcast.sources.tables import Table
from wardcast.sources.warehouse import Warehouse

# Maps warehouse tables to export file names. Columns missing from a file are read as null.
_FILE_NAMES = {
    tables.ALERT_LEDGER.name: "alert_ledger",
    tables.DELIVERY_AUDIT.name: "delivery_receipts",
    tables.MODEL_RUNS.name: "model_runs",
    tables.MODEL_VERSIONS.name: "model_versions",
}


class Export:
    """Reader for the exported tables and the cleaned tables derived from them on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def sandbox(self, *seed_tables: Table) -> Warehouse:
        """Create a writable warehouse in the shared scratch directory, populated with copies of `seed_tables`."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "sandbox"))
        run_concurrently(
            self.spark,
            [
                partial(warehouse.replace, table, self._stored(table))
                for table in seed_tables
            ],
        )
        return warehouse

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(f"raw_{feed.name}", feed.bronze.columns)

    def inbox_files(self) -> DataFrame:
        return self._read(
            "inbox_files", "file_name string, landed_at timestamp, body string"
        )

    def forecasts(self) -> DataFrame:
        return self._read(
            "ward_forecasts",
            "ward_id string, issued_on date, ds date, yhat_pm25 double, model string",
        )

    def band_scales(self) -> DataFrame:
        return self._read(
            "band_scales", "scale_name string, band int, upper_bound double"
        )

    def pretrained_weights(self) -> DataFrame:
        return self._read(
            "pretrained_weights",
            "layer_no bigint, unit_no bigint, input_no bigint, weight double",
        )

    def runs(self) -> DataFrame:
        return self._stored(tables.MODEL_RUNS)

    def versions(self) -> DataFrame:
        return self._stored(tables.MODEL_VERSIONS)

    def ledger(self) -> DataFrame:
        return self._stored(tables.ALERT_LEDGER)

    def receipts(self) -> DataFrame:
        return self._stored(tables.DELIVERY_AUDIT)

    def readings(self) -> DataFrame:
        return tables.SILVER_READINGS.project(
            cleaning.clean_readings(self.raw(READINGS))
        )

    def residents(self) -> DataFrame:
        return tables.SILVER_RESIDENTS.project(
            cleaning.clean_residents(self.raw(RESIDENTS))
        )

    def subscriptions(self) -> DataFrame:
        return tables.SILVER_SUBSCRIPTIONS.project(
            cleaning.clean_subscriptions(self.raw(SUBSCRIPTIONS))
        )

    def series(self) -> DataFrame:
        return daily_series(self.readings())

    def active_subscriptions(self) -> DataFrame:
        return subscribers.active_subscriptions(self.subscriptions(), self.residents())

    def counted_subscriptions(self) -> DataFrame:
        return subscribers.counted_subscriptions(self.subscriptions(), self.residents())

    def latest_scores(self) -> DataFrame:
        return run_log.get_run_scores(run_log.get_latest_bakeoff_runs(self.runs()))

    def champions(self) -> DataFrame:
        return registry.select_champions(self.latest_scores())

    def unaudited_alerts(self) -> DataFrame:
        return dispatch.unaudited_alerts(self.ledger(), self.receipts())

    def pollutant_scales(self) -> dict[str, BandScale]:
        return {"pm25": PM25_SCALE, **load_scales(self.band_scales(), ["no2", "o3"])}

    def _stored(self, table: Table) -> DataFrame:
        return self._read(_FILE_NAMES[table.name], table.columns)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
