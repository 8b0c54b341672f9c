"""Daily pipeline: ingest, run the model bake-off, then forecast and alert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.delivery import Sending
from wardcast.plans.ingest import ingest_feeds
from wardcast.plans.scoring import score_and_alert, stored_champions, stored_recipients
from wardcast.plans.training import STANDARD_BAKEOFF, Bakeoff, train_and_compare
from wardcast.sources import tables
from wardcast.sources.landing import LandingZone
from wardcast.sources.transports import Transport
from wardcast.sources.warehouse import Warehouse


def run_daily_pipeline(
    spark: SparkSession,
    landing: LandingZone | str,
    output: Warehouse | str,
    as_of: datetime,
    dry_run: bool = True,
    *,
    transport: Transport | None = None,
    setup: Bakeoff = STANDARD_BAKEOFF,
    frozen_champions: bool = False,
    latest_consent: bool = False,
) -> DataFrame:
    """Run ingestion, training and scoring, and return the stored forecast with alert counts per ward and day.

    Tasks exchange data only through the warehouse, and any failure aborts the run. To recover, rerun with the same
    `as_of`: file loads, run logging, model registration and alert inserts are all idempotent.
    """
    delivery_config = Sending(dry_run, transport)
    landing = landing if isinstance(landing, LandingZone) else LandingZone(landing)
    warehouse = output if isinstance(output, Warehouse) else Warehouse(spark, output)

    ingest_feeds(warehouse, landing, as_of, latest_consent)
    series = warehouse.read(tables.DAILY_SERIES)
    recipients = stored_recipients(warehouse)
    train_and_compare(warehouse, series, as_of, setup)
    champions = stored_champions(warehouse, frozen_champions)
    scoring_result = score_and_alert(
        warehouse,
        series,
        champions,
        recipients,
        as_of,
        delivery_config,
        setup.families,
        setup.horizon_days,
    )
    return scoring_result.summary()
