"""Generate alerts from a stream of forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardcast.functions.bands import PM25_SCALE, BandScale
from wardcast.functions.clock import timestamp_or_now
from wardcast.operators.banding import band_forecasts
from wardcast.sources.ledger import raise_alerts
from wardcast.sources.tables import ALERT_LEDGER
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import start_stream


def stream_alerts(
    warehouse: Warehouse,
    forecasts: DataFrame,
    active: DataFrame,
    as_of: datetime | None = None,
    every: str | None = None,
    scale: BandScale = PM25_SCALE,
) -> StreamingQuery:
    """Join a stream of forecasts to the active subscriptions and insert any alerts not already in the ledger."""

    def write_batch(banded_df: DataFrame, _: str) -> None:
        raise_alerts(warehouse, banded_df, active, timestamp_or_now(as_of))

    return start_stream(
        warehouse, ALERT_LEDGER, band_forecasts(forecasts, scale), write_batch, every
    )
