"""Maintenance jobs: freeze champions, archive runs, compact tables and publish role-specific ledger copies."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.clock import months_before
from wardcast.operators.alerts import redact_contacts
from wardcast.session import run_concurrently
from wardcast.sources import tables
from wardcast.sources.tables import Table
from wardcast.sources.warehouse import Warehouse


def freeze_champions(warehouse: Warehouse) -> DataFrame:
    """Snapshot the current champion models so that scoring can stay pinned to them during an event."""
    return warehouse.replace(tables.FROZEN_CHAMPIONS, warehouse.read(tables.CHAMPIONS))


def archive_runs(warehouse: Warehouse, as_of: datetime, months: int = 6) -> None:
    """Move runs that started more than `months` calendar months before `as_of` from the run log to the archive.

    Runs are archived before they are deleted. An interruption between the two steps leaves them in both tables, and
    the next call completes the move without creating duplicates.
    """
    runs = warehouse.read(tables.MODEL_RUNS)
    is_expired = F.col("start_time") < months_before(as_of, months)
    if not runs.filter(is_expired).isEmpty():
        warehouse.insert_missing(tables.ARCHIVED_RUNS, runs.filter(is_expired))
        warehouse.replace(tables.MODEL_RUNS, runs.filter(~is_expired))


def compact(warehouse: Warehouse, table: Table) -> DataFrame:
    """Rewrite an upserted table without its superseded rows."""
    if not table.newest_by:
        raise ValueError(
            f"{table.name} supersedes no rows, and its streams would take rewritten ones as new"
        )
    return warehouse.replace(table, warehouse.read(table))


def publish_ledger_copies(warehouse: Warehouse, ledger: DataFrame) -> list[DataFrame]:
    """Overwrite the alert service and analyst copies of the ledger. Separate tables allow separate access grants."""
    copies = [
        (
            tables.SERVICE_ALERTS,
            redact_contacts(ledger, "alert_service", may_see_phones=True),
        ),
        (
            tables.ANALYST_ALERTS,
            redact_contacts(ledger, "analyst", may_see_phones=False),
        ),
    ]
    return run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, table, rows) for table, rows in copies],
    )
