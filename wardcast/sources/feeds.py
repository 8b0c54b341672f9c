"""Definitions of the three CSV feeds: file prefixes, columns, data quality rules and target tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.operators import cleaning
from wardcast.operators.feed_files import column_sightings, number_columns
from wardcast.operators.quality import Rule
from wardcast.sources import tables
from wardcast.sources.tables import Table
from wardcast.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class Feed:
    """Ingestion configuration for files matching `<file_prefix>*.csv`."""

    name: str
    file_prefix: str
    fields: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    rules: tuple[Rule, ...]
    bronze: Table
    silver: Table
    # In a change feed, later records supersede earlier ones, so row order within a file matters.
    holds_changes: bool = False


READINGS = Feed(
    name="readings",
    file_prefix="air_quality_readings",
    fields=tables.READING_FIELDS,
    parse=cleaning.parse_readings,
    rules=cleaning.READING_RULES,
    bronze=tables.BRONZE_READINGS,
    silver=tables.SILVER_READINGS,
)
RESIDENTS = Feed(
    name="residents",
    file_prefix="residents",
    fields=tables.RESIDENT_FIELDS,
    parse=cleaning.parse_residents,
    rules=cleaning.RESIDENT_RULES,
    bronze=tables.BRONZE_RESIDENTS,
    silver=tables.SILVER_RESIDENTS,
    holds_changes=True,
)
SUBSCRIPTIONS = Feed(
    name="subscriptions",
    file_prefix="subscriptions",
    fields=tables.SUBSCRIPTION_FIELDS,
    parse=cleaning.parse_subscriptions,
    rules=cleaning.SUBSCRIPTION_RULES,
    bronze=tables.BRONZE_SUBSCRIPTIONS,
    silver=tables.SILVER_SUBSCRIPTIONS,
    holds_changes=True,
)
FEEDS = (READINGS, RESIDENTS, SUBSCRIPTIONS)
EXPECTED_COLUMNS = {feed.file_prefix: feed.fields for feed in FEEDS}


def update_feed_schemas(warehouse: Warehouse, headers: DataFrame) -> None:
    """Append new header columns to the stored feed schemas, preserving the positions of existing columns."""
    existing_columns = warehouse.read(tables.FEED_COLUMNS)
    new_columns = column_sightings(headers).join(
        existing_columns, ["feed", "column_name"], "left_anti"
    )
    if not new_columns.isEmpty():
        warehouse.append(
            tables.FEED_COLUMNS, number_columns(new_columns, existing_columns)
        )
