"""Tests for CSV ingestion from a landing zone. All residents, phone numbers and malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import os
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import make_df, collect_sorted, parse_utc
from wardcast.operators.series import daily_series
from wardcast.sources import tables
from wardcast.sources.feeds import READINGS
from wardcast.sources.landing import LandingZone
from wardcast.sources.warehouse import Warehouse

HEADER = "ward_id,reading_date,pm25_ugm3\n"


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    (tmp_path / "landing").mkdir()
    return LandingZone(str(tmp_path / "landing"))


def write_landing_file(
    landing: LandingZone,
    file_name: str,
    content: str | bytes,
    modified_at: str = "2026-01-15",
) -> None:
    staging_path = Path(landing.folder, ".draft")
    staging_path.write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    os.utime(staging_path, (parse_utc(modified_at).timestamp(),) * 2)
    staging_path.rename(
        Path(landing.folder, file_name.replace("*", "air_quality_readings"))
    )


def make_silver_readings(spark, ward_ids: str):
    return make_df(
        spark,
        READINGS.silver.columns,
        [{"ward_id": w, "reading_date": date(2026, 1, 10)} for w in ward_ids],
    )


def get_series_ward_ids(warehouse: Warehouse) -> str:
    return "".join(
        ward_id
        for (ward_id,) in collect_sorted(warehouse.read(tables.DAILY_SERIES), "ward_id")
    )


def test_validates_landing_zone_files(spark, landing):
    write_landing_file(
        landing, "residents.csv", "resident_id,ward_id,phone\nR1,A\nR2,A,0456\n"
    )
    write_landing_file(landing, "notes 06:00.txt", "not a feed")
    assert collect_sorted(landing.validate(spark)) == [
        ("notes 06:00.txt", None, None, None, None, None),
        (
            "residents.csv",
            "residents",
            2,
            1,
            ["phone_e164", "preferred_language"],
            ["phone"],
        ),
    ]
