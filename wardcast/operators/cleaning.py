"""Parse raw, string-typed feed records into typed and validated rows.

The `parse_` functions preserve every row and its lineage columns, and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_timestamp,
    text,
)
from wardcast.operators.keyed import top_n_per_key, first_per_key
from wardcast.operators.quality import Rule, drop_failures

POLLUTANTS = ("pm25", "no2", "o3")
READING_KEY = ("ward_id", "reading_date")
SORTABLE_READING_KEY = ("sort_key", *READING_KEY)
ARRIVAL_ORDER = ("landed_at", "line_id")

# The seven data-quality rules.
READING_RULES = (
    Rule("valid_ward", "drop", "ward_id IS NOT NULL"),
    Rule("valid_date", "drop", "reading_date IS NOT NULL"),
    Rule("plausible_pm25", "warn", "pm25 BETWEEN 0 AND 500"),
    Rule("plausible_no2", "warn", "no2 BETWEEN 0 AND 500"),
)
RESIDENT_RULES = (Rule("valid_resident", "drop", "resident_id IS NOT NULL"),)
SUBSCRIPTION_RULES = (
    Rule("valid_link", "drop", "resident_id IS NOT NULL AND ward_id IS NOT NULL"),
    Rule("known_status", "warn", "opt_in_status IN ('ACTIVE', 'PAUSED', 'REVOKED')"),
)


def parse_readings(raw: DataFrame) -> DataFrame:
    """Parse the date and the three pollutant columns, dropping the unit suffix from the column names."""
    renamed = raw.withColumnsRenamed({f"{name}_ugm3": name for name in POLLUTANTS})
    numeric_parsers = dict.fromkeys(POLLUTANTS, parse_number)
    return _parse_columns(
        renamed,
        ward_id=text,
        ward_name=text,
        reading_date=parse_date,
        **numeric_parsers,
    )


def parse_residents(raw: DataFrame) -> DataFrame:
    """Keep all fields as strings: phone numbers need their '+' and zeros, and coercing ids could merge two residents."""
    return _parse_columns(
        raw, resident_id=text, ward_id=text, phone_e164=text, preferred_language=text
    )


def parse_subscriptions(raw: DataFrame) -> DataFrame:
    """Parse the threshold as an integer and the opt-in time as a timestamp."""
    text_parsers = dict.fromkeys(
        ("subscription_id", "resident_id", "ward_id", "opt_in_status"), text
    )
    return _parse_columns(
        raw, **text_parsers, daqi_threshold=parse_integer, opt_in_at=parse_timestamp
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the earliest row per ward and day, discarding later corrections. Requires unique line ids."""
    return first_per_key(readings, READING_KEY, ARRIVAL_ORDER)


def deduplicate_file_readings(readings: DataFrame) -> DataFrame:
    """Like `deduplicate_readings`, but allows null line ids by breaking ties on file name and then on values.

    The result retains `sort_key`, so a join on `SORTABLE_READING_KEY` needs no additional shuffle or sort.
    """
    order_by = (*ARRIVAL_ORDER, "source_file", *POLLUTANTS, "ward_name")
    return top_n_per_key(
        with_sort_key(readings),
        SORTABLE_READING_KEY,
        [F.asc_nulls_last(name) for name in order_by],
    )


def with_sort_key(readings: DataFrame) -> DataFrame:
    """Add `sort_key`, which packs the date and a ward hash into a bigint that is nearly unique per ward and day.

    Sorting is fast when the first column's eight-byte prefix resolves comparisons. A ward id ties across all its days.
    """
    epoch_day = F.unix_date("reading_date").cast("bigint")
    return readings.withColumn(
        "sort_key",
        F.shiftleft(epoch_day, 32).bitwiseXOR(F.hash("ward_id").bitwiseAND(0xFFFFFFFF)),
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """Return the first valid reading per ward and day. Null, negative and implausible values are retained."""
    return deduplicate_readings(drop_failures(parse_readings(raw), READING_RULES))


def clean_residents(raw: DataFrame) -> DataFrame:
    """Return all rows with a resident id. Re-sent residents are not deduplicated."""
    return drop_failures(parse_residents(raw), RESIDENT_RULES)


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Return all rows with both a resident id and a ward id, retaining every version of a subscription."""
    return drop_failures(parse_subscriptions(raw), SUBSCRIPTION_RULES)


def _parse_columns(raw: DataFrame, **parsers) -> DataFrame:
    return raw.withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )
