"""UTC date and time helpers. Jobs take an explicit `as_of` timestamp so that reruns are deterministic."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def run_date(as_of: datetime) -> date:
    """Return the UTC date of a run."""
    return to_utc(as_of).date()


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return F.lit(to_utc(dt))


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return a timestamp literal, or the current timestamp if `dt` is None (streams with no fixed run time)."""
    return F.current_timestamp() if dt is None else timestamp_literal(dt)


def is_recent(timestamp: Column, lookback: timedelta, as_of: datetime) -> Column:
    """Check whether `timestamp >= as_of - lookback`. There is no upper bound, to tolerate sender clock skew."""
    return timestamp >= timestamp_literal(to_utc(as_of) - lookback)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def whole_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 60) * 60)


def utc_time_text(timestamp: Column) -> Column:
    """Format the UTC time of day as HH:mm:ss."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    parts = F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60
    return F.when(timestamp.isNotNull(), F.format_string("%02d:%02d:%02d", *parts))


def at_utc_time(day: Column, time_of_day: time) -> Column:
    """Combine a date column and a UTC time of day into a timestamp."""
    time_offset = datetime.combine(date.min, time_of_day) - datetime.min
    midnight_micros = F.unix_date(day).cast("bigint") * (_SECONDS_PER_DAY * 1_000_000)
    return F.timestamp_micros(
        midnight_micros + time_offset // timedelta(microseconds=1)
    )


def months_before(as_of: datetime, months: int) -> Column:
    """Subtract calendar months from `as_of`, preserving the UTC time of day."""
    return at_utc_time(
        F.add_months(F.lit(run_date(as_of)), -months), to_utc(as_of).time()
    )
