"""Strict parsers for feed fields. Malformed values become null instead of raising an error.

Spark's casts alone are too lenient: they accept '2025' as a date, and '1d' or 'NaN' as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def text(column: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(column != "", column)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_date(column: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix that starts with a space or 'T'."""
    return F.when(
        column.rlike(rf"^ *{_DATE_PATTERN}(?:[ T]|\z)"),
        F.substring(F.ltrim(column), 1, 10).try_cast("date"),
    )


def parse_timestamp(column: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as UTC, with a space or 'T' separator. Date-only values default to midnight."""
    padded = F.rpad(F.trim(column), len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")
    is_well_formed = column.rlike(rf"^ *{_DATE_PATTERN}(?:[ T]\d\d:\d\d:\d\d)? *\z")
    return F.when(is_well_formed, F.concat(padded, F.lit("Z")).try_cast("timestamp"))


def parse_number(column: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    is_well_formed = column.rlike(
        r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
    )
    return F.when(is_well_formed, finite_or_null(column.try_cast("double")))


def parse_integer(column: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(column.rlike(r"^ *[+-]?\d++ *\z"), column.try_cast("int"))
