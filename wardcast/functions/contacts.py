"""Phone number masking and redaction. All functions preserve nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"
# An international mobile number: '+', then 2, 4 and 6 digits. The capture group is the unmasked prefix.
MOBILE_NUMBER_PATTERN = r"(\+\d{2}\s?\d{4}\s?\d{3})\d{3}"


def mask_phone(phone: Column, strict: bool = False) -> Column:
    """Mask the last three digits of each mobile number. Other formats pass through, or are fully masked if `strict`."""
    masked = F.regexp_replace(phone, MOBILE_NUMBER_PATTERN, f"$1{MASK}")
    return F.when(masked == phone, MASK).otherwise(masked) if strict else masked


def hide_phone(phone: Column) -> Column:
    """Redact the entire value, regardless of format or length."""
    return F.when(phone.isNotNull(), MASK)
