"""The Daily Air Quality Index (DAQI): bands 1 to 10 and their labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each band to its inclusive upper bound. Values above all bounds fall in the top band.
BandScale = Mapping[int, float]

# Current PM2.5 thresholds, in µg/m³.
PM25_SCALE: BandScale = {1: 11, 2: 23, 3: 35, 4: 41, 5: 47, 6: 53, 7: 58, 8: 64, 9: 70}
# The highest band that each label covers.
LABELS = {"Low": 3, "Moderate": 6, "High": 9, "Very High": 10}
TOP_BAND = 10
# The lowest band that counts as a breach and can trigger an alert.
BREACH_BAND = 4


def band(value: Column, scale: BandScale = PM25_SCALE) -> Column:
    """Return the lowest band with upper bound >= the unrounded value. Null is treated as 0; NaN gets the top band."""
    value = F.coalesce(value, F.lit(0.0))
    band_expr = F.when(F.isnan(value), TOP_BAND)
    for number, upper_bound in sorted(scale.items()):
        band_expr = band_expr.when(value <= float(upper_bound), number)
    return band_expr.otherwise(TOP_BAND)


def band_label(number: Column) -> Column:
    """Return the label for a band number."""
    return F.coalesce(
        *[F.when(number <= max_band, label) for label, max_band in LABELS.items()]
    )
