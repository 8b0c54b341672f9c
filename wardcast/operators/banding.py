"""Map pollutant concentrations to air-quality bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.bands import (
    BREACH_BAND,
    PM25_SCALE,
    BandScale,
    band,
    band_label,
)

_MAX_SCALE_ROWS = 1000


def load_scales(band_scales: DataFrame, names: Sequence[str]) -> dict[str, BandScale]:
    """Collect the named scales to the driver, so that banding can use a literal expression instead of a join."""
    rows = band_scales.filter(F.col("scale_name").isin(*names)).take(
        _MAX_SCALE_ROWS + 1
    )
    if len(rows) > _MAX_SCALE_ROWS:
        raise ValueError(
            f"The scales {list(names)} have more than {_MAX_SCALE_ROWS} bands"
        )
    return {
        name: {row.band: row.upper_bound for row in rows if row.scale_name == name}
        for name in names
    }


def band_forecasts(forecasts: DataFrame, scale: BandScale = PM25_SCALE) -> DataFrame:
    """Add `daqi_band` and `daqi_label` columns derived from `yhat_pm25`."""
    banded = forecasts.withColumn("daqi_band", band(F.col("yhat_pm25"), scale))
    return banded.withColumn("daqi_label", band_label(F.col("daqi_band")))


def filter_breaches(banded: DataFrame, min_band: int = BREACH_BAND) -> DataFrame:
    """Return forecasts at or above the alert threshold `min_band`."""
    return banded.filter(F.col("daqi_band") >= min_band)


def with_overall_band(
    df: DataFrame, columns: Mapping[str, str], scales: Mapping[str, BandScale]
) -> DataFrame:
    """Add each pollutant's band, the maximum band with its label, and the dominant pollutant.

    `columns` maps pollutants to column names. Ties go to the pollutant listed first.
    """
    bands = {name: F.col(f"{name}_band") for name in columns}
    max_band = F.col("daqi_band")
    return (
        df.withColumns(
            {
                f"{name}_band": band(F.col(column), scales[name])
                for name, column in columns.items()
            }
        )
        .withColumn("daqi_band", F.array_max(F.array(*bands.values())))
        .withColumn("daqi_label", band_label(max_band))
        .withColumn(
            "driver",
            F.coalesce(
                *[
                    F.when(band_col == max_band, name)
                    for name, band_col in bands.items()
                ]
            ),
        )
    )


def compare_scales(
    forecasts: DataFrame, new_scale: BandScale, old_scale: BandScale = PM25_SCALE
) -> DataFrame:
    """Count forecasts and wards for each (old band, new band) transition under a revised scale."""
    yhat = F.col("yhat_pm25")
    was_breach = F.col("old_band") >= BREACH_BAND
    is_breach = F.col("new_band") >= BREACH_BAND
    change = (
        F.when(was_breach == is_breach, "same")
        .when(is_breach, "gained")
        .otherwise("lost")
    )
    return (
        forecasts.groupBy(
            band(yhat, old_scale).alias("old_band"),
            band(yhat, new_scale).alias("new_band"),
        )
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count_distinct("ward_id").alias("n_wards"),
        )
        .withColumn("breach_change", change)
    )
