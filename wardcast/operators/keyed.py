"""Deduplicate rows by key. Rows are reduced map-side first, so a hot key is shuffled only once per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, with any `extra_aggs` computed over all rows for that key."""
    return _select_row_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with any `extra_aggs` computed over all rows for that key."""
    return _select_row_per_key(F.max_by, df, keys, order_by, extra_aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Use for many sort columns, or explicit sort directions and null ordering.

    Spark plans the rank filter as a partial group limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def _select_row_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Aggregate each column separately rather than as one struct, so that unused columns are pruned at the scan.
    sort_key = F.struct(*order_by)
    column_aggs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*column_aggs, *extra_aggs)
