"""Skew-resistant joins and window aggregates for data where one key holds a large share of the rows.

Adaptive query execution (AQE) is not enough here. It can't split a window partition or a join that reuses an
aggregate's partitioning, and it misses skew caused by identical rows because they compress so well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardcast.operators.keyed import last_per_key
from wardcast.session import checkpoint, run_concurrently, task_count

# An aggregate function that can merge its own partial results, such as F.sum or F.max, and its input column.
CumulativeAggregate = tuple[Callable[[Column], Column], Column]
# Maps the hash of each hot key to its (left, right) salt bucket counts.
SaltGrids = Mapping[int, tuple[int, int]]

# Salt the largest keys that reach about this many rows. Keys beyond the MAX_HOT_KEYS cap each hold under 1% of the rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100
_SAMPLE_SHARE = 0.005
# Minimum joined rows per salt grid cell of a hot key. Several cells per task even out hash collisions.
_CELL_ROWS = 250
_CELLS_PER_TASK = 4
_FILTER_WORDS = 1 << 22
MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting hot keys to distribute them across tasks.

    Detecting hot keys requires a scan of the key columns. If `rows` is expensive to compute, pass its upstream
    table as `source` to scan that instead. Falls back to a plain join if there are no hot keys.
    """
    hot_key_counts = _estimate_hot_keys(
        rows if source is None else source, keys, HOT_KEY_ROWS
    )
    tasks = task_count(rows.sparkSession)
    return _salted_join(
        rows,
        lookup,
        keys,
        how,
        {
            key: (_salt_bucket_count(count, tasks), 1)
            for key, count in hot_key_counts.items()
        },
    )


def size_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count `lookup` and use a broadcast join if it is small, otherwise fall back to `lookup_join`.

    Intended for wide `rows` and a narrow `lookup`. AQE would also broadcast, but only after needlessly shuffling `rows`.
    """
    lookup = checkpoint(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with salting for hot keys on either side. Each left salt bucket of a key joins to every right bucket."""
    # Row counts from the two sides multiply, so use a lower hot key threshold.
    sampling_jobs = [
        partial(_estimate_hot_keys, side, keys, HOT_KEY_ROWS // 10)
        for side in (left, right)
    ]
    (hot_left, hot_right), tasks = run_concurrently(
        left.sparkSession, sampling_jobs
    ), task_count(left.sparkSession)
    salt_grids = {
        key: _salt_grid_shape(hot_left.get(key, 1), hot_right.get(key, 1), tasks)
        for key in hot_left | hot_right
    }
    return _salted_join(left, right, keys, "inner", salt_grids)


def prefilter_by_keys(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `build_side` with a Bloom filter. The result may include false positives.

    `rows` is not shuffled, so use this before a join to avoid shuffling a large history table. The filter holds at most
    `_FILTER_WORDS` longs regardless of key count. The false positive rate is 1% at 20 million keys and rises beyond that.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    # No mask is needed: a shift uses only the lowest six bits of the shift amount.
    shifts = [
        F.shiftrightunsigned(key_hash, offset).cast("int") for offset in (40, 46, 52)
    ]
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word"
    )
    return probed.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    aggregates: Mapping[str, CumulativeAggregate],
) -> DataFrame:
    """Add cumulative aggregates over all preceding rows of the same key. The first row of each key gets null.

    `block` subpartitions each key to avoid sorting it in a single task, and must be non-decreasing along `order_by`.
    Each block is scanned independently, seeded with an extra row holding the aggregates of all preceding blocks.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(F.col(name)).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }

    inputs = rows.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )
    block_totals = inputs.groupBy(*keys, "_block").agg(
        *[agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in aggregates.items()]
    )
    seed_rows = block_totals.withColumns(
        aggregate_preceding(Window.partitionBy(*keys).orderBy("_block"))
    )
    return (
        inputs.withColumn("_is_row", F.lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
            )
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_range_buckets(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Assign rows to roughly equal range buckets along `order_by`, for data with no column that bounds block size.

    Range boundaries are sampled, so the result is checkpointed to keep the assignments stable.
    """
    partitioned = rows.repartitionByRange(task_count(rows.sparkSession), *order_by)
    return checkpoint(partitioned.withColumn(name, F.spark_partition_id()))


def with_row_number(rows: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, in arbitrary order and without shuffling `rows`.

    IDs are generated per partition and checkpointed to keep them stable. One count per partition is collected for offsets.
    """
    indexed = checkpoint(
        rows.withColumns(
            {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_task").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1]["_task"] + 1 if partition_stats else 0, np.int64
    )
    next_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    return indexed.withColumn(name, F.col("_id") + F.get(F.lit(offsets), "_task")).drop(
        "_task", "_id"
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    change_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each event to the latest change for its key at or before the event time, as a struct (null if unmatched).

    `change_order` is the change timestamp column followed by tie-breakers. Both sides are first deduplicated by key and
    timestamp and unioned into one timeline, which avoids a per-key Cartesian product of events and changes.
    """
    change_time, *tie_breakers = change_order
    fields = [column for column in changes.columns if column != key]
    deduplicated_changes = last_per_key(
        changes, [key, change_time], tie_breakers
    ).select(
        key,
        F.col(change_time).alias(event_time),
        F.struct(F.col(change_time), F.struct(*fields).alias("row")).alias("_change"),
    )
    timeline = deduplicated_changes.unionByName(
        events.select(key, event_time).distinct(), allowMissingColumns=True
    )
    is_event = F.col("_change").isNull()
    hour_bucket = F.floor(F.unix_seconds(event_time) / 3600)
    forward_filled = with_preceding_aggregates(
        timeline,
        [key],
        [event_time, is_event],
        hour_bucket,
        {"_latest": (F.max, F.col("_change"))},
    )
    lookup = forward_filled.filter(is_event).select(
        key, event_time, F.col("_latest.row").alias(name)
    )
    return lookup_join(events, lookup, [key, event_time], "left")


def _estimate_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> dict[int, float]:
    """Estimate row counts of the largest keys, by key hash. Sampling affects only partitioning, never the join result."""
    sample_counts = (
        rows.select(*keys)
        .sample(_SAMPLE_SHARE, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= min_rows * _SAMPLE_SHARE).orderBy(
        F.desc("count")
    )
    return {key: count / _SAMPLE_SHARE for key, count in hot_keys.take(MAX_HOT_KEYS)}


def _salt_bucket_count(joined_rows: float, tasks: int) -> int:
    return min(_CELLS_PER_TASK * tasks, math.ceil(joined_rows / _CELL_ROWS))


def _salt_grid_shape(
    left_rows: float, right_rows: float, tasks: int
) -> tuple[int, int]:
    """Return the (left, right) salt bucket counts for a hot key.

    Each side is replicated once per bucket of the other, which is cheapest when all buckets are the same size.
    """
    num_cells = _salt_bucket_count(left_rows * right_rows, tasks)
    smaller, larger = sorted([left_rows, right_rows])
    small_side_buckets = max(1, math.isqrt(int(num_cells * smaller / larger)))
    return (
        (small_side_buckets, num_cells // small_side_buckets)
        if left_rows < right_rows
        else (num_cells // small_side_buckets, small_side_buckets)
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_grids: SaltGrids,
) -> DataFrame:
    if not salt_grids:
        return left.join(right, list(keys), how)

    def get_bucket_count(side: int) -> Column | None:
        counts = np.array([grid[side] for grid in salt_grids.values()], np.int32)
        counts_by_hash = F.map_from_arrays(
            F.lit(np.fromiter(salt_grids, np.int64)), F.lit(counts)
        )
        return (
            F.coalesce(counts_by_hash[F.xxhash64(*keys)], F.lit(1))
            if counts.max() > 1
            else None
        )

    left_buckets = get_bucket_count(0)
    right_buckets = get_bucket_count(1)
    left = _replicate_per_salt(
        _with_round_robin_salt(left, "_left_part", left_buckets),
        "_right_part",
        right_buckets,
    )
    right = _replicate_per_salt(
        _with_round_robin_salt(right, "_right_part", right_buckets),
        "_left_part",
        left_buckets,
    )
    return left.join(right, [*keys, "_left_part", "_right_part"], how).drop(
        "_left_part", "_right_part"
    )


def _with_round_robin_salt(
    rows: DataFrame, name: str, num_buckets: Column | None
) -> DataFrame:
    """Assign salts round-robin within each partition, which distributes even adjacent identical rows.

    As in Spark's round-robin partitioning, rows are sorted first so that a retried task assigns the same salts.
    """
    if num_buckets is None:
        return rows.withColumn(name, F.lit(0))
    row_hash = F.xxhash64(
        *[
            F.to_json(column) if "map<" in dtype else column
            for column, dtype in rows.dtypes
        ]
    )
    position = F.monotonically_increasing_id() + F.spark_partition_id()
    return rows.sortWithinPartitions(F.when(num_buckets > 1, row_hash)).withColumn(
        name, (position % num_buckets).cast("int")
    )


def _replicate_per_salt(
    rows: DataFrame, name: str, num_buckets: Column | None
) -> DataFrame:
    return rows.withColumn(
        name,
        (
            F.lit(0)
            if num_buckets is None
            else F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
    )
