"""Check that skew-aware operators match their plain Spark equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    read_with_shuffle_loss,
    count_input_and_shuffle_rows,
    collect_sorted,
    parse_utc,
)
from wardcast.operators import dashboard, skew
from wardcast.operators.keyed import top_n_per_key
from wardcast.queries import AS_OF
from wardcast.queries.directory import QUERIES
from wardcast.sources import tables
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.deliveries import stream_ward_deliveries


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def big(spark):
    """Return a session that simulates large tables by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def hot(big):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 > 0, F.col("id") % 500)
    return big.range(0, 60_000, numPartitions=16).select(
        "id", key.alias("key"), F.xxhash64("id").alias("value")
    )


def max_partition_fraction(df: DataFrame) -> float:
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key_with_identical_rows(hot, how):
    df = hot.select("key")
    lookup_df = (
        df.groupBy("key")
        .count()
        .filter(F.isnull("key") | ((F.col("key") < 400) == (how != "left_anti")))
    )
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert (
        max_partition_fraction(joined_df)
        < 0.2
        < 0.33
        < max_partition_fraction(unsalted_df)
    )
    assert_same_rows(joined_df, unsalted_df)


@pytest.mark.parametrize("flipped", [False, True])
def test_many_to_many_join_distributes_hot_keys_on_either_side(big, hot, flipped):
    other_df = big.range(0, 20_500, numPartitions=16).selectExpr(
        "IF(id < 500, id, 777) AS key", "id AS other"
    )
    sides = [hot.union(big.sql("SELECT -1, 777, 0")), other_df][:: -1 if flipped else 1]
    joined_df = skew.many_to_many_join(*sides, ["key"])
    assert max_partition_fraction(joined_df) < 0.2
    assert_same_rows(joined_df, sides[0].join(sides[1], "key"))


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct", "identical"])
def test_joins_distribute_hot_key_from_single_input_partition(big, value):
    def make_skewed_df(size: int, column: str) -> DataFrame:
        first_partition_df = big.range(0, 4 * size, numPartitions=4).filter(
            F.col("id") < size
        )
        return first_partition_df.selectExpr(
            "INT(id < 0) AS key", f"{value} AS {column}"
        )

    big.conf.set("spark.sql.shuffle.partitions", 32)
    many_to_many_df = skew.many_to_many_join(
        make_skewed_df(3000, "a"), make_skewed_df(3000, "b"), ["key"]
    )
    lookup_join_df = skew.lookup_join(
        make_skewed_df(30_000, "a"), make_skewed_df(1, "b"), ["key"]
    )
    for joined_df, expected_count in (
        (many_to_many_df, 9_000_000),
        (lookup_join_df, 30_000),
    ):
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == expected_count and max(sizes) < 0.2 * expected_count


@pytest.mark.parametrize("limit", [1000, 10])
def test_size_aware_lookup_join_broadcasts_only_within_row_limit(
    hot, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    lookup_df = hot.groupBy("key").count()
    joined_df = skew.size_aware_lookup_join(hot, lookup_df, ["key"], "left")
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == (limit == 1000)
    assert_same_rows(joined_df, hot.join(lookup_df, "key", "left"))


def test_salt_grid_limits_replication_of_larger_side():
    assert skew._salt_grid_shape(3000, 300_000, tasks=32) == (1, 128)
    assert skew._salt_grid_shape(300_000, 3000, tasks=32) == (128, 1)
    assert skew._salt_grid_shape(3000, 300_000, tasks=20_000)[0] < 30
    assert skew._salt_grid_shape(1000, 1, tasks=20_000) == (4, 1)


def test_prefilter_keeps_all_matches_without_shuffling_input(big, hot, monkeypatch):
    keys_df = big.range(0, 3000, 3).selectExpr("id")
    filtered_df = skew.prefilter_by_keys(hot, keys_df, ["id"])
    assert_same_rows(filtered_df, hot.join(keys_df, "id"))
    assert set(
        re.findall(r"Exchange hashpartitioning\((\w+?)#", get_final_plan(filtered_df))
    ) == {"_groupingexpression"}
    monkeypatch.setattr(skew, "_FILTER_WORDS", 64)
    assert (
        skew.prefilter_by_keys(hot, keys_df, ["id"]).join(keys_df, "id").count() == 1000
    )


def test_salted_rows_are_not_lost_or_duplicated_on_shuffle_recomputation(hot):
    shuffled_df = hot.repartition("value")
    lookup_df = hot.groupBy("key").count()
    joined_df = skew.lookup_join(shuffled_df, lookup_df, ["key"], "left")
    assert read_with_shuffle_loss(joined_df) == Counter(
        hot.join(lookup_df, "key", "left").collect()
    )


def test_row_numbers_are_stable_on_shuffle_recomputation(hot):
    numbered_df = skew.with_row_number(hot.repartition("value"), "number").repartition(
        "number"
    )
    rows = list(read_with_shuffle_loss(numbered_df).elements())
    assert (
        sorted(row.id for row in rows)
        == sorted(row.number - 1 for row in rows)
        == list(range(60_000))
    )


@pytest.mark.parametrize("even_blocks", [False, True])
def test_preceding_aggregates_match_per_key_window(hot, even_blocks):
    id_blocks_df = hot.selectExpr("*", "id DIV 700 AS block")
    df = (
        skew.with_range_buckets(hot, ["key", "id"], "block")
        if even_blocks
        else id_blocks_df
    )
    mostly_null = F.when(F.col("id") % 999 == 0, F.col("id"))
    aggregates = {
        "n": (F.sum, F.lit(1)),
        "lowest": (F.min, F.col("value")),
        "rare": (F.max, mostly_null),
    }
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            name: agg(value).over(preceding_window)
            for name, (agg, value) in aggregates.items()
        }
    )
    assert_same_rows(
        skew.with_preceding_aggregates(df, ["key"], ["id"], F.col("block"), aggregates),
        expected_df,
    )
    assert df.groupBy("key", "block").count().agg(F.max("count")).first()[0] < 6000


def test_row_numbers_are_consecutive_with_empty_partitions(hot):
    numbered_df = skew.with_row_number(hot.repartition(16, F.col("id") % 5), "number")
    assert "Exchange" not in get_final_plan(numbered_df)
    assert collect_sorted(numbered_df, "number") == [
        (number,) for number in range(1, 60_001)
    ]
    assert_same_rows(numbered_df.drop("number"), hot)


def test_top_n_per_key_applies_partial_limit_before_shuffle(hot):
    plan = get_final_plan(top_n_per_key(hot, ["key"], [F.desc("id")]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_as_of_join_matches_latest_change_at_or_before_event_time(spark):
    noon = parse_utc("2026-01-01 12:00")
    epsilon = timedelta(microseconds=1)
    changes_df = make_df(
        spark,
        "key string, at timestamp, line int",
        [("a", noon, 2), ("a", noon, 1), (None, noon, 3)],
    )
    events = [
        ("a", noon - epsilon),
        ("a", noon),
        ("a", noon + timedelta(400)),
        ("b", noon),
        (None, noon),
    ]
    events_df = make_df(
        spark,
        "id int, key string, time timestamp",
        [(n, *event) for n, event in enumerate(events)],
    )
    joined_df = skew.as_of_join(
        events_df, changes_df, "key", "time", ["at", "line"], "change"
    )
    assert [
        line for _, line in collect_sorted(joined_df.select("id", "change.line"))
    ] == [None, 2, 2, None, None]


def test_dashboard_counts_ten_billion_pairs_without_materializing_join(big):
    def replicate_row(table, row):
        return make_df(big, table.columns, [row]).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        )

    receipts_df = replicate_row(
        tables.DELIVERY_AUDIT,
        {"audit_id": "a", "alert_key": "k", "delivery_ts": AS_OF, "latency_ms": 7},
    )
    ledger_df = replicate_row(
        tables.ALERT_LEDGER,
        {"alert_key": "k", "ward_id": "W", "resident_id": "R", "daqi_band": 4},
    )
    assert collect_sorted(dashboard.delivery_kpis(receipts_df, ledger_df, AS_OF)) == [
        (10**10, 1, 1, 7, 0)
    ]
    assert collect_sorted(dashboard.alerts_by_ward(receipts_df, ledger_df)) == [
        ("W", 10**10, 1, 4)
    ]
    assert dashboard.message_feed(receipts_df, ledger_df).count() == 12


def test_audit_log_finds_latest_deliveries_among_many_unmatched_receipts(spark):
    rows = [
        {"audit_id": f"a{n}", "alert_key": f"k{n}", "delivery_ts": AS_OF - timedelta(n)}
        for n in range(100)
    ]
    receipts_df = make_df(spark, tables.DELIVERY_AUDIT.columns, rows)
    ledger_df = make_df(
        spark,
        tables.ALERT_LEDGER.columns,
        [{"alert_key": f"k{n}", "daqi_band": n} for n in (1, 90, 95)],
    )
    assert [
        row.daqi_band
        for row in dashboard.audit_log(receipts_df, ledger_df, count=2).collect()
    ] == [1, 90]


def test_filters_and_projections_are_pushed_down(big, exports):
    kpis_plan = get_final_plan(QUERIES["delivery_kpis"](big, exports["sample"]))
    assert "GreaterThanOrEqual(delivery_ts" in kpis_plan
    assert (
        "ReadSchema: struct<alert_key:string,resident_id:string,ward_id:string>"
        in kpis_plan
    )
    gaps_plan = get_final_plan(QUERIES["series_gaps"](big, exports["sample"]))
    assert set(re.findall("ReadSchema: (.*)", gaps_plan)) == {
        "struct<ward_id:string,reading_date:string>"
    }


def test_micro_batch_shuffle_size_does_not_grow_with_history(big, tmp_path):
    receipts_df = big.range(100).selectExpr(
        "STRING(id) AS audit_id", "STRING(id) AS alert_key"
    )
    receipts_df.write.parquet(str(tmp_path / "receipts"))
    (tmp_path / "alerts").mkdir()
    streams = [
        big.readStream.schema(table.columns).parquet(str(tmp_path / name))
        for table, name in (
            (tables.DELIVERY_AUDIT, "receipts"),
            (tables.ALERT_LEDGER, "alerts"),
        )
    ]

    def count_shuffled_rows(history_size: int) -> int:
        warehouse = Warehouse(big, str(tmp_path / str(history_size)))
        unmatched_alerts = [
            {"alert_key": str(key), "is_receipt": False} for key in range(history_size)
        ]
        warehouse.append(
            tables.PAIRING_HISTORY,
            make_df(big, tables.PAIRING_HISTORY.columns, unmatched_alerts),
        )
        _, shuffled_count = count_input_and_shuffle_rows(
            big, lambda: stream_ward_deliveries(warehouse, *streams).awaitTermination()
        )
        assert warehouse.read(tables.WARD_DELIVERIES).count() == 100
        return shuffled_count

    assert count_shuffled_rows(50_000) <= count_shuffled_rows(5000) + 10 < 1000
