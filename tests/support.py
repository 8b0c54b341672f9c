"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.sources.folders import FileSystem
from wardcast.sources.tables import Table

FIRST_DAY = date(2025, 1, 1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_daily_series(
    spark: SparkSession, values_by_ward: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Create one contiguous daily series per ward, each starting on `FIRST_DAY`."""
    rows = [
        (ward_id, FIRST_DAY + timedelta(day), y)
        for ward_id, ys in values_by_ward.items()
        for day, y in enumerate(ys)
    ]
    return make_df(spark, "ward_id string, ds date, y double", rows)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to each value and return the results as a list."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_sort_key,
    )


def run_sql(folder: str, sql: str, **more_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB on the tables of an export."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in more_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


@contextmanager
def prefetched(calls: Mapping[object, Callable]) -> Iterator[dict[object, Future]]:
    """Submit small Spark jobs concurrently, since running them sequentially would leave most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {key: pool.submit(call) for key, call in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_at(table: Table, after_write: bool) -> Iterator[None]:
    """Inject a failure just before or just after a job publishes rows to `table`, and assert that it is raised."""
    original_publish = FileSystem.publish

    def publish_with_failure(
        fs: FileSystem, staging_path: str, target_path: str
    ) -> None:
        should_fail = f"/{table.name}/" in target_path and fs.names(staging_path) != [
            "_table.json"
        ]
        if after_write or not should_fail:
            original_publish(fs, staging_path, target_path)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(FileSystem, "publish", publish_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def count_input_and_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run an action and return its input and shuffle write record counts, summed across stages."""
    sc = spark.sparkContext

    def probe_stage_id() -> int:
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = probe_stage_id() + 1
    action()
    stage_ids = range(first_stage_id, probe_stage_id())
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def read_with_shuffle_loss(df: DataFrame) -> Counter:
    """Read half the partitions, unregister all shuffle output to simulate executor loss, then read the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(rdd, iter, partition_ids[::2])
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    shuffle_ids = map_output_tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        status = map_output_tracker.shuffleStatuses().get(shuffle_ids.next())
        if status.isDefined():
            status.get().removeOutputsOnHost(
                sc._jsc.sc().env().blockManager().blockManagerId().host()
            )
            assert status.get().numAvailableMapOutputs() == 0
    return Counter(rows_before_loss + sc.runJob(rdd, iter, partition_ids[1::2]))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (
        1,
        tuple(map(_sort_key, value)) if isinstance(value, list | tuple) else value,
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return a == b
