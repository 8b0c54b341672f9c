from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, stopped_at, collect_sorted
from wardcast.plans.maintenance import compact
from wardcast.session import new_scratch_path
from wardcast.sources.tables import Table
from wardcast.sources.warehouse import SchemaMismatchError, Warehouse

SNAPSHOT = Table(
    "snapshot", "It's a \\ comment.", "id string, n int", {"quality": "gold"}
)
LOG = replace(SNAPSHOT, name="log", incremental=True, key=("id",))
PARTITIONED = replace(LOG, name="partitioned", partition_by=("id",))
CURRENT = replace(LOG, name="current", newest_by=("n",))
CLUSTERED = replace(SNAPSHOT, name="clustered", cluster_by=("id", "n"))
ALL = (SNAPSHOT, LOG, PARTITIONED, CURRENT, CLUSTERED)

parametrize_tables = pytest.mark.parametrize("table", ALL, ids=lambda table: table.name)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SNAPSHOT.columns, values)


@parametrize_tables
def test_missing_table_is_created_empty_with_declared_schema(warehouse, table):
    df = warehouse.read(table)
    assert (df.dtypes, df.count()) == ([("id", "string"), ("n", "int")], 0)


@parametrize_tables
def test_replace_preserves_snapshot_for_existing_readers(warehouse, rows, table):
    previous_df = warehouse.replace(table, rows(("a", 1)))
    warehouse.replace(table, previous_df.withColumn("n", F.col("n") + 1))
    assert (collect_sorted(previous_df), collect_sorted(warehouse.read(table))) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(warehouse.superseded_folders(table)) == 1


@parametrize_tables
def test_catalog_table_exposes_rows_comment_and_properties(
    spark, tmp_path, rows, table
):
    warehouse = Warehouse(spark, str(tmp_path), f"listed_{table.name}")
    name = f"listed_{table.name}.{table.name}"
    warehouse.replace(table, rows(("old", 0)))
    warehouse.replace(table, rows(("a", 1)))
    if table.incremental:
        warehouse.append(table, rows(("a", 2)))
    assert collect_sorted(spark.sql(f"SELECT id, n FROM {name}")) == collect_sorted(
        warehouse.read(table)
    )
    assert spark.catalog.getTable(name).description == table.comment
    assert ("quality", "gold") in collect_sorted(
        spark.sql(f"SHOW TBLPROPERTIES {name}")
    )


def test_unrelated_table_with_same_name_is_not_overwritten(spark, tmp_path, rows):
    rows(("theirs", 1)).write.saveAsTable(SNAPSHOT.name)
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path), "default").replace(SNAPSHOT, rows())
    assert collect_sorted(spark.table(SNAPSHOT.name)) == [("theirs", 1)]


def test_bucket_pruning_applies_after_shuffle_partitions_change(spark, warehouse, rows):
    warehouse.replace(CLUSTERED, rows(*[(str(n), n) for n in range(50)]))
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 97)
    single_key_df = (
        Warehouse(new_session, warehouse.root)
        .read(CLUSTERED)
        .filter("id = '7'")
        .groupBy("id")
        .sum()
    )
    assert collect_sorted(single_key_df) == [("7", 7)]
    assert (
        "SelectedBucketsCount: 1 out of"
        in single_key_df._jdf.queryExecution().executedPlan().toString()
    )


def test_append_is_idempotent_per_load_name(warehouse, rows):
    appended = [
        collect_sorted(warehouse.append(LOG, rows(("a", 1)), load_name))
        for load_name in ("monday", "monday", "tuesday", None)
    ]
    assert appended == [[("a", 1)], [], [("a", 1)], [("a", 1)]]
    assert warehouse.read(LOG).count() == 3


def test_partition_values_round_trip(warehouse, rows):
    values = [(text, 1) for text in (None, " ", "007", "A", "a", "a/b=c%20é")]
    warehouse.append(PARTITIONED, rows())
    warehouse.append(PARTITIONED, rows(*values))
    assert collect_sorted(warehouse.read(PARTITIONED)) == values


def test_replace_applies_new_partition_columns(warehouse, rows):
    warehouse.append(replace(PARTITIONED, partition_by=()), rows(("a", 1)))
    warehouse.replace(PARTITIONED, warehouse.read(PARTITIONED))
    warehouse.append(PARTITIONED, rows(("b", 2)))
    assert collect_sorted(warehouse.read(PARTITIONED)) == [("a", 1), ("b", 2)]


def test_only_missing_keys_are_inserted(warehouse, rows):
    warehouse.replace(LOG, rows(("a", 1), ("a", 2)))
    source_df = rows(("a", 3), ("b", 4), ("b", 4))
    assert collect_sorted(warehouse.insert_missing(LOG, source_df)) == [("b", 4)]
    assert collect_sorted(warehouse.insert_missing(LOG, source_df)) == []
    assert collect_sorted(warehouse.read(LOG)) == [("a", 1), ("a", 2), ("b", 4)]


def test_upserts_are_order_independent_and_preserved_by_compaction(warehouse, rows):
    newer_df = rows(("a", 5), (None, 2))
    older_df = rows(("a", 1), ("b", 1), (None, 1))
    for batch_df in (newer_df, older_df, newer_df):
        warehouse.append(CURRENT, batch_df)
    assert (
        collect_sorted(warehouse.read(CURRENT))
        == collect_sorted(compact(warehouse, CURRENT))
        == [(None, 2), ("a", 5), ("b", 1)]
    )


def test_compact_rejects_streamable_table(warehouse):
    with pytest.raises(ValueError, match="supersedes no rows"):
        compact(warehouse, LOG)


def test_job_removes_only_its_own_old_versions(spark, warehouse, rows):
    Warehouse(spark, warehouse.root).replace(SNAPSHOT, rows(("found", 0)))
    for n in range(5):
        warehouse.replace(SNAPSHOT, rows(("own", n)))
    assert [
        folder.rpartition("/")[2] for folder in warehouse.superseded_folders(SNAPSHOT)
    ] == ["v1", "v5"]
    assert collect_sorted(warehouse.read(SNAPSHOT)) == [("own", 4)]


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, rows, write):
    warehouse.replace(LOG, rows(("a", 1)))
    partitioned_df = spark.range(0, 8, numPartitions=8)
    failing_df = partitioned_df.selectExpr(
        "'b' AS id", "INT(IF(id = 7, raise_error('lost'), id)) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        write(warehouse, LOG, failing_df)
    with stopped_at(LOG, after_write=False):
        write(warehouse, LOG, rows(("b", 2)))
    warehouse.append(LOG, rows(("c", 3)))
    assert collect_sorted(warehouse.read(LOG)) == [("a", 1), ("c", 3)]


@pytest.mark.parametrize(
    "columns", ["id string", "id string, n bigint", "id string, n int, extra int"]
)
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    with pytest.raises(SchemaMismatchError):
        warehouse.append(LOG, make_df(spark, columns, []))


def test_append_requires_incremental_table_and_valid_load_name(warehouse, rows):
    with pytest.raises(ValueError, match="only be replaced"):
        warehouse.append(SNAPSHOT, rows())
    with pytest.raises(ValueError, match="load name"):
        warehouse.append(LOG, rows(), "../elsewhere")


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "any")


def test_scratch_path_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "any"
    ).startswith(str(tmp_path))
