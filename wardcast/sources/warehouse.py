"""Parquet tables under one root directory, written atomically so that jobs can be safely interrupted and restarted.

Every write goes to a hidden staging directory and is committed by renaming it:

    <root>/<table>/v<n>/            one version; `replace` adds the next, and the highest is current
    <root>/<table>/v<n>/load=<id>/  one `append` to an incremental table

Readers therefore never see partial writes. Like streaming checkpoints, this requires a file system with atomic renames
and a single writer per table. A job only cleans up superseded versions that it wrote itself, never pre-existing ones:
`superseded_folders` lists those for the warehouse administrator.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import logging
import re
import threading
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.operators.keyed import last_per_key
from wardcast.session import task_count
from wardcast.sources.catalog import Catalog
from wardcast.sources.folders import FileSystem
from wardcast.sources.tables import LOAD_COLUMN, Table

_log = logging.getLogger(__name__)

_METADATA_FILE = "_table.json"
_UNNAMED = "unnamed"
# Retain the current version, plus the previous one for in-flight reads.
RETAINED_VERSIONS = 2


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the target table's schema."""


class Warehouse:
    """Reads and writes the tables under `root`. If `database` is set, also registers them in the SQL catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self._folders = FileSystem(spark, root)
        self.root = self._folders.root
        # Spark stores bucketing metadata in the catalog, so bucketed tables need a database even if none is given.
        internal_database = (
            f"wardcast_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        self._catalog = Catalog(
            spark, database or internal_database, f"{self.root}/_catalog"
        )
        self._lists_all_tables = database is not None
        self._lock = threading.RLock()
        self._own_versions: dict[str, list[str]] = defaultdict(list)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def ensure(self, table: Table) -> str:
        """Create an empty table with the declared schema if none exists, and return the current version's path."""
        with self._lock:
            versions = self._versions(table.name)
            return (
                self._folder(table.name, versions[-1])
                if versions
                else self._add_version(table, None)
            )

    def describe(self, table: Table) -> dict:
        """Return the table's stored metadata: comment, properties, schema, layout and origin."""
        return json.loads(
            self._folders.read_text(f"{self.ensure(table)}/{_METADATA_FILE}")
        )

    def announce(self, table: Table) -> None:
        """Show the table as it is now to SQL users, if the warehouse has a `database`. Every write does so."""
        if self._lists_all_tables:
            self._declare(table)

    def superseded_folders(self, table: Table | None = None) -> list[str]:
        """List old version paths for one or all tables. An administrator may delete them once no job reads them."""
        names = [table.name] if table else sorted(self._folders.names(self.root))
        return [
            self._folder(name, version)
            for name in names
            for version in self._versions(name)[:-1]
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version. For upsert tables, return the latest row per key."""
        if table.cluster_by:
            return table.project(self.spark.table(self._declare(table)))
        df = self._scan(table, self.ensure(table))
        return (
            table.project(last_per_key(df, table.key, table.newest_by))
            if table.newest_by
            else df
        )

    def loads(self, table: Table) -> list[str]:
        """List the load names of an incremental table, one per append."""
        prefix = f"{LOAD_COLUMN}="
        names = self._folders.names(self.ensure(table))
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read_load(self, table: Table, load: str) -> DataFrame:
        """Read the rows appended by one of the table's `loads`."""
        return self._scan(table, f"{self.ensure(table)}/{LOAD_COLUMN}={load}")

    def read_stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream."""
        if not table.incremental or table.newest_by:
            raise ValueError(f"{table.name} is not append-only")
        # Partition discovery puts partition columns last, so a stream started on an empty table must use that order.
        schema = StructType.fromDDL(table.stored_columns)
        partition_cols = [LOAD_COLUMN, *table.partition_by]
        fields = [field for field in schema if field.name not in partition_cols] + [
            schema[c] for c in partition_cols
        ]
        return table.project(
            self.spark.readStream.schema(StructType(fields)).parquet(self.ensure(table))
        )

    def stamp(self, *tables: Table) -> str:
        """Return a fingerprint that changes on any write to `tables`. Uses directory listings and runs no Spark job."""
        listings = [
            (path, sorted(self._folders.names(path)))
            for path in map(self.ensure, tables)
        ]
        return hashlib.sha256(json.dumps(listings).encode()).hexdigest()

    def replace(
        self, table: Table, df: DataFrame, origin: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. `df` may be derived from the table itself.

        `origin` identifies the source data. It is committed atomically with the rows and returned by `describe`.
        """
        self._add_version(table, df, origin)
        return self.read(table)

    def append(self, table: Table, df: DataFrame, load: str | None = None) -> DataFrame:
        """Append `df` and return the newly stored rows. Idempotent for a given `load` name."""
        if not table.incremental:
            raise ValueError(f"{table.name} can only be replaced")
        if load is not None and (
            not re.fullmatch(r"[\w.-]+", load) or load.startswith(_UNNAMED)
        ):
            raise ValueError(
                f"{load!r} is no load name: use letters, digits, '_', '.' and '-', but not {_UNNAMED!r}"
            )
        target_path = f"{self.ensure(table)}/{LOAD_COLUMN}={load or f'{_UNNAMED}-{uuid.uuid4().hex}'}"
        if self._folders.exists(target_path):
            return table.project(df).limit(0)
        staging_path = self._draft_folder(table)
        self._write(
            table,
            df,
            staging_path,
            self.describe(table)["buckets"] if table.cluster_by else None,
        )
        self._publish(table, staging_path, target_path)
        return self._scan(table, target_path)

    def insert_missing(
        self, table: Table, df: DataFrame, target_filter: Column | None = None
    ) -> DataFrame:
        """Insert one row per key not already in the table and return the inserted rows. Existing rows are unchanged.

        Pass `target_filter` to prune the table scan. It must match every existing row that could share a key with `df`.
        """
        key_cols = list(table.key)
        target_df = self.read(table)
        keys_df = (
            (target_df if target_filter is None else target_df.filter(target_filter))
            .select(key_cols)
            .distinct()
        )
        return self.append(
            table, df.join(keys_df, key_cols, "left_anti").dropDuplicates(key_cols)
        )

    def _versions(self, table_name: str) -> list[int]:
        names = self._folders.names(f"{self.root}/{table_name}")
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _folder(self, table_name: str, version: int) -> str:
        return f"{self.root}/{table_name}/v{version}"

    def _draft_folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}/_drafts/{uuid.uuid4().hex}"

    def _scan(self, table: Table, path: str) -> DataFrame:
        return table.project(self.spark.read.schema(table.columns).parquet(path))

    def _add_version(
        self, table: Table, df: DataFrame | None, origin: str | None = None
    ) -> str:
        staging_path = self._draft_folder(table)
        n_buckets = task_count(self.spark) if table.cluster_by else None
        if df is not None:
            self._write(
                table,
                df,
                (
                    f"{staging_path}/{LOAD_COLUMN}={_UNNAMED}"
                    if table.incremental
                    else staging_path
                ),
                n_buckets,
            )
        metadata = {
            "comment": table.comment,
            "properties": dict(table.properties),
            "schema": table.schema.jsonValue(),
            "buckets": n_buckets,
            "incremental": table.incremental,
            "origin": origin,
        }
        self._folders.write_text(
            f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        target_path = self._folder(
            table.name, max(self._versions(table.name), default=0) + 1
        )
        self._publish(table, staging_path, target_path)
        own_versions = self._own_versions[table.name]
        own_versions.append(target_path)
        if len(own_versions) > RETAINED_VERSIONS:
            self._folders.withdraw(own_versions.pop(0))
        return target_path

    def _write(
        self, table: Table, df: DataFrame, path: str, n_buckets: int | None = None
    ) -> None:
        expected_dtypes = sorted(
            (field.name, field.dataType.simpleString()) for field in table.schema
        )
        if sorted(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"{table.name} takes {expected_dtypes}, but the rows have {sorted(df.dtypes)}"
            )
        df = table.project(df)
        if n_buckets:
            bucket_col = table.cluster_by[0]
            staging_table = self._catalog.qualify(f"draft_{uuid.uuid4().hex}")
            writer = (
                df.repartition(n_buckets, bucket_col)
                .write.bucketBy(n_buckets, bucket_col)
                .sortBy(*table.cluster_by)
            )
            writer.saveAsTable(staging_table, format="parquet", path=path)
            self._catalog.forget(staging_table)
        elif table.partition_by:
            # Rebalance to avoid writing one file per task per partition. Large partitions are still split.
            df.hint("rebalance", *table.partition_by).write.parquet(
                path, partitionBy=list(table.partition_by)
            )
        else:
            df.write.parquet(path)

    def _publish(self, table: Table, staging_path: str, target_path: str) -> None:
        self._folders.publish(staging_path, target_path)
        _log.info("Published %s", target_path)
        self.announce(table)

    def _declare(self, table: Table) -> str:
        with self._lock:
            metadata = self.describe(table)
            if table.cluster_by and not metadata.get("incremental"):
                # Versions written before the table became incremental have no load partitions.
                table = dataclasses.replace(table, incremental=False)
            return self._catalog.declare(table, self.ensure(table), metadata["buckets"])
