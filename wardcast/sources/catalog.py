"""Listing the warehouse's folders as external tables, with their comments, properties, partitions and buckets."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardcast.sources.tables import LOAD_COLUMN, Table


class Catalog:
    """A database in the Spark catalog, created on first use."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self._spark = spark
        self._database = database
        self._location = location
        self._declared: dict[str, str] = {}

    def qualify(self, name: str) -> str:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {_quote_literal(self._location)}"
        )
        return f"`{self._database}`.`{name}`"

    def declare(self, table: Table, location: str, num_buckets: int | None) -> str:
        """Register or refresh the external table at `location` and return its qualified name.

        An upserted table is registered as `<name>_changes`, with a `<name>` view of the latest row per key.
        """
        qualified_name = self.qualify(table.name)
        backing_table = (
            self.qualify(f"{table.name}_changes") if table.newest_by else qualified_name
        )
        partition_columns = [LOAD_COLUMN] * table.incremental + list(table.partition_by)
        if self._declared.get(qualified_name) != location:
            layout_sql = (
                f"PARTITIONED BY ({', '.join(partition_columns)})"
                if partition_columns
                else ""
            )
            if table.cluster_by:
                layout_sql += f" CLUSTERED BY ({table.cluster_by[0]}) SORTED BY ({', '.join(table.cluster_by)})"
                layout_sql += f" INTO {int(num_buckets)} BUCKETS"
            self.forget(backing_table)
            self._spark.sql(
                f"CREATE TABLE {backing_table} ({table.stored_columns}) USING parquet {layout_sql} "
                f"LOCATION {_quote_literal(location)} {_table_metadata_sql(table)}"
            )
            if table.newest_by:
                self._spark.sql(
                    f"CREATE OR REPLACE VIEW {qualified_name} {_table_metadata_sql(table)} AS {_latest_rows_sql(table, backing_table)}"
                )
            self._declared[qualified_name] = location
        if partition_columns:
            self._spark.catalog.recoverPartitions(backing_table)
        return qualified_name

    def forget(self, name: str) -> None:
        """Drop an external table if it exists. Reject other types, since dropping a managed table deletes its files."""
        if self._spark.catalog.tableExists(name):
            if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} already exists and doesn't belong to this warehouse"
                )
            self._spark.sql(f"DROP TABLE {name}")


def _table_metadata_sql(table: Table) -> str:
    properties = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in table.properties.items()
    )
    return f"COMMENT {_quote_literal(table.comment)}" + (
        f" TBLPROPERTIES ({properties})" if properties else ""
    )


def _latest_rows_sql(table: Table, changes_table: str) -> str:
    order_by = ", ".join(f"{column} DESC" for column in table.newest_by)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY {order_by})"
    )
    return f"SELECT {', '.join(table.schema.names)} FROM (SELECT *, {row_number} AS age FROM {changes_table}) WHERE age = 1"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
