"""Read and validate the CSV files that upstream systems deliver to the landing zone."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardcast.functions.csv import ends_in_quotes
from wardcast.operators.feed_files import (
    bind_fields,
    headers_of_lines,
    rejoin_quoted_lines,
    validate_lines,
)
from wardcast.session import checkpoint, held, task_count
from wardcast.sources.feeds import EXPECTED_COLUMNS, Feed
from wardcast.sources.folders import FileSystem

_ARRIVAL_COLUMNS = ("line_id", "landed_at")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Hadoop's default LocalFileSystem looks up a checksum sidecar for each file, which fails if the name contains ':'.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and the options for reading its files."""

    folder: str
    # Allow line breaks in quoted fields. If False, each line is a separate record.
    multiline: bool = True
    # Take arrival order from the files' `line_id` and `landed_at` columns, e.g. when an upstream system relays rows.
    stamped_lines: bool = True
    # One (`file_name`, `landed_at`) row per file. If omitted, `landed_at` defaults to the file's modification time.
    manifest: DataFrame | None = None
    # Approximate micro-batch size when processing a backlog, oldest files first.
    bytes_per_batch: int = 1 << 40

    def validate(self, spark: SparkSession) -> DataFrame:
        """Return `validate_files` findings for every non-empty file. Files matching no feed are listed but not read."""
        file_names = self._load(spark, spark.read.format("binaryFile"), "*").select(
            _file_name().alias("source_file")
        )
        lines = self._lines(spark, spark.read, f"{{{','.join(EXPECTED_COLUMNS)}}}*.csv")
        with self._records(lines) as records:
            return validate_lines(file_names, records, EXPECTED_COLUMNS)

    def stream_lines(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the lines of the feed's files, processing each file once regardless of its modification time."""
        # By default, Spark launches one listing task per file in a batch, which takes longer than reading the files.
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(_LISTING_PARALLELISM_KEY, task_count(spark))
        reader = spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=self.bytes_per_batch
        )
        return self._lines(spark, reader, f"{feed.file_prefix}*.csv")

    @contextmanager
    def unpack(
        self, batch_df: DataFrame, feed: Feed
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Split a micro-batch from `stream_lines` into file headers and raw rows, reading the files only once."""
        with self._records(batch_df) as lines:
            with held(
                self._dated(headers_of_lines(lines)).withColumn(
                    "feed", F.lit(feed.file_prefix)
                )
            ) as headers:
                yield headers, self._raw_rows(lines, headers, feed)

    def _lines(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        pattern: str,
    ) -> DataFrame:
        return self._load(
            spark, reader.format("text").option("lineSep", "\n"), pattern
        ).select(
            _file_name().alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        pattern: str,
    ) -> DataFrame:
        """Load matching top-level files via `pathGlobFilter`, since a glob in the path fails on names containing ':'."""
        fs = FileSystem(spark, self.folder)
        if not fs.exists(self.folder):
            raise FileNotFoundError(f"There is no landing folder {self.folder}")
        # Without `recursiveFileLookup`, one name with a glob character, like 'a [1].csv', makes Spark read all other
        # files in its batch twice. As a side effect, files in subdirectories are listed, but never opened.
        files = reader.load(
            self.folder,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **_NO_CHECKSUM_OPTIONS,
        )
        max_depth = len([segment for segment in fs.root.split("/") if segment]) + 1
        return files.filter(_has_at_most_parts(F.col("_metadata.file_path"), max_depth))

    @contextmanager
    def _records(self, lines: DataFrame) -> Iterator[DataFrame]:
        # Spark packs only a few files into each partition, however small they are. Coalesce to reduce task overhead
        # on each pass and avoid writing many small files.
        num_partitions = 2 * task_count(lines.sparkSession)
        # Numeric columns compress well in the cache, unlike a struct of them. Cache lines as binary to skip the
        # ineffective dictionary encoding that Spark would attempt on strings.
        compact_df = lines.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "line": F.col("line").cast("binary"),
            }
        )
        with held(compact_df.coalesce(num_partitions)) as cached_df:
            restored_columns = {
                "position": F.struct("split_start", "row"),
                "line": F.col("line").cast("string"),
            }
            indexed_df = cached_df.withColumns(restored_columns).drop(
                "split_start", "row"
            )
            has_multiline_records = (
                self.multiline
                and indexed_df.filter(ends_in_quotes(F.col("line"))).count()
            )
            yield (
                checkpoint(rejoin_quoted_lines(indexed_df))
                if has_multiline_records
                else indexed_df
            )

    def _dated(self, headers: DataFrame) -> DataFrame:
        if self.manifest is None:
            return headers
        manifest_df = self.manifest.select("file_name", "landed_at").toDF(
            "source_file", "listed_at"
        )
        joined_df = headers.join(manifest_df, "source_file", "left")
        return joined_df.withColumn(
            "landed_at", F.coalesce("listed_at", "landed_at")
        ).drop("listed_at")

    def _raw_rows(self, lines: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
        columns = feed.fields
        landed_at = F.col("landed_at")
        line_id = (
            _line_order_in_file(F.col("position"))
            if feed.holds_changes
            else F.lit(None)
        )
        if self.stamped_lines:
            columns = columns + _ARRIVAL_COLUMNS
            line_id = F.coalesce(F.col("fields.line_id").try_cast("bigint"), line_id)
            landed_at = F.coalesce(
                F.col("fields.landed_at").try_cast("timestamp"), landed_at
            )
        return bind_fields(lines, headers, columns).select(
            *[f"fields.{name}" for name in feed.fields],
            line_id.cast("bigint").alias("line_id"),
            "source_file",
            landed_at.alias("landed_at"),
        )


def _has_at_most_parts(uri: Column, max_parts: int) -> Column:
    """Check that a URI has at most `max_parts` segments, including the scheme. Avoids a regex as it runs per line."""
    suffix = F.substring_index(uri, "/", -max_parts)
    return (suffix == uri) | suffix.startswith("/")


def _line_order_in_file(position: Column) -> Column:
    """Build an ID that increases within a file from the split offset in KiB and the row index in the partition."""
    return F.shiftleft(F.shiftright(position["split_start"], 10), 31) + position[
        "row"
    ] % (1 << 31)


def _file_name() -> Column:
    # Spark percent-encodes file names but leaves '+' unescaped.
    encoded = F.col("_metadata.file_name")
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)
