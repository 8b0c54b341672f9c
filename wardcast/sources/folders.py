"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`. An instance can delete only directories it published."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self.root: str = self._files.makeQualified(self._path(root)).toString()
        self._published: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def create(self, path: str) -> None:
        """Create a directory if it doesn't exist."""
        self._files.mkdirs(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the names of a directory's immediate children, or return an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        ]

    def publish(self, staging_path: str, target_path: str) -> None:
        """Commit a fully written staging directory by renaming it to `target_path`."""
        if self.exists(target_path) or not self._files.rename(
            self._path(staging_path), self._path(target_path)
        ):
            raise OSError(
                f"Could not publish {staging_path} as {target_path}; is another job writing to the same table?"
            )
        self._published.add(target_path)

    def withdraw(self, path: str) -> None:
        """Delete a directory published by this instance."""
        if path not in self._published:
            raise ValueError(f"{path} was not written by this job")
        self._published.remove(path)
        self._files.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
