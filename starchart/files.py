"""File utilities for any file system that Spark supports: local, HDFS or object store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Zstandard halves the size of random IDs, which Snappy cannot compress, and Parquet v2
# delta-encodes counts.
_HIGH_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), dense: bool = False
) -> None:
    """Write a DataFrame as Parquet to a new directory.

    The ``_SUCCESS`` marker is skipped because no reader knows the path yet. Set ``dense`` for
    smaller files at a slightly higher CPU cost.
    """
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if dense:
        writer = writer.options(**_HIGH_COMPRESSION_OPTIONS)
    writer.parquet(path, partitionBy=list(partition_by) or None)


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding those Spark treats as hidden."""
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
