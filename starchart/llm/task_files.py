"""Direct file I/O from tasks, for formats that have no Spark data source.

Files are accessed through Arrow filesystems: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starchart.files import HadoopFileSystem


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(folder) and fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.uri(folder)


def get_part_file_name(suffix: str) -> str:
    """Return the current task's part file name, zero-padded to sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def write_whole(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` once it is complete.

    A failed task leaves its temporary file behind, and a retry overwrites any files it completed.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = posixpath.join(folder, f".{name}.{TaskContext.get().taskAttemptId()}")
    with fs.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    fs.move(temp_path, posixpath.join(folder, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return ``uri``, ``name`` and ``bytes`` for a folder's non-empty files matching a glob."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.selectExpr(
        "_metadata.file_path AS uri",
        "substring_index(path, '/', -1) AS name",
        "length AS bytes",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
