"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet instead of being cached, so they outlive the loss of any executor,
later readers scan only the columns they need, and the planner knows their true size when it
decides whether to broadcast them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starchart.files import write_parquet

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current ``scratch_scope``, or else in the shared folder."""
    return f"{_scope.get() or shared_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Compute a DataFrame once and return it with truncated lineage; see ``write_parquet``."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"), dense)


def run_in_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result, and return the final one.

    Once a stage's result is written, its intermediate data and the previous result are deleted, so
    the shared folder holds at most two results regardless of the number of stages.
    """
    spark, previous_folder = rows.sparkSession, None
    for stage in stages:
        folder = new_scratch_path(spark, "stage")
        with scratch_scope(spark):
            rows = _write_and_reload(stage(rows), folder)
        if previous_folder:
            _remove_folder(spark, previous_folder)
        previous_folder = folder
    return rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block, and delete it on exit.

    Intended for steps that write their output elsewhere. DataFrames materialized inside the block
    must not be read after it exits.
    """
    folder = new_scratch_path(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _remove_folder(spark, folder)


def shared_scratch_folder(spark: SparkSession) -> str:
    """Return the application's scratch folder, accessible to the driver and all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starchart-"))
    return sc.getCheckpointDir()


def _write_and_reload(rows: DataFrame, folder: str, dense: bool = False) -> DataFrame:
    write_parquet(rows, folder, dense=dense)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that this module created at a ``new_scratch_path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
