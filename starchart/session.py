"""Spark session configuration and helpers for running actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Performance tuning only. Results do not depend on these settings or on the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every load reuses the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; if ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("starchart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def to_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the DataFrame in a new session whose SQL settings do not affect other jobs."""
    session = df.sparkSession.newSession()
    view_name = f"handover_{uuid.uuid4().hex}"
    for name, value in settings.items():
        session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. Waits for all actions to
    finish before returning or re-raising an action's exception.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[..., T], *iterables: Iterable
) -> list[T]:
    """Like ``map``, but execute the calls with ``run_concurrently``."""
    return run_concurrently(spark, [partial(func, *args) for args in zip(*iterables)])
