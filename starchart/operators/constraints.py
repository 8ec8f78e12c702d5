"""Queries that find violations of unique, not-null and foreign key constraints."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import aggregate_rows


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns))


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys and their row count as ``copies``; keys with a null are ignored."""
    counts = (
        df.filter(~any_null(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
    )
    return counts.filter("copies > 1")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for each ``column_name`` in a single pass."""
    aggregates = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in columns
    )
    return aggregate_rows(df, aggregates)


def find_orphan_keys(
    df: DataFrame, parent: DataFrame, key_col: str, *aggregates: Column
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent``, with aggregates over their rows.

    Rows are aggregated by key before the join, so a hot key does not cause skew.
    """
    referenced_keys = df.filter(F.isnotnull(key_col)).groupBy(key_col).agg(*aggregates)
    return referenced_keys.join(parent.select(key_col).distinct(), key_col, "left_anti")
