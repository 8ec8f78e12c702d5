"""Generate row numbers and surrogate keys without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starchart.scratch import materialize

LOCAL_POSITION = "_place"

# Upper bound on the number of tasks that can generate interleaved IDs in parallel.
_NUM_BUCKETS = 65536


def compute_slice_offsets(
    rows: DataFrame, within: Sequence[str], slice_col: str
) -> DataFrame:
    """Compute each slice's ``_offset``, which maps local positions to 1-based sequence positions.

    ``rows`` holds one sequence per ``within`` group, split into slices ordered by ``slice_col``.
    Within a slice, ``LOCAL_POSITION`` must be consecutive but may start at any value.
    """
    slices = rows.groupBy(*within, slice_col).agg(
        F.count("*").alias("_size"), F.min(LOCAL_POSITION).alias("_start")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*within).orderBy(slice_col)
    )
    offset = cumulative_size - F.col("_size") - F.col("_start") + 1
    return slices.select(*within, slice_col, offset.alias("_offset"))


def number_in_order(
    rows: DataFrame, name: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``row_number`` partitioned by ``within`` and ordered by ``order_by``.

    Scales to any group size: rows are range-partitioned and sorted in parallel, and the window
    runs only over per-partition counts.
    """
    sort_cols = [*within, *order_by]
    partitioned = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                LOCAL_POSITION: F.monotonically_increasing_id(),
            }
        )
    )
    offsets = materialize(compute_slice_offsets(partitioned, within, "_range"))
    return partitioned.join(offsets, [*within, "_range"]).select(
        *rows.columns, (F.col("_offset") + F.col(LOCAL_POSITION)).alias(name)
    )


def interleaved_id(key_cols: Sequence[str]) -> Column:
    """Generate a unique positive ID for each row in a single shuffle. IDs may have gaps.

    Rows are hashed into buckets by ``key_cols``, and IDs are allocated round-robin across buckets.
    The result is deterministic regardless of input partitioning, so task retries produce the same
    IDs. Buckets fill evenly, so the maximum ID stays close to the row count.
    """
    bucket = hash_bucket(key_cols)
    return id_in_bucket(
        bucket, F.row_number().over(Window.partitionBy(bucket).orderBy(*key_cols))
    )


def hash_bucket(key_cols: Sequence[str]) -> Column:
    """Return the row's hash bucket, as used by ``interleaved_id``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(_NUM_BUCKETS))


def id_in_bucket(bucket: Column, row_number: Column) -> Column:
    """Return the interleaved ID for a 1-based ``row_number`` within ``bucket``."""
    return (row_number.cast("bigint") - 1) * _NUM_BUCKETS + bucket + 1


def max_key(df: DataFrame, key_col: str) -> Column:
    """Return the maximum key as a scalar subquery, or 0 for an empty table."""
    return F.coalesce(df.agg(F.max(key_col)).scalar(), F.lit(0))


def assign_surrogate_keys(
    existing: DataFrame, incoming: DataFrame, key_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Return a surrogate key and an ``is_new`` flag for every natural key in either input.

    Existing keys are preserved. New keys continue from the maximum without gaps, in natural-key
    order.
    """
    unmatched = incoming.select(*natural_key).join(
        existing, list(natural_key), "left_anti"
    )
    numbered = number_in_order(unmatched, key_col, order_by=natural_key)
    next_key = F.col(key_col) + max_key(existing, key_col)
    new_rows = numbered.withColumns({key_col: next_key, "is_new": F.lit(True)})
    return existing.select(
        *natural_key, key_col, F.lit(False).alias("is_new")
    ).unionByName(new_rows)
