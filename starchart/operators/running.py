"""Running totals, running maxima and lagged values for groups of any size.

Rows are range-partitioned and sorted in parallel, and the cross-partition window runs only over
per-partition summaries. Unlike a plain window, this tolerates heavily skewed groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starchart.operators.grouping import SortKeys, attach
from starchart.scratch import materialize


def with_start_offset(
    rows: DataFrame, size: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``start``, the sum of ``size`` over the preceding rows in the same ``within`` group.

    Tied rows get consecutive, non-overlapping intervals.
    """

    def compute_start(prior_total: Column, local_total: Column) -> Column:
        return F.coalesce(prior_total, F.lit(0)) + local_total - F.col(size)

    return _with_running_aggregates(
        rows, {"start": F.sum(size)}, F.sum, compute_start, [*order_by, size], within
    )


def with_running_max(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add each value's running maximum per group, including the current row and ignoring nulls."""
    maxima = {name: F.max(value) for name, value in values.items()}
    return _with_running_aggregates(rows, maxima, F.max, F.greatest, order_by, within)


def with_previous_value(
    rows: DataFrame,
    member_col: str,
    time_col: str,
    value: Column,
    tie_breakers: SortKeys = (),
) -> DataFrame:
    """Add ``previous``, the ``value`` of the member's preceding row, or null for its first row."""
    order_by = [time_col, *tie_breakers]
    keys = [member_col, "_range"]
    partitioned = _range_partition(rows, [member_col, *order_by])
    local_window = Window.partitionBy(*keys).orderBy(*order_by)
    last_rows = partitioned.withColumn(
        "_next", F.lead("_range").over(local_window)
    ).filter("_next IS NULL")
    prior_value = F.lag(value).over(Window.partitionBy(member_col).orderBy("_range"))
    boundary_values = materialize(
        last_rows.select(*keys, prior_value.alias("_last")).filter("_last IS NOT NULL")
    )
    is_first_in_range = F.row_number().over(local_window) == 1
    previous = F.when(is_first_in_range, F.col("_last")).otherwise(
        F.lag(value).over(local_window)
    )
    return attach(partitioned, boundary_values, keys).select(
        *rows.columns, previous.alias("previous")
    )


def _range_partition(rows: DataFrame, order_by: SortKeys) -> DataFrame:
    partitioned = rows.repartitionByRange(*order_by)
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def _with_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, Column],
    merge: Callable[[str], Column],
    finish: Callable[[Column, Column], Column],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    partitioned = _range_partition(rows, [*within, *order_by])
    keys = [*within, "_range"]
    frame_start = Window.unboundedPreceding
    prior_ranges_window = (
        Window.partitionBy(*within).orderBy("_range").rowsBetween(frame_start, -1)
    )
    prior_aggregates = materialize(
        partitioned.groupBy(*keys)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .select(
            *keys,
            *(
                merge(name).over(prior_ranges_window).alias(f"_{name}")
                for name in aggregates
            ),
        )
        .dropna("all", subset=[f"_{name}" for name in aggregates])
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(frame_start, Window.currentRow)
    )
    running = {
        name: finish(F.col(f"_{name}"), agg.over(local_window))
        for name, agg in aggregates.items()
    }
    return (
        attach(partitioned, prior_aggregates, keys)
        .withColumns(running)
        .select(*rows.columns, *aggregates)
    )
