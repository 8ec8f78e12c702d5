"""Detect attribute changes between observations and build SCD Type 2 history from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starchart.functions.compare import is_distinct_from


def filter_changed_observations(
    observations: DataFrame, member_col: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each member's first observation and any that differ from the preceding one.

    Adds ``previous``, a struct of the preceding attributes (null for a first observation). A member
    is observed at most once per load, so the number of loads bounds each window partition.
    """
    state = F.struct(*attributes)
    previous = F.lag(state).over(Window.partitionBy(member_col).orderBy(time_col))
    return observations.withColumn("previous", previous).filter(
        is_distinct_from("previous", state)
    )


def build_scd2_history(
    observations: DataFrame, member_col: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history in one shuffle, equivalent to merging each load incrementally."""
    window = Window.partitionBy(member_col).orderBy(time_col)
    next_start = F.lead(time_col).over(window)
    return filter_changed_observations(
        observations, member_col, time_col, attributes
    ).select(
        member_col,
        F.row_number().over(window).alias("version_no"),
        *attributes,
        F.col(time_col).alias("effective_from"),
        next_start.alias("effective_to"),
        next_start.isNull().alias("is_current"),
    )
