"""Upserts and SCD Type 2 merges, as pure functions from a table and a batch to the updated table.

Each result has an ``action`` column recording what happened to the row. Rows absent from the batch
are unchanged, existing keys never change, and nothing is deleted.

The table and batch are unioned and repartitioned by the hash buckets used to generate new keys.
This co-locates rows with the same natural key, so matching and key generation share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starchart.functions.compare import get_changed_fields, is_distinct_from
from starchart.functions.temporal import timestamp_literal
from starchart.operators.constraints import any_null
from starchart.operators.grouping import last_per_key
from starchart.operators.numbering import max_key, hash_bucket, id_in_bucket

KEPT = "kept"
MATCHED = "matched"
INSERTED = "inserted"
CLOSED = "closed"
OPENED = "opened"


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    update_cols: Sequence[str] = (),
    last_key: int | None = None,
) -> DataFrame:
    """Insert unmatched batch rows and overwrite ``update_cols`` in matched rows.

    As with a database sequence, every batch row consumes a key, so matched rows leave gaps. Each
    side is read and shuffled once.

    Args:
        existing: The target table.
        batch: At most one row per natural key, with all target columns except ``key_col``.
        key_col: The surrogate key column.
        natural_key: The columns to match on; never null.
        update_cols: Columns to overwrite with the batch values, including nulls. If empty, the
            table is insert-only and matched rows are marked as kept.
        last_key: The maximum existing key, if known. Passing it avoids a scan.
    """
    is_batch_row = F.col("_is_sent")
    is_matched = F.isnotnull("_sent")
    new_key = _new_surrogate_key(existing, key_col, natural_key, last_key)
    combined = _union_and_bucket(
        existing, batch.select(*existing.drop(key_col).columns), natural_key
    )
    combined = combined.withColumn(
        key_col, F.when(is_batch_row, new_key).otherwise(F.col(key_col))
    )
    paired = _match_batch_rows(
        combined, natural_key, F.struct("_is_sent", *update_cols)
    )

    def merge_column(name: str) -> Column:
        if name not in update_cols:
            return F.col(name)
        return (
            F.when(is_matched, F.col("_sent")[name]).otherwise(F.col(name)).alias(name)
        )

    action = (
        F.when(is_batch_row, INSERTED)
        .when(is_matched, MATCHED if update_cols else KEPT)
        .otherwise(KEPT)
    )
    return paired.select(*map(merge_column, existing.columns), action.alias("action"))


def merge_scd2(
    dimension: DataFrame,
    batch: DataFrame,
    key_col: str,
    member_col: str,
    attributes: Sequence[str],
    load_time: datetime,
    last_key: int | None = None,
) -> DataFrame:
    """Merge a batch into an SCD Type 2 dimension.

    A current version whose attributes differ from the batch's is closed at ``load_time``. New and
    changed members get a new version effective from the same timestamp. Previously closed versions
    pass through without a shuffle.

    Args:
        dimension: Versioned rows with ``effective_from``, ``effective_to`` and ``is_current``.
        batch: At most one row per member.
        key_col: The surrogate key column.
        member_col: The natural key column.
        attributes: The columns tracked for changes.
        load_time: The timestamp at which the changes take effect.
        last_key: The maximum existing key, if known. Passing it avoids a scan.
    """
    load_ts = timestamp_literal(load_time)
    state = F.struct(*attributes)
    is_batch_row = F.col("_is_sent")
    combined = _union_and_bucket(
        dimension.filter("is_current"),
        batch.select(member_col, *attributes),
        [member_col],
    )
    new_key = _new_surrogate_key(dimension, key_col, [member_col], last_key)

    is_outdated = F.isnotnull("_sent") & is_distinct_from(state, "_sent")
    merged = _match_batch_rows(
        combined, [member_col], state, also_equal=attributes
    ).withColumns(
        {
            key_col: F.when(is_batch_row, new_key).otherwise(F.col(key_col)),
            "effective_from": F.when(is_batch_row, load_ts).otherwise(
                F.col("effective_from")
            ),
            "effective_to": F.when(is_outdated, load_ts).otherwise(
                F.col("effective_to")
            ),
            "is_current": ~is_outdated,
            "action": F.when(is_batch_row, OPENED)
            .when(is_outdated, CLOSED)
            .otherwise(KEPT),
        }
    )
    history = dimension.filter("is_current IS NOT TRUE").withColumn(
        "action", F.lit(KEPT)
    )
    return history.unionByName(merged.select(*history.columns))


def current_versions(
    dimension: DataFrame, key_col: str, member_col: str, *attributes: str
) -> DataFrame:
    """Return each member's current key and attributes, resolving duplicates by highest key."""
    current = dimension.filter("is_current")
    if not attributes:
        return current.groupBy(member_col).agg(F.max(key_col).alias(key_col))
    return last_per_key(
        current.select(member_col, key_col, *attributes), [member_col], [key_col]
    )


def detect_changes(
    dimension: DataFrame,
    batch: DataFrame,
    key_col: str,
    member_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Classify each member as new, changed, unchanged or absent in the batch."""
    state = F.struct(*attributes)
    current = current_versions(dimension, key_col, member_col, *attributes)
    joined = current.select(member_col, key_col, state.alias("stored")).join(
        batch.select(member_col, state.alias("sent")), member_col, "full"
    )
    status = (
        F.when(F.isnull("stored"), "new")
        .when(F.isnull("sent"), "absent")
        .when(is_distinct_from("stored", "sent"), "changed")
        .otherwise("unchanged")
    )
    changed_fields = get_changed_fields(F.col("stored"), F.col("sent"), attributes)
    return joined.withColumn("status", status).select(
        member_col,
        "status",
        F.when(F.col("status") == "changed", changed_fields).alias("changed_fields"),
        key_col,
    )


def _union_and_bucket(
    existing: DataFrame, batch: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Union both sides, flag batch rows as ``_is_sent``, and repartition by bucket (``_lane``)."""
    incoming = batch.withColumn("_is_sent", F.lit(True))
    combined = existing.withColumn("_is_sent", F.lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    return combined.withColumn("_lane", hash_bucket(natural_key)).repartition("_lane")


def _match_batch_rows(
    combined: DataFrame,
    natural_key: Sequence[str],
    payload: Column,
    also_equal: Sequence[str] = (),
) -> DataFrame:
    """Return existing rows with the matching batch ``payload`` in ``_sent``, plus new batch rows.

    A batch row is new unless an existing row has the same key and the same ``also_equal`` values.
    As in a join, a key containing a null never matches.
    """
    is_batch_row = F.col("_is_sent")
    has_key = ~any_null(natural_key)
    key_window = Window.partitionBy("_lane", *natural_key)
    value_window = Window.partitionBy("_lane", *natural_key, *also_equal)
    return (
        combined.withColumn(
            "_is_stored", F.bool_or(~is_batch_row & has_key).over(value_window)
        )
        .withColumn(
            "_sent",
            F.collect_list(F.when(is_batch_row & has_key, payload)).over(key_window),
        )
        .filter("NOT (_is_sent AND _is_stored)")
        .withColumn("_sent", F.explode_outer(F.when(~is_batch_row, F.col("_sent"))))
    )


def _new_surrogate_key(
    existing: DataFrame, key_col: str, natural_key: Sequence[str], last_key: int | None
) -> Column:
    """Generate an unused surrogate key for each batch row in ``_union_and_bucket`` output."""
    offset = max_key(existing, key_col) if last_key is None else last_key
    bucket_window = Window.partitionBy("_lane").orderBy(*natural_key)
    row_number = F.count_if("_is_sent").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return id_in_bucket(F.col("_lane"), row_number) + offset
