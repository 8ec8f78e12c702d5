"""Detect orphan allergies, whose patient does not arrive within a grace period.

An allergy can match a patient that arrived at any earlier time, so a stream-stream join could never
evict its state. State is kept in two tables instead: each patient's first arrival, and the allergy
lines that were initially unmatched. Each micro-batch upserts only the rows that it changes.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starchart.feeds.resources import ALLERGIES, PATIENTS
from starchart.feeds.screening import (
    USABLE,
    has_validation_status,
    filter_by_feed,
    parse_lines,
    tag_with_feed,
)
from starchart.feeds.timelines import get_patient_arrivals
from starchart.operators.bloom import filter_maybe_present
from starchart.operators.grouping import attach
from starchart.schema import LINEAGE
from starchart.scratch import materialize
from starchart.session import run_concurrently, map_concurrently
from starchart.sources.store import TableStore
from starchart.streaming.sink import BatchChanges, start, read_or_empty

PATIENT_ARRIVALS = "patient_arrivals"
WATCHED_ALLERGIES = "watched_allergies"
FEED_CLOCK = "feed_clock"

GRACE_PERIOD = timedelta(days=8)


def start_orphan_watch(
    patient_lines_df: DataFrame,
    allergy_lines_df: DataFrame,
    store: TableStore,
    every: str | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Start the query that backs ``find_unmatched_allergies``; either stream may lag the other."""
    lines_df = tag_with_feed(patient_lines_df, PATIENTS).unionByName(
        tag_with_feed(allergy_lines_df, ALLERGIES)
    )
    return start(
        lines_df, store, "orphan_watch", partial(match_batch, store, grace), every
    )


def find_unmatched_allergies(store: TableStore) -> DataFrame:
    """Return the allergy lines whose patient arrived late or has not arrived yet.

    A line is ``overdue`` once any feed's event time passes its deadline, and ``waiting`` until then.
    """
    is_overdue = F.col("deadline") < store.read(FEED_CLOCK).scalar()
    unmatched_df = (
        store.read(WATCHED_ALLERGIES).filter("NOT is_satisfied").drop("is_satisfied")
    )
    return unmatched_df.withColumn(
        "status", F.when(is_overdue, "overdue").otherwise("waiting")
    )


def match_batch(store: TableStore, grace: timedelta, batch: DataFrame) -> BatchChanges:
    """Record a batch's patient arrivals, the pending lines they match, and new unmatched lines."""
    valid_df = parse_lines(
        filter_by_feed(batch, ALLERGIES), ALLERGIES.reading("patient")
    ).filter(has_validation_status(USABLE) & F.isnotnull("patient_id"))
    deadline = (F.col("delivered_at") + F.lit(grace)).alias("deadline")
    lines_df = valid_df.select(
        *LINEAGE, F.col("record_id").alias("allergy_id"), "patient_id", deadline
    )
    new_allergies_df, new_arrivals_df = map_concurrently(
        store.spark,
        materialize,
        [lines_df, get_patient_arrivals(filter_by_feed(batch, PATIENTS))],
    )
    patient_ids_df = new_allergies_df.select("patient_id").union(
        new_arrivals_df.select("patient_id")
    )
    existing_arrivals_df = materialize(
        filter_maybe_present(
            read_or_empty(store, PATIENT_ARRIVALS, new_arrivals_df), patient_ids_df
        )
    )
    first_arrivals_df = (
        existing_arrivals_df.union(new_arrivals_df)
        .groupBy("patient_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )

    def flag_matches(allergies_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        is_satisfied_expr = "(arrived_at <= deadline) IS TRUE AS is_satisfied"
        return attach(allergies_df, arrivals_df, ["patient_id"]).selectExpr(
            *new_allergies_df.columns, is_satisfied_expr
        )

    unmatched_df = flag_matches(new_allergies_df, first_arrivals_df).filter(
        "NOT is_satisfied"
    )
    pending_df = read_or_empty(store, WATCHED_ALLERGIES, unmatched_df).filter(
        "NOT is_satisfied"
    )
    rechecked_df = flag_matches(
        filter_maybe_present(pending_df, new_arrivals_df.select("patient_id")),
        new_arrivals_df,
    )
    updates_df = unmatched_df.unionByName(rechecked_df.filter("is_satisfied"))
    event_times_df = batch.select(F.col("delivered_at").alias("now"))
    max_event_time_df = (
        read_or_empty(store, FEED_CLOCK, event_times_df)
        .union(event_times_df)
        .agg(F.max("now").alias("now"))
    )
    writes = [
        partial(
            store.write_revision,
            PATIENT_ARRIVALS,
            first_arrivals_df.subtract(existing_arrivals_df),
            ["patient_id"],
        ),
        partial(
            store.write_revision, WATCHED_ALLERGIES, updates_df, [*LINEAGE, "deadline"]
        ),
        partial(store.write, FEED_CLOCK, max_event_time_df),
    ]
    return BatchChanges(replace=run_concurrently(store.spark, writes))
