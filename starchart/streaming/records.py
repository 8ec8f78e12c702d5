"""Maintain each allergy's latest state and each patient's history, regardless of arrival order.

Only records whose keys appear in a micro-batch are selected from the stored tables, merged, and
written back as a revision. Other records are neither shuffled nor rewritten.
"""

from __future__ import annotations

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
    get_staged_rows,
)
from starchart.feeds.timelines import build_patient_history
from starchart.functions.temporal import descending_time_key
from starchart.operators.bloom import bloom_semi_join
from starchart.schema import ALLERGY_ATTRIBUTES, LINEAGE
from starchart.scratch import materialize
from starchart.sources.store import TableStore
from starchart.streaming.sink import BatchChanges, start, read_or_empty

LATEST_ALLERGIES = "latest_allergies"
PATIENT_OBSERVATIONS = "patient_observations"
PATIENT_HISTORY = "patient_history"


def start_allergy_upsert(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per allergy id in ``latest_allergies``; lines may arrive in any order."""
    return start(
        lines, store, LATEST_ALLERGIES, partial(upsert_allergies, store), every
    )


def upsert_allergies(store: TableStore, batch: DataFrame) -> BatchChanges:
    """Upsert a batch. The merge is commutative, so late data never overwrites newer state."""
    valid_df = parse_lines(filter_by_feed(batch, ALLERGIES), ALLERGIES).filter(
        has_validation_status(USABLE)
    )
    incoming_df = materialize(
        valid_df.selectExpr(
            "record_id AS allergy_id",
            *ALLERGY_ATTRIBUTES,
            "delivered_at AS loaded_at",
            *LINEAGE,
            "delivered_at AS first_delivered",
            "source_file AS first_file",
        )
    )
    existing_df = bloom_semi_join(
        read_or_empty(store, LATEST_ALLERGIES, incoming_df),
        incoming_df.select("allergy_id"),
    )
    merged_df = _latest_states(existing_df.unionByName(incoming_df))
    return BatchChanges(
        replace=[store.write_revision(LATEST_ALLERGIES, merged_df, ["allergy_id"])]
    )


def _latest_states(states_df: DataFrame) -> DataFrame:
    """Deduplicate by allergy id, keeping the first line of the latest delivery.

    Also retains the timestamp and first source file of the earliest delivery.
    """
    latest_state = F.min_by(
        F.struct(*ALLERGY_ATTRIBUTES, "loaded_at", *LINEAGE),
        F.struct(descending_time_key("loaded_at"), *LINEAGE),
    )
    first_seen = F.min(F.struct("first_delivered", "first_file"))
    aggregated_df = states_df.groupBy("allergy_id").agg(
        latest_state.alias("latest"), first_seen.alias("first")
    )
    return aggregated_df.select("allergy_id", "latest.*", "first.*")


def start_patient_history(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 ``patient_history``; deliveries must arrive whole, in any order."""
    return start(lines, store, PATIENT_HISTORY, partial(revise_history, store), every)


def revise_history(store: TableStore, batch: DataFrame) -> BatchChanges:
    """Rebuild the history of each patient in the batch from all of their observations.

    Unchanged resends are also stored as observations, because a late-arriving delivery with an
    earlier timestamp can turn one into a change.
    """
    staged_df = get_staged_rows(
        parse_lines(filter_by_feed(batch, PATIENTS), PATIENTS), PATIENTS
    ).drop(*LINEAGE)
    observations_draft = store.write(PATIENT_OBSERVATIONS, staged_df)
    incoming_df = store.read_draft(observations_draft)
    existing_df = bloom_semi_join(
        read_or_empty(store, PATIENT_OBSERVATIONS, incoming_df),
        incoming_df.select("patient_id"),
    )
    history_df = build_patient_history(existing_df.unionByName(incoming_df))
    history_draft = store.write_revision(PATIENT_HISTORY, history_df, ["patient_id"])
    return BatchChanges(replace=[history_draft], append=[observations_draft])
