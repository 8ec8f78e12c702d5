"""Predict and resolve quality gate failures, and backfill the facts that they blocked.

When a patient changes, the gate fails until all of their allergies are resent. The dimensions are
already committed by then, so every later run fails too.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.feeds.resources import CATEGORIES, allergy_feed
from starchart.feeds.screening import get_latest_staged_rows, parse_lines
from starchart.functions.compare import get_changed_fields
from starchart.functions.temporal import timestamp_literal
from starchart.functions.vocabulary import Vocabulary
from starchart.operators.bloom import filter_maybe_present
from starchart.operators.constraints import repeated_keys
from starchart.operators.grouping import attach
from starchart.plans.facts import (
    FACT_SOURCES,
    QualityReport,
    gated_upsert,
    outcome_per_fact,
    star_for_lookups,
)
from starchart.plans.warehouse import Warehouse
from starchart.quality.gate import DUPLICATE, STALE, closed_versions
from starchart.schema import (
    CATCH_UP_GAPS,
    DIM_PATIENT,
    FACT,
    PATIENT_ATTRIBUTES,
    UNKNOWN_CODE,
)
from starchart.scratch import materialize, scratch_scope
from starchart.sources.tables import Star

log = logging.getLogger(__name__)


def forecast_gate(star: Star, patients: DataFrame, allergies: DataFrame) -> DataFrame:
    """Dry-run a staged batch and return a ``finding`` for each potential quality gate violation.

    A fact that would reference a closed patient version has ``blocks_gate`` set, unless the batch
    resends it and it resolves to a current version. ``changed_fields`` lists the attributes that
    the batch changes in that version, or is null if the version is already closed. Duplicate IDs
    always block the gate.
    """
    state = F.struct(*PATIENT_ATTRIBUTES)
    incoming = patients.select("patient_id", state.alias("sent"))
    changed_fields = get_changed_fields(state, F.col("sent"), PATIENT_ATTRIBUTES)
    closed_after_load = (
        star.patients.join(incoming, "patient_id", "left")
        .withColumn(
            "changed_fields",
            F.when(F.expr("is_current AND sent IS NOT NULL"), changed_fields),
        )
        .filter("NOT is_current OR changed_fields IS NOT NULL")
        .selectExpr("patient_key", "patient_id", "changed_fields", "true AS is_doomed")
    )
    candidate_facts = star.facts.join(
        _flag_stranded_allergies(star.patients, patients, allergies),
        "source_allergy_id",
        "full",
    )
    stale = (
        candidate_facts.join(closed_after_load, "patient_key", "left")
        .filter("is_doomed OR is_stranded")
        .selectExpr(
            f"'{STALE}' AS finding",
            "source_allergy_id",
            f"nvl2({FACT.primary_key}, source_file, sent_file) AS source_file",
            f"if(is_stranded, '{UNKNOWN_CODE}', patient_id) AS patient_id",
            "if(is_stranded, NULL, changed_fields) AS changed_fields",
            "is_stranded IS NOT FALSE AS blocks_gate",
        )
    )
    duplicates = repeated_keys(candidate_facts, FACT.natural_key).selectExpr(
        f"'{DUPLICATE}' AS finding", "source_allergy_id", "true AS blocks_gate"
    )
    return stale.unionByName(duplicates, allowMissingColumns=True)


def _flag_stranded_allergies(
    versions: DataFrame, patients: DataFrame, allergies: DataFrame
) -> DataFrame:
    """Set ``is_stranded`` on staged allergies that would fall back to a closed unknown patient."""
    current_ids = (
        versions.filter("is_current")
        .select("patient_id")
        .union(patients.select("patient_id"))
    )
    current_ids = current_ids.distinct().withColumn("is_present", F.lit(True))
    # If the unknown patient has no version at all, the load inserts a current one.
    has_unknown, has_current_unknown = (
        df.filter(DIM_PATIENT.is_unknown_member).agg(F.count("*") > 0).scalar()
        for df in (versions, current_ids)
    )
    return attach(allergies, current_ids, ["patient_id"]).select(
        F.col("allergy_id").alias("source_allergy_id"),
        F.col("source_file").alias("sent_file"),
        (F.isnull("is_present") & has_unknown & ~has_current_unknown).alias(
            "is_stranded"
        ),
    )


def repoint_stale_facts(warehouse: Warehouse) -> int:
    """Repoint each stale fact to its patient's current version and return the number updated.

    Loads never do this automatically, because the source has not confirmed that the allergy is
    still valid. For the same reason, ``loaded_at`` is preserved. Facts whose patient has no current
    version are left unchanged.
    """
    key_mapping = closed_versions(warehouse.read(DIM_PATIENT))
    facts = warehouse.read(FACT).join(key_mapping, "patient_key", "left")
    repointed = facts.withColumn(
        "patient_key", F.coalesce("current_key", "patient_key")
    )
    draft = warehouse.write(FACT, repointed, moved="current_key IS NOT NULL")
    warehouse.store.publish([draft])
    log.info("%d stale facts moved to current patient versions", draft.figures["moved"])
    return draft.figures["moved"]


def backfill_facts(
    warehouse: Warehouse,
    allergy_lines: DataFrame,
    load_time: datetime,
    categories: Vocabulary = CATEGORIES,
) -> QualityReport:
    """Backfill facts from the latest record of each allergy in the retained raw lines.

    Only allergies with a ``gap`` are upserted, subject to the usual quality gate. A gap is
    ``missing`` (lost in a failed run), ``orphan`` (the patient has since arrived) or ``outdated``
    (the keys or recorded time differ). Gaps are written to an audit table. Dimensions are not
    modified.
    """
    feed = allergy_feed(categories)
    with scratch_scope(warehouse.spark):
        latest = get_latest_staged_rows(
            parse_lines(allergy_lines, feed), feed, [*FACT_SOURCES, "source_file"]
        )
        latest = materialize(latest, dense=True)
        to_backfill = materialize(
            _filter_allergies_with_gaps(latest, star_for_lookups(warehouse)), dense=True
        )
        audit_cols = {
            "source_allergy_id": F.col("allergy_id"),
            "found_at": timestamp_literal(load_time),
        }
        audit_draft = warehouse.write(
            CATCH_UP_GAPS, to_backfill.withColumns(audit_cols)
        )
        return gated_upsert(
            warehouse,
            load_time,
            to_backfill,
            audit_draft.figures["rows"],
            notes=[audit_draft],
        )


def _filter_allergies_with_gaps(allergies: DataFrame, star: Star) -> DataFrame:
    """Return the allergies that need backfilling, with their ``gap``. Scans ``allergies`` twice."""
    outcome = F.col("outcome")
    gap_type = (
        F.when(outcome == "inserted", "missing")
        .when(outcome == "repaired", "orphan")
        .when(outcome.isin("repointed", "changed"), "outdated")
    )
    gaps = outcome_per_fact(star, allergies).select("source_allergy_id", gap_type)
    gaps = materialize(
        gaps.toDF("allergy_id", "gap").filter("gap IS NOT NULL"), dense=True
    )
    return filter_maybe_present(allergies, gaps.select("allergy_id")).join(
        gaps, "allergy_id"
    )
