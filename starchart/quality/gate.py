"""Quality checks that run before a candidate fact table is published.

Two checks are blocking: allergy ids must be unique, and no fact may be stale (reference a closed
patient version). Orphan facts, which reference the unknown patient, only produce a warning.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.functions.temporal import timestamp_literal
from starchart.operators.bloom import filter_maybe_present, filter_duplicate_candidates
from starchart.operators.constraints import repeated_keys
from starchart.operators.grouping import attach
from starchart.operators.merge import current_versions
from starchart.operators.numbering import number_in_order
from starchart.schema import FACT, UNKNOWN_CODE
from starchart.session import run_concurrently
from starchart.sources.store import TableStore

log = logging.getLogger(__name__)

ORPHAN = "orphan"
STALE = "stale"
DUPLICATE = "duplicate"


class GateResult(NamedTuple):
    """The result of running the quality gate on a candidate fact table."""

    candidate_rows: int
    duplicate_ids: int
    stale_facts: int
    published: bool


def find_gate_violations(
    facts: DataFrame,
    patients: DataFrame,
    changed_facts: DataFrame | None = None,
    clean_since: datetime | None = None,
) -> DataFrame:
    """Return one row per orphan fact, stale fact and duplicate id, labelled in ``finding``.

    If all facts except ``changed_facts`` passed an earlier gate at ``clean_since``, the check is
    incremental: only the changed facts can have duplicate ids, and only versions closed since then
    can have stale facts. In both modes the table is scanned, but only id hashes and potential
    violations are shuffled.
    """
    if clean_since:
        is_recently_closed = F.col("effective_to") >= timestamp_literal(clean_since)
        patients = patients.filter(
            (F.col("patient_id") == UNKNOWN_CODE) | is_recently_closed
        )
    findings = F.array(
        F.when(F.col("patient_id") == UNKNOWN_CODE, ORPHAN),
        F.when(~F.col("is_current"), STALE),
    )
    flagged_versions = patients.select(
        "patient_key",
        "patient_id",
        F.col("effective_to").alias("closed_at"),
        F.explode(F.array_compact(findings)).alias("finding"),
    )
    prefiltered_facts = filter_maybe_present(
        facts, flagged_versions.select("patient_key")
    )
    orphan_or_stale = prefiltered_facts.join(flagged_versions, "patient_key").select(
        "finding",
        "source_allergy_id",
        "source_file",
        F.col("loaded_at").alias("last_loaded"),
        "patient_id",
        "closed_at",
    )
    duplicates = _duplicate_ids(
        filter_duplicate_candidates(
            changed_facts if clean_since else facts, FACT.natural_key
        )
    )
    duplicates = duplicates.withColumn("finding", F.lit(DUPLICATE))
    return orphan_or_stale.unionByName(duplicates, allowMissingColumns=True)


def find_orphan_facts(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Return facts that reference the unknown patient, numbered in id order, with a total count."""
    unknown_patient = patients.filter(F.col("patient_id") == UNKNOWN_CODE)
    orphans = facts.join(unknown_patient, "patient_key", "left_semi")
    numbered_df = number_in_order(
        orphans.select("source_allergy_id", "source_file", "loaded_at"),
        "list_no",
        order_by=["source_allergy_id"],
    )
    return numbered_df.withColumn("total", numbered_df.agg(F.count("*")).scalar())


def closed_versions(patients: DataFrame) -> DataFrame:
    """Return each closed version with the same patient's ``current_key``, if there is one."""
    current = current_versions(patients, "patient_key", "patient_id")
    closed = patients.filter("NOT is_current").selectExpr(
        "patient_key", "patient_id", "effective_to AS closed_at"
    )
    return attach(
        closed, current.withColumnRenamed("patient_key", "current_key"), ["patient_id"]
    )


def find_stale_facts(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Return facts that reference a closed patient version, with the current version's key."""
    closed = closed_versions(patients)
    return facts.join(closed, "patient_key").select(
        "source_allergy_id", *closed.columns
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return duplicated allergy ids. ``variants`` is 1 when the rows are exact duplicates."""
    variants = (
        facts.filter(F.isnotnull("source_allergy_id")).groupBy(*facts.columns).count()
    )
    return (
        variants.groupBy("source_allergy_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter("copies > 1")
    )


def drop_violations(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Drop stale facts and every row whose allergy id is duplicated."""
    unique_facts = attach(facts, _duplicate_ids(facts), FACT.natural_key, "left_anti")
    return attach(unique_facts, _closed_keys(patients), ["patient_key"], "left_anti")


def publish_if_clean(
    store: TableStore, candidate: DataFrame, patients: DataFrame
) -> GateResult:
    """Write a fact table draft, audit the written data, and publish if the blocking checks pass."""
    draft = store.write(FACT.qualified_name, candidate)
    written_df = store.read_draft(draft)
    stale_facts = attach(
        written_df, _closed_keys(patients), ["patient_key"], "left_semi"
    )
    count_actions = [
        written_df.count,
        _duplicate_ids(written_df).count,
        stale_facts.count,
    ]
    row_count, *violation_counts = run_concurrently(store.spark, count_actions)
    result = GateResult(
        row_count, *violation_counts, published=not any(violation_counts)
    )
    if result.published:
        store.publish([draft])
    else:
        log.error("the candidate fact table was refused: %s", result)
    return result


def _duplicate_ids(facts: DataFrame) -> DataFrame:
    return repeated_keys(facts, FACT.natural_key).drop("copies")


def _closed_keys(patients: DataFrame) -> DataFrame:
    return patients.filter("NOT is_current").select("patient_key").dropna().distinct()
