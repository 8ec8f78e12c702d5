"""Record history derived from retained deliveries, beyond what the warehouse stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.feeds.resources import ALLERGIES, PATIENTS, extract_coding_field
from starchart.feeds.screening import (
    ORIGIN_COLUMNS,
    USABLE,
    accepted,
    has_validation_status,
    parse_lines,
    validate_lines,
)
from starchart.functions.compare import get_changed_fields
from starchart.functions.temporal import descending_time_key
from starchart.functions.text import clean_lower
from starchart.operators.grouping import first_per_key
from starchart.operators.history import filter_changed_observations, build_scd2_history
from starchart.schema import ALLERGY_ATTRIBUTES, LINEAGE, PATIENT_ATTRIBUTES


def build_patient_history(staged_patients: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of patients staged from any number of deliveries."""
    return build_scd2_history(
        staged_patients, "patient_id", "delivered_at", PATIENT_ATTRIBUTES
    )


def get_allergy_changes(staged_allergies: DataFrame) -> DataFrame:
    """Return one row per allergy and delivery in which the allergy was new or changed."""
    is_new = F.isnull("previous")
    changed_fields = get_changed_fields(
        F.col("previous"), F.struct(*ALLERGY_ATTRIBUTES), ALLERGY_ATTRIBUTES
    )
    return filter_changed_observations(
        staged_allergies, "allergy_id", "delivered_at", ALLERGY_ATTRIBUTES
    ).select(
        "allergy_id",
        "delivered_at",
        F.when(is_new, "new").otherwise("changed").alias("change_kind"),
        F.when(~is_new, changed_fields).alias("changed_fields"),
        *LINEAGE,
    )


def get_patient_arrivals(patient_lines: DataFrame) -> DataFrame:
    """Return each patient's first delivery time as ``patient_id`` and ``arrived_at``."""
    return (
        validate_lines(patient_lines, PATIENTS.reading())
        .filter(has_validation_status(USABLE))
        .groupBy(F.col("record_id").alias("patient_id"))
        .agg(F.min("delivered_at").alias("arrived_at"))
    )


def find_late_arriving_patients(
    patient_lines: DataFrame, allergy_lines: DataFrame
) -> DataFrame:
    """Find patients that arrived after their allergies or never arrived.

    Also count the affected allergies, and how many were resent once the patient had arrived.
    """
    references_df = accepted(
        parse_lines(allergy_lines, ALLERGIES.reading("patient")), "patient_id"
    )
    delivery_ranges_df = (
        references_df.filter(F.isnotnull("patient_id"))
        .groupBy("patient_id", "record_id")
        .agg(
            F.min("delivered_at").alias("first_sent"),
            F.max("delivered_at").alias("last_sent"),
        )
        # Pre-aggregate to limit join skew: a placeholder patient gets one row per pair of
        # deliveries instead of one per allergy.
        .groupBy("patient_id", "first_sent", "last_sent")
        .count()
    )
    was_resent = F.col("last_sent") >= F.col("arrived_at")
    return (
        delivery_ranges_df.join(
            get_patient_arrivals(patient_lines), "patient_id", "left"
        )
        .filter("arrived_at IS NULL OR first_sent < arrived_at")
        .groupBy("patient_id")
        .agg(
            F.min("first_sent").alias("first_referenced"),
            F.min("arrived_at").alias("arrived_at"),
            F.sum("count").alias("waiting"),
            F.sum(F.when(was_resent, F.col("count")).otherwise(0)).alias("resent"),
        )
    )


def explode_reactions(allergy_lines: DataFrame) -> DataFrame:
    """Return one row per manifestation of each reaction in the latest version of each allergy.

    A reaction without manifestations keeps one row, with ``manifestation_no`` 0.
    """
    valid_df = validate_lines(allergy_lines, ALLERGIES.reading("reaction")).filter(
        has_validation_status(USABLE)
    )
    versions_df = valid_df.select(
        F.col("record_id").alias("allergy_id"), *ORIGIN_COLUMNS, "doc.reaction"
    )
    manifestations_df = (
        first_per_key(
            versions_df, ["allergy_id"], [descending_time_key("delivered_at"), *LINEAGE]
        )
        .select("allergy_id", F.posexplode("reaction").alias("reaction_index", "entry"))
        .select(
            "*",
            F.posexplode_outer("entry.manifestation").alias("index", "manifestation"),
        )
    )
    return manifestations_df.select(
        "allergy_id",
        (F.col("reaction_index") + 1).alias("reaction_no"),
        F.zeroifnull(F.col("index") + 1).alias("manifestation_no"),
        clean_lower("entry.severity").alias("severity"),
        extract_coding_field(F.col("manifestation"), "code").alias("reaction_code"),
        extract_coding_field(F.col("manifestation"), "display").alias(
            "reaction_display"
        ),
    )
