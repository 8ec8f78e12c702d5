"""Patient-level aggregations of allergy facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.analytics.population import (
    get_current_patients,
    get_identified_facts,
    get_known_patient_versions,
)
from starchart.functions.temporal import descending_time_key
from starchart.schema import UNKNOWN_CODE
from starchart.sources.tables import Star

# Rankable reaction severities, ordered from least to most severe.
SEVERITY_SCALE = ["mild", "moderate", "severe"]


def build_allergy_profiles(star: Star) -> DataFrame:
    """Return one row per current patient, aggregating facts across all of their versions."""
    scale = F.lit(SEVERITY_SCALE)
    severity_grades = star.severities.select(
        "severity_key",
        (F.lower("criticality") == "high").alias("is_high"),
        F.array_position(scale, F.col("severity")).cast("int").alias("grade"),
    )
    summaries = (
        star.facts.join(get_known_patient_versions(star.patients), "patient_key")
        .join(star.allergens, "allergen_key", "left")
        .join(severity_grades, "severity_key", "left")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("allergies"),
            F.count_distinct(F.nullif("allergen_code", F.lit(UNKNOWN_CODE))).alias(
                "allergens"
            ),
            F.count_if("is_high").alias("high_criticality"),
            F.get(scale, F.max("grade") - 1).alias("worst_severity"),
            F.min("recorded_date").alias("first_recorded"),
            F.max("recorded_date").alias("last_recorded"),
        )
    )
    patients = get_current_patients(star.patients, "full_name", "state")
    return patients.join(summaries, "patient_id", "left").fillna(0)


def find_duplicate_records(star: Star) -> DataFrame:
    """Return patient-allergen pairs with multiple records, and the id of the latest record."""
    criticalities = star.severities.select(
        "severity_key", F.lower("criticality").alias("rating")
    )
    has_high, has_low = (
        F.bool_or(F.col("rating").eqNullSafe(level)) for level in ("high", "low")
    )
    sort_key = F.struct(
        F.isnull("recorded_date"),
        descending_time_key("recorded_date"),
        "source_allergy_id",
    )
    return (
        get_identified_facts(star)
        .join(criticalities, "severity_key", "left")
        .groupBy("patient_id", "allergen_code")
        .agg(
            F.count("*").alias("records"),
            F.min(sort_key)["source_allergy_id"].alias("keep_id"),
            F.min("recorded_date").alias("first_recorded"),
            F.max("recorded_date").alias("last_recorded"),
            (has_high & has_low).alias("criticality_conflict"),
        )
        .filter("records > 1")
    )
