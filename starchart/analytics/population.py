"""Patient populations and patient-allergen mappings shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.operators.merge import current_versions
from starchart.schema import UNKNOWN_CODE
from starchart.sources.tables import Star


def get_known_patient_versions(patients: DataFrame) -> DataFrame:
    """Return all current and expired patient versions, excluding the unknown member."""
    return patients.filter(F.col("patient_id") != UNKNOWN_CODE)


def get_current_patients(patients: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per known patient with a current version, with the requested attributes."""
    latest = current_versions(
        get_known_patient_versions(patients), "patient_key", "patient_id", *attributes
    )
    return latest.drop("patient_key")


def get_identified_facts(star: Star) -> DataFrame:
    """Return facts with a known patient and allergen, adding the patient id and allergen code."""
    patients = get_known_patient_versions(star.patients).select(
        "patient_key", "patient_id"
    )
    allergens = star.allergens.filter(F.col("allergen_code") != UNKNOWN_CODE)
    return star.facts.join(patients, "patient_key").join(
        allergens.select("allergen_key", "allergen_code"), "allergen_key"
    )


def patient_allergens(star: Star) -> DataFrame:
    """Return distinct ``(patient_id, allergen_code)`` pairs, excluding unknown members."""
    # Deduplicate before joining to limit skew: a placeholder patient keeps one row per allergen.
    key_pairs = star.facts.select("patient_key", "allergen_key").distinct()
    identified_facts = get_identified_facts(star._replace(facts=key_pairs))
    return identified_facts.select("patient_id", "allergen_code").distinct()


def build_allergen_baskets(star: Star) -> DataFrame:
    """Collect each patient's sorted ``codes``; basket size is bounded by the allergen dimension."""
    by_patient = patient_allergens(star).groupBy("patient_id")
    return by_patient.agg(F.sort_array(F.collect_list("allergen_code")).alias("codes"))
