"""Build one master record per person from the latest known attributes of their patient IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import attach
from starchart.operators.merge import current_versions
from starchart.schema import PATIENT_ATTRIBUTES, UNKNOWN_CODE, UNKNOWN_LABEL
from starchart.sources.tables import Star

# Select these columns as a unit so an address never mixes fields from different versions.
_ADDRESS = ("address_line", "city", "state", "postal_code", "country")


def build_master_records(star: Star, membership: DataFrame) -> DataFrame:
    """Return one row per ``master_id`` in ``membership``, which has one row per ``patient_id``.

    Each attribute comes from the latest current version in which it is known. ``split_allergens``
    counts the allergens that a lookup by a single patient ID could miss.
    """
    versions = current_versions(
        star.patients,
        "patient_key",
        "patient_id",
        "effective_from",
        *PATIENT_ATTRIBUTES,
    )

    def latest_known(value: Column | str, is_known: Column | None = None) -> Column:
        is_known = F.isnotnull(value) if is_known is None else is_known
        return F.max_by(
            value, F.when(is_known, F.struct("effective_from", "patient_key"))
        )

    gender = latest_known("gender", F.col("gender") != UNKNOWN_LABEL)
    master_records = (
        versions.join(membership, "patient_id")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("members"),
            *(
                latest_known(name).alias(name)
                for name in ("full_name", "birth_date", "phone")
            ),
            F.coalesce(gender, F.lit(UNKNOWN_LABEL)).alias("gender"),
            latest_known(F.struct(*_ADDRESS), F.coalesce(*_ADDRESS).isNotNull()).alias(
                "address"
            ),
        )
    )
    return master_records.join(
        _allergy_counts(star, membership), "master_id", "left"
    ).select(
        "master_id",
        "members",
        "full_name",
        "gender",
        "birth_date",
        "address.*",
        "phone",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("allergies", "allergens", "split_allergens")
        ),
    )


def _allergy_counts(star: Star, membership: DataFrame) -> DataFrame:
    # Pre-aggregate to avoid skew: even a placeholder patient yields at most one row per allergen.
    fact_counts = star.facts.groupBy("patient_key", "allergen_key").count()
    patient_mapping = star.patients.join(membership, "patient_id").select(
        "patient_key", *membership.columns
    )
    counts_by_code = (
        fact_counts.join(patient_mapping, "patient_key")
        .join(star.allergens, "allergen_key", "left")
        .groupBy(
            "master_id", F.nullif("allergen_code", F.lit(UNKNOWN_CODE)).alias("code")
        )
        .agg(
            F.sum("count").alias("facts"),
            F.count_distinct("patient_id").alias("holders"),
        )
    )
    cluster_sizes = membership.groupBy("master_id").agg(F.count("*").alias("ids"))
    return (
        attach(counts_by_code, cluster_sizes, ["master_id"])
        .groupBy("master_id")
        .agg(
            F.sum("facts").alias("allergies"),
            F.count("code").alias("allergens"),
            F.expr("count(code) FILTER (WHERE holders < ids) AS split_allergens"),
        )
    )
