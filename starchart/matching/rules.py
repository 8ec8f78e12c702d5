"""Rule-based detection of duplicate registrations among current patient versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.analytics.population import get_current_patients
from starchart.functions.text import digits
from starchart.operators.components import connected_components, star_edges
from starchart.operators.edit_distance import find_similar_records
from starchart.operators.grouping import attach
from starchart.scratch import materialize


def find_similar_names(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return patient pairs with the same birth date and lowercased names within ``max_edits``."""
    named_patients = (
        get_current_patients(patients, "birth_date", "full_name")
        .withColumn("full_name", F.lower("full_name"))
        .dropna()
    )
    pairs = find_similar_records(
        named_patients, "patient_id", ["birth_date"], "full_name", max_edits
    )
    return pairs.selectExpr(
        "id_a AS patient_a", "id_b AS patient_b", "birth_date", "distance"
    )


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Cluster patients transitively linked by the same birth date plus the same name or phone."""
    current_patients = materialize(
        get_current_patients(patients, "birth_date", "full_name", "phone")
    )
    attributes = F.array(F.lower("full_name"), digits("phone"))
    match_keys = current_patients.select(
        "patient_id", "birth_date", F.posexplode(attributes).alias("kind", "detail")
    )
    components = materialize(
        connected_components(
            star_edges(
                match_keys.dropna(), "patient_id", ["detail", "kind", "birth_date"]
            )
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    membership = attach(components, clusters, ["component"]).withColumnRenamed(
        "node", "patient_id"
    )
    return current_patients.join(membership, "patient_id", "left").select(
        "patient_id",
        F.coalesce("cluster_id", "patient_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
