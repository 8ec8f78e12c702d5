"""Record linkage jobs. Each takes a star schema folder, either a warehouse or plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starchart.matching import master, model, rules
from starchart.schema import DIM_PATIENT
from starchart.sources.store import open_output_store
from starchart.sources.tables import read_star, read_table


def similar_patients(spark: SparkSession, folder: str) -> DataFrame:
    """List likely duplicate registrations with the same birth date and a similar name."""
    return rules.find_similar_names(read_table(spark, folder, DIM_PATIENT))


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patient ids that are transitively linked to one person by shared attributes."""
    return rules.cluster_identities(read_table(spark, folder, DIM_PATIENT))


def patient_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match probabilities for pairs of patient ids with an unsupervised model."""
    return model.match_probabilities(read_table(spark, folder, DIM_PATIENT))


def patient_master_record(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each person's patient ids into a master record, with allergies from all their ids."""
    star = read_star(spark, folder)
    store = open_output_store(spark, output)
    clusters = rules.cluster_identities(star.patients).withColumnRenamed(
        "cluster_id", "master_id"
    )
    members = store.write("master_members", clusters.select("patient_id", "master_id"))
    masters = store.write(
        "master_patients", master.build_master_records(star, store.read_draft(members))
    )
    store.publish([members, masters])
    return store.read_draft(masters)
