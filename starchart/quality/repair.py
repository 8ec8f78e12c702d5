"""Deduplication and foreign key repair for a fact table that failed its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.functions.compare import is_distinct_from
from starchart.operators.grouping import attach, last_per_key
from starchart.operators.merge import current_versions
from starchart.schema import CODE_DIMENSIONS, DIM_PATIENT, DIMENSIONS, FACT, Table
from starchart.scratch import materialize
from starchart.sources.tables import Star


def split_duplicates(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into the latest row per allergy id and the discarded rows, with a ``reason``.

    Ties on ``loaded_at`` are broken by the remaining columns, in order. Rows are first materialized
    with a unique id, so exact duplicates can be distinguished without shuffling them to one task.
    """
    numbered_df = materialize(
        facts.withColumn("row_id", F.monotonically_increasing_id())
    )
    order_by = [
        "loaded_at",
        *(name for name in numbered_df.columns if name != "loaded_at"),
    ]
    has_id = F.isnotnull("source_allergy_id")
    latest_df = materialize(
        last_per_key(numbered_df.filter(has_id), FACT.natural_key, order_by)
    )
    reason = F.when(has_id, "surplus copy").otherwise("missing id")
    discarded_df = numbered_df.join(latest_df, "row_id", "left_anti").withColumn(
        "reason", reason
    )
    return latest_df.drop("row_id"), discarded_df.drop("row_id")


def repair_foreign_keys(star: Star) -> DataFrame:
    """Remap facts to the current patient version, and invalid foreign keys to the unknown members.

    Adds a ``rekeyed`` column indicating whether any of the four foreign keys changed.
    """
    foreign_keys = F.struct(*(table.primary_key for table in DIMENSIONS))
    versions = star.patients.dropna(subset=["patient_key", "patient_id"])
    current = current_versions(versions, "patient_key", "patient_id")
    patient_key_mapping = attach(
        versions, current.toDF("patient_id", "target"), ["patient_id"]
    )

    facts = star.facts.withColumn("old_keys", foreign_keys)
    facts = _remap_foreign_key(facts, DIM_PATIENT, patient_key_mapping)
    for table, dimension in zip(CODE_DIMENSIONS, star.code_dimensions):
        facts = _remap_foreign_key(
            facts, table, dimension.withColumn("target", F.col(table.primary_key))
        )
    other_columns = (name for name in FACT.columns if name != "source_allergy_id")
    return facts.select(
        "source_allergy_id",
        *other_columns,
        is_distinct_from("old_keys", foreign_keys).alias("rekeyed"),
    )


def _remap_foreign_key(
    facts: DataFrame, table: Table, dimension: DataFrame
) -> DataFrame:
    """Replace a foreign key with its dimension row's ``target``, defaulting to the unknown member's."""
    key = table.primary_key
    key_mapping = dimension.groupBy(key).agg(F.max("target").alias("target"))
    unknown_key = (
        dimension.filter(table.is_unknown_member).agg(F.max("target")).scalar()
    )
    remapped_df = attach(facts, key_mapping, [key]).withColumn(
        key, F.coalesce("target", unknown_key)
    )
    return remapped_df.drop("target")
