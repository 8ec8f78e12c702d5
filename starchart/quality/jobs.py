"""Audit and repair jobs.

Each job reads its input tables from ``folder``. Jobs that write take an optional ``output`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.operators.grouping import union_all
from starchart.quality import audits, gate, profiling, repair
from starchart.schema import (
    CODE_DIMENSIONS,
    DIM_PATIENT,
    DRAFT_DIM_PATIENT,
    DRAFT_FACT,
    FACT,
    STG_ALLERGY,
    STG_PATIENT,
    Table,
)
from starchart.scratch import scratch_scope
from starchart.sources.store import open_output_store
from starchart.sources.tables import (
    read_draft_star,
    read_table,
    read_tables,
    create_report_df,
)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """List facts that reference the unknown patient, numbered in id order, for the upstream team."""
    return gate.find_orphan_facts(*read_tables(spark, folder, FACT, DIM_PATIENT))


def stale_version_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts that still reference a closed patient version."""
    return gate.find_stale_facts(*read_tables(spark, folder, FACT, DIM_PATIENT))


def implausible_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag facts recorded before the patient's birth date or after their own load time."""
    return audits.find_date_violations(*read_tables(spark, folder, FACT, DIM_PATIENT))


def duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate allergy ids in the unaudited fact table, and whether their rows are identical."""
    return gate.find_duplicate_facts(read_table(spark, folder, DRAFT_FACT))


def unique_key_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check key uniqueness in the staging and unaudited star tables, and write out duplicates."""
    tables = _read_tables_as_dict(
        spark,
        folder,
        STG_PATIENT,
        STG_ALLERGY,
        DRAFT_DIM_PATIENT,
        *CODE_DIMENSIONS,
        DRAFT_FACT,
    )
    violations = open_output_store(spark, output).save(
        "repeated_keys", audits.find_key_violations(tables)
    )
    return audits.summarize_key_violations(tables, violations)


def not_null_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check the required columns of the unaudited tables, and write out the rows with nulls."""
    store = open_output_store(spark, output)
    tables = _read_tables_as_dict(spark, folder, DRAFT_DIM_PATIENT, DRAFT_FACT)
    incomplete_dfs = {
        f"incomplete_{table.name}": audits.find_incomplete_rows(table, df)
        for table, df in tables.items()
    }
    store.publish(store.write_all(incomplete_dfs))
    return audits.summarize_required_columns(tables)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in the unaudited fact table that have no matching dimension row."""
    return audits.find_foreign_key_violations(read_draft_star(spark, folder))


def single_current_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients without exactly one current version in the unaudited dimension."""
    return audits.find_current_version_violations(
        read_table(spark, folder, DRAFT_DIM_PATIENT)
    )


def version_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each patient's SCD2 intervals are contiguous and consistent with ``is_current``."""
    return audits.find_interval_violations(read_table(spark, folder, DRAFT_DIM_PATIENT))


def write_audit_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Try to publish the unaudited facts, first unchanged and then with violations dropped."""
    published_facts, draft_facts, patients = read_tables(
        spark, folder, FACT, DRAFT_FACT, DRAFT_DIM_PATIENT
    )
    store = open_output_store(spark, output)
    store.save(FACT.qualified_name, published_facts)
    candidates = {
        "draft": draft_facts,
        "screened": gate.drop_violations(draft_facts, patients),
    }
    attempts = []
    for name, candidate in candidates.items():
        result = gate.publish_if_clean(store, candidate, patients)
        attempts.append((name, *result, store.read(FACT.qualified_name).count()))
    return create_report_df(
        spark,
        attempts,
        """candidate string, candidate_rows bigint, duplicate_ids bigint, stale_facts bigint,
        published boolean, visible_rows bigint""",
    )


def fact_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the unaudited facts by allergy id and repair stale or invalid foreign keys."""
    store = open_output_store(spark, output)
    star = read_draft_star(spark, folder)
    with scratch_scope(spark):
        deduplicated_df, quarantined_df = repair.split_duplicates(star.facts)
        repaired_df = repair.repair_foreign_keys(star._replace(facts=deduplicated_df))
        store.publish(
            store.write_all(
                {"repaired_fact": repaired_df, "quarantined_fact": quarantined_df}
            )
        )
    return store.read("repaired_fact")


def allergen_display_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged allergen codes with conflicting displays, systems or categories."""
    return profiling.allergen_conflicts(read_table(spark, folder, STG_ALLERGY))


def approx_hot_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hot patient ids, such as placeholders, that account for a large share of the batch."""
    return profiling.heavy_hitters(read_table(spark, folder, STG_ALLERGY), "patient_id")


def approx_staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every staging column with exact completeness and an approximate distinct count."""
    return union_all(
        profiling.estimated_profile(df).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, df in _read_tables_as_dict(
            spark, folder, STG_PATIENT, STG_ALLERGY
        ).items()
    )


def _read_tables_as_dict(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[Table, DataFrame]:
    return dict(zip(tables, read_tables(spark, folder, *tables)))
