"""Jobs that load a staged batch into an existing star schema, in full or one step at a time.

Each job reads a folder of plain tables without modifying it. Any writes go to the optional
``output`` folder, which must not be an active warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.operators.grouping import union_all
from starchart.operators.merge import KEPT, OPENED, detect_changes
from starchart.operators.numbering import assign_surrogate_keys
from starchart.plans import dimensions, export, facts, recovery
from starchart.plans.views import readable_facts
from starchart.plans.warehouse import (
    Warehouse,
    compute_table_stats,
    with_unknown_member,
)
from starchart.schema import (
    DIM_ALLERGEN,
    DIM_PATIENT,
    DIM_REACTION,
    DIM_SEVERITY,
    DIMENSIONS,
    FACT,
    PATIENT_ATTRIBUTES,
    STAR_TABLES,
    STG_ALLERGY,
    STG_PATIENT,
    Table,
)
from starchart.session import map_concurrently
from starchart.sources.jdbc import Database, embedded_database
from starchart.sources.store import open_output_store
from starchart.sources.tables import (
    read_star,
    read_table,
    read_tables,
    create_report_df,
)

# A fixed default load time keeps job results reproducible.
DEFAULT_LOAD_TIME = datetime(2025, 1, 6, 3)

# The human-readable label column of each dimension.
_LABEL_COLUMNS = {
    DIM_PATIENT: "full_name",
    DIM_ALLERGEN: "allergen_display",
    DIM_REACTION: "reaction_display",
    DIM_SEVERITY: "severity",
}


def warehouse_init(
    spark: SparkSession, folder: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Initialise an empty and a populated warehouse twice each, and report the unknown members."""

    def initialise_twice(name: str, seed_tables: tuple[Table, ...]) -> DataFrame:
        warehouse = Warehouse(spark)
        warehouse.adopt(folder, seed_tables)
        warehouse.initialise(load_time)
        warehouse.initialise(load_time)
        return union_all(
            warehouse.read(table).selectExpr(
                f"'{name}' AS warehouse",
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                f"count_if({table.is_unknown_member}) AS unknown_rows",
                f"max({label_col}) FILTER (WHERE {table.is_unknown_member}) AS unknown_label",
            )
            for table, label_col in _LABEL_COLUMNS.items()
        )

    scenarios = {"empty": (), "existing": DIMENSIONS}
    return union_all(
        map_concurrently(spark, initialise_twice, scenarios, scenarios.values())
    )


def patient_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Classify patients as new, changed, unchanged or absent, and list the changed fields."""
    dimension, batch = read_tables(spark, folder, DIM_PATIENT, STG_PATIENT)
    return detect_changes(
        dimension, batch, "patient_key", "patient_id", PATIENT_ATTRIBUTES
    )


def patient_scd2_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Merge staged patients as SCD Type 2, closing changed versions and opening new ones."""
    dimension, batch = read_tables(spark, folder, DIM_PATIENT, STG_PATIENT)
    seeded = _ensure_unknown_member(DIM_PATIENT, dimension, load_time)
    merged = dimensions.merge_patients(seeded, batch, load_time)
    if seeded is not dimension:
        is_seeded_row = F.expr(DIM_PATIENT.is_unknown_member) & (
            F.col("action") == KEPT
        )
        merged = merged.withColumn(
            "action", F.when(is_seeded_row, OPENED).otherwise(F.col("action"))
        )
    return open_output_store(spark, output).save(DIM_PATIENT.name, merged)


def allergen_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert allergens from the staged allergies into their SCD Type 1 dimension."""
    merged = _merge_codes(spark, folder, output, DIM_ALLERGEN)
    return merged.select(
        "allergen_key",
        *DIM_ALLERGEN.natural_key,
        "allergen_display",
        "allergen_system",
        "action",
    )


def reaction_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert reactions from the staged allergies into their SCD Type 1 dimension."""
    return _merge_codes(spark, folder, output, DIM_REACTION)


def severity_insert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add new (severity, criticality) pairs to their insert-only dimension."""
    return _merge_codes(spark, folder, output, DIM_SEVERITY)


def dimension_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the dimension step and report the affected row counts for all four dimensions."""
    warehouse = Warehouse(spark, output)
    warehouse.adopt(folder, [STG_PATIENT, STG_ALLERGY, *DIMENSIONS], copy=False)
    return create_report_df(
        spark,
        dimensions.load_dimensions(warehouse, load_time),
        """table_name string, rows_before bigint, inserted bigint, closed bigint, matched bigint,
        rows_after bigint""",
    )


def fact_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up keys for staged allergies in the existing dimensions to find missing members."""
    star = read_star(spark, folder)
    fallback_key = facts.unknown_patient_key(star.patients.filter("is_current"))
    return facts.look_up_keys(
        read_table(spark, folder, STG_ALLERGY), star, fallback_key
    ).select(
        "allergy_id",
        "patient_key",
        "patient_found",
        "allergen_key",
        "reaction_key",
        "severity_key",
    )


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new allergies deterministic, gap-free keys in ID order, preserving existing keys."""
    existing, staged = read_tables(spark, folder, FACT, STG_ALLERGY)
    incoming = staged.withColumnRenamed("allergy_id", "source_allergy_id")
    return assign_surrogate_keys(existing, incoming, FACT.primary_key, FACT.natural_key)


def fact_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the dimension step and the quality-gated fact step, and return the published facts."""
    warehouse = _run_dimension_step(spark, folder, output, load_time)
    facts.load_facts(warehouse, load_time)
    published = readable_facts(warehouse.star(), FACT.primary_key)
    excluded_cols = (
        FACT.primary_key,
        "allergen_display",
        "allergen_system",
        "reaction_display",
    )
    return published.select(FACT.primary_key, *published.drop(*excluded_cols).columns)


def fact_load_metrics(
    spark: SparkSession, folder: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Count the facts that an upsert would insert, repair, repoint, change or leave unchanged."""
    warehouse = _run_dimension_step(spark, folder, None, load_time)
    return facts.upsert_outcomes(warehouse.star(), warehouse.read(STG_ALLERGY))


def gate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """List the facts that a staged batch puts at risk, and which would fail the quality gate."""
    batch = read_tables(spark, folder, STG_PATIENT, STG_ALLERGY)
    return recovery.forecast_gate(read_star(spark, folder), *batch)


def stale_fact_repoint(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Repoint stale facts to current patient versions to unblock the gate without a resend."""
    warehouse = Warehouse(spark, output)
    warehouse.adopt(folder, [DIM_PATIENT, FACT])
    recovery.repoint_stale_facts(warehouse)
    return warehouse.read(FACT)


def database_export(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Export the star schema twice to show that exports overwrite, then profile the result."""
    database = database or embedded_database(spark)
    star = read_star(spark, folder)
    export.export_star(star, database)
    export.export_star(star, database)
    return export.star_profile(export.read_exported_star(spark, database))


def _merge_codes(
    spark: SparkSession, folder: str, output: str | None, table: Table
) -> DataFrame:
    dimension, allergies = read_tables(spark, folder, table, STG_ALLERGY)
    merged = dimensions.merge_code_dimension(
        table, _ensure_unknown_member(table, dimension, DEFAULT_LOAD_TIME), allergies
    )
    return open_output_store(spark, output).save(table.name, merged)


def _ensure_unknown_member(
    table: Table, dimension: DataFrame, load_time: datetime
) -> DataFrame:
    """Add the unknown member if it is missing; otherwise return the same DataFrame object."""
    stats = compute_table_stats(table, dimension)
    if stats["unknown_rows"]:
        return dimension
    return with_unknown_member(table, dimension, stats["last_key"], load_time)


def _run_dimension_step(
    spark: SparkSession, folder: str, output: str | None, load_time: datetime
) -> Warehouse:
    warehouse = Warehouse(spark, output)
    warehouse.adopt(folder, [STG_PATIENT, STG_ALLERGY, *STAR_TABLES], copy=False)
    dimensions.load_dimensions(warehouse, load_time)
    return warehouse
