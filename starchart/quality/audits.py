"""Data quality audits for tables written without enforced constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.functions.compare import is_distinct_from
from starchart.operators.constraints import (
    any_null,
    find_orphan_keys,
    count_nulls,
    repeated_keys,
)
from starchart.operators.grouping import aggregate_rows, union_all
from starchart.operators.running import with_previous_value
from starchart.schema import DIMENSIONS, Table
from starchart.sources.tables import Star


def unique_keys(table: Table) -> dict[str, tuple[str, ...]]:
    """Return a table's unique keys by kind. An SCD2 dimension's natural key is not unique."""
    keys = {"primary": (table.primary_key,)}
    if table.natural_key and "is_current" not in table.columns:
        keys["natural"] = table.natural_key
    return keys


def find_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each duplicated value of each unique key, as JSON, with its row count."""
    return union_all(
        repeated_keys(df, key).select(
            *_key_label(table, kind),
            F.to_json(F.struct(*key)).alias("key_value"),
            "copies",
        )
        for table, df in tables.items()
        for kind, key in unique_keys(table).items()
    )


def summarize_key_violations(
    tables: Mapping[Table, DataFrame], violations: DataFrame
) -> DataFrame:
    """Return one pass/fail row per unique key, given ``find_key_violations`` of the same tables."""

    def count_checked_rows(table: Table, df: DataFrame) -> DataFrame:
        counts = (
            F.struct(
                *_key_label(table, kind),
                F.count_if(~any_null(key)).alias("checked_rows"),
            )
            for kind, key in unique_keys(table).items()
        )
        return aggregate_rows(df, counts)

    duplicate_counts = violations.groupBy("table_name", "key_kind").agg(
        F.count("*").alias("repeated_keys"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
    )
    return (
        union_all(count_checked_rows(table, df) for table, df in tables.items())
        .join(duplicate_counts, ["table_name", "key_kind"], "left")
        .fillna(0)
        .withColumn("passed", F.col("repeated_keys") == 0)
    )


def find_incomplete_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return rows with a null in any required column."""
    return df.filter(any_null(table.required))


def summarize_required_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per required column with its null count."""
    return union_all(
        count_nulls(df, table.required).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, df in tables.items()
    ).withColumn("passed", F.col("null_count") == 0)


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return the fact table's foreign keys that have no matching dimension row."""
    aggregates = F.count("*").alias("facts"), F.min("source_allergy_id").alias(
        "first_allergy_id"
    )
    return union_all(
        find_orphan_keys(star.facts, dimension, table.primary_key, *aggregates)
        .withColumnRenamed(table.primary_key, "missing_key")
        .select(F.lit(table.primary_key).alias("column_name"), "*")
        for table, dimension in zip(DIMENSIONS, star)
    )


def find_current_version_violations(patients: DataFrame) -> DataFrame:
    """Return patients that do not have exactly one current version."""
    return (
        patients.filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_versions"),
        )
        .filter("current_versions != 1")
        .withColumn(
            "problem",
            F.when(F.col("current_versions") > 1, "several").otherwise("none"),
        )
    )


def find_interval_violations(patients: DataFrame) -> DataFrame:
    """Return patients with reversed intervals, gaps, overlaps or inconsistent ``is_current`` flags."""
    start = F.col("effective_from")
    end = F.col("effective_to")
    intervals = (
        patients.dropna(subset=["patient_id", "effective_from"])
        .groupBy("patient_id", start, end)
        .agg(
            F.count_if(is_distinct_from("is_current", end.isNull())).alias("bad_flags")
        )
    )
    lagged_df = with_previous_value(
        intervals, "patient_id", "effective_from", F.struct(end), [end.asc_nulls_last()]
    )
    previous_end = F.col("previous.effective_to")
    overlaps = F.isnotnull("previous") & (
        previous_end.isNull() | (previous_end > start)
    )
    return (
        lagged_df.groupBy("patient_id")
        .agg(
            F.count("*").alias("intervals"),
            F.count_if(end < start).alias("reversed_intervals"),
            F.count_if(previous_end < start).alias("gap_count"),
            F.count_if(overlaps).alias("overlap_count"),
            F.sum("bad_flags").alias("bad_flags"),
        )
        .filter("reversed_intervals + gap_count + overlap_count + bad_flags > 0")
    )


def find_date_violations(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Return facts recorded before the patient's birth or after load time, one row per violation."""
    recorded_day, loaded_day = (
        F.col(col_name).cast("date") for col_name in ("recorded_date", "loaded_at")
    )

    def build_violation(name: str, condition: Column, reference_day: Column) -> Column:
        days_off = F.abs(F.datediff(recorded_day, reference_day))
        return F.when(
            condition,
            F.struct(F.lit(name).alias("problem"), days_off.alias("days_off")),
        )

    violations = F.array(
        build_violation(
            "before_birth", recorded_day < F.col("birth_date"), F.col("birth_date")
        ),
        build_violation(
            "after_load", F.col("recorded_date") > F.col("loaded_at"), loaded_day
        ),
    )
    return (
        facts.filter(F.isnotnull("recorded_date"))
        .join(patients, "patient_key", "left")
        .select("source_allergy_id", "recorded_date", F.inline(violations))
        .filter(F.isnotnull("problem"))
        .select("source_allergy_id", "problem", "recorded_date", "days_off")
    )


def _key_label(table: Table, kind: str) -> tuple[Column, Column]:
    return F.lit(table.name).alias("table_name"), F.lit(kind).alias("key_kind")
