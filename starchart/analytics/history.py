"""Temporal queries over the SCD Type 2 patient dimension. Validity intervals use load time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.analytics.population import get_known_patient_versions
from starchart.functions.compare import is_distinct_from
from starchart.operators.as_of import as_of_join
from starchart.operators.grouping import attach
from starchart.operators.running import with_previous_value
from starchart.schema import PATIENT_ATTRIBUTES, UNKNOWN_CODE
from starchart.scratch import materialize

# Months per word of the census bitmask; must be small enough to avoid the bigint sign bit.
_WORD_BITS = 60


def join_patient_version_as_of(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each fact to the patient version that was valid when the allergy was recorded."""
    patient_facts = facts.join(patients, "patient_key", "left").select(
        "source_allergy_id", "patient_id", "recorded_date"
    )
    version = F.struct(
        F.col("patient_key").alias("as_of_key"), "city", "state", "postal_code"
    )
    versions = get_known_patient_versions(patients).withColumn("version", version)
    status = (
        F.when(
            F.isnull("patient_id") | (F.col("patient_id") == UNKNOWN_CODE), "no_patient"
        )
        .when(F.isnull("recorded_date"), "no_time")
        .when(F.isnull("version"), "no_version")
        .otherwise("matched")
    )
    joined = as_of_join(
        patient_facts, versions, "patient_id", "recorded_date", "source_allergy_id"
    )
    return joined.select(
        "source_allergy_id", "patient_id", status.alias("status"), "version.*"
    )


def compute_monthly_census(patients: DataFrame, start: date, end: date) -> DataFrame:
    """Count known patients per state at the start of each month in the given range.

    The range includes the months of both ``start`` and ``end``. To avoid exploding each version
    into one row per month, validity is encoded as a bitmask with one bit per month. The masks are
    ORed per patient and state, and only the distinct results are expanded into months.
    """
    num_months = 12 * (end.year - start.year) + end.month - start.month + 1
    word_start = F.col("word_start")
    one = F.lit(1).cast("bigint")

    def mask_months_before(time_column: str) -> Column:
        day = F.expr(f"date({time_column} - INTERVAL 1 MICROSECOND)")
        months_before = 12 * (F.year(day) - start.year) + F.month(day) - start.month + 1
        # Open-ended versions have a null end time, which ``least`` ignores.
        bits = F.least(
            F.least(months_before, F.lit(num_months)) - word_start, F.lit(_WORD_BITS)
        )
        return F.call_function("shiftleft", one, F.greatest(bits, F.lit(0))) - 1

    valid_mask = mask_months_before("effective_to").bitwiseAND(
        F.bitwise_not(mask_months_before("effective_from"))
    )
    mask_counts = (
        get_known_patient_versions(patients)
        .withColumn(
            "word_start", F.explode(F.lit(list(range(0, num_months, _WORD_BITS))))
        )
        .withColumn("valid", valid_mask)
        .groupBy("patient_id", "state", word_start)
        .agg(
            F.expr("bit_or(valid) AS present"),
            F.expr("bit_or(nvl2(phone, valid, 0)) AS phoned"),
        )
        .groupBy("state", word_start, "present", "phoned")
        .count()
    )
    census_date = F.add_months(F.lit(start.replace(day=1)), word_start + F.col("bit"))
    return (
        mask_counts.selectExpr("*", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit")
        .filter("getbit(present, bit) = 1")
        .groupBy(census_date.alias("census_date"), "state")
        .agg(
            F.expr("sum(count) AS patients"),
            F.expr("sum(count * getbit(phoned, bit)) reachable"),
        )
    )


def get_attribute_changes(patients: DataFrame) -> DataFrame:
    """Return one row per attribute change between versions, flagging reverts to earlier values."""
    values = F.array(*(F.col(name).cast("string") for name in PATIENT_ATTRIBUTES))
    versions = patients.select(
        "patient_id",
        F.col("effective_from").alias("changed_at"),
        values.alias("values"),
    )
    changes = materialize(
        with_previous_value(versions, "patient_id", "changed_at", F.col("values"))
        .filter(F.isnotnull("previous"))
        .select(
            "*",
            F.posexplode(F.lit(list(PATIENT_ATTRIBUTES))).alias("index", "field_name"),
        )
        .selectExpr(
            "patient_id",
            "changed_at",
            "field_name",
            "previous[index] AS old_value",
            "values[index] AS new_value",
        )
        .filter(is_distinct_from("old_value", "new_value"))
    )
    # A change is a revert if and only if its new value is the old value of an earlier change.
    by_old_value = changes.groupBy(
        "patient_id", "field_name", F.col("old_value").alias("new_value")
    )
    first_replaced = by_old_value.agg(F.min("changed_at").alias("first_left"))
    return attach(
        changes, first_replaced, ["patient_id", "field_name", "new_value"]
    ).selectExpr(*changes.columns, "(first_left < changed_at) IS TRUE AS reverted")
