"""Reports on how parsing and cleansing transform the raw values of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.feeds.resources import ALLERGIES, CATEGORIES, PATIENTS
from starchart.feeds.screening import (
    MISSING_ID,
    ORIGIN_COLUMNS,
    USABLE,
    accepted,
    has_validation_status,
    validate_lines,
)
from starchart.functions.temporal import parse_date, parse_timestamp
from starchart.functions.text import clean, first_non_blank
from starchart.functions.vocabulary import Vocabulary
from starchart.operators.grouping import fill_missing_labels
from starchart.schema import LINEAGE


def parse_patient_resources(lines: DataFrame) -> DataFrame:
    """Parse every patient document without cleansing, keeping all names, contacts and addresses."""
    addresses = F.col("doc.address").cast(
        """array<struct<
            line array<string>, city string, state string, postal_code string, country string>>"""
    )
    documents = validate_lines(lines, PATIENTS).filter(
        has_validation_status(USABLE, MISSING_ID)
    )
    return documents.select(
        *LINEAGE,
        F.col("doc.id").alias("resource_id"),
        "doc.gender",
        F.col("doc.birthDate").alias("birth_text"),
        F.col("doc.name").alias("names"),
        F.col("doc.telecom").alias("telecoms"),
        addresses.alias("addresses"),
    )


def summarize_text_cleansing(lines: DataFrame) -> DataFrame:
    """Count the accepted values that cleansing nulls, trims or preserves in eight patient fields."""
    address = F.get("doc.address", 0)
    fields = {
        "id": F.col("doc.id"),
        "gender": F.col("doc.gender"),
        "birthDate": F.col("doc.birthDate"),
        "family": F.get("doc.name", 0)["family"],
        **{name: address[name] for name in ("city", "state", "postalCode", "country")},
    }
    validated = validate_lines(
        lines, PATIENTS.reading("name", "gender", "birthDate", "address")
    )
    records = accepted(
        validated, *(value.alias(name) for name, value in fields.items())
    )
    grouped_values = records.unpivot([], list(fields), "field_name", "raw").groupBy(
        "field_name", "raw"
    )

    raw, cleaned = F.col("raw"), F.col("cleaned")
    conditions = {
        "absent": raw.isNull(),
        "blanked": raw.isNotNull() & cleaned.isNull(),
        "trimmed": raw != cleaned,
        "untouched": raw == cleaned,
    }
    report = (
        grouped_values.count()
        .withColumn("cleaned", clean(raw))
        .groupBy("field_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.count(raw).alias("distinct_before"),
            F.count_distinct(cleaned).alias("distinct_after"),
        )
    )
    return fill_missing_labels(report, "field_name", list(fields))


def parse_birth_dates(lines: DataFrame) -> DataFrame:
    """Return each accepted patient's birth date text, parsed date and parse status."""
    text = F.col("birth_text")
    status = (
        F.when(text.isNull(), "missing")
        .when(F.isnull("birth_date"), "invalid")
        .when(F.length(text) > len("YYYY-MM-DD"), "truncated")
        .otherwise("ok")
    )
    validated = validate_lines(lines, PATIENTS.reading("birthDate"))
    return (
        accepted(validated, clean("doc.birthDate").alias("birth_text"))
        .select(*LINEAGE, text, parse_date(text).alias("birth_date"))
        .withColumn("status", status)
    )


def parse_recorded_times(lines: DataFrame) -> DataFrame:
    """Return each accepted allergy's recorded time text, UTC timestamp and parse status."""
    text = F.col("recorded_text")
    status = (
        F.when(text.isNull(), "missing")
        .when(F.isnull("recorded_date"), "invalid")
        .otherwise("ok")
    )
    validated = validate_lines(lines, ALLERGIES.reading("recordedDate"))
    return (
        accepted(validated, clean("doc.recordedDate").alias("recorded_text"))
        .select(*LINEAGE, text, parse_timestamp(text).alias("recorded_date"))
        .withColumn("status", status)
    )


def count_category_mappings(
    lines: DataFrame, categories: Vocabulary = CATEGORIES
) -> DataFrame:
    """Return each raw category with its mapped vocabulary term and record count."""
    category_counts = (
        _get_raw_categories(lines)
        .groupBy("raw_category")
        .agg(F.count("*").alias("records"))
    )
    return category_counts.select(
        "raw_category", categories.conform("raw_category").alias("category"), "records"
    )


def find_unmapped_categories(
    lines: DataFrame, categories: Vocabulary = CATEGORIES
) -> DataFrame:
    """Return the accepted allergies whose category is present but not in the vocabulary."""
    return (
        _get_raw_categories(lines)
        .filter(
            F.isnotnull("raw_category") & categories.conform("raw_category").isNull()
        )
        .select(*ORIGIN_COLUMNS, F.col("record_id").alias("allergy_id"), "raw_category")
    )


def _get_raw_categories(lines: DataFrame) -> DataFrame:
    validated = validate_lines(lines, ALLERGIES.reading("category"))
    return accepted(
        validated, first_non_blank(F.col("doc.category")).alias("raw_category")
    )
