"""Data mart and report jobs. Each reads the star schema from a warehouse or plain table folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starchart.analytics import allergens, events, history, patients, research
from starchart.schema import DIM_PATIENT, FACT
from starchart.sources.store import open_output_store
from starchart.sources.tables import read_star, read_table, read_tables


def allergy_event_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a denormalized table of allergy events, partitioned by year."""
    # Rebalance to avoid small files within each year and to split skewed years across tasks.
    mart = events.build_event_mart(read_star(spark, folder)).hint(
        "rebalance", "recorded_year"
    )
    return open_output_store(spark, output).save(
        "allergy_event_mart", mart, ["recorded_year"]
    )


def research_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    least_group: int = 5,
    secret: str | None = None,
) -> DataFrame:
    """Publish pseudonymized allergy events with k-anonymous demographics."""
    store = open_output_store(spark, output)
    return research.publish_extract(
        store, read_star(spark, folder), least_group, secret
    )


def severity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts and patients by category, severity and criticality, with all subtotals."""
    return events.build_severity_cube(read_star(spark, folder))


def monthly_allergy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled monthly time series of recorded allergies per category."""
    return events.compute_monthly_trend(read_star(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distribution of patient age at recording for each allergy category."""
    return events.estimate_age_quantiles(read_star(spark, folder))


def patient_allergy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize allergies in one row per current patient, including patients with none."""
    return patients.build_allergy_profiles(read_star(spark, folder))


def repeated_allergy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate records for the same patient and allergen, and select the one to keep."""
    return patients.find_duplicate_records(read_star(spark, folder))


def allergen_prevalence_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten most prevalent allergens in each state."""
    return allergens.compute_prevalence_by_state(read_star(spark, folder))


def allergen_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find allergen pairs that co-occur in the same patients and compute their lift."""
    return allergens.compute_cooccurrence(read_star(spark, folder))


def frequent_allergen_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent allergen itemsets of any size across patients."""
    return allergens.find_frequent_itemsets(read_star(spark, folder))


def approx_patients_per_allergen(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient counts per allergen, per category and overall."""
    return allergens.estimate_distinct_patients(read_star(spark, folder))


def patient_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact to the patient version that was valid when the allergy was recorded."""
    return history.join_patient_version_as_of(
        *read_tables(spark, folder, FACT, DIM_PATIENT)
    )


def patient_census_by_month(
    spark: SparkSession,
    folder: str,
    first: date = date(2022, 1, 1),
    last: date = date(2025, 1, 1),
) -> DataFrame:
    """Count known patients per state at the start of each month."""
    return history.compute_monthly_census(
        read_table(spark, folder, DIM_PATIENT), first, last
    )


def patient_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of attribute-level changes from the patient history."""
    return history.get_attribute_changes(read_table(spark, folder, DIM_PATIENT))
