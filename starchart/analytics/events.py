"""Allergy event analytics: denormalized mart, severity cube, monthly trend and age quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starchart.analytics.population import get_known_patient_versions
from starchart.functions.temporal import completed_years
from starchart.schema import UNKNOWN_LABEL
from starchart.sources.tables import Star


def build_event_mart(star: Star) -> DataFrame:
    """Return one row per fact, with dimension attributes and the patient's age at recording."""
    recorded_day = F.col("recorded_date").cast("date")
    age = completed_years(F.col("birth_date"), recorded_day)
    return star.events().select(
        "source_allergy_id",
        "recorded_date",
        F.year(recorded_day).alias("recorded_year"),
        "patient_id",
        "gender",
        "city",
        "state",
        F.when(age >= 0, age).alias("age_years"),
        "allergen_code",
        "allergen_display",
        "category",
        "allergy_type",
        "reaction_code",
        "reaction_display",
        "severity",
        "criticality",
    )


def build_severity_cube(star: Star) -> DataFrame:
    """Count facts and distinct known patients in a cube of category, severity and criticality."""
    cube_columns = ["category", "severity", "criticality"]
    fact_counts = (
        star.facts.join(star.allergens, "allergen_key", "left")
        .join(star.severities, "severity_key", "left")
        .fillna(UNKNOWN_LABEL, cube_columns)
        .groupBy("patient_key", *cube_columns)
        .count()
    )
    return (
        fact_counts.join(
            get_known_patient_versions(star.patients), "patient_key", "left"
        )
        .select(
            *(F.col(name).alias(name) for name in cube_columns), "patient_id", "count"
        )
        .cube(*cube_columns)
        .agg(
            F.sum("count").alias("facts"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def compute_monthly_trend(star: Star) -> DataFrame:
    """Return gap-filled monthly fact counts per category, with running and trailing totals.

    The window functions run over the monthly aggregates rather than individual facts.
    """
    month = F.trunc(F.col("recorded_date").cast("date"), "month")
    monthly_counts = (
        star.facts.filter(F.isnotnull("recorded_date"))
        .join(star.allergens, "allergen_key", "left")
        .fillna(UNKNOWN_LABEL, ["category"])
        .groupBy("category", month.alias("counted_month"))
        .count()
    )
    # Fill gaps by exploding each month with data into itself and the empty months that follow.
    category_window = Window.partitionBy("category")
    next_month = F.lead("counted_month").over(category_window.orderBy("counted_month"))
    months_covered = F.coalesce(
        12 * (F.year(next_month) - F.year("counted_month"))
        + (F.month(next_month) - F.month("counted_month")),
        F.lit(1),
    )
    series = (
        monthly_counts.withColumn("covered", months_covered)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .select(
            "category",
            F.add_months("counted_month", F.col("step")).alias("month_start"),
            F.when(F.col("step") == 0, F.col("count")).otherwise(0).alias("facts"),
        )
    )
    month_window = category_window.orderBy("month_start")
    return series.withColumns(
        {
            "running_facts": F.sum("facts").over(month_window),
            "trailing_year": F.sum("facts").over(month_window.rowsBetween(-11, 0)),
            "year_before": F.lag("facts", 12).over(month_window),
        }
    )


def estimate_age_quantiles(
    star: Star,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of age at recording, in days, per category using quantile sketches."""
    age = F.datediff(F.col("recorded_date").cast("date"), "birth_date")
    ages = (
        star.facts.join(star.patients, "patient_key")
        .join(star.allergens, "allergen_key")
        .select("category", age.alias("age"))
        .filter("age >= 0")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = ages.groupBy("category").agg(
        F.count("*").alias("facts"),
        F.percentile_approx("age", probabilities, round(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return summary.select(
        "*", F.explode(by_percentile).alias("percentile", "age_days")
    ).select("category", "percentile", "facts", "age_days")
