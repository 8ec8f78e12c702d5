"""How widespread allergens are, alone and together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starchart.analytics.population import (
    build_allergen_baskets,
    get_current_patients,
    get_known_patient_versions,
    patient_allergens,
)
from starchart.functions.sketches import distinct_sketch_agg
from starchart.operators.grouping import attach
from starchart.operators.itemsets import frequent_itemsets
from starchart.operators.pairing import find_cooccurring_pairs
from starchart.scratch import materialize
from starchart.sources.tables import Star


def compute_prevalence_by_state(star: Star, places: int = 10) -> DataFrame:
    """The most widespread allergens of each state, by the share of its patients who have them."""
    residents = get_current_patients(star.patients, "state")
    population = residents.groupBy("state").agg(F.count("*").alias("state_patients"))
    # The window ranks one row per allergen, not patients.
    ranking = Window.partitionBy("state").orderBy(F.desc("patients"), "allergen_code")
    leaders = (
        patient_allergens(star)
        .join(residents, "patient_id")
        .groupBy("state", "allergen_code")
        .agg(F.count("*").alias("patients"))
        .withColumn("place", F.row_number().over(ranking))
        .filter(F.col("place") <= places)
    )
    return attach(leaders, population, ["state"], "inner").select(
        "state",
        "place",
        "allergen_code",
        "patients",
        "state_patients",
        (F.col("patients") / F.col("state_patients")).alias("prevalence"),
    )


def compute_cooccurrence(star: Star) -> DataFrame:
    """The allergen pairs that at least two patients share, and their lift over chance."""
    holdings = materialize(patient_allergens(star))
    pairs = find_cooccurring_pairs(holdings, "patient_id", "allergen_code").toDF(
        "code_a", "code_b", "both_patients"
    )
    reach = holdings.groupBy("allergen_code").count()
    for side in ("a", "b"):
        pairs = pairs.join(
            reach.toDF(f"code_{side}", f"patients_{side}"), f"code_{side}"
        )
    everyone = holdings.agg(F.count_distinct("patient_id")).scalar()
    chance = F.col("patients_a").cast("double") * F.col("patients_b")
    lift = F.col("both_patients").cast("double") * everyone / chance
    return pairs.select(
        "code_a",
        "code_b",
        "both_patients",
        "patients_a",
        "patients_b",
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    star: Star, min_patients: int = 3, one_in: int = 500
) -> DataFrame:
    """The allergen sets of any size that ``min_patients``, and one patient in ``one_in``, share."""
    baskets = materialize(build_allergen_baskets(star).select("codes"))
    everyone = baskets.count()
    needed = max(min_patients, math.ceil(everyone / one_in))
    return frequent_itemsets(baskets, "codes", needed).select(
        F.array_join("items", "|").alias("allergen_codes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("patients"),
        F.try_divide("baskets", F.lit(everyone)).alias("support"),
    )


def estimate_distinct_patients(star: Star) -> DataFrame:
    """Facts and estimated distinct patients per allergen code, per category and overall.

    The facts are sketched once, by code and category; the three levels merge those sketches.
    """
    cells = (
        star.facts.join(get_known_patient_versions(star.patients), "patient_key")
        .join(star.allergens, "allergen_key")
        .groupBy("allergen_code", "category")
        .agg(
            F.count("*").alias("facts"),
            distinct_sketch_agg("patient_id").alias("sketch"),
        )
    )
    levels = F.expr(
        "map('allergen', allergen_code, 'category', category, 'all', 'all')"
    )
    return (
        cells.select(F.explode(levels).alias("level", "member"), "facts", "sketch")
        .groupBy("level", "member")
        .agg(
            F.sum("facts").alias("facts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients_estimate"),
        )
    )
