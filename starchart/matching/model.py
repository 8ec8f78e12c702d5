"""Probabilistic record linkage of patient IDs with an unsupervised Fellegi-Sunter model.

Two IDs are compared on name, birth date and contact details, across all versions of each. Every
comparison is weighted by the likelihood ratio of its outcome for a match versus a non-match:

* Non-match (u) probabilities are estimated directly from the data. Exact matches are adjusted for
  term frequency, so a placeholder value is weak evidence; other outcomes are counted over randomly
  paired IDs.
* Match (m) probabilities and the proportion of matching pairs are fitted by EM; see ``mixture``.

Address and phone form a single comparison because they are strongly correlated.
"""

from __future__ import annotations

import logging
import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starchart.analytics.population import get_known_patient_versions
from starchart.functions.text import clean, digits
from starchart.matching import mixture
from starchart.matching.mixture import COMPARISONS, OutcomeProbabilities
from starchart.operators.components import star_edges
from starchart.operators.edit_distance import find_similar_records
from starchart.operators.grouping import union_all
from starchart.operators.pairing import with_group_size
from starchart.scratch import materialize
from starchart.session import run_concurrently, map_concurrently

log = logging.getLogger(__name__)

MAX_TYPO_EDITS = 2

ATTRIBUTE_KINDS = ["name", "birth_date", "address", "phone"]
ATTRIBUTE_KEY = ["value", "kind"]


def match_probabilities(patients: DataFrame) -> DataFrame:
    """Score every candidate pair of IDs; see ``candidate_pairs`` for the blocking rules."""
    versions = materialize(_normalize_versions(patients))
    attributes = _explode_attributes(versions)
    distinct_attributes = attributes.select("patient_id", *ATTRIBUTE_KEY).distinct()
    shared_attributes, summaries = map_concurrently(
        patients.sparkSession,
        materialize,
        [
            with_group_size(distinct_attributes, ATTRIBUTE_KEY, "holders").filter(
                "holders > 1"
            ),
            _summarize_patients(attributes),
        ],
    )
    names = distinct_attributes.filter("kind = 'name'").select("patient_id", "value")
    compared_pairs, non_match_probs, patient_count = run_concurrently(
        patients.sparkSession,
        [
            lambda: materialize(
                _compare_pairs(
                    candidate_pairs(versions, shared_attributes),
                    summaries,
                    shared_attributes,
                    names,
                )
            ),
            lambda: _estimate_non_match_probabilities(
                summaries, shared_attributes, names
            ),
            summaries.count,
        ],
    )
    compared_pairs = compared_pairs.select(
        "*", _non_match_log_likelihood(non_match_probs, patient_count)
    )

    # Safe to collect: outcome combinations times rounded log-likelihoods is a few thousand rows at most.
    rounded_log_likelihood = F.round("log_coincidence", 1).alias("log_coincidence")
    patterns = (
        compared_pairs.groupBy(*COMPARISONS, rounded_log_likelihood)
        .agg(F.count("*").alias("pairs"))
        .collect()
    )
    same_person, same_household = mixture.fit(patterns, math.comb(patient_count, 2))
    log.info(
        "learnt for one human %s, and for one household %s", same_person, same_household
    )
    return compared_pairs.select(
        F.col("a").alias("patient_a"),
        F.col("b").alias("patient_b"),
        *(
            F.col(comparison).alias(f"{comparison}_agreement")
            for comparison in COMPARISONS
        ),
        (
            1 / (1 + (1 + same_household.odds_column()) / same_person.odds_column())
        ).alias("p_match"),
    )


def candidate_pairs(versions: DataFrame, shared_attributes: DataFrame) -> DataFrame:
    """Return ID pairs ``a < b`` sharing two attributes of a version, or one and a similar name.

    The same rule applies at any block size: IDs with identical attributes are represented by their
    minimum ID. Each is paired with that representative, and only representatives are fuzzy-matched
    on name. The pairs therefore connect all related IDs while growing linearly with block size.
    """
    group_keys = [*ATTRIBUTE_KEY, "name"]
    named_attributes = (
        _explode_attributes(versions)
        .join(shared_attributes, ["patient_id", *ATTRIBUTE_KEY], "left_semi")
        .dropna()
    )
    representatives = named_attributes.groupBy(*group_keys).agg(
        F.min("patient_id").alias("patient_id")
    )
    fuzzy_pairs = find_similar_records(
        representatives.filter("kind != 'name'"),
        "patient_id",
        ATTRIBUTE_KEY,
        "name",
        MAX_TYPO_EDITS,
    )

    # An exact name match is sufficient: it counts as both a shared attribute and a similar name.
    attribute_pairs = [
        F.array(*kinds)
        for kinds in (("name", "name"), *combinations(ATTRIBUTE_KINDS, 2))
    ]
    blocking_keys = versions.select(
        "patient_id", F.posexplode(F.array(*attribute_pairs)).alias("kinds", "values")
    )
    blocking_keys = blocking_keys.filter(
        "forall(values, value -> value IS NOT NULL)"
    ).distinct()
    exact_pairs = star_edges(blocking_keys, "patient_id", ["values", "kinds"]).toDF(
        "b", "a"
    )
    return union_all(
        [exact_pairs, fuzzy_pairs.selectExpr("id_a AS a", "id_b AS b")]
    ).distinct()


def _normalize_versions(patients: DataFrame) -> DataFrame:
    """Return the distinct versions of each ID, lowercased and stripped of punctuation."""

    def normalize_text(text: Column) -> Column:
        return clean(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))

    address = F.when(
        F.isnotnull("address_line"), F.concat_ws(" ", "address_line", "city")
    )
    versions = get_known_patient_versions(patients).select(
        "patient_id",
        normalize_text(F.col("full_name")).alias("name"),
        F.col("birth_date").cast("string"),
        normalize_text(address).alias("address"),
        digits("phone").alias("phone"),
    )
    return versions.distinct()


def _explode_attributes(versions: DataFrame) -> DataFrame:
    """Unpivot each version into one row per non-null attribute, keeping the version's ``name``."""
    attributes = versions.unpivot(
        ["patient_id", "name"], ATTRIBUTE_KINDS, "kind", "value"
    )
    return attributes.filter(F.isnotnull("value"))


def _summarize_patients(attributes: DataFrame) -> DataFrame:
    """Return each ID's history size and a presence flag for each attribute kind."""
    presence_flags = (
        F.expr(f"bool_or(kind = '{kind}') AS {kind}") for kind in ATTRIBUTE_KINDS
    )
    return attributes.groupBy("patient_id").agg(
        F.struct(F.count("*").alias("history"), *presence_flags).alias("person")
    )


def _compare_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Flag whether any historical names of each pair's two IDs are close in edit distance."""
    for side in "ab":
        pairs = pairs.join(names.toDF(side, f"name_{side}"), side)
    edit_distance = F.levenshtein("name_a", "name_b")
    return pairs.groupBy("a", "b").agg(
        F.bool_or(edit_distance <= MAX_TYPO_EDITS).alias("is_typo"),
        F.bool_or(
            2 * edit_distance <= F.least(F.length("name_a"), F.length("name_b"))
        ).alias("is_similar"),
    )


def _compare_pairs(
    pairs: DataFrame,
    summaries: DataFrame,
    shared_attributes: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Return each comparison's outcome and the number of IDs with its rarest matching value."""
    for side in "ab":
        pairs = pairs.join(summaries.toDF(side, f"of_{side}"), side)
    pairs = materialize(_with_min_shared_frequency(pairs, shared_attributes))

    def both_have(kind: str) -> Column:
        return F.col(f"of_a.{kind}") & F.col(f"of_b.{kind}")

    same_name, same_birth_date, same_address, same_phone = (
        F.isnotnull(f"{k}_holders") for k in ATTRIBUTE_KINDS
    )
    name_outcome = (
        F.when(same_name, "equal")
        .when(F.col("is_typo"), "typo")
        .when(F.col("is_similar"), "similar")
        .when(both_have("name"), "different")
    )
    birth_date_outcome = F.when(same_birth_date, "equal").when(
        both_have("birth_date"), "different"
    )
    contact_outcome = (
        F.when(same_address & same_phone, "both")
        .when(same_address | same_phone, "one")
        .when(both_have("address") | both_have("phone"), "different")
    )
    return pairs.join(
        _compare_names(pairs.filter(~same_name), names), ["a", "b"], "left"
    ).select(
        "a",
        "b",
        name_outcome.alias("name"),
        birth_date_outcome.alias("birth_date"),
        contact_outcome.alias("contact"),
        "name_holders",
        "birth_date_holders",
        F.least("address_holders", "phone_holders").alias("contact_holders"),
    )


def _with_min_shared_frequency(
    pairs: DataFrame, shared_attributes: DataFrame
) -> DataFrame:
    """Add ``<kind>_holders``, the frequency of the pair's rarest shared value, or null if none.

    The shorter history is looked up in the longer one, so an ID with very many versions does not
    cause join fan-out for each of its pairs.
    """
    directed_pairs = pairs.selectExpr(
        "*",
        "if(of_a.history < of_b.history, a, b) AS patient_id",
        "if(of_a.history < of_b.history, b, a) AS other",
    )
    min_frequencies = (
        F.expr(f"min(if(kind = '{kind}', holders, NULL)) {kind}_holders")
        for kind in ATTRIBUTE_KINDS
    )
    return (
        directed_pairs.join(shared_attributes.drop("holders"), "patient_id", "left")
        .join(
            shared_attributes.withColumnRenamed("patient_id", "other"),
            ["other", *ATTRIBUTE_KEY],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg(*min_frequencies)
    )


def _estimate_non_match_probabilities(
    summaries: DataFrame, shared_attributes: DataFrame, names: DataFrame
) -> OutcomeProbabilities:
    """Estimate non-match probabilities by comparing each ID with the next one in hash order."""
    id_hash = F.xxhash64("patient_id")
    next_id = F.lead("patient_id").over(
        Window.partitionBy(id_hash % 512).orderBy(id_hash)
    )
    random_pairs = summaries.select("patient_id", next_id).toDF("a", "b")
    patterns = (
        _compare_pairs(random_pairs, summaries, shared_attributes, names)
        .groupBy(*COMPARISONS)
        .count()
        .collect()
    )
    return mixture.estimate_outcome_probabilities(
        ((row, row["count"]) for row in patterns), mixture.NON_MATCH_PRIORS
    )


def _non_match_log_likelihood(
    non_match_probs: OutcomeProbabilities, patient_count: int
) -> Column:
    """Return the log-likelihood of a pair's comparison outcomes, assuming it is a non-match."""
    log_likelihood = F.lit(0.0)
    min_probability = 1 / max(patient_count - 1, 1)
    for comparison in COMPARISONS:
        term_frequency = (F.col(f"{comparison}_holders") - 1) * min_probability
        probability = F.coalesce(
            term_frequency,
            mixture.outcome_probability(comparison, non_match_probs),
            F.lit(1.0),
        )
        # Floor the probability so no outcome outweighs an exact match on the rarest possible value.
        log_likelihood += F.log(F.greatest(probability, F.lit(min_probability)))
    return log_likelihood.alias("log_coincidence")
