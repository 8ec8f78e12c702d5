"""Imputation of missing allergy categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.learning.classifier import (
    predict_class_probabilities,
    is_held_out,
    build_feature_tokens,
)
from starchart.operators.grouping import collect_distinct_values


def propose_categories(allergies: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each uncategorized allergy and each labelled holdout row.

    The code is the main signal for known allergens; display name tokens generalize to unseen ones.
    """
    display = F.lower(F.coalesce("allergen_display", F.lit("")))
    word_tokens = F.regexp_extract_all(display, F.lit(r"\p{L}+"), 0)
    code_tokens = build_feature_tokens(
        ["allergen_code", "allergen_system", "allergy_type"]
    )
    features_df = allergies.withColumn(
        "tokens", F.array_union(code_tokens, word_tokens)
    )
    is_training = F.isnotnull("category") & ~is_held_out()
    training_df = features_df.filter(is_training)

    # Safe to collect: staged categories come from a small controlled vocabulary.
    categories = collect_distinct_values(training_df, "category", most=10_000)
    category_array = F.lit(categories).cast("array<string>")
    labelled_df = training_df.withColumn(
        "label", F.array_position(category_array, F.col("category")) - 1
    )
    scored_df = predict_class_probabilities(
        labelled_df, features_df.filter(~is_training), len(categories)
    )
    argmax_position = F.array_position(
        "probabilities", F.array_max("probabilities")
    ).cast("int")
    return scored_df.select(
        "allergy_id",
        F.when(F.isnull("category"), "impute").otherwise("holdout").alias("row_role"),
        "category",
        F.get(category_array, argmax_position - 1).alias("predicted_category"),
    )


def held_out_accuracy(proposals: DataFrame) -> DataFrame:
    """Return a single row with the holdout row count and prediction accuracy."""
    is_correct = F.col("category").eqNullSafe(F.col("predicted_category"))
    return proposals.filter("row_role = 'holdout'").agg(
        F.count("*").alias("held_out"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
