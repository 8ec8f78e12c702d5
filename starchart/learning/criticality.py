"""High-criticality risk scores, used to prioritize unassessed allergies for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.learning.classifier import (
    predict_class_probabilities,
    is_held_out,
    build_feature_tokens,
)
from starchart.operators.running import with_start_offset

FEATURE_COLUMNS = (
    "allergen_code",
    "category",
    "allergy_type",
    "reaction_code",
    "severity",
)


def score_criticality(allergies: DataFrame) -> DataFrame:
    """Predict ``p_high`` for allergies rated neither high nor low, and for holdout rows."""
    criticality = F.lower("criticality")
    features_df = allergies.withColumns(
        {
            "label": F.when(criticality == "high", 1).when(criticality == "low", 0),
            "tokens": build_feature_tokens(FEATURE_COLUMNS),
        }
    )
    is_training = F.isnotnull("label") & ~is_held_out()
    scored_df = predict_class_probabilities(
        features_df.filter(is_training), features_df.filter(~is_training), 2
    )
    return scored_df.select(
        "allergy_id",
        F.when(F.isnull("label"), "score").otherwise("holdout").alias("row_role"),
        "label",
        F.get("probabilities", 1).alias("p_high"),
    )


def held_out_quality(scores: DataFrame) -> DataFrame:
    """Return a single row with the holdout row count, mean label, mean score and ROC AUC."""
    score_counts_df = (
        scores.filter("row_role = 'holdout'")
        .groupBy("p_high")
        .agg(F.count("*").alias("rows"), F.sum("label").cast("double").alias("high"))
        .withColumn("low", F.col("rows") - F.col("high"))
    )
    # Rank-based AUC: for each positive, count the lower-scored negatives plus half the tied ones.
    return with_start_offset(score_counts_df, "low", ["p_high"]).selectExpr(
        "coalesce(sum(rows), 0) AS held_out",
        "sum(high) / sum(rows) AS mean_label",
        "sum(p_high * rows) / sum(rows) AS mean_score",
        "try_divide(sum(high * (start + low / 2)), sum(high) * sum(low)) AS area_under_roc",
    )
