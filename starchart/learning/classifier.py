"""Logistic regression over categorical features, where most examples are duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.scratch import materialize, new_scratch_path

# Precision of the Gaussian prior on each weight (L2 regularization), so that a value seen only
# once has little effect on a score.
_PRIOR_PRECISION = 1.0

# Each token is hashed to two features, so a single collision does not make two tokens identical.
_WEIGHTS_PER_TOKEN = 8
_MAX_WEIGHTS = 1 << 22


def is_held_out() -> Column:
    """Return whether a staged row is in the holdout set, which is every fifth source line."""
    return (F.col("source_line") % 5).eqNullSafe(0)


def build_feature_tokens(columns: Sequence[str]) -> Column:
    """Build one ``name=value`` token per column; a null value gets its own token."""
    return F.array(*(F.concat_ws("=", F.lit(name), name) for name in columns))


def predict_class_probabilities(
    training_df: DataFrame, scoring_df: DataFrame, classes: int
) -> DataFrame:
    """Train on ``training_df`` and add per-class ``probabilities`` to ``scoring_df``.

    Both need a ``tokens`` column, and ``training_df`` also needs a ``label`` in ``[0, classes)``.
    Duplicate examples are first aggregated into one weighted example, so training iterates over
    distinct examples only. Feature hashing lets every token contribute, whatever the cardinality.
    """
    examples_df = materialize(
        training_df.groupBy("tokens", "label").agg(F.count("*").alias("weight"))
    )
    class_counts = dict(examples_df.groupBy("label").sum("weight").collect())
    total_count = sum(class_counts.values())
    if len(class_counts) < 2:
        class_priors = [
            (class_counts.get(label, 0) + 1) / (total_count + classes)
            for label in range(classes)
        ]
        return scoring_df.withColumn(
            "probabilities", F.lit(class_priors).cast("array<double>")
        )

    num_tokens = examples_df.select(F.explode("tokens")).distinct().count()
    num_features = min(_WEIGHTS_PER_TOKEN * (num_tokens + 16), _MAX_WEIGHTS)
    hashing_tf = HashingTF(
        inputCol="twice", outputCol="features", numFeatures=num_features
    )

    def hash_features(df: DataFrame) -> DataFrame:
        doubled_tokens = F.expr(
            "concat(tokens, transform(tokens, token -> '#' || token))"
        )
        return hashing_tf.transform(df.withColumn("twice", doubled_tokens))

    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / total_count,
        standardization=False,
        tol=1e-3,
    )
    # Save and reload the model to drop its training summary, which references the SparkSession
    # and cannot always be serialized to executors.
    model_path = new_scratch_path(scoring_df.sparkSession, "model")
    estimator.fit(hash_features(examples_df)).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        hash_features(scoring_df)
    )
    return scored_df.select(
        *scoring_df.columns, vector_to_array("probability").alias("probabilities")
    )
