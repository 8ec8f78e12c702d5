"""Machine learning jobs.

Each job reads its input tables from ``folder``. Predictions are written to the optional ``output``
directory, together with a table of holdout evaluation metrics.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starchart.learning import categories, criticality, segments
from starchart.schema import STG_ALLERGY
from starchart.sources.store import open_output_store
from starchart.sources.tables import read_star, read_table

log = logging.getLogger(__name__)


def category_imputation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on labelled allergies and predict a category wherever it is missing."""
    proposals_df = categories.propose_categories(read_table(spark, folder, STG_ALLERGY))
    return _publish_predictions(
        "category_proposals", proposals_df, categories.held_out_accuracy, output
    )


def criticality_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the probability of high criticality for each unassessed allergy."""
    scores_df = criticality.score_criticality(read_table(spark, folder, STG_ALLERGY))
    return _publish_predictions(
        "criticality_scores", scores_df, criticality.held_out_quality, output
    )


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into eight segments by their allergens."""
    return segments.segment_patients(read_star(spark, folder))


def _publish_predictions(
    table_name: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    store = open_output_store(predictions_df.sparkSession, output)
    predictions_draft = store.write(table_name, predictions_df)
    metrics_draft = store.write(
        f"{table_name}_quality", evaluate(store.read_draft(predictions_draft))
    )
    store.publish([predictions_draft, metrics_draft])
    log.info(
        "%s, held out: %s", table_name, store.read_draft(metrics_draft).first().asDict()
    )
    return store.read(table_name)
