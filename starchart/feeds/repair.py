"""Repair and revalidate lines that were quarantined as invalid JSON.

A repair succeeds only if the result is strict JSON and passes the standard validation. Truncated
lines are left for the sender to fix, since staging a partial record would overwrite its remaining
warehouse columns with nulls. The exception is a line that needs only a closing brace and contains
every field that staging reads, so any lost content cannot affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.feeds.resources import Feed
from starchart.feeds.screening import (
    DUPLICATE,
    INVALID_JSON,
    ORIGIN_COLUMNS,
    RECORD_KEY_COLUMNS,
    USABLE,
    has_validation_status,
    parse_lines,
    reason,
    validate_lines,
)
from starchart.functions.json_repair import JSON_REPAIRS, split_documents
from starchart.functions.json_syntax import is_json
from starchart.operators.decoding import evaluate_once
from starchart.operators.grouping import attach, first_per_key
from starchart.schema import LINEAGE
from starchart.scratch import materialize


def repair_quarantined_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Repair and revalidate the invalid JSON lines of a feed.

    Returns one parsed row per document found on those lines, with its ``document_no``, the repairs
    applied (``mends``) and a new ``verdict``. A repaired record never replaces one already
    accepted from the same delivery; it is marked ``DUPLICATE`` instead.
    """
    validated = materialize(
        validate_lines(lines, feed.reading())
        .filter(has_validation_status(USABLE, INVALID_JSON))
        .withColumn(
            "line_text", F.when(has_validation_status(INVALID_JSON), F.col("line_text"))
        )
        .select(*ORIGIN_COLUMNS, "record_id", "verdict", "line_text")
    )
    repaired = materialize(
        parse_lines(
            _repair_lines(validated.filter(has_validation_status(INVALID_JSON)), feed),
            feed,
        )
    )

    precedence = ["was_mended", *LINEAGE, "document_no"]
    candidates = validated.withColumn("was_mended", F.lit(False)).unionByName(
        repaired.withColumn("was_mended", F.lit(True)), allowMissingColumns=True
    )
    position = F.struct(*LINEAGE, "document_no")
    accepted_positions = first_per_key(
        candidates.filter(has_validation_status(USABLE)).select(
            *RECORD_KEY_COLUMNS, *precedence
        ),
        RECORD_KEY_COLUMNS,
        precedence,
    ).select(*RECORD_KEY_COLUMNS, position.alias("winner"))
    is_duplicate = has_validation_status(USABLE) & (position != F.col("winner"))
    return (
        attach(repaired, accepted_positions, RECORD_KEY_COLUMNS)
        .withColumn(
            "verdict", F.when(is_duplicate, DUPLICATE).otherwise(F.col("verdict"))
        )
        .drop("winner")
    )


def classify_repair_outcomes(repaired: DataFrame, feed: Feed) -> DataFrame:
    """Classify each document as ``restaged``, ``already_staged`` or ``left_for_sender``."""
    is_repaired = ~has_validation_status(INVALID_JSON)
    outcome = (
        F.when(has_validation_status(USABLE), "restaged")
        .when(has_validation_status(DUPLICATE), "already_staged")
        .otherwise("left_for_sender")
    )
    return repaired.select(
        F.lit(feed.name).alias("feed"),
        *ORIGIN_COLUMNS,
        "document_no",
        outcome.alias("outcome"),
        reason(feed).alias("reason"),
        "record_id",
        F.when(is_repaired, F.col("mends")).alias("mends"),
        F.when(is_repaired, F.col("line_text")).alias("mended_line"),
    )


def _repair_lines(malformed_lines: DataFrame, feed: Feed) -> DataFrame:
    def add_closing_brace(text: Column) -> Column:
        closed_text = F.concat(text, F.lit("}"))
        missing_fields = F.array_except(
            F.lit(list(feed.fields)), F.json_object_keys(closed_text)
        )
        # Skip lines that end in a digit, since the number may have been truncated.
        is_complete = (
            ~text.rlike(r"\d\z")
            & is_json(closed_text)
            & (F.array_size(missing_fields) == 0)
        )
        return F.when(is_complete, closed_text).otherwise(text)

    documents = malformed_lines.withColumn(
        "documents", split_documents(F.col("line_text"))
    ).select(
        *ORIGIN_COLUMNS,
        F.when(F.size("documents") > 1, "several documents").alias("mends"),
        F.posexplode("documents").alias("index", "raw_line"),
    )
    for name, repair_fn in {**JSON_REPAIRS, "missing brace": add_closing_brace}.items():
        applied_repairs = F.when(
            F.col("next") != F.col("raw_line"), F.concat_ws(", ", "mends", F.lit(name))
        )
        documents = (
            evaluate_once(documents, "next", repair_fn(F.col("raw_line")))
            .withColumns(
                {
                    "mends": applied_repairs.otherwise(F.col("mends")),
                    "raw_line": F.col("next"),
                }
            )
            .drop("next")
        )
    return documents.withColumn("document_no", F.col("index") + 1).drop("index")
