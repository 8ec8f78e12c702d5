"""Data quality reports for feed senders. Each report takes the raw lines of one feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starchart.feeds.resources import ALLERGIES, PATIENTS, Feed
from starchart.feeds.screening import (
    BLANK,
    ENVELOPE_FIELDS,
    INVALID_JSON,
    MISSING_ID,
    ORIGIN_COLUMNS,
    RECORD_KEY_COLUMNS,
    USABLE,
    WRONG_TYPE,
    accepted,
    has_validation_status,
    get_missing_fields,
    parse_lines,
    reason,
    validate_lines,
)
from starchart.functions.text import clean
from starchart.operators.grouping import aggregate_rows, attach
from starchart.schema import LINEAGE
from starchart.scratch import materialize


def reconciliation(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the lines of each delivered file by validation outcome."""
    validated = materialize(
        parse_lines(lines, feed.reading_watched()).select(
            *ORIGIN_COLUMNS,
            "record_id",
            "verdict",
            (F.size(get_missing_fields(feed)) > 0).alias("has_gaps"),
        )
    )
    file_keys = ["delivered_at", "source_file"]
    unusable_statuses = (BLANK, INVALID_JSON, WRONG_TYPE, MISSING_ID)
    totals = validated.groupBy(*file_keys).agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(has_validation_status(status)).alias(status)
            for status in (*unusable_statuses, USABLE)
        ),
    )
    accepted_counts = (
        accepted(validated, "has_gaps")
        .groupBy(*file_keys)
        .agg(F.count("*").alias("accepted"), F.count_if("has_gaps").alias("warned"))
    )
    non_blank_count = F.col("line_count") - F.col(BLANK)
    return (
        totals.join(accepted_counts, file_keys, "left")
        .fillna(0)
        .select(
            _feed_name_column(feed),
            *file_keys,
            "line_count",
            *unusable_statuses,
            (F.col(USABLE) - F.col("accepted")).alias("duplicates"),
            "accepted",
            "warned",
            F.try_divide(non_blank_count - F.col("accepted"), non_blank_count).alias(
                "reject_rate"
            ),
        )
    )


def duplicate_conflicts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Find ids duplicated within a delivery and count copies that differ from the accepted one."""
    variants = (
        parse_lines(lines, feed)
        .filter(has_validation_status(USABLE))
        .groupBy(*RECORD_KEY_COLUMNS, *feed.attributes)
        .agg(F.count("*").alias("lines"), F.min(F.struct(*LINEAGE)).alias("first"))
    )
    records = variants.groupBy(*RECORD_KEY_COLUMNS).agg(
        F.sum("lines").alias("copies"), F.min(F.struct("first", "lines")).alias("kept")
    )
    return records.filter("copies > 1").select(
        _feed_name_column(feed),
        "delivered_at",
        "record_id",
        "copies",
        F.col("kept.first.source_file").alias("kept_file"),
        F.col("kept.first.source_line").alias("kept_line"),
        (F.col("copies") - F.col("kept.lines")).alias("conflicting"),
    )


def reject_outcomes(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report whether the id of each invalid JSON or wrong-type line was accepted then or later.

    These lines cannot be parsed reliably, so the id is a best-effort regex match on the text.
    """
    is_tracked_reject = has_validation_status(INVALID_JSON, WRONG_TYPE)
    extracted_id = clean(F.regexp_extract("line_text", '"id":"([^"]*)"', 1))
    validated = materialize(
        validate_lines(lines, feed.reading())
        .filter(is_tracked_reject | has_validation_status(USABLE))
        .withColumn(
            "record_id",
            F.when(is_tracked_reject, extracted_id).otherwise(F.col("record_id")),
        )
        .select(*ORIGIN_COLUMNS, "record_id", "verdict")
    )
    # Aggregate to one row per id and delivery, so the number of deliveries bounds the window size.
    record_deliveries = (
        validated.filter(F.isnotnull("record_id"))
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.bool_or(has_validation_status(USABLE)).alias("got_through"))
    )
    current_and_later_window = Window.partitionBy("record_id").orderBy(
        F.desc("delivered_at")
    )
    accepted_at = F.min(F.when(F.col("got_through"), F.col("delivered_at"))).over(
        current_and_later_window
    )
    outcomes = record_deliveries.select(
        *RECORD_KEY_COLUMNS, accepted_at.alias("accepted_at")
    )
    status = (
        F.when(F.isnull("record_id"), "no_id")
        .when(F.isnull("accepted_at"), "outstanding")
        .when(F.col("accepted_at") == F.col("delivered_at"), "same_run")
        .otherwise("later_run")
    )
    return attach(
        validated.filter(is_tracked_reject), outcomes, RECORD_KEY_COLUMNS
    ).select(
        _feed_name_column(feed),
        *LINEAGE,
        reason(feed).alias("reason"),
        F.col("record_id").alias("guessed_id"),
        "accepted_at",
        status.alias("status"),
    )


def field_usage(lines: DataFrame, feed: Feed) -> DataFrame:
    """Profile each delivery's top-level fields: frequency, first seen and whether they are read."""
    keys = F.array_distinct(F.json_object_keys("line_text"))
    records = accepted(validate_lines(lines, feed.reading()), keys.alias("keys"))
    usage = (
        records.select("delivered_at", F.explode("keys").alias("field_name"))
        .groupBy("delivered_at", "field_name")
        .agg(F.count("*").alias("records"))
    )
    usage = materialize(usage)
    # Every accepted document has an id, so that field's count is the delivery's record count.
    delivery_sizes = usage.filter("field_name = 'id'").select(
        "delivered_at", F.col("records").alias("size")
    )
    first_seen = usage.groupBy("field_name").agg(
        F.min("delivered_at").alias("first_seen")
    )
    return (
        usage.join(delivery_sizes, "delivered_at")
        .join(first_seen, "field_name")
        .select(
            _feed_name_column(feed),
            "delivered_at",
            "field_name",
            "records",
            (F.col("records") / F.col("size")).alias("share"),
            "first_seen",
            F.col("field_name").isin(*ENVELOPE_FIELDS, *feed.fields).alias("consumed"),
        )
    )


def dropped_entries(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the elements dropped from each array that staging reduces to a single element."""
    array_columns = {
        PATIENTS.name: {
            name: F.col(f"doc.{name}") for name in ("name", "telecom", "address")
        },
        ALLERGIES.name: {
            "category": F.col("doc.category"),
            "coding": F.col("doc.code.coding"),
            "reaction": F.col("doc.reaction"),
            "manifestation": F.get("doc.reaction", 0)["manifestation"],
        },
    }[feed.name]

    def build_length_stats(name: str) -> Column:
        length = F.col(name)
        return F.struct(
            F.lit(name).alias("list_name"),
            F.count("*").alias("records"),
            F.count_if(length == 0).alias("with_none"),
            F.count_if(length > 1).alias("with_several"),
            F.zeroifnull(F.sum(F.when(length > 1, length - 1))).alias("dropped"),
            F.zeroifnull(F.max(length)).alias("longest"),
        )

    lengths = (
        F.zeroifnull(F.array_size(items)).alias(name)
        for name, items in array_columns.items()
    )
    return aggregate_rows(
        accepted(validate_lines(lines, feed), *lengths),
        map(build_length_stats, array_columns),
    )


def _feed_name_column(feed: Feed) -> Column:
    return F.lit(feed.name).alias("feed")
