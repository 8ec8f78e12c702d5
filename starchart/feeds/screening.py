"""Validate and deduplicate feed lines, producing staged rows, quarantined rejects and warnings.

Input lines have the columns ``source_file``, ``source_line``, ``delivered_at`` and ``raw_line``.
Lines with the same ``delivered_at`` form a delivery, and multiple deliveries can be validated at
once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.feeds.resources import Feed
from starchart.functions.json_syntax import classify_json_error
from starchart.functions.text import clean, clean_line
from starchart.operators.bloom import bloom_semi_join, split_duplicate_candidates
from starchart.operators.decoding import decode_json
from starchart.operators.grouping import first_per_key, flag_duplicates, union_all
from starchart.operators.numbering import interleaved_id
from starchart.schema import LINEAGE, REJECTS
from starchart.scratch import materialize
from starchart.sources.landing import is_landing_folder, read_landing
from starchart.sources.tables import read_table, ensure_parallelism

# Validation statuses stored in the ``verdict`` column, in order of precedence.
BLANK = "blank"
INVALID_JSON = "invalid_json"
WRONG_TYPE = "wrong_type"
MISSING_ID = "missing_id"
DUPLICATE = "duplicate"
USABLE = "usable"

_INVALID_JSON_REASON = "invalid JSON"

# Fields common to all resource types.
ENVELOPE_FIELDS = {"resourceType": "string", "id": "string"}

ORIGIN_COLUMNS = (*LINEAGE, "delivered_at")

# Deduplication key: an id must be unique within a delivery.
RECORD_KEY_COLUMNS = ("record_id", "delivered_at")


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's retained raw lines from a landing folder or a folder of tables."""
    if is_landing_folder(spark, folder):
        return ensure_parallelism(
            filter_by_feed(read_landing(spark, folder), feed).drop("feed")
        )
    return ensure_parallelism(read_table(spark, folder, feed.lines))


def tag_with_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``feed`` column so that lines from different feeds can be unioned."""
    return lines.withColumn("feed", F.lit(feed.name))


def filter_by_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines tagged with the given feed."""
    return lines.filter(F.col("feed") == feed.name)


def has_validation_status(*statuses: str) -> Column:
    """Return a predicate that matches validated lines with any of the given statuses."""
    return F.col("verdict").isin(*statuses)


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate each line independently; this needs no shuffle and supports streaming input.

    Replaces ``raw_line`` with the trimmed ``line_text`` and adds the decoded ``doc``, the cleaned
    ``record_id`` and the ``verdict``. Lines with duplicate ids are still ``USABLE`` at this stage.
    """
    trimmed = lines.withColumn("line_text", clean_line("raw_line")).drop("raw_line")
    decoded = decode_json(trimmed, "line_text", {**ENVELOPE_FIELDS, **feed.fields})
    record_id = clean("doc.id")
    status = (
        F.when(F.isnull("line_text"), BLANK)
        .when(F.isnull("doc"), INVALID_JSON)
        .when(~F.col("doc.resourceType").eqNullSafe(feed.resource_type), WRONG_TYPE)
        .when(record_id.isNull(), MISSING_ID)
        .otherwise(USABLE)
    )
    return decoded.withColumns({"record_id": record_id, "verdict": status})


def flatten(screened: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``doc`` with the feed's cleansed attributes."""
    derived_columns = {
        name: attr.derive(F.col(f"doc.{attr.field}"))
        for name, attr in feed.attributes.items()
    }
    return screened.withColumns(derived_columns).drop("doc")


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply all row-level transformations: validate each line, then flatten it."""
    return flatten(validate_lines(lines, feed), feed)


def accepted(screened: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate usable lines, keeping the first per id and delivery by file name and line number.

    Only ``record_id``, the ``ORIGIN_COLUMNS`` and the given columns are shuffled.
    """
    usable = screened.filter(has_validation_status(USABLE)).select(
        "record_id", *ORIGIN_COLUMNS, *columns
    )
    return first_per_key(usable, RECORD_KEY_COLUMNS, LINEAGE)


def get_staged_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the accepted records in the feed's staging schema, plus ``delivered_at``."""
    return to_staging_schema(accepted(parsed, *feed.attributes), feed)


def get_latest_staged_rows(
    parsed: DataFrame, feed: Feed, columns: Iterable[str]
) -> DataFrame:
    """Return each id with the given columns of its latest staged row, using a single shuffle."""
    usable = to_staging_schema(parsed.filter(has_validation_status(USABLE)), feed)
    key = feed.staging.primary_key
    age = F.expr("TIMESTAMP_NTZ '1970-01-01' - delivered_at")
    latest = F.min_by(
        F.struct(*columns), F.struct(F.isnull("delivered_at"), age, *LINEAGE)
    )
    return usable.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*")


def to_staging_schema(records: DataFrame, feed: Feed) -> DataFrame:
    """Project already accepted records to the schema returned by ``get_staged_rows``."""
    return records.selectExpr(
        f"record_id AS {feed.staging.primary_key}", *feed.attributes, *ORIGIN_COLUMNS
    )


def split_contested(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split usable lines into potential duplicates within a delivery and lines known to be unique.

    Only the former need deduplication; the rest can be accepted without a shuffle. ``screened`` is
    read several times, so pass a materialized DataFrame.
    """
    duplicate_candidates, unique_lines = split_duplicate_candidates(
        screened.filter(has_validation_status(USABLE)), RECORD_KEY_COLUMNS
    )
    return materialize(duplicate_candidates, dense=True), unique_lines


def find_duplicate_origins(screened: DataFrame) -> DataFrame:
    """Return the ``ORIGIN_COLUMNS`` of the usable lines that deduplication drops.

    Line text and non-duplicate lines are not shuffled. ``screened`` is read twice, so pass a
    materialized DataFrame.
    """
    usable = screened.filter(has_validation_status(USABLE)).select(
        "record_id", *ORIGIN_COLUMNS
    )
    duplicates = flag_duplicates(
        usable, "is_repeat", RECORD_KEY_COLUMNS, LINEAGE
    ).filter("is_repeat")
    return materialize(duplicates.select(*ORIGIN_COLUMNS))


def reason(feed: Feed) -> Column:
    """Return the human-readable rejection reason, or null for blank and usable lines."""
    article = "an" if feed.resource_type[0] in "AEIOU" else "a"
    return (
        F.when(has_validation_status(INVALID_JSON), _INVALID_JSON_REASON)
        .when(
            has_validation_status(WRONG_TYPE),
            f"not {article} {feed.resource_type} record",
        )
        .when(has_validation_status(MISSING_ID), "missing id")
        .when(has_validation_status(DUPLICATE), f"duplicate {feed.name} id")
    )


def is_invalid_line() -> Column:
    """Return a predicate for lines rejected by row-level validation, which excludes duplicates."""
    return has_validation_status(INVALID_JSON, WRONG_TYPE, MISSING_ID)


def drop_valid_line_text(screened: DataFrame) -> DataFrame:
    """Keep ``line_text`` only for invalid lines; it is cheaper to re-read the few duplicates."""
    return screened.withColumn(
        "line_text", F.when(is_invalid_line(), F.col("line_text"))
    )


def rejected_lines(
    screened: DataFrame,
    feed: Feed,
    duplicate_origins: DataFrame,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Return the lines of one feed to quarantine, each with its rejection reason and full text.

    Invalid lines are selected with a filter. The text for ``duplicate_origins`` is looked up in
    ``screened``, or in the raw ``lines`` if given, without shuffling the other lines.
    """
    text_source = (
        screened
        if lines is None
        else lines.withColumn("line_text", clean_line("raw_line"))
    )
    duplicate_lines = bloom_semi_join(
        text_source.select(*ORIGIN_COLUMNS, "line_text"), duplicate_origins
    )
    duplicate_rejects = duplicate_lines.withColumn("verdict", F.lit(DUPLICATE))
    return duplicate_rejects.unionByName(
        screened.filter(is_invalid_line()).select(*duplicate_rejects.columns)
    ).select(
        F.lit(feed.name).alias("feed"),
        *LINEAGE,
        reason(feed).alias("reason"),
        F.col("line_text").alias("raw_line"),
        F.col("delivered_at").alias("rejected_at"),
    )


def quarantine(feed_rejects: Iterable[DataFrame]) -> DataFrame:
    """Union the rejected lines of all feeds, adding a ``reject_id`` and any JSON ``fault``."""
    derived_columns = {
        "reject_id": interleaved_id(["source_line", "source_file", "feed"]),
        "fault": F.when(
            F.col("reason") == _INVALID_JSON_REASON,
            classify_json_error(F.col("raw_line")),
        ),
    }
    return union_all(feed_rejects).withColumns(derived_columns).select(*REJECTS.columns)


def get_missing_fields(feed: Feed) -> Column:
    """Return the names of the monitored attributes that are null after cleansing."""
    return F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in feed.watched))
    )


def warnings(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return one warning row per staged record and missing monitored attribute."""
    record_label = F.concat(
        F.lit(f"{feed.name.capitalize()} "), feed.staging.primary_key
    )
    return staged.withColumn("field_name", F.explode(get_missing_fields(feed))).select(
        F.lit(feed.name).alias("feed"),
        *LINEAGE,
        "field_name",
        "delivered_at",
        record_label.alias("record_label"),
        F.concat("field_name", F.lit(" is missing or invalid")).alias("message"),
    )
