"""Streaming validation: quarantine invalid lines and maintain daily issue counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starchart.feeds import screening
from starchart.feeds.resources import FEEDS, Feed
from starchart.feeds.screening import (
    BLANK,
    ORIGIN_COLUMNS,
    RECORD_KEY_COLUMNS,
    USABLE,
    has_validation_status,
    filter_by_feed,
)
from starchart.operators.bloom import bloom_anti_join
from starchart.operators.grouping import flag_duplicates, union_all
from starchart.schema import LINEAGE
from starchart.scratch import materialize
from starchart.session import to_isolated_session, map_concurrently
from starchart.sources.store import TableStore
from starchart.streaming.sink import BatchChanges, start, read_or_empty

ACCEPTED_LINES = "accepted_lines"
REJECTED_LINES = "rejected_lines"
ALERT_COUNTS = "alert_counts"


def start_quarantine(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each non-blank line to either ``accepted_lines`` or ``rejected_lines``.

    A delivery's lines must arrive in file and line order, but batch boundaries may fall anywhere.
    """
    return start(lines, store, "quarantine", partial(route_lines, store), every)


def route_lines(store: TableStore, batch: DataFrame) -> BatchChanges:
    """Validate a micro-batch and split it into accepted and rejected lines.

    A record ID is a duplicate if it already appeared in the same delivery, in this batch or an
    earlier one.
    """

    def route_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
        validated_df = materialize(
            screening.validate_lines(filter_by_feed(batch, feed), feed.reading()).drop(
                "doc"
            )
        )
        valid_df = validated_df.filter(has_validation_status(USABLE)).drop("verdict")
        existing_df = filter_by_feed(
            read_or_empty(store, ACCEPTED_LINES, valid_df), feed
        )
        duplicates_df = materialize(
            _find_duplicate_lines(
                valid_df.select("record_id", *ORIGIN_COLUMNS), existing_df
            )
        )
        accepted_df = bloom_anti_join(valid_df, duplicates_df).withColumnRenamed(
            "line_text", "raw_line"
        )
        return accepted_df, screening.rejected_lines(validated_df, feed, duplicates_df)

    outputs = map(union_all, zip(*map_concurrently(store.spark, route_feed, FEEDS)))
    return BatchChanges(
        append=store.write_all(dict(zip((ACCEPTED_LINES, REJECTED_LINES), outputs)))
    )


def _find_duplicate_lines(valid_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the origin columns of duplicate valid lines, without shuffling the line text."""
    # File statistics let the scan skip deliveries older than any in this batch.
    min_delivered_at = valid_df.agg(F.min("delivered_at")).scalar()
    recent_df = accepted_df.filter(F.col("delivered_at") >= min_delivered_at)
    return (
        flag_duplicates(valid_df, "is_later", RECORD_KEY_COLUMNS, LINEAGE)
        .join(
            recent_df.selectExpr(*RECORD_KEY_COLUMNS, "true AS was_taken"),
            list(RECORD_KEY_COLUMNS),
            "left",
        )
        .filter("is_later OR was_taken")
        .select(*ORIGIN_COLUMNS)
    )


def start_alert_counts(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Keep ``alert_counts`` up to date; lines may arrive in any order.

    The state is one row per feed and day, so it needs no watermark and late lines always count.
    """

    def overwrite_counts(counts_df: DataFrame) -> BatchChanges:
        return BatchChanges(replace=[store.write(ALERT_COUNTS, counts_df)])

    # The number of state stores is fixed to the shuffle partition count when a query first starts.
    counts_df = to_isolated_session(
        daily_issue_counts(lines), {"spark.sql.shuffle.partitions": "2"}
    )
    return start(counts_df, store, ALERT_COUNTS, overwrite_counts, every, "complete")


def daily_issue_counts(lines: DataFrame) -> DataFrame:
    """Count lines, critical issues and warnings per feed and day, using row-level checks only."""

    def flag_issues(feed: Feed) -> DataFrame:
        parsed_df = screening.parse_lines(filter_by_feed(lines, feed), feed).filter(
            ~has_validation_status(BLANK)
        )
        missing_field_count = F.size(screening.get_missing_fields(feed))
        return parsed_df.select(
            "feed",
            F.col("delivered_at")
            .cast("date")
            .cast("timestamp_ntz")
            .alias("window_start"),
            (~has_validation_status(USABLE)).alias("is_critical"),
            F.when(has_validation_status(USABLE), missing_field_count)
            .otherwise(0)
            .alias("gaps"),
        )

    return (
        union_all(flag_issues(feed.reading_watched()) for feed in FEEDS)
        .groupBy("feed", "window_start")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_critical").alias("critical"),
            F.sum("gaps").alias("warnings"),
        )
        .withColumn("alert", F.col("critical") + F.col("warnings") > 0)
    )
