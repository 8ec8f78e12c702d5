"""Streaming warehouse load that runs the full pipeline for each incoming delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starchart.feeds.resources import CATEGORIES, Feed, build_feeds_for_load
from starchart.feeds.screening import filter_by_feed, parse_lines, drop_valid_line_text
from starchart.functions.temporal import timestamp_literal
from starchart.functions.vocabulary import Vocabulary
from starchart.plans.load import complete_run, find_pending_runs
from starchart.plans.staging import ParsedFeed, chunk_backlog, prepare_parsed
from starchart.plans.warehouse import Warehouse
from starchart.scratch import materialize
from starchart.session import map_concurrently
from starchart.streaming.sink import BatchChanges, start


def start_warehouse_load(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    categories: Vocabulary = CATEGORIES,
) -> StreamingQuery:
    """Load each delivery as a separate run. Deliveries must arrive complete and in time order.

    A failed quality gate is recorded with the run and does not stop the stream. Neither does a
    delivery that is older than the latest run: it is logged as an error and skipped.
    """
    return start(
        lines,
        warehouse.store,
        "load",
        partial(load_batch, warehouse, categories),
        every,
    )


def load_batch(
    warehouse: Warehouse, categories: Vocabulary, batch: DataFrame
) -> BatchChanges:
    """Load the deliveries in a micro-batch that have no quality report yet.

    A run publishes its report last, so a replayed batch skips its completed runs and retries the
    one that was interrupted.
    """
    feeds = build_feeds_for_load(categories)
    delivery_times = batch.select("delivered_at").distinct().collect()
    pending_runs, _ = find_pending_runs(
        warehouse, (delivered_at for (delivered_at,) in delivery_times)
    )
    for load_times in chunk_backlog(pending_runs):
        lines = batch.filter(
            F.col("delivered_at").isin(*map(timestamp_literal, load_times))
        )
        parsed_feeds = map_concurrently(
            warehouse.spark, partial(_parse_lines, lines), feeds
        )
        for prepared_run in prepare_parsed(
            warehouse, dict(zip(feeds, parsed_feeds)), load_times
        ):
            complete_run(warehouse, prepared_run)
    return BatchChanges()


def _parse_lines(mixed: DataFrame, feed: Feed) -> ParsedFeed:
    lines = filter_by_feed(mixed, feed)
    parsed_df = materialize(drop_valid_line_text(parse_lines(lines, feed)), dense=True)
    return ParsedFeed(parsed_df, lambda _: lines)
