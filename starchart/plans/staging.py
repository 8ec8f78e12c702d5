"""The first step of a run: validate a delivery, overwrite the staging tables and send any alert.

Staging output does not depend on earlier runs, so a backlog of deliveries is read and written to
unpublished drafts in one pass. Each run then only has to publish its own drafts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.feeds import screening
from starchart.feeds.alerts import build_alert_entries, draft_alerts, publish_alert
from starchart.feeds.resources import CATEGORIES, Feed, build_feeds_for_load
from starchart.functions.temporal import timestamp_literal
from starchart.functions.vocabulary import Vocabulary
from starchart.operators.bloom import nullify_if_absent
from starchart.operators.grouping import union_all
from starchart.plans.warehouse import Warehouse
from starchart.schema import JOURNAL, REJECTS, WARNINGS
from starchart.scratch import scratch_scope
from starchart.session import run_concurrently, map_concurrently
from starchart.sources.deliveries import Delivery, run_label
from starchart.sources.ndjson import number_lines, require_paths, scan_files
from starchart.sources.store import Draft
from starchart.sources.tables import create_report_df

log = logging.getLogger(__name__)

# Larger backlogs are split into several passes to keep each query plan small.
DELIVERIES_PER_PASS = 16


@dataclass(frozen=True)
class ParsedFeed:
    """A feed's parsed lines, materialized after applying ``drop_valid_line_text``.

    Attributes:
        rows: The parsed lines.
        reread: Takes a subset of ``rows`` and re-reads the raw lines. The text is only guaranteed
            to be populated for that subset.
    """

    rows: DataFrame
    reread: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PreparedBatch:
    """A run's written but unpublished staging output. ``alert`` is None if there are no issues."""

    load_time: datetime
    patients: Draft
    allergies: Draft
    rejects: Draft
    warnings: Draft
    journal: Draft
    alert: str | None


@dataclass(frozen=True)
class StagingReport:
    """Row counts for the staging step of a run."""

    delivered_at: datetime
    patients: int
    allergies: int
    rejects: int
    warnings: int

    @property
    def alerted(self) -> bool:
        """Whether the run had rejects or warnings to report to the support team."""
        return self.rejects > 0 or self.warnings > 0


def load_staging(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    categories: Vocabulary = CATEGORIES,
) -> list[StagingReport]:
    """Run only the staging step for each delivery, in load time order."""
    batches = prepare_deliveries(warehouse, deliveries, categories)
    return [commit_staging(warehouse, batch) for batch in batches]


def prepare_deliveries(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    categories: Vocabulary = CATEGORIES,
) -> Iterator[PreparedBatch]:
    """Prepare a batch from each delivery's NDJSON files; raise if any is missing or out of order."""
    spark, deliveries = warehouse.spark, sorted(deliveries)
    if len({delivery.load_time for delivery in deliveries}) < len(deliveries):
        raise ValueError("every delivery needs a load time of its own")
    for delivery in deliveries:
        warehouse.require_in_order(delivery.load_time)
        require_paths(spark, delivery.patients, delivery.allergies)

    for chunk in chunk_backlog(deliveries):
        load_times = [delivery.load_time for delivery in chunk]
        patient_feed, allergy_feed = build_feeds_for_load(categories)
        paths = {
            patient_feed: [delivery.patients for delivery in chunk],
            allergy_feed: [delivery.allergies for delivery in chunk],
        }
        with scratch_scope(spark):
            parse_files = partial(_parse_files, spark, load_times)
            parsed = map_concurrently(spark, parse_files, paths, paths.values())
            batches = prepare_parsed(warehouse, dict(zip(paths, parsed)), load_times)
        yield from batches


def prepare_parsed(
    warehouse: Warehouse,
    parsed: Mapping[Feed, ParsedFeed],
    load_times: Sequence[datetime],
) -> list[PreparedBatch]:
    """Prepare batches from the parsed lines of each feed returned by ``build_feeds_for_load``."""
    parsed_dfs = [parsed_feed.rows for parsed_feed in parsed.values()]
    usable = dict(
        zip(
            parsed,
            map_concurrently(warehouse.spark, screening.split_contested, parsed_dfs),
        )
    )
    (*staged, warnings), (rejects, unmapped) = run_concurrently(
        warehouse.spark,
        [
            partial(_write_accepted, warehouse, usable, load_times),
            partial(_write_rejected, warehouse, parsed, usable, load_times),
        ],
    )
    tables = [*staged, rejects, warnings]
    issue_dfs = (
        _read_drafts(warehouse, drafts, load_times) for drafts in (rejects, warnings)
    )
    issue_count = sum(draft.figures["rows"] for draft in (*rejects, *warnings))
    alerts, journal = run_concurrently(
        warehouse.spark,
        [
            partial(
                draft_alerts,
                build_alert_entries(*issue_dfs),
                warehouse.alert_folder,
                issue_count,
            ),
            partial(_write_journal, warehouse, tables, unmapped, load_times),
        ],
    )
    return [
        PreparedBatch(load_time, *drafts, alerts.get(run_label(load_time)))
        for load_time, *drafts in zip(load_times, *tables, journal)
    ]


def commit_staging(warehouse: Warehouse, batch: PreparedBatch) -> StagingReport:
    """Overwrite both staging tables and the quarantine in one commit, then publish any alert.

    The run's warnings and journal entries are appended to those of earlier runs.
    """
    warehouse.initialise(batch.load_time)
    overwrites = [batch.patients, batch.allergies, batch.rejects]
    label = run_label(batch.load_time)
    warehouse.store.publish(
        overwrites, append=[batch.warnings, batch.journal], label=label
    )

    row_counts = (draft.figures["rows"] for draft in (*overwrites, batch.warnings))
    report = StagingReport(batch.load_time, *row_counts)
    log.info("staging committed: %s", report)
    if batch.alert:
        path = publish_alert(
            warehouse.store.files, batch.alert, warehouse.alert_folder, label
        )
        log.warning(
            "%d rejects and %d warnings; see %s", report.rejects, report.warnings, path
        )
    return report


def chunk_backlog(backlog: Sequence) -> Iterator[Sequence]:
    """Split a backlog into chunks of at most ``DELIVERIES_PER_PASS`` deliveries."""
    for start in range(0, len(backlog), DELIVERIES_PER_PASS):
        yield backlog[start : start + DELIVERIES_PER_PASS]


def _parse_files(
    spark: SparkSession,
    load_times: Sequence[datetime],
    feed: Feed,
    paths: Sequence[str],
) -> ParsedFeed:
    scans = map_concurrently(spark, partial(scan_files, spark), paths)
    lines = _union_with_load_times(scans, load_times).withColumn(
        "checksum", F.hash("raw_line")
    )
    add_line_numbers = partial(number_lines, paths=paths, scan_label=["delivered_at"])

    def reread(requested_df: DataFrame) -> DataFrame:
        if requested_df.isEmpty():
            return requested_df.withColumnRenamed("line_text", "raw_line")
        masked_lines = nullify_if_absent(
            lines, requested_df.select("checksum"), "raw_line"
        )
        # This scan may partition the files differently, so recompute the line numbers.
        return add_line_numbers(masked_lines.drop("checksum"))

    return ParsedFeed(
        add_line_numbers(
            screening.drop_valid_line_text(screening.parse_lines(lines, feed))
        ),
        reread,
    )


def _write_accepted(
    warehouse: Warehouse,
    usable: Mapping[Feed, tuple[DataFrame, DataFrame]],
    load_times: Sequence[datetime],
) -> list[list[Draft]]:
    """Write per-run drafts of each feed's staging table, followed by those of the warnings table."""

    def stage_feed(feed: Feed) -> tuple[list[Draft], DataFrame]:
        duplicate_candidates, unique_df = usable[feed]
        staged_df = screening.to_staging_schema(unique_df, feed).unionByName(
            screening.get_staged_rows(duplicate_candidates, feed)
        )
        drafts = warehouse.write_per_run(feed.staging, staged_df, load_times)
        return drafts, screening.warnings(
            _read_drafts(warehouse, drafts, load_times), feed
        )

    staged, warning_dfs = zip(*map_concurrently(warehouse.spark, stage_feed, usable))
    return [
        *staged,
        warehouse.write_per_run(WARNINGS, union_all(warning_dfs), load_times),
    ]


def _write_rejected(
    warehouse: Warehouse,
    parsed: Mapping[Feed, ParsedFeed],
    usable: Mapping[Feed, tuple[DataFrame, DataFrame]],
    load_times: Sequence[datetime],
) -> tuple[list[Draft], DataFrame]:
    """Write per-run quarantine drafts; also return accepted allergies with an unmapped category."""

    def find_rejects(feed: Feed) -> tuple[DataFrame, DataFrame]:
        duplicate_candidates, _ = usable[feed]
        duplicates = screening.find_duplicate_origins(duplicate_candidates)
        lines = parsed[feed].reread(duplicate_candidates)
        return (
            screening.rejected_lines(parsed[feed].rows, feed, duplicates, lines),
            duplicates,
        )

    rejected_dfs, (_, allergy_duplicates) = zip(
        *map_concurrently(warehouse.spark, find_rejects, parsed)
    )
    quarantine_df = screening.quarantine(rejected_dfs).withColumn(
        "delivered_at", F.col("rejected_at")
    )
    _, allergies = parsed.values()
    is_unmapped = screening.has_validation_status(screening.USABLE) & F.isnotnull(
        "unmapped_category"
    )
    unmapped = allergies.rows.filter(is_unmapped).join(
        allergy_duplicates, allergy_duplicates.columns, "left_anti"
    )
    return warehouse.write_per_run(REJECTS, quarantine_df, load_times), unmapped


def _write_journal(
    warehouse: Warehouse,
    tables: Sequence[Sequence[Draft]],
    unmapped: DataFrame,
    load_times: Sequence[datetime],
) -> list[Draft]:
    """Write per-run journal drafts with the row count of each table and unmapped raw category."""
    row_counts = [
        (load_time, event, None, draft.figures["rows"])
        for event, drafts in zip(
            ("patients", "allergies", "rejects", "warnings"), tables
        )
        for load_time, draft in zip(load_times, drafts)
    ]
    by_category = unmapped.groupBy(
        "delivered_at", F.lit("unmapped category"), "unmapped_category"
    )
    entries = (
        create_report_df(warehouse.spark, row_counts, JOURNAL.ddl)
        .coalesce(1)
        .union(by_category.count())
    )
    return warehouse.write_per_run(JOURNAL, entries, load_times)


def _read_drafts(
    warehouse: Warehouse, drafts: Sequence[Draft], load_times: Sequence[datetime]
) -> DataFrame:
    return _union_with_load_times(map(warehouse.store.read_draft, drafts), load_times)


def _union_with_load_times(
    parts: Iterable[DataFrame], load_times: Sequence[datetime]
) -> DataFrame:
    return union_all(
        df.withColumn("delivered_at", timestamp_literal(load_time))
        for df, load_time in zip(parts, load_times)
    )
