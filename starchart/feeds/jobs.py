"""Jobs that process the retained raw lines in ``patient_feed`` and ``allergy_feed``.

Each job takes the folder containing the input tables. Jobs that write results also take an
optional ``output`` folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starchart.feeds import alerts, cleansing, monitoring, repair, screening, timelines
from starchart.feeds.resources import ALLERGIES, CATEGORIES, FEEDS, PATIENTS, Feed
from starchart.feeds.screening import read_feed
from starchart.functions.vocabulary import Vocabulary
from starchart.operators.grouping import union_all
from starchart.operators.numbering import number_in_order
from starchart.schema import LINEAGE
from starchart.scratch import materialize
from starchart.session import run_concurrently, map_concurrently
from starchart.sources.store import open_output_store


def stage_patients(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten and cleanse every accepted patient document, keeping its source file and line."""
    return open_output_store(spark, output).save(
        "staged_patients", _read_staged_rows(spark, folder, PATIENTS)
    )


def stage_allergies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten and cleanse every accepted allergy document, keeping its source file and line."""
    return open_output_store(spark, output).save(
        "staged_allergies", _read_staged_rows(spark, folder, ALLERGIES)
    )


def stage_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid and duplicate lines of both feeds, each with one rejection reason."""
    return _write_quarantine(spark, folder, output).drop("fault")


def json_fault_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the parse error of each line quarantined as invalid JSON, for the sender."""
    malformed = _write_quarantine(spark, folder, output).filter("fault IS NOT NULL")
    return malformed.select("feed", *LINEAGE, "rejected_at", "fault")


def stage_warnings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flag the monitored fields that are missing or invalid in accepted records."""
    pruned_feeds = (feed.reading_watched() for feed in FEEDS)
    feed_warnings = (
        screening.warnings(_read_staged_rows(spark, folder, feed), feed)
        for feed in pruned_feeds
    )
    return open_output_store(spark, output).save("warnings", union_all(feed_warnings))


def alert_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each delivery's alert as text and return its numbered entries (the summary is 0)."""
    entries = materialize(
        alerts.build_alert_entries(*_get_rejects_and_warnings(spark, folder))
    )
    store = open_output_store(spark, output)
    alert_folder = f"{store.root}/alerts"
    draft_paths, numbered_entries = run_concurrently(
        spark,
        [
            partial(alerts.draft_alerts, entries, alert_folder),
            partial(
                number_in_order,
                entries,
                "position",
                alerts.ALERT_SORT_COLUMNS,
                ["delivered_at"],
            ),
        ],
    )
    for run_label, draft_path in draft_paths.items():
        alerts.publish_alert(store.files, draft_path, alert_folder, run_label)
    return numbered_entries.selectExpr(
        "delivered_at", "position - 1 AS entry_no", "level", "message", "excerpt"
    )


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the critical and non-critical issues of each delivery that raises an alert."""
    return alerts.count_issues({feed: read_feed(spark, folder, feed) for feed in FEEDS})


def decode_patient_resources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode patient lines into a nested table that keeps every name, contact and address."""
    resources = cleansing.parse_patient_resources(read_feed(spark, folder, PATIENTS))
    return open_output_store(spark, output).save("patient_resources", resources)


def cleanse_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effect of text cleansing on each field of the patient feed."""
    return cleansing.summarize_text_cleansing(read_feed(spark, folder, PATIENTS))


def cleanse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse birth dates, flagging missing, invalid and truncated values."""
    return cleansing.parse_birth_dates(read_feed(spark, folder, PATIENTS))


def cleanse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse recorded times into UTC timestamps, flagging missing and invalid values."""
    return cleansing.parse_recorded_times(read_feed(spark, folder, ALLERGIES))


def conform_categories(
    spark: SparkSession, folder: str, categories: Vocabulary = CATEGORIES
) -> DataFrame:
    """Report the vocabulary term that each raw allergy category maps to."""
    return cleansing.count_category_mappings(
        read_feed(spark, folder, ALLERGIES), categories
    )


def unmapped_category_report(
    spark: SparkSession, folder: str, categories: Vocabulary = CATEGORIES
) -> DataFrame:
    """List allergies with an unmapped category, so the record or the vocabulary can be fixed."""
    return cleansing.find_unmapped_categories(
        read_feed(spark, folder, ALLERGIES), categories
    )


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the line counts of every delivered file, as a scorecard for its sender."""
    return union_all(_map_feeds(spark, folder, monitoring.reconciliation))


def duplicate_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids duplicated within a delivery, distinguishing identical and conflicting copies."""
    return union_all(_map_feeds(spark, folder, monitoring.duplicate_conflicts))


def reject_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether quarantined records were accepted in the same run, a later run or not yet."""
    return union_all(_map_feeds(spark, folder, monitoring.reject_outcomes))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Track the top-level fields of each delivery to detect new and unused fields."""
    return union_all(_map_feeds(spark, folder, monitoring.field_usage))


def dropped_entries_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the elements that staging drops by keeping only one element of each array."""
    return union_all(_map_feeds(spark, folder, monitoring.dropped_entries))


def quarantine_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Repair and restage lines with minor JSON errors, and report the outcome for each."""
    store = open_output_store(spark, output)

    def restage(lines: DataFrame, feed: Feed):
        repaired = materialize(repair.repair_quarantined_lines(lines, feed))
        draft = store.write(
            f"repaired_{feed.staging.name}", screening.get_staged_rows(repaired, feed)
        )
        return draft, repair.classify_repair_outcomes(repaired, feed)

    drafts, outcomes = zip(*_map_feeds(spark, folder, restage))
    store.publish([*drafts, store.write("repair_outcomes", union_all(outcomes))])
    return store.read("repair_outcomes")


def patient_history_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the full SCD Type 2 patient history from the retained deliveries."""
    history = timelines.build_patient_history(
        _read_staged_rows(spark, folder, PATIENTS)
    )
    return open_output_store(spark, output).save("patient_history", history)


def allergy_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log changes to each allergy between deliveries, which the fact table upsert overwrites."""
    return timelines.get_allergy_changes(_read_staged_rows(spark, folder, ALLERGIES))


def late_patient_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients whose record is missing or was delivered after their allergies."""
    return timelines.find_late_arriving_patients(
        *(read_feed(spark, folder, feed) for feed in FEEDS)
    )


def reaction_bridge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a bridge table of all allergy reactions and manifestations; the fact holds only one."""
    reactions = timelines.explode_reactions(read_feed(spark, folder, ALLERGIES))
    return open_output_store(spark, output).save("reaction_bridge", reactions)


def _read_staged_rows(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return screening.get_staged_rows(
        screening.parse_lines(read_feed(spark, folder, feed), feed), feed
    )


def _map_feeds(
    spark: SparkSession, folder: str, work: Callable[[DataFrame, Feed], object]
) -> list:
    return map_concurrently(
        spark, lambda feed: work(read_feed(spark, folder, feed), feed), FEEDS
    )


def _parse_and_materialize(lines: DataFrame, feed: Feed) -> DataFrame:
    return materialize(
        screening.drop_valid_line_text(screening.parse_lines(lines, feed))
    )


def _write_quarantine(
    spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    def get_feed_rejects(lines: DataFrame, feed: Feed) -> DataFrame:
        parsed = _parse_and_materialize(lines, feed.reading())
        return screening.rejected_lines(
            parsed, feed, screening.find_duplicate_origins(parsed), lines
        )

    rejects = screening.quarantine(_map_feeds(spark, folder, get_feed_rejects))
    return open_output_store(spark, output).save("rejects", rejects)


def _get_rejects_and_warnings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    def get_feed_issues(lines: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
        feed = feed.reading_watched()
        parsed = _parse_and_materialize(lines, feed)
        return (
            screening.rejected_lines(
                parsed, feed, screening.find_duplicate_origins(parsed), lines
            ),
            screening.warnings(screening.get_staged_rows(parsed, feed), feed),
        )

    rejects, warnings = zip(*_map_feeds(spark, folder, get_feed_issues))
    return union_all(rejects), union_all(warnings)
