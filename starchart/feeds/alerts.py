"""Build and publish alerts that report a delivery's data quality issues to the support team."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.feeds import screening
from starchart.feeds.resources import FEEDS, Feed
from starchart.files import HadoopFileSystem
from starchart.operators.grouping import union_all
from starchart.schema import LINEAGE
from starchart.sources.deliveries import run_label_column

SUMMARY, CRITICAL, NON_CRITICAL = LEVELS = ("summary", "critical", "non-critical")

# Maximum characters of a rejected line quoted in an alert; the quarantine table has the full text.
EXCERPT_LENGTH = 200

# Above this many issues, alerts are compressed, since they will be searched rather than read.
MAX_PLAIN_ISSUES = 10_000

ALERT_SORT_COLUMNS = ("level_no", "feed_no", *LINEAGE, "field_no")


def count_issues(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the ``critical`` and ``non_critical`` issues of each delivery that has any.

    Counts are derived directly from validation statuses: every non-blank line is critical except
    the first usable line of each id.
    """

    def aggregate_by_record(feed: Feed, lines: DataFrame) -> DataFrame:
        is_usable = screening.has_validation_status(screening.USABLE)
        missing_count = F.when(
            is_usable, F.size(screening.get_missing_fields(feed))
        ).otherwise(0)
        return (
            screening.parse_lines(lines, feed.reading_watched())
            .filter(~screening.has_validation_status(screening.BLANK))
            .groupBy(
                "delivered_at", F.when(is_usable, F.col("record_id")).alias("usable_id")
            )
            .agg(
                F.count("*").alias("lines"),
                F.min_by(missing_count, F.struct(*LINEAGE)).alias("gaps"),
            )
        )

    return (
        union_all(itertools.starmap(aggregate_by_record, feeds.items()))
        .groupBy("delivered_at")
        .agg(
            F.expr("sum(lines) - count(usable_id) AS critical"),
            F.expr("sum(gaps) non_critical"),
        )
        .filter("critical + non_critical > 0")
    )


def build_alert_entries(rejects: DataFrame, warnings: DataFrame) -> DataFrame:
    """Build the summary, reject and warning entries for each delivery that has issues.

    Returns ``delivered_at``, ``level``, ``message``, ``excerpt`` and the ``ALERT_SORT_COLUMNS``.
    """
    issues = _union_issues(rejects, warnings)
    summary_message = F.format_string(
        "%d critical record(s) rejected, %d non-critical warning(s)",
        *(F.count_if(F.col("level") == level) for level in (CRITICAL, NON_CRITICAL)),
    )
    summaries = issues.groupBy("delivered_at").agg(
        F.lit(SUMMARY).alias("level"), summary_message.alias("message")
    )
    entries = summaries.unionByName(issues, allowMissingColumns=True)
    return entries.withColumns(
        {
            "level_no": _position_in_list("level", LEVELS),
            "feed_no": _position_in_list("feed", [feed.name for feed in FEEDS]),
            "field_no": _position_in_list(
                "field_name", [name for feed in FEEDS for name in feed.watched]
            ),
        }
    ).drop("feed", "field_name")


def draft_alerts(entries: DataFrame, folder: str, issues: int = 0) -> dict[str, str]:
    """Write one text alert per delivery to a pending folder and return the paths by run label.

    Each alert is a folder whose files, read in name order, hold the entries sorted by
    ``ALERT_SORT_COLUMNS``. Files are gzipped if ``issues``, the total across all deliveries,
    exceeds ``MAX_PLAIN_ISSUES``.
    """
    text = F.concat_ws(
        "\n    ", F.concat(F.lit("["), "level", F.lit("] "), "message"), "excerpt"
    )
    pending_dir = f"{folder}/_pending/{uuid.uuid4().hex}"
    (
        entries.withColumn("run", run_label_column("delivered_at"))
        .orderBy("run", *ALERT_SORT_COLUMNS)
        .select("run", text)
        .write.partitionBy("run")
        .text(pending_dir, compression="gzip" if issues > MAX_PLAIN_ISSUES else None)
    )
    partitions = HadoopFileSystem(entries.sparkSession, folder).names(pending_dir)
    return {name.removeprefix("run="): f"{pending_dir}/{name}" for name in partitions}


def publish_alert(
    fs: HadoopFileSystem, draft_path: str, folder: str, run_label: str
) -> str:
    """Rename a draft alert to ``alert_<run label>``, adding a numeric suffix if that path exists."""
    base_path = f"{folder}/alert_{run_label}"
    candidate_paths = itertools.chain(
        [base_path], (f"{base_path}_{attempt}" for attempt in itertools.count(2))
    )
    path = next(path for path in candidate_paths if not fs.exists(path))
    fs.rename(draft_path, path)
    return path


def _union_issues(rejects: DataFrame, warnings: DataFrame) -> DataFrame:
    location_prefix = F.concat(
        "source_file", F.lit(" line "), "source_line", F.lit(": ")
    )
    critical = rejects.select(
        F.col("rejected_at").alias("delivered_at"),
        F.lit(CRITICAL).alias("level"),
        F.concat(location_prefix, "reason").alias("message"),
        F.substring("raw_line", 1, EXCERPT_LENGTH).alias("excerpt"),
        "feed",
        *LINEAGE,
    )
    non_critical = warnings.select(
        "delivered_at",
        F.lit(NON_CRITICAL).alias("level"),
        F.concat(location_prefix, "record_label", F.lit(" - "), "message").alias(
            "message"
        ),
        "feed",
        *LINEAGE,
        "field_name",
    )
    return critical.unionByName(non_critical, allowMissingColumns=True)


def _position_in_list(column: str, values) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column))
