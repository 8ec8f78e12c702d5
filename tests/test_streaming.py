"""Tests that streaming results match the batch jobs regardless of arrival order or replays."""

from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from starchart.cross_check import load_sql_statement
from starchart.feeds.resources import FEEDS
from starchart.feeds.screening import filter_by_feed
from starchart.plans.warehouse import Warehouse
from starchart.schema import LANDED_LINES
from starchart.sources.landing import land_lines, stream_landing
from starchart.sources.store import TableStore
from starchart.streaming import orphans, records, validation
from starchart.streaming.warehouse import start_warehouse_load
from tests.support.documents import (
    make_allergy_document,
    day,
    make_feed_rows,
    make_patient_json,
)
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    count_parquet_rows,
    sql_table,
    read_table_rows,
    values,
)


class StreamRunner:
    """Writes rows to the landing zone and starts a new streaming query to process each batch."""

    def __init__(self, spark, folder: Path, start, store_factory=TableStore):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.opened = store_factory
        self.arrivals = 0

    @property
    def tables(self):
        return self.opened(self.spark, str(self.folder / "tables"))

    def arrive(self, rows: list[dict]):
        self.arrivals += 1
        land_lines(
            make_dataframe(self.spark, LANDED_LINES, rows),
            str(self.folder),
            str(self.arrivals),
        )
        self.resume()

    def resume(self):
        self.start(
            stream_landing(self.spark, str(self.folder)), self.tables
        ).awaitTermination()

    def replay_last_batch(self):
        """Simulate a restart after the last batch was processed but before Spark committed it."""
        for commit_file in self.folder.glob(
            f"tables/checkpoints/*/commits/*{self.arrivals - 1}*"
        ):
            commit_file.unlink()
        self.resume()


def add_feed_label(feed: str, rows: list[dict]) -> list[dict]:
    return [row | {"feed": feed} for row in rows]


@pytest.fixture
def lines(awkward) -> list[dict]:
    rows = [
        row
        for f in FEEDS
        for row in add_feed_label(f.name, read_table_rows(awkward, f.lines.name))
    ]
    return sorted(rows, key=itemgetter("delivered_at", "source_file", "source_line"))


def filter_by_delivery_days(lines: list[dict], *days: int) -> list[dict]:
    return [row for row in lines if row["delivered_at"] in map(day, days)]


def test_every_line_is_routed_to_exactly_one_output(spark, tmp_path, awkward, lines):
    runner = StreamRunner(spark, tmp_path, validation.start_quarantine)
    for batch in (lines[:60], lines[60:450], lines[450:]):
        runner.arrive(batch)
    runner.replay_last_batch()

    rejected_df = runner.tables.read(validation.REJECTED_LINES)
    assert_same_rows(
        rejected_df, sql_table(awkward, load_sql_statement("rejected_lines"))
    )
    key_columns = ["feed", "source_file", "source_line"]
    accepted_df = runner.tables.read(validation.ACCEPTED_LINES)
    routed_df = accepted_df.select(*key_columns).union(rejected_df.select(*key_columns))
    non_blank_keys = (
        tuple(row[name] for name in key_columns)
        for row in lines
        if row["raw_line"].strip()
    )
    assert values(routed_df, *key_columns) == sorted(non_blank_keys)


def test_history_follows_delivery_time_not_arrival_order(
    spark, tmp_path, awkward, lines
):
    runner = StreamRunner(spark, tmp_path, records.start_patient_history)
    for days in ([20, 2], [9], [1]):
        runner.arrive(filter_by_delivery_days(lines, *days))
    runner.replay_last_batch()
    expected = sql_table(awkward, load_sql_statement("patient_history_backfill"))
    assert_same_rows(runner.tables.read(records.PATIENT_HISTORY), expected)


def test_late_delivery_splits_existing_version(spark, tmp_path):
    def make_delivery(day_number, phone):
        return add_feed_label(
            "patient", make_feed_rows([make_patient_json("p1", phone)], day(day_number))
        )

    runner = StreamRunner(spark, tmp_path, records.start_patient_history)
    runner.arrive(make_delivery(1, "old") + make_delivery(3, "old"))
    assert runner.tables.read(records.PATIENT_HISTORY).count() == 1
    runner.arrive(make_delivery(2, "new"))
    history = values(
        runner.tables.read(records.PATIENT_HISTORY), "effective_from", "phone"
    )
    assert history == [(day(1), "old"), (day(2), "new"), (day(3), "old")]


def test_late_line_updates_first_file_but_not_latest_values(spark, tmp_path):
    def make_delivery(day_number, file, *documents):
        return add_feed_label(
            "allergy", make_feed_rows(documents, day(day_number), file)
        )

    runner = StreamRunner(spark, tmp_path, records.start_allergy_upsert)
    runner.arrive(
        make_delivery(
            2,
            "b",
            make_allergy_document("a1", display="in b"),
            make_allergy_document("a2"),
            "{",
        )
    )
    runner.arrive(
        make_delivery(
            2,
            "a",
            make_allergy_document("a1", display=None),
            make_allergy_document("a1", display="repeat"),
        )
    )
    runner.arrive(make_delivery(1, "z", make_allergy_document(" a1", display="older")))
    runner.replay_last_batch()

    latest_df = runner.tables.read(records.LATEST_ALLERGIES)
    assert values(
        latest_df, "allergy_id", "allergen_display", "first_file", "loaded_at"
    ) == [
        ("a1", None, "2025-03-08/z.ndjson", day(2)),
        ("a2", "Birch pollen", "2025-03-09/b.ndjson", day(2)),
    ]


def test_late_lines_are_counted_in_their_delivery_day(spark, tmp_path):
    runner = StreamRunner(spark, tmp_path, validation.start_alert_counts)
    runner.arrive(
        add_feed_label(
            "patient",
            make_feed_rows([make_patient_json("p1"), " "], day(30))
            + make_feed_rows(["{"]),
        )
    )
    runner.arrive(
        add_feed_label(
            "patient", make_feed_rows([make_patient_json("p1", None)] * 2, file="late")
        )
    )
    runner.replay_last_batch()
    runner.arrive(
        add_feed_label("allergy", make_feed_rows([make_allergy_document("a1")]))
    )

    counts_df = runner.tables.read(validation.ALERT_COUNTS)
    first_day, last_day = (
        day(day_number).replace(hour=0, minute=0) for day_number in (1, 30)
    )
    assert values(counts_df, *counts_df.columns) == [
        ("allergy", first_day, 1, 0, 0, False),
        ("patient", first_day, 3, 1, 2, True),
        ("patient", last_day, 1, 0, 0, False),
    ]


def start_orphan_watch(stream, store):
    return orphans.start_orphan_watch(
        *(filter_by_feed(stream, feed) for feed in FEEDS), store
    )


@pytest.mark.parametrize(
    "start",
    [records.start_allergy_upsert, records.start_patient_history, start_orphan_watch],
)
def test_small_batch_writes_few_rows_regardless_of_state_size(spark, tmp_path, start):
    def make_delivery(day_number, ids):
        patients = [make_patient_json(f"p{i}", phone=str(day_number)) for i in ids]
        allergies = [make_allergy_document(f"a{i}", f"p{i + 500}") for i in ids]
        return [
            *add_feed_label("patient", make_feed_rows(patients, day(day_number))),
            *add_feed_label("allergy", make_feed_rows(allergies, day(day_number))),
        ]

    runner = StreamRunner(spark, tmp_path, start)
    runner.arrive(make_delivery(1, range(500)))
    initial_row_count = count_parquet_rows(tmp_path / "tables")
    runner.arrive(make_delivery(2, [499, 500]))
    assert 0 < count_parquet_rows(tmp_path / "tables") - initial_row_count <= 5


def test_start_alert_counts_does_not_modify_shared_session_conf(
    spark, tmp_path, monkeypatch
):
    def get_shuffle_partitions(counts_df, *args):
        sessions = (spark, counts_df.sparkSession)
        return [
            session.conf.get("spark.sql.shuffle.partitions") for session in sessions
        ]

    monkeypatch.setattr(validation, "start", get_shuffle_partitions)
    assert validation.start_alert_counts(
        stream_landing(spark, str(tmp_path)), None
    ) == ["8", "2"]


def test_unmatched_allergies_wait_for_patient_until_deadline(spark, tmp_path):
    def get_unmatched_statuses():
        return values(
            orphans.find_unmatched_allergies(runner.tables), "patient_id", "status"
        )

    runner = StreamRunner(spark, tmp_path, start_orphan_watch)
    allergies = [
        make_allergy_document("a1", patient_id)
        for patient_id in ("early", "just", "late", "")
    ]
    runner.arrive(
        add_feed_label(
            "patient", make_feed_rows([make_patient_json("early")], day(-900))
        )
        + add_feed_label(
            "allergy",
            make_feed_rows([*allergies, make_allergy_document("a2", patient=None)]),
        )
    )
    assert get_unmatched_statuses() == [
        ("", "waiting"),
        ("just", "waiting"),
        ("late", "waiting"),
    ]
    runner.arrive(
        add_feed_label("patient", make_feed_rows([make_patient_json("just")], day(9)))
    )
    assert get_unmatched_statuses() == [("", "waiting"), ("late", "waiting")]
    runner.arrive(
        add_feed_label(
            "patient",
            make_feed_rows([make_patient_json("late")], day(9) + timedelta(seconds=1)),
        )
    )
    runner.replay_last_batch()
    assert get_unmatched_statuses() == [("", "overdue"), ("late", "overdue")]


def test_warehouse_load_skips_delivery_older_than_latest_run(spark, tmp_path, caplog):
    runner = StreamRunner(spark, tmp_path, start_warehouse_load, Warehouse)
    for day_number in (2, 1):
        runner.arrive(
            add_feed_label(
                "patient",
                make_feed_rows(
                    [make_patient_json("p1", str(day_number))], day(day_number)
                ),
            )
        )
    assert values(runner.tables.star().patients.dropna(subset="phone"), "phone") == [
        "2"
    ]
    assert "older than the latest run" in caplog.text
