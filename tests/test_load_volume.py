"""Test the shuffle and storage costs of a load. Malformed lines are intentional."""

import gzip
import re

import pytest

from starchart.feeds import alerts, screening
from starchart.feeds.resources import ALLERGIES
from starchart.operators.merge import merge_scd2, upsert
from starchart.plans import staging
from starchart.plans.warehouse import Warehouse
from starchart.quality.gate import find_gate_violations
from starchart.schema import ALLERGY_FEED, DIM_PATIENT, FACT, REJECTS, STG_ALLERGY
from starchart.sources.landing import land_lines, read_landing
from starchart.sources.ndjson import read_non_blank_lines
from tests.support.documents import (
    make_allergy_document,
    day,
    write_delivery,
    make_feed_rows,
)
from tests.support.settings import session_settings
from tests.support.tables import make_dataframe, values
from tests.test_scale import count_unfiltered_shuffles


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_staging_skips_deduplication_and_raw_text_for_unique_records(
    spark, warehouse, tmp_path, monkeypatch
):
    original_prepare = staging.prepare_parsed
    original_first_per_key = screening.first_per_key
    raw_lines = []
    compared_ids = []

    def spy_prepare_parsed(warehouse, parsed, load_times):
        for feed in parsed.values():
            raw_lines.extend(values(feed.rows.dropna(subset="line_text"), "line_text"))
        return original_prepare(warehouse, parsed, load_times)

    def spy_first_per_key(df, *args):
        compared_ids.extend(values(df, "record_id"))
        return original_first_per_key(df, *args)

    monkeypatch.setattr(staging, "prepare_parsed", spy_prepare_parsed)
    monkeypatch.setattr(screening, "first_per_key", spy_first_per_key)
    lines = [
        make_allergy_document("a1"),
        "",
        make_allergy_document("a2"),
        f" {make_allergy_document('a1', 'p2')}",
        "{",
        make_allergy_document("a1"),
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        staging.load_staging(warehouse, [write_delivery(tmp_path, day(1), [], lines)])

    assert (raw_lines, compared_ids) == (["{"], ["a1"] * 3)
    staged = values(warehouse.read(STG_ALLERGY), "allergy_id", "source_line")
    assert staged == [("a1", 1), ("a2", 3)]
    rejected = values(warehouse.read(REJECTS), "source_line", "raw_line")
    assert rejected == [
        (4, make_allergy_document("a1", "p2")),
        (5, "{"),
        (6, make_allergy_document("a1")),
    ]


def test_line_numbers_are_assigned_without_shuffle(spark, tmp_path):
    folder = write_delivery(tmp_path, day(1), [], ["first", "", "third"]).allergies
    lines_df = read_non_blank_lines(spark, folder)
    assert count_shuffles(lines_df) == 0
    assert values(lines_df, "source_line", "line_text") == [(1, "first"), (3, "third")]


def test_deduplication_keeps_first_line_of_latest_delivery_in_one_shuffle(spark):
    lines = [
        *make_feed_rows(
            [make_allergy_document("a1", "old"), make_allergy_document("a2", "only")],
            day(1),
        ),
        *make_feed_rows([make_allergy_document("a1", "later file")], day(2), "b"),
        *make_feed_rows(
            [
                "{",
                make_allergy_document("a1", "new"),
                make_allergy_document("a1", "later line"),
            ],
            day(2),
            "a",
        ),
    ]
    parsed = screening.parse_lines(
        make_dataframe(spark, ALLERGY_FEED, lines), ALLERGIES
    )
    latest_df = screening.get_latest_staged_rows(parsed, ALLERGIES, ["patient_id"])
    assert count_shuffles(latest_df) == 1
    assert values(latest_df, "allergy_id", "patient_id") == [
        ("a1", "new"),
        ("a2", "only"),
    ]


def test_upsert_matches_rows_and_assigns_keys_in_one_shuffle(spark):
    target_rows = [(1, "kept", 1), (2, "twice", 2), (3, "twice", 3), (4, None, 4)]
    target_df = spark.createDataFrame(target_rows, "key bigint, code string, value int")
    source_rows = [("twice", None), ("new", 5), (None, 6)]
    source_df = spark.createDataFrame(source_rows, "code string, value int")
    merged_df = upsert(target_df, source_df, "key", ["code"], ["value"], last_key=4)

    assert count_shuffles(merged_df) == 1
    assert values(merged_df.filter("key <= 4"), "key", "value", "action") == [
        (1, 1, "kept"),
        (2, None, "matched"),
        (3, None, "matched"),
        (4, 4, "kept"),
    ]
    assert values(merged_df.filter("key > 4"), "value", "action") == [
        (5, "inserted"),
        (6, "inserted"),
    ]


def test_scd2_merge_versions_rows_and_assigns_keys_in_one_shuffle(spark):
    target_rows = [(1, "same", None), (2, "changed", 1), (3, "absent", 1)]
    target_df = spark.createDataFrame(
        target_rows, "key bigint, id string, value int"
    ).selectExpr(
        "*",
        "TIMESTAMP_NTZ '2025-01-01' AS effective_from",
        "CAST(NULL AS timestamp_ntz) AS effective_to",
        "true AS is_current",
    )
    source_rows = [("same", None), ("changed", 2), ("new", 3)]
    source_df = spark.createDataFrame(source_rows, "id string, value int")
    merged_df = merge_scd2(
        target_df, source_df, "key", "id", ["value"], day(1), last_key=3
    )

    assert count_shuffles(merged_df) == 1
    existing_versions = values(
        merged_df.filter("key <= 3"), "key", "effective_to", "action"
    )
    assert existing_versions == [
        (1, None, "kept"),
        (2, day(1), "closed"),
        (3, None, "kept"),
    ]
    new_versions = values(
        merged_df.filter("key > 3"), "id", "value", "effective_from", "action"
    )
    assert new_versions == [
        ("changed", 2, day(1), "opened"),
        ("new", 3, day(1), "opened"),
    ]


def test_quality_gate_shuffles_only_candidate_violations(spark):
    versions = [
        {"patient_key": 1, "patient_id": "UNKNOWN", "is_current": True},
        {"patient_key": 2, "patient_id": "p1", "is_current": False},
        {"patient_key": 3, "patient_id": "p1", "is_current": True},
    ]
    fact_keys = [
        ("a1", 1),
        ("a2", 2),
        ("a3", 3),
        ("a3", 3),
        ("a4", 3),
        (None, 3),
        (None, 3),
    ]
    rows = [
        {"source_allergy_id": allergy_id, "patient_key": key}
        for allergy_id, key in fact_keys
    ]
    violations_df = find_gate_violations(
        make_dataframe(spark, FACT, rows), make_dataframe(spark, DIM_PATIENT, versions)
    )

    assert count_unfiltered_shuffles(violations_df, "source_allergy_id") == 0
    findings = values(violations_df, "source_allergy_id", "finding")
    assert findings == [("a1", "orphan"), ("a2", "stale"), ("a3", "duplicate")]


def test_large_alert_is_compressed_without_truncation(warehouse, tmp_path):
    malformed_lines = ["{"] * (alerts.MAX_PLAIN_ISSUES + 1)
    staging.load_staging(
        warehouse, [write_delivery(tmp_path, day(1), [], malformed_lines)]
    )
    part_files = sorted(tmp_path.glob("warehouse/alerts/alert_*/part-*"))
    compressed = b"".join(part.read_bytes() for part in part_files)
    text = gzip.decompress(compressed).decode()

    assert len(compressed) < len(text) / 4
    line_numbers = [
        int(number) for number in re.findall(r" line (\d+): invalid JSON", text)
    ]
    assert text.startswith("[summary] ") and line_numbers == list(
        range(1, len(malformed_lines) + 1)
    )


def test_landing_and_warehouse_files_are_compressed(spark, warehouse, tmp_path):
    lines_df = spark.range(20_000, numPartitions=1).selectExpr(
        "'allergy' AS feed",
        "'feed.ndjson' AS source_file",
        "id AS source_line",
        "TIMESTAMP_NTZ '2025-01-01' AS delivered_at",
        "md5(string(id)) AS raw_line",
    )
    land_lines(lines_df, str(tmp_path / "landing"), "first")
    stored_dfs = [
        read_landing(spark, str(tmp_path / "landing")),
        warehouse.store.save("lines", lines_df),
    ]

    for folder, df in zip(("landing", "warehouse"), stored_dfs):
        size_bytes = sum(
            part.stat().st_size for part in (tmp_path / folder).rglob("part-*")
        )
        assert 0 < size_bytes < 0.7 * 32 * 20_000
        assert values(df, *lines_df.columns) == values(lines_df, *lines_df.columns)
