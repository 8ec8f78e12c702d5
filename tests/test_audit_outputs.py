"""Tests for the tables that audits write for inspection, in addition to the metrics they return."""

import json
from collections import Counter

from starchart.quality import jobs
from starchart.quality.gate import publish_if_clean
from starchart.schema import DIM_PATIENT, DRAFT_FACT, FACT
from starchart.sources.store import TableStore
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    read_table_rows,
    values,
)


def test_unique_key_audit_writes_duplicate_keys(spark, awkward, tmp_path):
    jobs.unique_key_audit(spark, awkward, str(tmp_path))
    duplicate_keys_df = TableStore(spark, str(tmp_path)).read("repeated_keys")
    duplicates = collect_rows(
        duplicate_keys_df.filter("table_name = 'draft_fact' AND key_kind = 'natural'")
    )

    id_counts = Counter(
        row["source_allergy_id"] for row in read_table_rows(awkward, "draft_fact")
    )
    actual = {
        json.loads(row["key_value"])["source_allergy_id"]: row["copies"]
        for row in duplicates
    }
    assert actual == {
        key: count for key, count in id_counts.items() if key and count > 1
    }


def test_not_null_audit_writes_incomplete_rows(spark, awkward, tmp_path):
    jobs.not_null_audit(spark, awkward, str(tmp_path))
    rows = read_table_rows(awkward, "draft_fact")
    expected = [
        row for row in rows if any(row[name] is None for name in DRAFT_FACT.required)
    ]
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("incomplete_draft_fact"), expected
    )


def test_fact_repair_quarantines_every_dropped_row(spark, awkward, tmp_path):
    repaired_df = jobs.fact_repair(spark, awkward, str(tmp_path))
    quarantined_df = TableStore(spark, str(tmp_path)).read("quarantined_fact")

    unchanged_columns = [
        "source_allergy_id",
        "allergy_event_key",
        "loaded_at",
        "source_file",
    ]
    draft_rows = [
        {name: row[name] for name in unchanged_columns}
        for row in read_table_rows(awkward, "draft_fact")
    ]
    assert_same_rows(
        repaired_df.select(*unchanged_columns).union(
            quarantined_df.select(*unchanged_columns)
        ),
        draft_rows,
    )
    assert set(values(quarantined_df, "reason")) == {"missing id", "surplus copy"}


def test_failed_quality_gate_leaves_published_facts_unchanged(spark, tmp_path):
    def try_publish(*rows):
        facts = [
            {"source_allergy_id": allergy_id, "patient_key": key}
            for allergy_id, key in rows
        ]
        gate_result = publish_if_clean(
            store, make_dataframe(spark, FACT, facts), patients_df
        )
        published_df = TableStore(spark, str(tmp_path)).read(FACT.qualified_name)
        return gate_result.published, values(published_df, "source_allergy_id")

    store = TableStore(spark, str(tmp_path))
    patients_df = make_dataframe(
        spark, DIM_PATIENT, [{"patient_key": 9, "is_current": False}]
    )
    assert try_publish(("a1", 1)) == (True, ["a1"])
    assert try_publish(("a2", 1), ("a2", 1)) == (False, ["a1"])
    assert try_publish(("a3", 9)) == (False, ["a1"])
    assert try_publish((None, None), (None, None)) == (True, [None, None])
