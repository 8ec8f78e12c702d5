"""Test the dimension and fact merges against a brute-force reference warehouse."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starchart.plans import jobs
from starchart.plans.dimensions import load_dimensions
from starchart.plans.jobs import DEFAULT_LOAD_TIME
from starchart.plans.warehouse import Warehouse
from starchart.schema import DIMENSIONS, STG_ALLERGY, STG_PATIENT
from tests.support.awkward import generate_edge_case_tables
from tests.support.brute_force import ReferenceWarehouse
from tests.support.documents import day
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    """Write edge-case tables whose staged batch resends every fact, so the quality gate passes."""
    tables = generate_edge_case_tables(seed=2)
    staged_ids = {row["allergy_id"] for row in tables["stg_allergy"]}
    facts = [
        fact
        for fact in tables["fact_allergy_event"]
        if fact["source_allergy_id"] in staged_ids
    ]
    known_patients = [
        row for row in tables["dim_patient"] if row["patient_id"] != "UNKNOWN"
    ]
    tables |= {"fact_allergy_event": facts, "dim_patient": known_patients}
    return write_tables(tmp_path_factory.mktemp("snapshot"), **tables)


@pytest.fixture(params=["sample", "awkward", "snapshot", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def expected(folder) -> ReferenceWarehouse:
    warehouse = ReferenceWarehouse(folder)
    batch = read_table_rows(folder, "stg_patient"), read_table_rows(
        folder, "stg_allergy"
    )
    warehouse.merge_dimensions(*batch, DEFAULT_LOAD_TIME)
    return warehouse


def mask_new_keys(df, key_column: str, existing_rows: list[dict]):
    """Assert that surrogate keys are unique, then null out the new, nondeterministic ones."""
    assert df.select(key_column).dropna().distinct().count() == df.count()
    max_existing_key = max((row[key_column] for row in existing_rows), default=0)
    return df.withColumn(
        key_column, F.when(F.col(key_column) <= max_existing_key, F.col(key_column))
    )


@pytest.mark.parametrize(
    ("job", "dimension"),
    [
        (jobs.patient_scd2_merge, "patient"),
        (jobs.allergen_upsert, "allergen"),
        (jobs.reaction_upsert, "reaction"),
        (jobs.severity_insert, "severity"),
    ],
)
def test_dimension_merge(spark, folder, expected, job, dimension):
    existing_rows = read_table_rows(folder, f"dim_{dimension}")
    merged_df = mask_new_keys(job(spark, folder), f"{dimension}_key", existing_rows)
    assert_same_rows(merged_df, expected.dimensions[dimension])


def test_dimension_load_reports_row_counts(spark, folder, expected):
    reports = {
        row["table_name"]: row
        for row in collect_rows(jobs.dimension_load(spark, folder))
    }
    had_unknown = any(
        row["patient_id"] == "UNKNOWN" for row in read_table_rows(folder, "dim_patient")
    )
    for name, rows in expected.dimensions.items():
        action_counts = Counter(row["action"] for row in rows)
        inserted = action_counts["inserted"]
        if name == "patient":
            inserted = sum(row["patient_key"] is None for row in rows) - (
                not had_unknown
            )
        assert reports[f"dim_{name}"] == {
            "table_name": f"dim_{name}",
            "rows_before": len(rows) - inserted,
            "inserted": inserted,
            "closed": action_counts["closed"],
            "matched": action_counts["matched"],
            "rows_after": len(rows),
        }


@pytest.mark.parametrize("as_revisions", [False, True])
def test_fact_load(spark, folder, snapshot, expected, as_revisions, monkeypatch):
    if as_revisions:
        monkeypatch.setattr("starchart.plans.warehouse._SMALL_BATCH", 0)
    expected.load_facts(read_table_rows(folder, "stg_allergy"), DEFAULT_LOAD_TIME)
    assert expected.reports[0]["passed"] or folder != snapshot
    existing_rows = read_table_rows(folder, "fact_allergy_event")
    facts_df = mask_new_keys(
        jobs.fact_load(spark, folder), "allergy_event_key", existing_rows
    )
    assert_same_rows(facts_df, expected.readable(facts_df.columns))


def test_upsert_outcomes(spark, folder, expected):
    def classify_outcome(old, new):
        if old is None or old is new:
            return "untouched" if old else "inserted"
        if (
            old["patient"].get("patient_id")
            == "UNKNOWN"
            != new["patient"]["patient_id"]
        ):
            return "repaired"
        if old["patient"] is not new["patient"]:
            return "repointed"
        same_members = all(
            old[name] is new[name] for name in ("allergen", "reaction", "severity")
        )
        same_recorded_date = old["recorded_date"] == new["recorded_date"]
        return "resent" if same_members and same_recorded_date else "changed"

    candidate_facts = expected.candidate_facts(
        read_table_rows(folder, "stg_allergy"), DEFAULT_LOAD_TIME
    )
    counts = Counter(
        classify_outcome(expected.facts.get(key), fact)
        for key, fact in candidate_facts.items()
    )
    outcomes = ("untouched", "inserted", "repaired", "repointed", "changed", "resent")
    assert_same_rows(
        jobs.fact_load_metrics(spark, folder),
        [{"outcome": outcome, "facts": counts[outcome]} for outcome in outcomes],
    )


def assert_forecast_matches_validation(spark, folder: str) -> list[str]:
    warehouse = ReferenceWarehouse(folder)
    allergies = read_table_rows(folder, "stg_allergy")
    warehouse.merge_dimensions(
        read_table_rows(folder, "stg_patient"), allergies, DEFAULT_LOAD_TIME
    )
    warehouse.load_facts(allergies, DEFAULT_LOAD_TIME)
    blocking_ids = values(
        jobs.gate_forecast(spark, folder).filter("blocks_gate"), "source_allergy_id"
    )
    assert blocking_ids == sorted(row["source_allergy_id"] for row in warehouse.stale)
    return blocking_ids


def test_forecast_matches_quality_gate_violations(spark, folder):
    assert_forecast_matches_validation(spark, folder)


@pytest.mark.parametrize(("sent", "blockers"), [("p1", ["a2", "a3"]), ("UNKNOWN", [])])
def test_forecast_flags_orphans_referencing_closed_unknown_patient(
    spark, tmp_path, sent, blockers
):
    closed_version = {"patient_key": 1, "patient_id": "UNKNOWN", "is_current": False}
    patient_by_allergy = {"a1": "p1", "a2": "nobody", "a3": None}
    folder = write_tables(
        tmp_path,
        dim_patient=[
            closed_version | {"effective_from": day(-900), "effective_to": day(-800)}
        ],
        fact_allergy_event=[
            {"allergy_event_key": 1, "patient_key": 1, "source_allergy_id": "a2"}
        ],
        stg_patient=[{"patient_id": sent}],
        stg_allergy=[
            {"allergy_id": allergy_id, "patient_id": patient_id}
            for allergy_id, patient_id in patient_by_allergy.items()
        ],
    )
    assert assert_forecast_matches_validation(spark, folder) == blockers


def test_forecast_flags_duplicate_ids(spark, tmp_path):
    facts = [
        {"allergy_event_key": key, "source_allergy_id": allergy_id}
        for key, allergy_id in enumerate("aab")
    ]
    forecast_df = jobs.gate_forecast(
        spark, write_tables(tmp_path, fact_allergy_event=facts)
    )
    actual = values(forecast_df, "finding", "source_allergy_id", "blocks_gate")
    assert actual == [("duplicate", "a", True)]


def test_dimension_load_is_idempotent(spark, awkward, tmp_path):
    jobs.dimension_load(spark, awkward, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    rows_before = [collect_rows(warehouse.read(table)) for table in DIMENSIONS]
    reports = load_dimensions(warehouse, day(1))

    assert not any(report.inserted or report.closed for report in reports)
    for table, rows in zip(DIMENSIONS, rows_before):
        assert_same_rows(warehouse.read(table), rows)
