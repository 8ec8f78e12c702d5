"""Test multi-run loads from files into the star schema. Malformed lines are intentional."""

from dataclasses import astuple, replace
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from starchart.plans import dimensions, jobs, staging
from starchart.plans.load import load_deliveries
from starchart.plans.recovery import backfill_facts, repoint_stale_facts
from starchart.plans.warehouse import ALL_TABLES, Warehouse, compute_table_stats
from starchart.schema import (
    ALLERGY_FEED,
    CATCH_UP_GAPS,
    DIM_ALLERGEN,
    DIM_PATIENT,
    DIMENSIONS,
    FACT,
    GATE_FINDINGS,
    JOURNAL,
    REJECTS,
    STAR_TABLES,
    STG_PATIENT,
    WARNINGS,
)
from tests.support.documents import (
    make_allergy_document,
    day,
    write_delivery,
    make_feed_rows,
    make_patient_json,
)
from tests.support.tables import (
    make_dataframe,
    collect_rows,
    count_parquet_rows,
    read_table_rows,
    values,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def snapshot_warehouse(warehouse: Warehouse, tables=STAR_TABLES) -> dict:
    """Return each table's rows as read by a new Warehouse instance, excluding `loaded_at`."""
    reader = Warehouse(warehouse.spark, warehouse.root)
    dfs_by_table = {
        table.name: reader.read(table).drop("loaded_at") for table in tables
    }
    return {name: values(df, *df.columns) for name, df in dfs_by_table.items()}


class TestFiveRuns:
    """p1's phone changes twice, once without their allergies being resent; p2 arrives late."""

    @pytest.fixture(scope="class")
    @classmethod
    def loaded(cls, spark, tmp_path_factory) -> Warehouse:
        input_dir = tmp_path_factory.mktemp("drop")
        other_system_allergy = make_allergy_document(
            "a1", code={"coding": [{"system": "urn:other", "code": "100"}]}
        )
        first_allergies = [
            make_allergy_document("a1"),
            make_allergy_document("a2", "p2"),
        ]
        deliveries = [
            write_delivery(
                input_dir, day(1), [make_patient_json("p1", None), "{"], first_allergies
            ),
            write_delivery(
                input_dir,
                day(2),
                [make_patient_json("p1"), make_patient_json("p2")],
                [make_allergy_document("a3", "p2")],
            ),
            write_delivery(input_dir, day(3)),
            write_delivery(
                input_dir,
                day(4),
                [make_patient_json("p1", None)],
                [make_allergy_document("a1")],
            ),
            write_delivery(
                input_dir,
                day(5),
                [],
                [other_system_allergy, make_allergy_document("a2", "p2", display=None)],
            ),
        ]
        warehouse = Warehouse(spark)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(staging, "DELIVERIES_PER_PASS", 4)
            load_deliveries(warehouse, reversed(deliveries))
        return warehouse

    def test_reverted_change_produces_contiguous_scd2_history(self, loaded):
        history_df = loaded.read(DIM_PATIENT).filter("patient_id = 'p1'")
        assert values(
            history_df, "effective_from", "effective_to", "phone", "is_current"
        ) == [
            (day(1), day(2), None, False),
            (day(2), day(4), "555-0100", False),
            (day(4), None, None, True),
        ]

    def test_orphan_is_reported_by_run_that_loads_it(self, loaded):
        orphans_df = loaded.read(GATE_FINDINGS).filter("finding = 'orphan'")
        assert values(orphans_df, "source_allergy_id", "delivered_at") == [
            ("a2", day(1))
        ]

    def test_journal_records_events_of_failed_run(self, loaded):
        entries = values(loaded.read(JOURNAL), "delivered_at", "event", "amount")
        assert {
            event: amount
            for delivered_at, event, amount in entries
            if delivered_at == day(2) and amount
        } == {
            "patients": 2,
            "allergies": 1,
            "versions closed": 1,
            "versions opened": 2,
            "allergens upserted": 1,
            "reactions upserted": 1,
            "facts rolled back": 1,
        }
        assert len(entries) == 5 * 10

    def test_allergen_upsert_overwrites_display_with_null_and_preserves_system(
        self, loaded
    ):
        allergen_df = loaded.read(DIM_ALLERGEN).filter("allergen_code = '100'")
        assert values(allergen_df, "allergen_display", "allergen_system") == [
            (None, "urn:made-up")
        ]

    def test_staging_holds_last_run_and_audit_tables_hold_all_runs(self, loaded):
        assert loaded.read(STG_PATIENT).isEmpty() and loaded.read(REJECTS).isEmpty()
        warnings = values(loaded.read(WARNINGS), "delivered_at", "field_name")
        assert warnings == [(day(1), "phone"), (day(4), "phone")]
        alerts = loaded.store.files.names(loaded.alert_folder)
        assert alerts == ["alert_20250308T023000", "alert_20250311T023000"]

    def test_tables_are_queryable_as_sql_views(self, spark, loaded):
        loaded.register_views("five_")
        for table in ALL_TABLES:
            view_df = spark.table(f"five_{table.qualified_name}")
            assert (view_df.columns, view_df.count()) == (
                list(table.columns),
                loaded.read(table).count(),
            )


def test_missing_feed_fails_before_any_write(warehouse, tmp_path):
    valid_delivery = write_delivery(tmp_path, day(1), [make_patient_json("p1")])
    incomplete_delivery = replace(
        valid_delivery, load_time=day(2), allergies=str(tmp_path / "absent")
    )
    with pytest.raises(FileNotFoundError, match="absent"):
        load_deliveries(warehouse, [valid_delivery, incomplete_delivery])
    assert not (tmp_path / "warehouse").exists()


def test_load_records_json_errors_and_unmapped_categories(warehouse, tmp_path):
    records = [
        ("a1", " Drug"),
        ("a2", " Drug"),
        ("a3", "drug"),
        ("a4", "Food"),
        ("a4", "rejected"),
    ]
    lines = [
        *(
            make_allergy_document(allergy_id, category=["", category])
            for allergy_id, category in records
        ),
        '{"id":',
    ]
    staging.load_staging(warehouse, [write_delivery(tmp_path, day(1), [], lines)])
    assert values(warehouse.read(REJECTS), "fault") == [None, "cut off"]
    unmapped_df = warehouse.read(JOURNAL).filter("event = 'unmapped category'")
    assert values(unmapped_df, "detail", "amount") == [(" Drug", 2), ("drug", 1)]


def test_small_batches_do_not_rewrite_large_fact_table(spark, warehouse, tmp_path):
    def run_load(day_number, patients, allergies):
        rows_before = count_parquet_rows(tmp_path)
        delivery = write_delivery(tmp_path, day(day_number), patients, allergies)
        (report,) = load_deliveries(warehouse, [delivery])
        assert day_number == 1 or count_parquet_rows(tmp_path) - rows_before < 60
        return astuple(report.quality)[3:]

    run_load(
        1,
        [make_patient_json(f"p{n}") for n in range(100)],
        [make_allergy_document("a1"), make_allergy_document("a2", "nobody")],
    )
    facts_df = warehouse.read(FACT)
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    orphans_df = facts_df.filter("source_allergy_id = 'a2'").withColumn(
        "copy", copy_index
    )
    key_overrides = {
        "source_allergy_id": F.expr("string(copy)"),
        FACT.primary_key: F.col("copy") + 10**6,
    }
    large_facts_df = facts_df.union(orphans_df.withColumns(key_overrides).drop("copy"))
    warehouse.store.publish([warehouse.write(FACT, large_facts_df)])

    small_batch = [
        make_allergy_document(allergy_id, "p2") for allergy_id in (*"12345", *"vwxyz")
    ]
    assert run_load(2, [], small_batch) == (10, 999_996, 0, 0)
    assert run_load(
        3, [make_patient_json("p1", "new")], [make_allergy_document("6", "p2")]
    ) == (1, 999_995, 0, 1)
    assert run_load(4, [make_patient_json("p2", "new")], []) == (0, 999_996, 0, 11)
    assert run_load(5, [], [*small_batch, make_allergy_document("a1")]) == (
        11,
        999_996,
        0,
        0,
    )
    for _ in range(2):
        stats = compute_table_stats(FACT, warehouse.read(FACT))
        assert stats == {name: warehouse.figure(FACT, name) for name in stats}
        assert (stats["rows"], warehouse.figure(DIM_PATIENT, "rows")) == (
            1_000_007,
            103,
        )
        resent_df = warehouse.read(FACT).filter("source_allergy_id IN ('5', '6')")
        actual = values(resent_df, FACT.primary_key, "loaded_at")
        assert actual == [(1_000_005, day(5)), (1_000_006, day(1))]
        warehouse.store.compact()


def test_backfill_repairs_gaps_and_rerun_finds_none(spark, warehouse, tmp_path):
    first_allergies = [
        make_allergy_document("a1"),
        make_allergy_document("a2", "p2"),
        make_allergy_document("a4", "p3"),
    ]
    feeds_by_day = {
        1: ([make_patient_json("p1"), make_patient_json("p3")], first_allergies),
        2: (
            [make_patient_json("p1", "new"), make_patient_json("p2")],
            [make_allergy_document("a3")],
        ),
    }
    load_deliveries(
        warehouse,
        [write_delivery(tmp_path, day(n), *feeds) for n, feeds in feeds_by_day.items()],
    )
    retained_rows = [
        row
        for n, (_, lines) in feeds_by_day.items()
        for row in make_feed_rows(lines, day(n))
    ]
    keys_before = values(warehouse.read(FACT), "source_allergy_id", FACT.primary_key)
    for day_number in (3, 4):
        assert backfill_facts(
            warehouse,
            make_dataframe(spark, ALLERGY_FEED, retained_rows),
            day(day_number),
        ).passed
    assert values(warehouse.read(CATCH_UP_GAPS), *CATCH_UP_GAPS.columns) == [
        (day(3), "a1", "outdated"),
        (day(3), "a2", "orphan"),
        (day(3), "a3", "missing"),
    ]
    assert set(keys_before) < set(
        values(warehouse.read(FACT), "source_allergy_id", FACT.primary_key)
    )


def test_initialise_creates_all_tables_with_declared_schemas(spark, warehouse):
    warehouse.initialise(day(1))
    initial_snapshot = snapshot_warehouse(warehouse)
    warehouse.initialise(day(2))

    assert snapshot_warehouse(warehouse) == initial_snapshot
    assert initial_snapshot[DIM_ALLERGEN.name] == [
        (1, "UNKNOWN", "Unknown Allergen", *["unknown"] * 3)
    ]
    assert values(warehouse.read(DIM_PATIENT), "effective_from", "is_current") == [
        (day(1), True)
    ]
    for table in ALL_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())


def test_adopt_imports_star_schema_only_into_unpopulated_warehouse(warehouse, awkward):
    warehouse.initialise(day(1))
    warehouse.adopt(awkward, STAR_TABLES)
    assert warehouse.read(FACT).count() == len(read_table_rows(awkward, FACT.name))
    with pytest.raises(FileExistsError, match="already has rows"):
        warehouse.adopt(awkward, STAR_TABLES)


def test_initialise_inserts_only_missing_unknown_members(spark, folder):
    report = collect_rows(jobs.warehouse_init(spark, folder))
    report_by_key = {(row["warehouse"], row["table_name"]): row for row in report}
    for table in DIMENSIONS:
        rows = read_table_rows(folder, table.name)
        get_natural_key = itemgetter(*table.natural_key)
        unknown_count = sum(
            get_natural_key(row) == get_natural_key(table.unknown_member)
            for row in rows
        )
        empty_report = report_by_key["empty", table.name]
        existing_report = report_by_key["existing", table.name]
        assert (empty_report["row_count"], empty_report["unknown_rows"]) == (1, 1)
        assert empty_report["unknown_label"].lower().startswith("unknown")
        assert existing_report["row_count"] == len(rows) + (not unknown_count)
        assert existing_report["unknown_rows"] == max(unknown_count, 1)
