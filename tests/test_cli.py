"""End-to-end tests for the command-line interface."""

from starchart import cli
from starchart.plans.warehouse import Warehouse
from starchart.schema import DIM_ALLERGEN, QUALITY_REPORTS
from starchart.sources.store import TableStore
from starchart.streaming.validation import REJECTED_LINES
from tests.support.documents import (
    make_allergy_document,
    day,
    write_delivery,
    make_patient_json,
)
from tests.support.tables import values


def run(*args) -> int:
    return cli.main(list(map(str, args)))


def test_pipeline_steps_run_individually_with_settings_file(spark, tmp_path, capsys):
    delivery = write_delivery(
        tmp_path,
        day(1),
        [make_patient_json("p1")],
        [make_allergy_document("a1", "p2", category=["Drug"])],
    )
    settings_file = tmp_path / "settings"
    settings_file.write_text("--synonym\ndrug\nmedication\n")
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]

    feed_args = ["--feeds", delivery.patients, delivery.allergies]
    assert run("stage", *warehouse_args, *feed_args, f"@{settings_file}") == 0
    assert run("facts", *warehouse_args) == cli.EXIT_BAD_INPUT
    assert (
        run("dimensions", *warehouse_args)
        == run("facts", *warehouse_args)
        == run("status", *warehouse_args)
        == 0
    )
    assert "medication" in values(
        Warehouse(spark, str(warehouse_args[1])).read(DIM_ALLERGEN), "category"
    )

    capsys.readouterr()
    assert run("run", "orphan_facts", "--tables", warehouse_args[1]) == 0
    assert run("sql", *warehouse_args, "SELECT full_name FROM dw.dim_patient") == 0
    stdout = capsys.readouterr().out
    assert "a1" in stdout and "Ada Quill" in stdout


def test_load_is_idempotent_and_quality_gate_failure_sets_exit_code(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    warehouse_dir = tmp_path / "warehouse"
    command = ["load", "--warehouse", warehouse_dir, "--drop", drop_dir]
    assert run(*command) == cli.EXIT_BAD_INPUT

    write_delivery(
        drop_dir, day(1), [make_patient_json("p1")], [make_allergy_document("a1")]
    )
    assert run(*command) == 0
    write_delivery(drop_dir, day(2), [make_patient_json("p1", "new")])
    assert run(*command) == cli.EXIT_QUALITY_GATE_FAILED
    assert run(*command) == run("compact", "--warehouse", warehouse_dir) == 0
    write_delivery(drop_dir, day(0), [make_patient_json("p1", "too late")])
    assert run(*command) == cli.EXIT_BAD_INPUT
    reports_df = Warehouse(spark, str(warehouse_dir)).read(QUALITY_REPORTS)
    assert values(reports_df, "delivered_at", "passed") == [
        (day(1), True),
        (day(2), False),
    ]


def test_landed_deliveries_feed_streaming_and_batch_jobs(spark, tmp_path):
    drop_dir, landing_dir, output_dir = (
        tmp_path / name for name in ("drop", "landing", "output")
    )
    write_delivery(
        drop_dir,
        day(1),
        [make_patient_json("p1"), "", make_patient_json("p1")],
        [make_allergy_document("a1")],
    )
    for _ in range(2):
        assert run("land", "--landing", landing_dir, "--drop", drop_dir) == 0
    assert (
        run("stream", "quarantine", "--landing", landing_dir, "--output", output_dir)
        == 0
    )
    assert (
        run("run", "stage_patients", "--tables", landing_dir, "--output", output_dir)
        == 0
    )

    store = TableStore(spark, str(output_dir))
    rejected = values(store.read(REJECTED_LINES), "source_line", "reason")
    assert rejected == [(3, "duplicate patient id")]
    assert values(store.read("result.stage_patients"), "patient_id") == ["p1"]
