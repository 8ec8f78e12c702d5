"""Tests for validating, flattening and repairing feed lines. The malformed lines are synthetic."""

import json
import random
from datetime import date

import pytest

from starchart.feeds import jobs, screening
from starchart.feeds.resources import ALLERGIES, PATIENTS
from starchart.sources.store import TableStore
from tests.support.documents import (
    make_allergy_document,
    day,
    make_feed_rows,
    make_patient_json,
)
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    read_table_rows,
    values,
    write_tables,
)


def parsed(spark, feed, lines):
    return screening.parse_lines(
        make_dataframe(spark, feed.lines, make_feed_rows(lines)), feed
    )


def collect_values_by_line(df, column: str) -> list:
    return [value for _, value in values(df, "source_line", column)]


def parse_strict_json(line: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(line.strip(), parse_constant=reject_constant)


def is_strict_json(line: str) -> bool:
    try:
        parse_strict_json(line)
    except ValueError:
        return False
    return True


def test_first_matching_rule_sets_rejection_reason(spark):
    valid_line = make_patient_json("p1")
    cases = [
        (" \t", None),
        (valid_line + " x", "invalid JSON"),
        (valid_line + "," + valid_line, "invalid JSON"),
        (valid_line + '],"more":[1', "invalid JSON"),
        (valid_line.replace('"female"', "NaN"), "invalid JSON"),
        *(
            (text, "not a Patient record")
            for text in ("[]", "null", "42", "{}", f"[{valid_line}]")
        ),
        (make_patient_json(None, resourceType="patient"), "not a Patient record"),
        (make_patient_json("a", resourceType=" Patient"), "not a Patient record"),
        (make_patient_json("  "), "missing id"),
        (make_patient_json("a", name="mistyped"), None),
        (make_patient_json(" a "), "duplicate patient id"),
        (make_patient_json("A"), None),
        (make_patient_json(12), None),
        (make_patient_json("12"), "duplicate patient id"),
        ('{"resourceType":"Group","id":"a","resourceType":"Patient","id":"b"}', None),
    ]
    parsed_df = parsed(spark, PATIENTS, [line for line, _ in cases])
    rejected_df = screening.rejected_lines(
        parsed_df, PATIENTS, screening.find_duplicate_origins(parsed_df)
    )
    expected = [
        (line_number, reason)
        for line_number, (_, reason) in enumerate(cases, start=1)
        if reason
    ]
    assert values(rejected_df, "source_line", "reason") == expected


def test_invalid_json_lines_are_stored_with_fault_type(spark, tmp_path):
    cases = {
        "no document": ["export interrupted", '"text" x', "'a'", "}"],
        "trailing text": [
            '{"a":"\'"} x',
            "{}{}",
            '[1,{"a":[]}]]',
            "[] '",
            '{"fault":1},',
        ],
        "single quotes": ["{'a':1}", '{"a":\'b', "['a']"],
        "cut off": [
            '{"a":"it\'s',
            '{"a":"}"',
            '[{"a":1}',
            '{"a":1,}"\\',
            '{"a":"' + '\\"' * 10**5,
        ],
        "missing value": ['{"a": }', '{"a":,"b":1,}'],
        "trailing comma": ['{"a":":,", }', "[1,]", '{"a":[1 ,\t]} x'],
        "other": [
            '{"a" 1}',
            '{"a":NaN}',
            "[01]",
            '{"a":"\\x"}',
            '{"a":[1}]',
            '{"a":"\t"} x',
        ],
    }
    lines = [line for examples in cases.values() for line in examples]
    folder = write_tables(
        tmp_path,
        patient_feed=make_feed_rows([*lines, "[]", make_patient_json("p1"), ""]),
    )
    report_df = jobs.json_fault_report(spark, folder, str(tmp_path / "out"))
    assert collect_values_by_line(report_df, "fault") == [
        fault for fault, examples in cases.items() for _ in examples
    ]
    stored_df = (
        TableStore(spark, str(tmp_path / "out"))
        .read("rejects")
        .filter("fault IS NOT NULL")
    )
    assert set(values(stored_df, "reason")) == {"invalid JSON"}


def test_json_validation_matches_strict_parser_after_truncation_or_single_edit(spark):
    valid_line = make_allergy_document(
        7, category=["food", None], reaction=[{"severity": "mild"}], extra=[-1.5, True]
    )
    lines = [valid_line[:length] for length in range(1, len(valid_line))] + [
        valid_line[:position] + inserted + valid_line[position + num_deleted :]
        for position in range(len(valid_line))
        for inserted in ("", ",", '"', "]", "}", "[", "\\", "0", "\t")
        for num_deleted in (0, 1)
    ]
    verdicts = collect_values_by_line(parsed(spark, ALLERGIES, lines), "verdict")
    misclassified = [
        line
        for line, verdict in zip(lines, verdicts, strict=True)
        if (verdict != screening.INVALID_JSON) != is_strict_json(line)
    ]
    assert not misclassified


def test_deduplication_keeps_first_record_per_delivery_by_file_then_line(spark):
    rows = [
        *make_feed_rows([make_patient_json("p1", "in b")], file="b"),
        *make_feed_rows(
            [
                "",
                make_patient_json("p1", "in a"),
                make_patient_json("p1", "later in a"),
            ],
            file="a",
        ),
        *make_feed_rows([make_patient_json("p1", "next day")], day(2)),
    ]
    lines_df = make_dataframe(spark, PATIENTS.lines, rows).repartition(3)
    staged_df = screening.get_staged_rows(
        screening.parse_lines(lines_df, PATIENTS), PATIENTS
    )
    assert values(staged_df, "phone") == ["in a", "next day"]


@pytest.mark.parametrize(
    ("feed", "line", "column", "expected"),
    [
        (
            PATIENTS,
            make_patient_json(1, name=[{"given": [" A ", None, "B"]}, {}]),
            "full_name",
            "A  B",
        ),
        (
            PATIENTS,
            make_patient_json(1, name=[{"family": " Q ", "given": "A"}]),
            "full_name",
            "Q",
        ),
        (
            PATIENTS,
            make_patient_json(1, name=[{"family": "Q"}, "mistyped"]),
            "full_name",
            "Q",
        ),
        (PATIENTS, make_patient_json(1, name=[]), "full_name", None),
        (PATIENTS, make_patient_json(1, name=['{"family":"Q"}']), "full_name", None),
        (PATIENTS, make_patient_json(1, name='[{"family":"Q"}]'), "full_name", None),
        (
            PATIENTS,
            make_patient_json(10**42 + 1, name="mistyped"),
            "record_id",
            str(10**42 + 1),
        ),
        (
            PATIENTS,
            make_patient_json(1, telecom=["x", {"system": "phone", "value": "5"}])[:-1]
            + ',"x":1,"x":2}',
            "phone",
            "5",
        ),
        (
            ALLERGIES,
            make_allergy_document(1, code={"coding": {}, "text": "Cats"}),
            "allergen_display",
            "Cats",
        ),
        (
            ALLERGIES,
            make_allergy_document(
                1, reaction=[{"manifestation": [{"coding": [{"code": 7}, []]}, 1]}, "x"]
            ),
            "reaction_code",
            "7",
        ),
        (PATIENTS, make_patient_json(1, gender=" "), "gender", "unknown"),
        (
            PATIENTS,
            make_patient_json(1, birthDate="1980-02-29?"),
            "birth_date",
            date(1980, 2, 29),
        ),
        (PATIENTS, make_patient_json(1), "postal_code", "0042"),
        (
            PATIENTS,
            make_patient_json(
                1, telecom=[{"system": "phone"}, {"system": "phone", "value": "555"}]
            ),
            "phone",
            None,
        ),
        (
            ALLERGIES,
            make_allergy_document(1, category=["", None, "Food"]),
            "category",
            "food",
        ),
        (
            ALLERGIES,
            make_allergy_document(1, category=["drug", "food"]),
            "category",
            None,
        ),
        (ALLERGIES, make_allergy_document(1, category="food"), "category", None),
        (
            ALLERGIES,
            make_allergy_document(1, criticality=" HIGH"),
            "criticality",
            "HIGH",
        ),
        (
            ALLERGIES,
            make_allergy_document(1, patient={"reference": "urn:uuid:7"}),
            "patient_id",
            None,
        ),
        (
            ALLERGIES,
            make_allergy_document(1, patient={"reference": "Group/7/ 8 "}),
            "patient_id",
            " 8",
        ),
        (ALLERGIES, make_allergy_document(1, patient_id=""), "patient_id", ""),
        (
            ALLERGIES,
            make_allergy_document(1, code={"text": "Cats"}),
            "allergen_display",
            "Cats",
        ),
        (
            ALLERGIES,
            make_allergy_document(1, reaction=[{"severity": "MILD"}, {}]),
            "severity",
            "mild",
        ),
        (
            ALLERGIES,
            make_allergy_document(1, reaction=[{"manifestation": [{"text": "Itch"}]}]),
            "reaction_display",
            None,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) and len(value) < 20 else "",
)
def test_flattening(spark, feed, line, column, expected):
    assert values(parsed(spark, feed, [line]), column) == [expected]


@pytest.fixture(scope="module")
def misshapen(tmp_path_factory) -> str:
    """Write a fuzzed patient feed in which any array, object or scalar may be randomly replaced."""
    rng = random.Random(21)
    scalar_replacements = [
        None,
        10**30 + 7,
        "",
        "x",
        "[]",
        '{"family":"a\\"}"}',
        '["x"]',
    ]

    def mutate(value):
        if rng.random() < 0.15:
            container_replacements = (
                [] if isinstance(value, str) else [[], {}, ["x"], {"x": [{}]}]
            )
            return rng.choice(scalar_replacements + container_replacements)
        if isinstance(value, dict):
            return {
                key: mutate(value[key]) for key in rng.sample(list(value), len(value))
            }
        return (
            list(map(mutate, value * rng.randint(1, 3)))
            if isinstance(value, list)
            else value
        )

    lines = [
        json.dumps(mutate(json.loads(make_patient_json("p1")))) for _ in range(3000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("misshapen"), patient_feed=make_feed_rows(lines)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "misshapen", "empty"])
def test_decode_patient_resources_preserves_nested_values(spark, request, tables):
    folder = request.getfixturevalue(tables)

    def apply_schema(value, schema):
        if schema is str:
            return None if value is None else str(value)
        if not isinstance(value, type(schema)):
            return None
        if isinstance(schema, list):
            return [apply_schema(item, schema[0]) for item in value]
        return {
            aliases.get(key, key): apply_schema(value.get(key), subschema)
            for key, subschema in schema.items()
        }

    aliases = {
        "id": "resource_id",
        "birthDate": "birth_text",
        "postalCode": "postal_code",
    }
    aliases |= {"name": "names", "telecom": "telecoms", "address": "addresses"}
    address_fields = dict.fromkeys(["city", "state", "postalCode", "country"], str)
    schema = dict.fromkeys(["id", "gender", "birthDate"], str) | {
        "name": [{"family": str, "given": [str]}],
        "telecom": [{"system": str, "value": str}],
        "address": [{"line": [str], **address_fields}],
    }
    expected = []
    for row in read_table_rows(folder, "patient_feed"):
        document = is_strict_json(row["raw_line"]) and parse_strict_json(
            row["raw_line"]
        )
        if isinstance(document, dict) and document.get("resourceType") == "Patient":
            lineage = {name: row[name] for name in ("source_file", "source_line")}
            expected.append(lineage | apply_schema(document, schema))
    assert_same_rows(jobs.decode_patient_resources(spark, folder), expected)


def test_repairable_lines_are_restaged_with_original_values(spark, tmp_path):
    punctuated_name = [{"family": 'a,} "b":, }{ c', "given": ["D'Or"]}]
    valid_lines = [make_patient_json(f"p{i}", name=punctuated_name) for i in range(7)]
    valid_lines.append(make_patient_json("p7", name=[{"family": "D'Or"}]))
    malformed_lines = [
        valid_lines[0][:-1] + ",}",
        valid_lines[1] + " done",
        valid_lines[2][:-1],
        valid_lines[3][:-1] + ',"language":}',
        '{"language":,' + valid_lines[4][1:-1] + " , } ok",
        valid_lines[5] + " " + valid_lines[6],
        valid_lines[7].replace('"', "'"),
    ]
    folder = write_tables(tmp_path, patient_feed=make_feed_rows(malformed_lines))
    outcomes_df = jobs.quarantine_repair(spark, folder, str(tmp_path / "out"))

    assert values(outcomes_df, "record_id", "outcome", "mends") == [
        ("p0", "restaged", "trailing comma"),
        ("p1", "restaged", "trailing text"),
        ("p2", "restaged", "missing brace"),
        ("p3", "restaged", "key without value"),
        ("p4", "restaged", "key without value, trailing comma, trailing text"),
        ("p5", "restaged", "several documents"),
        ("p6", "restaged", "several documents"),
        ("p7", "restaged", "single quotes"),
    ]
    columns = PATIENTS.attributes
    restaged_df = TableStore(spark, str(tmp_path / "out")).read("repaired_stg_patient")
    assert values(restaged_df, *columns) == values(
        parsed(spark, PATIENTS, valid_lines), *columns
    )


def test_repair_skips_unrecoverable_lines_and_already_staged_records(spark, tmp_path):
    valid_line = make_patient_json("cut")
    lines = [
        valid_line[:-9],
        valid_line[: valid_line.index(',"birthDate"')],
        "export interrupted",
        make_allergy_document("a1") + " x",
        make_patient_json("p1", "mended") + " x",
        make_patient_json("p1", "good"),
        make_patient_json("p2") + make_patient_json("p2"),
    ]
    outcomes_df = jobs.quarantine_repair(
        spark, write_tables(tmp_path, patient_feed=make_feed_rows(lines))
    )
    assert values(outcomes_df, "source_line", "document_no", "outcome") == [
        *((line_number, 1, "left_for_sender") for line_number in (1, 2, 3, 4)),
        (5, 1, "already_staged"),
        (7, 1, "restaged"),
        (7, 2, "already_staged"),
    ]


def test_truncated_line_is_restaged_only_without_data_loss(spark, tmp_path):
    reaction = [{"severity": "severe", "manifestation": [{"coding": [{"code": "39"}]}]}]
    valid_line = make_allergy_document("#", reaction=reaction, note={"text": "a}"})
    fields, truncated_lines = list(json.loads(valid_line).items()), []
    for rotation in range(len(fields)):
        text = json.dumps(
            dict(fields[rotation:] + fields[:rotation]), separators=(",", ":")
        )
        truncated_lines += [text[:length] for length in range(1, len(text))]
    lines = [line.replace("#", str(i)) for i, line in enumerate(truncated_lines)]
    folder = write_tables(tmp_path, allergy_feed=make_feed_rows(lines))
    jobs.quarantine_repair(spark, folder, str(tmp_path / "out"))

    restaged_df = TableStore(spark, str(tmp_path / "out")).read("repaired_stg_allergy")
    columns = ALLERGIES.attributes
    assert set(values(restaged_df, *columns)) == {
        *values(parsed(spark, ALLERGIES, [valid_line]), *columns)
    }


def test_repair_reports_an_outcome_for_every_invalid_line(spark, folder):
    outcomes = collect_rows(jobs.quarantine_repair(spark, folder))
    invalid_line_keys = {
        (feed, row["source_file"], row["source_line"])
        for feed in ("patient", "allergy")
        for row in read_table_rows(folder, f"{feed}_feed")
        if row["raw_line"].strip() and not is_strict_json(row["raw_line"])
    }
    assert {
        (row["feed"], row["source_file"], row["source_line"]) for row in outcomes
    } == invalid_line_keys
    assert all(
        is_strict_json(row["mended_line"]) for row in outcomes if row["mended_line"]
    )


def test_alerts_are_written_in_entry_order_and_never_overwritten(
    spark, awkward, tmp_path
):
    entries = collect_rows(
        jobs.alert_report(spark, awkward, str(tmp_path)).orderBy("entry_no")
    )
    jobs.alert_report(spark, awkward, str(tmp_path))

    expected = ""
    for entry in (entry for entry in entries if entry["delivered_at"] == day(2)):
        expected += f"[{entry['level']}] {entry['message']}\n"
        expected += f"    {entry['excerpt']}\n" if entry["excerpt"] else ""
    for name in ("alert_20250309T023000", "alert_20250309T023000_2"):
        part_files = sorted((tmp_path / "alerts" / name).glob("part-*"))
        assert (
            "".join(path.read_text(encoding="utf-8") for path in part_files) == expected
        )
