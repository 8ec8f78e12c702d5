"""Builders for feed documents and deliveries. All people and records are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from starchart.sources.deliveries import Delivery


def day(number: int) -> datetime:
    """Return the load time for a test day. Day 2 falls in New York's daylight saving gap."""
    return datetime(2025, 3, 7, 2, 30) + timedelta(days=number)


def make_patient_json(patient_id, phone="555-0100", **overrides) -> str:
    """Build a complete patient JSON document, with optional field overrides."""
    document = {
        "resourceType": "Patient",
        "id": patient_id,
        "name": [{"family": "Quill", "given": ["Ada"]}],
        "telecom": [{"system": "phone", "value": phone}],
        "gender": "female",
        "birthDate": "1980-02-29",
        "address": [
            {
                "line": ["1 Mill Row"],
                "city": "Ost",
                "state": "Fen",
                "postalCode": "0042",
            }
        ],
    }
    return json.dumps(document | overrides, separators=(",", ":"))


def make_allergy_document(
    allergy_id, patient_id="p1", allergen="100", display="Birch pollen", **overrides
) -> str:
    """Build a complete allergy JSON document, with optional field overrides."""
    document = {
        "resourceType": "AllergyIntolerance",
        "id": allergy_id,
        "type": "allergy",
        "category": ["environment"],
        "criticality": "low",
        "code": {
            "coding": [{"system": "urn:made-up", "code": allergen, "display": display}]
        },
        "patient": {"reference": f"Patient/{patient_id}"},
        "recordedDate": "2020-05-01T10:00:00Z",
    }
    return json.dumps(document | overrides, separators=(",", ":"))


def make_feed_rows(
    lines: list[str], delivered_at: datetime = day(1), file: str = "feed"
) -> list[dict]:
    """Convert the lines of one delivered file to feed table rows."""
    source_file = f"{delivered_at:%Y-%m-%d}/{file}.ndjson"
    return [
        {
            "source_file": source_file,
            "source_line": number,
            "delivered_at": delivered_at,
            "raw_line": line,
        }
        for number, line in enumerate(lines, start=1)
    ]


def write_delivery(
    drop_dir: Path, load_time: datetime, patients=(), allergies=()
) -> Delivery:
    """Write a delivery's feed files to a drop directory."""
    feed_dirs = []
    for feed, lines in {"patient": patients, "allergy": allergies}.items():
        feed_dirs.append(drop_dir / f"{load_time:%Y%m%dT%H%M%S}" / feed)
        feed_dirs[-1].mkdir(parents=True)
        (feed_dirs[-1] / "feed.ndjson").write_text("\n".join(lines), encoding="utf-8")
    return Delivery(load_time, *map(str, feed_dirs))
