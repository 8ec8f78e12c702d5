"""Small random tables dominated by edge cases. All data, including corruption, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from starchart.schema import PATIENT_ATTRIBUTES
from tests.support.documents import day

PADDING = ["", "", "", " ", "\t", "\x1f", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
EMOJI = "\N{GRINNING FACE}"
# The last two IDs sort differently by code point than by UTF-16 code unit.
PATIENT_IDS = [
    *(f"p{n}" for n in range(14)),
    "P1",
    "UNKNOWN",
    EMOJI,
    "\N{FULLWIDTH TILDE}",
]
NAMES = [
    "Ada Quill",
    "ada quill",
    "Ada Quil",
    "Ad Qull",
    f"Zo\xeb {EMOJI}",
    "Zoe",
    "Al",
    "",
    None,
]
CODES = ["007", "7", "10", "20", "30", "UNKNOWN"]
CATEGORIES = ["food", "environment", "unknown"]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2000, 2, 28),
    datetime(2000, 2, 29, 12),
    datetime(2022, 3, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 3, 13, 9),
    datetime(2022, 3, 13, 18),
    datetime(2023, 2, 28),
    datetime(2024, 7, 1),
]
TIME_TEXTS = [
    *(
        "2001-02-03",
        "2001-02-30",
        "2001-02",
        "2001-2-3",
        "0000-01-01",
        "04:05:06",
        "soon",
        2001,
    ),
    *("2001-02-03T04", "2001-02-03 04:05", "2001-02-03T04Z", "2001-02-03T04:05+0230"),
    *(
        "2001-02-03T23:59:59.1234567-00:30",
        "1969-12-31T23:00:00+23",
        "2025-03-09T02:30:00",
    ),
    *(
        "2001-02-03T24:00:00",
        "2001-02-03T04:05:60",
        "2001-02-03Z",
        "2001-02-03T04:05:06 local",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, satisfying key constraints but little else."""
    generator = _RandomDataGenerator(seed)
    star_tables = generator.star()
    return {
        "patient_feed": generator.feed(generator.patient_document, 300),
        "allergy_feed": generator.feed(generator.allergy_document, 400),
        "stg_patient": generator.staged_patients(star_tables["dim_patient"]),
        "stg_allergy": [generator.staged_allergy(f"a{n}") for n in range(60, 200)],
        **star_tables,
        "draft_dim_patient": generator.spoiled(
            star_tables["dim_patient"], "patient_key"
        ),
        "draft_fact": generator.spoiled(
            star_tables["fact_allergy_event"], "source_allergy_id"
        ),
    }


class _RandomDataGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def text(self, *options):
        value = self.one(*options, *options, "", None)
        if not isinstance(value, str):
            return value
        return self.choice(PADDING) + value + self.choice(PADDING)

    def record(self, **fields):
        """Return a dict with random keys omitted, or occasionally a value of the wrong type."""
        entries = [entry for entry in fields.items() if self.random() > 0.1]
        self.shuffle(entries)
        return (
            dict(entries)
            if self.random() > 0.1
            else self.one(None, "text", 5, [dict(entries)])
        )

    def items(self, make_item):
        """Return a list of generated items, or occasionally a value of the wrong type."""
        elements = [make_item() for _ in range(self.one(0, 1, 1, 1, 2, 3))]
        return (
            elements
            if self.random() > 0.1
            else self.one(None, "text", "", {"item": make_item()})
        )

    def patient_document(self):
        def make_words():
            return self.items(lambda: self.text("Ada", "D'Or", 12))

        def make_contact():
            system = self.one("phone", "phone", "Phone")
            return self.record(system=system, value=self.text("555", 555))

        def make_address():
            keys = ("city", "state", "postalCode", "country")
            parts = {key: self.text("Ost", 42) for key in keys}
            return self.record(line=make_words(), **parts)

        return self.record(
            resourceType=self.one(*["Patient"] * 9, "Patient ", "AllergyIntolerance"),
            id=self.text(*PATIENT_IDS, 12),
            name=self.items(
                lambda: self.record(
                    family=self.text("Quill", 'Q",}'), given=make_words()
                )
            ),
            telecom=self.items(make_contact),
            gender=self.text("male", "FEMALE"),
            birthDate=self.text(*TIME_TEXTS),
            address=self.items(make_address),
            meta={"id": "inner"},
        )

    def allergy_document(self):
        def make_concept():
            def make_coding():
                display = self.text("Birch", "birch", "\xc9rable")
                system = self.text("urn:a")
                code = self.text(*CODES, 7)
                return self.record(system=system, code=code, display=display)

            return self.record(
                coding=self.items(make_coding), text=self.text("Free text")
            )

        def make_reaction():
            severity = self.text("mild", "SEVERE")
            return self.record(
                severity=severity, manifestation=self.items(make_concept)
            )

        references = [
            f"Patient/{patient_id}" for patient_id in (*PATIENT_IDS, "", " p1", "never")
        ]
        return self.record(
            resourceType=self.one(*["AllergyIntolerance"] * 9, "Patient"),
            id=self.text(*(f"a{n}" for n in range(70)), 12),
            type=self.text("allergy", "Allergy"),
            category=self.items(
                lambda: self.text("food", "Environmental", "drug", "pet  allergy")
            ),
            criticality=self.text("high", "HIGH", "low"),
            code=make_concept(),
            patient=self.record(
                reference=self.text(*references, "urn:p1", "Group/x/p2")
            ),
            recordedDate=self.text(*TIME_TEXTS),
            reaction=self.items(make_reaction),
            ID="other case",
        )

    def feed(self, make_document, num_lines: int) -> list[dict]:
        rows = []
        for line_number in range(1, num_lines + 1):
            text = json.dumps(
                make_document(), ensure_ascii=self.one(True, False), separators=",:"
            )
            if self.random() < 0.15:
                truncated = text[: self.randrange(len(text))]
                single_quoted = text.replace('"', "'")
                text = self.one(
                    truncated,
                    text + text,
                    text + "]",
                    text[:-1] + ",}",
                    single_quoted,
                    "",
                )
            delivered_at = self.one(day(1), day(2), day(9), day(20))
            file_names = ["a b+c%20.ndjson", "Z/x=1.ndjson", f"{delivered_at:%d}/\xe9"]
            rows.append(
                {
                    "source_file": self.choice(file_names),
                    "source_line": line_number,
                    "delivered_at": delivered_at,
                    "raw_line": self.choice(PADDING) + text + self.choice(PADDING),
                }
            )
        return rows

    def person(self) -> dict:
        return {
            "full_name": self.choice(NAMES),
            "gender": self.one("male", "male", None),
            "birth_date": self.one(date(2000, 2, 29), date(1900, 1, 1), None),
            "city": self.one("Ost", "West"),
            "state": self.one("North", "north", None),
            "phone": self.one("555-1", "(555) 1", "556", "n/a", None),
        }

    def staged_patients(self, versions: list[dict]) -> list[dict]:
        current_by_id = {
            version["patient_id"]: version
            for version in versions
            if version["is_current"]
        }
        rows = []
        for patient_id in [*self.sample(PATIENT_IDS, 14), "new"]:
            source = self.one(current_by_id.get(patient_id, {}), self.person())
            attributes = {name: source.get(name) for name in PATIENT_ATTRIBUTES}
            rows.append({"patient_id": patient_id, **attributes})
        return rows

    def staged_allergy(self, allergy_id: str) -> dict:
        return {
            "allergy_id": allergy_id,
            "patient_id": self.one(*PATIENT_IDS, "new", "nobody", "", None),
            "allergy_type": self.one("allergy", "Allergy", None),
            "category": self.one("food", "environment", None),
            "criticality": self.one("high", "HIGH", "low", "unsure", None),
            "allergen_system": self.one("urn:a", "http://b", None),
            "allergen_code": self.one(*CODES, "99", None),
            "allergen_display": self.choice(NAMES),
            "reaction_code": self.one("r1", "r9", None),
            "reaction_display": self.one("Itch", "itch", None),
            "severity": self.one("mild", "severe", None),
            "recorded_date": self.choice(TIMES),
            "source_file": self.one("staged.ndjson", None),
            "source_line": self.one(*range(1, 11), None),
        }

    def star(self) -> dict[str, list[dict]]:
        """Generate a star schema with overlapping versions and orphan keys; unknown members may be absent."""
        patients = [
            {"patient_id": patient_id, "effective_from": start, **self.person()}
            | {"effective_to": self.one(None, self.choice(TIMES))}
            | {"is_current": self.random() < 0.4}
            for patient_id in self.sample(PATIENT_IDS, 16)
            for start in self.sample(TIMES[1:], self.randint(1, 7))
        ]
        allergens = [
            {"allergen_code": code, "category": category, "allergy_type": allergy_type}
            | {
                "allergen_display": self.choice(NAMES),
                "allergen_system": self.one("urn:old", None),
            }
            for code in CODES
            for category in CATEGORIES
            for allergy_type in ("allergy", "unknown")
        ]
        reactions = [
            {"reaction_code": code, "reaction_display": "Old"}
            for code in ("r1", "r2", "UNKNOWN")
        ]
        severities = [
            {"severity": severity, "criticality": criticality}
            for severity in ("mild", "moderate", "severe", "Severe", "unknown")
            for criticality in ("high", "HIGH", "low", "unknown")
        ]
        dimensions = {
            "patient": patients,
            "allergen": self.sample(allergens, 24),
            "reaction": self.sample(reactions, 2),
            "severity": self.sample(severities, 12),
        }
        for name, rows in dimensions.items():
            for row, key in zip(rows, self.sample(range(1, 500), len(rows))):
                row[f"{name}_key"] = key
        facts = [
            {
                "allergy_event_key": 2**40 + 3 * i,
                "source_allergy_id": f"a{i}",
                "recorded_date": self.choice(TIMES),
                "source_file": self.one("old.ndjson", None),
                "loaded_at": self.choice(TIMES[4:]) - timedelta(hours=self.one(0, 1)),
                **{
                    f"{name}_key": (
                        self.choice(rows)[f"{name}_key"]
                        if self.random() > 0.05
                        else 999
                    )
                    for name, rows in dimensions.items()
                },
            }
            for i in range(160)
        ]
        tables = {f"dim_{name}": rows for name, rows in dimensions.items()}
        return tables | {"fact_allergy_event": facts}

    def spoiled(self, rows: list[dict], key_column: str) -> list[dict]:
        """Return a copy of the rows with random nulls, duplicate keys and duplicate rows."""
        sparse_rows = [
            {name: value for name, value in row.items() if self.random() > 0.08}
            for row in rows
        ]
        duplicate_key_rows = [
            self.choice(sparse_rows) | {key_column: self.choice(rows)[key_column]}
            for _ in rows[2::3]
        ]
        return (
            sparse_rows
            + duplicate_key_rows
            + self.choices(sparse_rows, k=len(rows) // 5)
        )
