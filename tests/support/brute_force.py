"""Brute-force reference implementations used to verify the library's results."""

from collections import defaultdict
from datetime import datetime
from functools import cache

from starchart.cross_check import load_sql_statement
from tests.support.tables import sql_table, read_table_rows

PATIENT_COLUMNS = "full_name gender birth_date address_line city state postal_code country phone".split()

# Code dimension -> (natural key columns, attribute columns, unknown member's display name).
CODE_DIMENSION_SPECS = {
    "allergen": (
        ["allergen_code", "category", "allergy_type"],
        ["allergen_display", "allergen_system"],
        "Unknown Allergen",
    ),
    "reaction": (["reaction_code"], ["reaction_display"], "Unknown Reaction"),
    "severity": (["severity", "criticality"], [], None),
}


def value_or_default(row: dict, column: str):
    if row.get(column) is not None or column.endswith("_display"):
        return row.get(column)
    return "UNKNOWN" if column.endswith("_code") else "unknown"


def get_natural_key(dimension: str, row: dict) -> tuple:
    return tuple(
        value_or_default(row, column) for column in CODE_DIMENSION_SPECS[dimension][0]
    )


class ReferenceWarehouse:
    """In-memory warehouse of dicts, where each fact references its dimension rows directly.

    Inserted rows have no surrogate key. Each row records the last ``action`` applied to it.
    """

    def __init__(self, folder: str | None = None):
        def read_initial_rows(name):
            return read_table_rows(folder, name) if folder else []

        self.dimensions = {
            name: sorted(
                read_initial_rows(f"dim_{name}"), key=lambda row: row[f"{name}_key"]
            )
            for name in ("patient", *CODE_DIMENSION_SPECS)
        }
        self.facts = {
            fact["source_allergy_id"]: fact
            for fact in read_initial_rows("fact_allergy_event")
        }
        for name, rows in self.dimensions.items():
            rows_by_key = {row[f"{name}_key"]: row for row in rows}
            for fact in self.facts.values():
                fact[name] = rows_by_key.get(fact[f"{name}_key"], {})
        self.reports, self.stale = [], []

    def merge_dimensions(
        self, patients: list[dict], allergies: list[dict], load_time: datetime
    ):
        for rows in self.dimensions.values():
            for row in rows:
                row["action"] = "kept"
        self._merge_patients(patients, load_time)
        for dimension in CODE_DIMENSION_SPECS:
            self._merge_codes(dimension, allergies)

    def candidate_facts(
        self, allergies: list[dict], load_time: datetime
    ) -> dict[str, dict]:
        versions = self.dimensions["patient"]
        current_by_id = {
            row["patient_id"]: row for row in versions if row["is_current"]
        }
        unknown_patient = current_by_id.get("UNKNOWN") or max(
            (row for row in versions if row["patient_id"] == "UNKNOWN"),
            key=lambda row: row["effective_from"],
        )
        members = {
            (name, get_natural_key(name, row)): row
            for name in CODE_DIMENSION_SPECS
            for row in self.dimensions[name]
        }
        facts = dict(self.facts)
        for row in allergies:
            insert_only_fields = {
                "source_allergy_id": row["allergy_id"],
                "source_file": row["source_file"],
            }
            facts[row["allergy_id"]] = {
                **facts.get(row["allergy_id"], insert_only_fields),
                **{
                    name: members[name, get_natural_key(name, row)]
                    for name in CODE_DIMENSION_SPECS
                },
                "patient": current_by_id.get(row["patient_id"], unknown_patient),
                "recorded_date": row["recorded_date"],
                "loaded_at": load_time,
            }
        return facts

    def load_facts(
        self, allergies: list[dict], load_time: datetime, rejected_lines: int = 0
    ):
        candidates = self.candidate_facts(allergies, load_time)
        stale_facts = [
            fact
            for fact in candidates.values()
            if fact["patient"].get("is_current") is False
        ]
        patient_ids = [
            fact["patient"].get("patient_id") for fact in candidates.values()
        ]
        self.reports.append(
            {
                "delivered_at": load_time,
                "staged_allergies": len(allergies),
                "rejected_lines": rejected_lines,
                "facts_upserted": len(allergies),
                "orphan_facts": patient_ids.count("UNKNOWN"),
                "duplicate_facts": 0,
                "stale_facts": len(stale_facts),
                "passed": not stale_facts,
            }
        )
        self.stale += [
            {
                "delivered_at": load_time,
                "source_allergy_id": fact["source_allergy_id"],
                "source_file": fact["source_file"],
                "last_loaded": fact["loaded_at"],
                "patient_id": fact["patient"]["patient_id"],
                "closed_at": fact["patient"]["effective_to"],
            }
            for fact in stale_facts
        ]
        if not stale_facts:
            self.facts = candidates

    def run(self, delivery: dict, load_time: datetime):
        self.merge_dimensions(
            delivery["stage_patients"], delivery["stage_allergies"], load_time
        )
        self.load_facts(
            delivery["stage_allergies"], load_time, len(delivery["rejected_lines"])
        )

    def readable(self, columns: list[str]) -> list[dict]:
        rows = []
        for fact in self.facts.values():
            denormalized = dict(fact)
            for dimension in self.dimensions:
                denormalized |= denormalized.pop(dimension)
            denormalized["version_from"] = denormalized.get("effective_from")
            rows.append({column: denormalized.get(column) for column in columns})
        return rows

    def _merge_patients(self, patients: list[dict], load_time: datetime):
        versions = self.dimensions["patient"]

        def open_version(source):
            attributes = {
                column: source.get(column)
                for column in ["patient_id", *PATIENT_COLUMNS]
            }
            validity = {
                "effective_from": load_time,
                "effective_to": None,
                "is_current": True,
            }
            versions.append(
                attributes | validity | {"patient_key": None, "action": "opened"}
            )

        if all(row["patient_id"] != "UNKNOWN" for row in versions):
            open_version(
                dict(
                    patient_id="UNKNOWN", full_name="Unknown Patient", gender="unknown"
                )
            )
        for incoming in patients:
            history = [
                row for row in versions if row["patient_id"] == incoming["patient_id"]
            ]
            for row in history:
                if row["is_current"] and any(
                    row[column] != incoming[column] for column in PATIENT_COLUMNS
                ):
                    row.update(
                        effective_to=load_time, is_current=False, action="closed"
                    )
            if not any(row["is_current"] for row in history):
                open_version(incoming)

    def _merge_codes(self, dimension: str, allergies: list[dict]):
        natural_key, attribute_columns, unknown_display = CODE_DIMENSION_SPECS[
            dimension
        ]
        members = {
            get_natural_key(dimension, row): row for row in self.dimensions[dimension]
        }
        display_column = f"{dimension}_display"

        def build_member(rows, action):
            distinct_values = {
                name: {value_or_default(row, name) for row in rows}
                for name in natural_key + attribute_columns
            }
            max_values = {
                name: max(seen - {None}, default=None)
                for name, seen in distinct_values.items()
            }
            return max_values | {f"{dimension}_key": None, "action": action}

        unknown_member = build_member([{display_column: unknown_display}], "kept")
        members.setdefault(get_natural_key(dimension, unknown_member), unknown_member)
        rows_by_key = defaultdict(list)
        for row in allergies:
            rows_by_key[get_natural_key(dimension, row)].append(row)
        for key, rows in rows_by_key.items():
            incoming = build_member(rows, "inserted")
            if members.setdefault(key, incoming) is not incoming and attribute_columns:
                members[key].update(
                    {display_column: incoming[display_column], "action": "matched"}
                )
        self.dimensions[dimension] = list(members.values())


def staged_deliveries(folder: str) -> dict[datetime, dict[str, list[dict]]]:
    """Return each delivery's staged and rejected rows per the reference SQL, oldest first."""
    load_times_query = "SELECT delivered_at FROM patient_feed UNION SELECT delivered_at FROM allergy_feed"
    load_times = sorted(sql_table(folder, load_times_query)[0].to_pylist())
    deliveries = {load_time: defaultdict(list) for load_time in load_times}
    for name in ("stage_patients", "stage_allergies", "rejected_lines"):
        for row in sql_table(folder, load_sql_statement(name)).to_pylist():
            deliveries[row.get("delivered_at") or row["rejected_at"]][name].append(row)
    return deliveries


def replay_deliveries(
    folder: str, from_existing_star: bool = False
) -> ReferenceWarehouse:
    """Load every delivery in the feed tables and return the resulting reference warehouse."""
    warehouse = ReferenceWarehouse(folder if from_existing_star else None)
    for load_time, delivery in staged_deliveries(folder).items():
        warehouse.run(delivery, load_time)
    return warehouse


def get_current_patients(folder: str) -> list[dict]:
    """Return the current version of each known patient, sorted by patient ID."""
    versions = sorted(
        read_table_rows(folder, "dim_patient"), key=lambda row: row["patient_key"]
    )
    current_by_id = {row["patient_id"]: row for row in versions if row["is_current"]}
    return [
        current_by_id[patient_id]
        for patient_id in sorted(current_by_id.keys() - {"UNKNOWN"})
    ]


@cache
def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def find_components(edges: list[tuple]) -> list[list]:
    """Return the sorted nodes of each connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        map(sorted, {frozenset(component) for component in component_by_node.values()})
    )
