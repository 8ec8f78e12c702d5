"""Warehouse table definitions: columns, keys, constraints and unknown members."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Placeholders for missing values: upper case for ids and codes, lower case for descriptions.
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_LABEL = "unknown"

STAGING = "staging"
WAREHOUSE = "dw"
AUDIT = "audit"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: Table name, unique across all namespaces.
        columns: Column names and their Spark SQL types, in order.
        namespace: The warehouse namespace that contains the table.
        primary_key: The column that uniquely identifies a row.
        natural_key: The columns that identify the business entity.
        required: The columns that must not be null.
        unknown_member: For a dimension, the default row that facts reference for missing values.
    """

    name: str
    columns: Mapping[str, str]
    namespace: str | None = None
    primary_key: str | None = None
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unknown_member: Mapping[str, object] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def qualified_name(self) -> str:
        """The table name, prefixed with its namespace if it has one."""
        return f"{self.namespace}.{self.name}" if self.namespace else self.name

    @property
    def is_unknown_member(self) -> str:
        """A SQL predicate that matches the natural key of the unknown member."""
        return " AND ".join(
            f"{name} = '{self.unknown_member[name]}'" for name in self.natural_key
        )


_LINEAGE = {"source_file": "string", "source_line": "bigint"}

_PATIENT_ATTRIBUTES = {
    "full_name": "string",
    "gender": "string",
    "birth_date": "date",
    "address_line": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "country": "string",
    "phone": "string",
}

_ALLERGY_ATTRIBUTES = {
    "patient_id": "string",
    "allergy_type": "string",
    "category": "string",
    "criticality": "string",
    "allergen_system": "string",
    "allergen_code": "string",
    "allergen_display": "string",
    "reaction_code": "string",
    "reaction_display": "string",
    "severity": "string",
    "recorded_date": "timestamp_ntz",
}

LINEAGE = tuple(_LINEAGE)
PATIENT_ATTRIBUTES = tuple(_PATIENT_ATTRIBUTES)
ALLERGY_ATTRIBUTES = tuple(_ALLERGY_ATTRIBUTES)

PATIENT_FEED = Table(
    "patient_feed", {**_LINEAGE, "delivered_at": "timestamp_ntz", "raw_line": "string"}
)
ALLERGY_FEED = replace(PATIENT_FEED, name="allergy_feed")
LANDED_LINES = Table("landed_lines", {"feed": "string", **PATIENT_FEED.columns})

STG_PATIENT = Table(
    "stg_patient",
    {"patient_id": "string", **_PATIENT_ATTRIBUTES, **_LINEAGE},
    namespace=STAGING,
    primary_key="patient_id",
    required=("patient_id",),
)

STG_ALLERGY = Table(
    "stg_allergy",
    {"allergy_id": "string", **_ALLERGY_ATTRIBUTES, **_LINEAGE},
    namespace=STAGING,
    primary_key="allergy_id",
    required=("allergy_id",),
)

REJECTS = Table(
    "rejects",
    {
        "reject_id": "bigint",
        "feed": "string",
        **_LINEAGE,
        "reason": "string",
        "raw_line": "string",
        "rejected_at": "timestamp_ntz",
        "fault": "string",
    },
    namespace=STAGING,
    primary_key="reject_id",
    required=("reject_id", "rejected_at"),
)

DIM_PATIENT = Table(
    "dim_patient",
    {
        "patient_key": "bigint",
        "patient_id": "string",
        **_PATIENT_ATTRIBUTES,
        "effective_from": "timestamp_ntz",
        "effective_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    namespace=WAREHOUSE,
    primary_key="patient_key",
    natural_key=("patient_id",),
    required=("patient_key", "patient_id", "effective_from", "is_current"),
    unknown_member={
        "patient_id": UNKNOWN_CODE,
        "full_name": "Unknown Patient",
        "gender": UNKNOWN_LABEL,
        "is_current": True,
    },
)

DIM_ALLERGEN = Table(
    "dim_allergen",
    {
        "allergen_key": "bigint",
        "allergen_code": "string",
        "allergen_display": "string",
        "allergen_system": "string",
        "category": "string",
        "allergy_type": "string",
    },
    namespace=WAREHOUSE,
    primary_key="allergen_key",
    natural_key=("allergen_code", "category", "allergy_type"),
    required=("allergen_key", "allergen_code", "category", "allergy_type"),
    unknown_member={
        "allergen_code": UNKNOWN_CODE,
        "allergen_display": "Unknown Allergen",
        "allergen_system": UNKNOWN_LABEL,
        "category": UNKNOWN_LABEL,
        "allergy_type": UNKNOWN_LABEL,
    },
)

DIM_REACTION = Table(
    "dim_reaction",
    {"reaction_key": "bigint", "reaction_code": "string", "reaction_display": "string"},
    namespace=WAREHOUSE,
    primary_key="reaction_key",
    natural_key=("reaction_code",),
    required=("reaction_key", "reaction_code"),
    unknown_member={
        "reaction_code": UNKNOWN_CODE,
        "reaction_display": "Unknown Reaction",
    },
)

DIM_SEVERITY = Table(
    "dim_severity",
    {"severity_key": "bigint", "severity": "string", "criticality": "string"},
    namespace=WAREHOUSE,
    primary_key="severity_key",
    natural_key=("severity", "criticality"),
    required=("severity_key", "severity", "criticality"),
    unknown_member={"severity": UNKNOWN_LABEL, "criticality": UNKNOWN_LABEL},
)

FACT = Table(
    "fact_allergy_event",
    {
        "allergy_event_key": "bigint",
        "patient_key": "bigint",
        "allergen_key": "bigint",
        "reaction_key": "bigint",
        "severity_key": "bigint",
        "recorded_date": "timestamp_ntz",
        "source_allergy_id": "string",
        "source_file": "string",
        "loaded_at": "timestamp_ntz",
    },
    namespace=WAREHOUSE,
    primary_key="allergy_event_key",
    natural_key=("source_allergy_id",),
    required=(
        "allergy_event_key",
        "patient_key",
        "allergen_key",
        "reaction_key",
        "severity_key",
        "source_allergy_id",
        "loaded_at",
    ),
)

WARNINGS = Table(
    "warnings",
    {
        "feed": "string",
        **_LINEAGE,
        "field_name": "string",
        "delivered_at": "timestamp_ntz",
        "record_label": "string",
        "message": "string",
    },
    namespace=AUDIT,
)

QUALITY_REPORTS = Table(
    "quality_reports",
    {
        "delivered_at": "timestamp_ntz",
        "staged_allergies": "bigint",
        "rejected_lines": "bigint",
        "facts_upserted": "bigint",
        "orphan_facts": "bigint",
        "duplicate_facts": "bigint",
        "stale_facts": "bigint",
        "passed": "boolean",
    },
    namespace=AUDIT,
)

GATE_FINDINGS = Table(
    "gate_findings",
    {
        "delivered_at": "timestamp_ntz",
        "finding": "string",
        "source_allergy_id": "string",
        "source_file": "string",
        "last_loaded": "timestamp_ntz",
        "patient_id": "string",
        "closed_at": "timestamp_ntz",
    },
    namespace=AUDIT,
)

JOURNAL = Table(
    "journal",
    {
        "delivered_at": "timestamp_ntz",
        "event": "string",
        "detail": "string",
        "amount": "bigint",
    },
    namespace=AUDIT,
)

CATCH_UP_GAPS = Table(
    "catch_up_gaps",
    {"found_at": "timestamp_ntz", "source_allergy_id": "string", "gap": "string"},
    namespace=AUDIT,
)

# Tables with the same schemas, written without constraint checks and not yet audited.
DRAFT_DIM_PATIENT = replace(DIM_PATIENT, name="draft_dim_patient")
DRAFT_FACT = replace(FACT, name="draft_fact")

CODE_DIMENSIONS = (DIM_ALLERGEN, DIM_REACTION, DIM_SEVERITY)
DIMENSIONS = (DIM_PATIENT, *CODE_DIMENSIONS)
STAR_TABLES = (*DIMENSIONS, FACT)
STAGING_TABLES = (STG_PATIENT, STG_ALLERGY, REJECTS)
AUDIT_TABLES = (WARNINGS, QUALITY_REPORTS, GATE_FINDINGS, JOURNAL, CATCH_UP_GAPS)
