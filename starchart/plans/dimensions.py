"""The second step of a run: merge the staged batch into the four dimensions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.operators.merge import CLOSED, INSERTED, MATCHED, merge_scd2, upsert
from starchart.plans.warehouse import Warehouse
from starchart.schema import (
    DIM_ALLERGEN,
    DIM_PATIENT,
    DIM_REACTION,
    DIM_SEVERITY,
    DIMENSIONS,
    PATIENT_ATTRIBUTES,
    STG_ALLERGY,
    STG_PATIENT,
    UNKNOWN_CODE,
    UNKNOWN_LABEL,
    Table,
)
from starchart.session import map_concurrently
from starchart.sources.store import Draft

log = logging.getLogger(__name__)

_STEP = "dimensions"

# Defaults for null values in staged allergies. Display columns have no default.
KEY_DEFAULTS = {
    "allergen_code": UNKNOWN_CODE,
    "allergen_system": UNKNOWN_LABEL,
    "category": UNKNOWN_LABEL,
    "allergy_type": UNKNOWN_LABEL,
    "reaction_code": UNKNOWN_CODE,
    "severity": UNKNOWN_LABEL,
    "criticality": UNKNOWN_LABEL,
}

# Columns overwritten when a member already exists. An allergen keeps its original code system.
SCD1_UPDATE_COLUMNS = {
    DIM_ALLERGEN: ["allergen_display"],
    DIM_REACTION: ["reaction_display"],
    DIM_SEVERITY: [],
}


class DimensionReport(NamedTuple):
    """Row counts from merging one dimension."""

    table_name: str
    rows_before: int
    inserted: int
    closed: int
    matched: int
    rows_after: int


def fill_key_defaults(allergies: DataFrame) -> DataFrame:
    """Fill nulls in each key column independently, so partially known members stay distinct."""
    columns = allergies.columns
    return allergies.fillna(
        {name: KEY_DEFAULTS[name] for name in KEY_DEFAULTS if name in columns}
    )


def extract_members(allergies: DataFrame, dimension: Table) -> DataFrame:
    """Extract the distinct members of a code dimension from the staged allergies.

    Conflicting descriptions are resolved by taking the maximum in code point order.
    """
    columns = [name for name in dimension.columns if name != dimension.primary_key]
    # max() on strings needs a sort, so deduplicate with a hash aggregate first to shrink its input.
    variants = fill_key_defaults(allergies).select(*columns).distinct()
    max_exprs = [
        F.max(name).alias(name) for name in columns if name not in dimension.natural_key
    ]
    return (
        variants.groupBy(*dimension.natural_key).agg(*max_exprs)
        if max_exprs
        else variants
    )


def merge_patients(
    dimension: DataFrame,
    patients: DataFrame,
    load_time: datetime,
    last_key: int | None = None,
) -> DataFrame:
    """Merge patients as SCD Type 2: any change closes the current version and opens a new one."""
    return merge_scd2(
        dimension,
        patients,
        "patient_key",
        "patient_id",
        PATIENT_ATTRIBUTES,
        load_time,
        last_key,
    )


def merge_code_dimension(
    table: Table,
    dimension: DataFrame,
    allergies: DataFrame,
    last_key: int | None = None,
) -> DataFrame:
    """Upsert as SCD Type 1: insert new members and overwrite the display text of existing ones."""
    batch = extract_members(allergies, table)
    update_cols = SCD1_UPDATE_COLUMNS[table]
    return upsert(
        dimension, batch, table.primary_key, table.natural_key, update_cols, last_key
    )


def load_dimensions(warehouse: Warehouse, load_time: datetime) -> list[DimensionReport]:
    """Merge the staging tables into all four dimensions and commit them atomically."""
    warehouse.require_in_order(load_time)
    warehouse.initialise(load_time)
    patients = warehouse.read(STG_PATIENT)
    allergies = warehouse.read(STG_ALLERGY)
    count_conditions = {
        "closed": f"action = '{CLOSED}'",
        "matched": f"action = '{MATCHED}'",
    }

    def write_dimension(table: Table) -> Draft:
        last_key = warehouse.figure(table, "last_key")
        if table is not DIM_PATIENT:
            merged = merge_code_dimension(
                table, warehouse.read(table), allergies, last_key
            )
            return warehouse.write(
                table, merged, inserted=f"action = '{INSERTED}'", **count_conditions
            )
        return warehouse.write_merge(
            table,
            patients.select("patient_id"),
            warehouse.figure(STG_PATIENT, "rows"),
            lambda versions: merge_patients(versions, patients, load_time, last_key),
            **count_conditions,
        )

    drafts = map_concurrently(warehouse.spark, write_dimension, DIMENSIONS)
    reports = [
        _build_report(table, draft.figures) for table, draft in zip(DIMENSIONS, drafts)
    ]
    # A rerun has no changes to apply, so it must not overwrite the original journal entry.
    is_rerun = warehouse.has_journal(load_time, _STEP)
    entries = (
        []
        if is_rerun
        else [warehouse.write_journal(load_time, _STEP, _journal_events(*reports))]
    )
    warehouse.commit(load_time, drafts, entries)
    log.info("dimensions committed: %s", reports)
    return reports


def _journal_events(*reports: DimensionReport) -> dict[str, int]:
    patients, allergens, reactions, severities = reports
    return {
        "versions closed": patients.closed,
        "versions opened": patients.inserted,
        "allergens upserted": allergens.inserted + allergens.matched,
        "reactions upserted": reactions.inserted + reactions.matched,
        "severities inserted": severities.inserted,
    }


def _build_report(table: Table, stats: Mapping[str, int]) -> DimensionReport:
    row_count = stats["rows"]
    inserted = stats["inserted"]
    return DimensionReport(
        table.name,
        row_count - inserted,
        inserted,
        stats["closed"],
        stats["matched"],
        row_count,
    )
