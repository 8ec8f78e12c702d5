"""Exact, null-safe comparison of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_distinct_from(before: Column | str, after: Column | str) -> Column:
    """Return whether two values or structs differ. The result is never null."""
    return ~F.equal_null(before, after)


def get_changed_fields(before: Column, after: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, or null if none."""
    changed_names = (
        F.when(is_distinct_from(before[name], after[name]), name) for name in fields
    )
    return F.nullif(F.concat_ws(",", *changed_names), F.lit(""))
