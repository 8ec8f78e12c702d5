"""Approximate distinct counts using HyperLogLog sketches, which can be merged for rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def distinct_sketch_agg(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into an HLL sketch."""
    # Hashing first also counts empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
