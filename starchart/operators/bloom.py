"""Bloom filter joins that select a few rows from a large table without shuffling the rest.

A Bloom filter of the lookup keys is applied at the scan, so the exact join sees only the rows that
pass it. The filter's size is bounded, so it can always be broadcast. With tens of millions of keys
it saturates and the false positive rate rises, which hurts performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.operators.constraints import repeated_keys
from starchart.operators.grouping import attach
from starchart.scratch import materialize

# Each key sets a few bits in a single 64-bit word. Only non-zero words are broadcast.
_WORD_BITS = 22
_BITS_PER_KEY = 4


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, which is read twice."""
    return (
        filter_maybe_present(rows, keys)
        .join(keys, keys.columns, "left_semi")
        .select(*rows.columns)
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows ``bloom_semi_join`` excludes. ``rows`` is read twice but barely shuffled."""
    false_positives = filter_maybe_present(rows, keys).join(
        keys, keys.columns, "left_anti"
    )
    return filter_definitely_absent(rows, keys).unionByName(false_positives)


def attach_few(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join like ``attach``, but shuffle almost no unmatched rows. ``rows`` is read twice."""
    group_keys = groups.select(*keys)
    joined = attach(filter_maybe_present(rows, group_keys), groups, keys)
    return joined.unionByName(
        filter_definitely_absent(rows, group_keys), allowMissingColumns=True
    )


def filter_maybe_present(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching ``keys``, plus false positives. Key column types must match."""
    return _probe_bloom_filter(rows, keys, "left_semi")


def filter_definitely_absent(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``filter_maybe_present`` excludes."""
    return _probe_bloom_filter(rows, keys, "left_anti")


def nullify_if_absent(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Set ``column`` to null in the rows that ``filter_maybe_present`` excludes."""
    value_if_present = F.when(F.isnotnull("_word"), F.col(column))
    return (
        _probe_bloom_filter(rows, keys, "left")
        .withColumn(column, value_if_present)
        .select(*rows.columns)
    )


def filter_duplicate_candidates(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate-key rows plus false positives. Reads twice and shuffles only hashes."""
    return filter_maybe_present(*_find_duplicate_hashes(rows, key_cols)).drop("_hash")


def split_duplicate_candidates(
    rows: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a possibly duplicated key and those with a definitely unique key.

    All rows for a key end up in the same output. Only key hashes are shuffled. ``rows`` is read
    once to find duplicate hashes and once for each output.
    """
    hashed_rows, duplicate_hashes = _find_duplicate_hashes(rows, key_cols)
    duplicate_hashes = materialize(duplicate_hashes)
    candidate_rows = filter_maybe_present(hashed_rows, duplicate_hashes)
    unique_rows = filter_definitely_absent(hashed_rows, duplicate_hashes)
    return candidate_rows.drop("_hash"), unique_rows.drop("_hash")


def _find_duplicate_hashes(
    rows: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    hashed_rows = rows.withColumn("_hash", F.xxhash64(*key_cols))
    return hashed_rows, repeated_keys(hashed_rows, ["_hash"]).select("_hash")


def _probe_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i) % 64 for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    all_bits_set = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), all_bits_set, how)
