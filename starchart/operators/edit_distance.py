"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

If a string is split into ``k + 1`` segments, up to ``k`` edits leave at least one segment intact,
and it occurs in the other string at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join",
2011). Strings are therefore indexed by segment and compared only with those that probe that segment.

A common segment, such as a popular first name, still produces an oversized bucket. However, two
matching strings remain within ``k`` edits once their shared segment is removed, so oversized
buckets are split recursively until they are small or all their strings match each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import attach, union_all
from starchart.operators.pairing import tiled_join
from starchart.scratch import materialize


def find_similar_records(
    records: DataFrame,
    id_col: str,
    blocking_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return all pairs of records in the same block whose texts are within ``max_edits`` edits.

    Texts are deduplicated before comparison, so repeated values are compared only once.

    Args:
        records: Distinct rows without nulls.
        id_col: The column that identifies a record.
        blocking_cols: Columns that must be equal in both records.
        text_col: The column to compare, by code points.
        max_edits: The maximum number of insertions, deletions and substitutions.
        max_bucket_size: Buckets with more texts are split again. Affects performance only.

    Returns:
        The blocking columns, ``id_a < id_b`` and their ``distance``.
    """
    group_keys = [*blocking_cols, "text"]
    members = materialize(
        records.selectExpr(*blocking_cols, f"{text_col} AS text", f"{id_col} AS id")
    )
    texts = members.groupBy(*group_keys).agg(F.count("*").alias("size"))
    exact_matches = texts.filter("size > 1").selectExpr(
        "*", "text AS other", "0 AS distance"
    )
    text_pairs = _find_similar_texts(
        texts, blocking_cols, max_edits, max_bucket_size
    ).unionByName(exact_matches)
    matched_records = text_pairs.join(
        members.toDF(*blocking_cols, "other", "other_id"), [*blocking_cols, "other"]
    )
    return (
        tiled_join(
            attach(members, texts, group_keys), matched_records, group_keys, "id"
        )
        .filter("id < other_id OR (id > other_id AND distance > 0)")
        .selectExpr(
            *blocking_cols,
            "least(id, other_id) id_a",
            "greatest(id, other_id) id_b",
            "distance",
        )
    )


def _find_similar_texts(
    texts: DataFrame, blocking_cols: Sequence[str], max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Pair similar texts within a block, adding ``other`` and ``distance``; pairs are unique."""
    # Each text is indexed under its own length and probes for texts ``surplus`` characters shorter.
    entry_types = [
        (True, 0),
        *((False, length_diff) for length_diff in range(max_edits + 1)),
    ]
    entries = (
        texts.selectExpr(
            "*", "text AS rest", _inline_rows_sql(entry_types, "is_filed, surplus")
        )
        .filter("length(text) >= surplus")
        .withColumn(
            "bucket", F.xxhash64(*blocking_cols, F.expr("length(text) - surplus"))
        )
    )
    finalized_entries = []
    while not finalized_entries or not entries.isEmpty():
        entries = _bucket_by_segment(
            entries.distinct() if finalized_entries else entries, max_edits
        )
        buckets = _find_candidate_buckets(entries, max_edits, max_bucket_size)
        entries = materialize(attach(entries, buckets, ["bucket"], "inner"))
        finalized_entries.append(entries.filter("NOT is_crowded"))
        entries = entries.filter("is_crowded").drop("is_crowded")

    entries = union_all(finalized_entries)
    probes = entries.filter("NOT is_filed").selectExpr(
        *blocking_cols, "bucket", "text AS other"
    )
    return (
        entries.filter("is_filed")
        .join(probes, ["bucket", *blocking_cols])
        .filter("(length(text), text) < (length(other), other)")
        .selectExpr(
            *texts.columns,
            "other",
            f"levenshtein(text, other, {max_edits}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _find_candidate_buckets(
    entries: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return the buckets that can yield a candidate pair; ``is_crowded`` flags oversized ones."""
    # Texts differing only in a remainder of up to max_edits characters all match, so need no split.
    is_crowded = f"count_if(is_filed AND length(rest) > {max_edits}) > {max_bucket_size} AS is_crowded"
    # An indexed text always probes its own bucket, so a second text requires a third entry.
    is_shared = "bool_or(is_filed) AND count(*) > 2 AS is_shared"
    buckets = entries.groupBy("bucket").agg(F.expr(is_crowded), F.expr(is_shared))
    return buckets.filter("is_shared").drop("is_shared")


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one bucket per segment of ``rest``, removing that segment from it."""
    num_segments = max_edits + 1
    segment_shifts = [
        (index, shift)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
    ]
    return (
        entries.selectExpr("*", _inline_rows_sql(segment_shifts, "segment, shift"))
        # Prune shifts: some intact segment has no more edits than segments on each side of it.
        .filter(
            f"if(is_filed, shift = 0, abs(surplus - shift) <= {max_edits} - segment)"
        )
        .selectExpr(
            "*",
            f"(length(rest) - surplus) * segment DIV {num_segments} + shift AS start",
            f"(length(rest) - surplus) * (segment + 1) DIV {num_segments} + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .withColumns(
            {
                "bucket": F.expr(
                    "xxhash64(bucket, segment, substr(left(rest, stop), start + 1))"
                ),
                "rest": F.expr("left(rest, start) || substr(rest, stop + 1)"),
            }
        )
        .select(*entries.columns)
    )


def _inline_rows_sql(rows: Sequence[tuple], column_names: str) -> str:
    return f"inline(array({', '.join(map(str, rows))})) AS ({column_names})"
