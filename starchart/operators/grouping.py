"""Skew-tolerant operators for selecting rows within groups and joining group aggregates back.

A window function sends an entire group to one task. These operators aggregate instead, so partial
aggregation reduces a group to one row per task before the shuffle. Results are joined back in a
form that lets adaptive query execution (AQE) split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.scratch import materialize

SortKeys = Sequence[Column | str]

# One salt per bit of a bigint bitmask.
_NUM_SALTS = 64


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the first row per key by ``order_by``, with nulls sorting lowest."""
    return _select_one_per_key(rows, keys, F.min_by, order_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: SortKeys) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorting lowest."""
    return _select_one_per_key(rows, keys, F.max_by, order_by)


def attach(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a table aggregated by those keys.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. An aggregate
    on the join keys does not, because the join reuses its partitioning. A null-safe comparison
    changes the join key expressions, so the (already reduced) aggregate is shuffled again and the
    hot key can be split. Null keys match each other, as in ``groupBy``.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join like ``attach``, but split hot keys by salting instead of relying on AQE.

    Rows are salted with a hash of ``salt_by``, and each group is replicated once per salt present
    in its rows. ``rows`` is read twice.
    """
    salted_rows = _with_salt(rows, salt_by)
    salted_keys = salted_rows.select(*keys, "_salt").distinct()
    replicated_groups = attach(salted_keys, groups, keys, "inner")
    return attach(salted_rows, replicated_groups, [*keys, "_salt"], how).drop("_salt")


def with_first_position(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    condition: Column | str = "true",
) -> DataFrame:
    """Add ``first``, the minimum ``position`` for the row's key, or null if the key is unique.

    Only rows matching ``condition`` are aggregated. Rows are salted, and each duplicate key is
    joined back once per salt present in its rows. This splits a hot key even if its rows compress
    well enough to evade AQE skew detection. The duplicate keys are materialized so the planner
    knows their size and can avoid shuffling wide rows where possible. ``rows`` is read twice.
    """
    salted_rows = _with_salt(rows, position)
    aggregates = {"first": F.min(position), "_wanted": F.count("*") > 1}
    duplicate_keys = _aggregate_salted_groups(
        salted_rows.filter(condition), keys, aggregates
    )
    return attach(salted_rows, duplicate_keys, [*keys, "_salt"]).drop("_salt")


def filter_groups(
    rows: DataFrame, keys: Sequence[str], salt_by: Column, having: Column
) -> DataFrame:
    """Return the rows of groups that satisfy the aggregate condition ``having``.

    Rows are salted as in ``with_first_position``. Keys must be non-null. ``rows`` is read twice.
    """
    salted_rows = _with_salt(rows, salt_by)
    matching_groups = _aggregate_salted_groups(salted_rows, keys, {"_wanted": having})
    return salted_rows.join(matching_groups, [*keys, "_salt"], "left_semi").select(
        *rows.columns
    )


def flag_duplicates(
    rows: DataFrame, flag_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag every row except the first for each key; ``order_by`` must not have ties."""
    position = F.struct(*order_by)
    is_duplicate = F.coalesce(position != F.col("first"), F.lit(False))
    return (
        with_first_position(rows, keys, position)
        .withColumn(flag_col, is_duplicate)
        .drop("first")
    )


def aggregate_rows(rows: DataFrame, aggregates: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computing all of them in a single pass."""
    return rows.agg(F.array(*aggregates).alias("figures")).select(F.inline("figures"))


def fill_missing_labels(
    report: DataFrame,
    column: str,
    labels: Sequence[str],
    count_cols: list[str] | None = None,
) -> DataFrame:
    """Ensure a row for every label, filling null ``count_cols`` (default: all numeric) with 0."""
    single_row = report.sparkSession.range(1, numPartitions=1)
    expected_labels = single_row.select(F.explode(F.lit(list(labels))).alias(column))
    return expected_labels.join(report, column, "left").fillna(0, count_cols)


def collect_distinct_values(rows: DataFrame, column: str, most: int) -> list:
    """Collect a low-cardinality column's distinct values; raise if there are more than ``most``."""
    distinct_rows = rows.select(column).distinct().limit(most + 1).collect()
    if len(distinct_rows) > most:
        raise ValueError(f"{column} has more than {most} distinct values")
    return sorted(value for (value,) in distinct_rows)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all the DataFrames by column name."""
    return reduce(DataFrame.unionByName, parts)


def _with_salt(rows: DataFrame, salt_by: Column) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))


def _aggregate_salted_groups(
    salted_rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return the aggregates of each ``_wanted`` group, replicated once per salt in its rows."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return materialize(
        salted_rows.groupBy(*keys)
        .agg(*agg_exprs, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"))
        .filter("_wanted")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _salt")
        .filter("getbit(_salts, _salt) = 1")
        .drop("_wanted", "_salts")
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: SortKeys,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_rows = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return selected_rows.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
