"""Pair-generating joins that use salting to spread skewed groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import attach
from starchart.scratch import materialize

# Approximate number of rows per tile (salt bucket) when splitting a group.
TILE_SIZE = 64


def with_group_size(
    df: DataFrame, group_cols: Sequence[str], name: str = "size"
) -> DataFrame:
    """Add the number of rows in each row's group."""
    return attach(df, df.groupBy(*group_cols).agg(F.count("*").alias(name)), group_cols)


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Inner join on ``join_keys``, salting each group in proportion to its ``size``.

    Both sides must have the ``size`` column. Left rows are hashed into tiles by ``salt_col``, and
    right rows are replicated to every tile of their group.
    """
    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    salted = left.withColumn("_tile", F.pmod(F.xxhash64(salt_col), num_tiles)).drop(
        "size"
    )
    replicated = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop("size")
    return salted.join(replicated, [*join_keys, "_tile"]).drop("_tile")


def find_cooccurring_pairs(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in two or more groups, with the count in ``holders``.

    ``df`` must be deduplicated and materialized. A very large group, such as a placeholder ID,
    could generate millions of pairs that occur nowhere else. To avoid this, an item found in only
    one large group is excluded from that group's self-join. Any qualifying pair with that item
    also occurs in a small group, so the large group's contribution to those few pairs is looked up
    afterwards. The result is exact.
    """
    group_items = df.select(
        F.col(group_col).alias("holder"), F.col(item_col).alias("item")
    )
    sized = materialize(with_group_size(group_items, ["holder"]))
    small_groups = sized.filter(f"size <= {TILE_SIZE}")
    large_groups = sized.filter(f"size > {TILE_SIZE}")
    large_groups = materialize(with_group_size(large_groups, ["item"], "wide_holders"))

    candidates = small_groups.unionByName(
        large_groups.filter("wide_holders > 1").drop("wide_holders")
    )
    sides = (
        candidates.withColumnRenamed("item", side) for side in ("item_a", "item_b")
    )
    pair_counts = materialize(
        tiled_join(*sides, ["holder"], "item_a")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .count()
    )

    excluded = large_groups.filter("wide_holders = 1")
    for side in ("a", "b"):
        excluded_side = excluded.selectExpr(
            f"item AS item_{side}", f"holder AS sole_{side}"
        )
        pair_counts = pair_counts.join(excluded_side, f"item_{side}", "left")
    # Count the excluded large group if it also contains the pair's other item.
    keyed_pairs = pair_counts.selectExpr(
        "*",
        "coalesce(sole_a, sole_b) AS holder",
        "nvl2(sole_a, item_b, item_a) AS item",
    )
    return (
        keyed_pairs.join(large_groups, ["holder", "item"], "left")
        .selectExpr("item_a", "item_b", "count + nvl2(wide_holders, 1, 0) AS holders")
        .filter("holders > 1")
    )
