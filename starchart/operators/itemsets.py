"""Frequent itemset mining by pattern growth, extending itemsets by one item per pass.

Spark's built-in FP-growth serialises its trees recursively, so a single basket of a few thousand
items overflows an executor's stack. This module stores the projected baskets as rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import union_all
from starchart.scratch import materialize


def frequent_itemsets(
    baskets: DataFrame, items_col: str, min_support_count: int
) -> DataFrame:
    """Return the itemsets that occur in at least ``min_support_count`` baskets.

    ``items_col`` holds each basket as a sorted array of distinct items. The result has the sorted
    ``items`` of each itemset and its support count, ``baskets``.

    Between passes, each row holds a frequent prefix and the basket suffix (``rest``) that may
    extend it. Identical rows are aggregated into a weight, and the rows of a large basket are
    distributed across tasks like any others.
    """
    projected = baskets.selectExpr(
        f"slice({items_col}, 1, 0) AS items", f"{items_col} AS rest", "1L AS weight"
    )
    levels = [materialize(_frequent_extensions(projected, min_support_count))]
    while not levels[-1].isEmpty():
        projected = materialize(_project(projected, levels[-1]))
        levels.append(materialize(_frequent_extensions(projected, min_support_count)))
    extended = union_all(levels).selectExpr("items", "inline(extensions)")
    return extended.selectExpr("array_append(items, item) AS items", "baskets")


def _frequent_extensions(projected: DataFrame, min_support_count: int) -> DataFrame:
    """Collect each itemset's frequent extensions. The support threshold bounds the list size."""
    return (
        projected.selectExpr("items", "explode(rest) AS item", "weight")
        .groupBy("items", "item")
        .agg(F.sum("weight").alias("baskets"))
        .filter(f"baskets >= {min_support_count}")
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_list(F.struct("item", "baskets"))).alias(
                "extensions"
            )
        )
    )


def _project(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    return (
        projected.join(
            frequent.selectExpr("items", "extensions.item AS allowed"), "items"
        )
        .selectExpr(
            "items",
            "weight",
            "filter(rest, one -> array_contains(allowed, one)) viable",
        )
        .selectExpr("*", "posexplode_outer(viable) AS (index, item)")
        .selectExpr(
            "array_append(items, item) AS items",
            "slice(viable, index + 2, size(viable)) AS rest",
            "weight",
        )
        .filter("size(rest) > 0")
        .groupBy("items", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
