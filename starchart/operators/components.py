"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis", 2020: each node is
merged into the neighbour with the lowest hash, reseeded on every iteration. This shrinks every
component by a constant factor per iteration, so even a long chain converges in a few iterations,
each processing less data than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import with_first_position
from starchart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with ``component``, a representative node."""
    edges = materialize(edges.filter("a != b"))
    leader_history = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_history)))
        leader_history.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    labels = (
        leader_history.pop()
        if leader_history
        else edges.selectExpr("a AS node", "b AS leader")
    )
    for leaders in reversed(leader_history):
        final_leaders = labels.selectExpr("node AS leader", "leader AS last_leader")
        labels = leaders.join(final_leaders, "leader", "left").selectExpr(
            "node", "coalesce(last_leader, leader) AS leader"
        )
    return labels.withColumnRenamed("leader", "component")


def star_edges(members: DataFrame, node_col: str, group_cols: list[str]) -> DataFrame:
    """Link every other member of a group to its minimum node, avoiding all-pairs edges."""
    with_min_node = with_first_position(members, group_cols, F.col(node_col))
    return with_min_node.select(node_col, "first").toDF("a", "b").filter("a != b")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.expr(f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)")
        for endpoint in "ab"
    )
    min_endpoint = F.least(*ranked_endpoints)
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min("candidate")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(
            leaders.selectExpr(f"node AS {endpoint}", f"leader AS {endpoint}_leader"),
            endpoint,
        )
    return (
        edges.filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )
