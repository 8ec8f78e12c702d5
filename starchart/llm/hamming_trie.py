"""Binary trie self-join that finds 64-bit fingerprints within a small Hamming distance.

Pairs of trie nodes are traversed top-down, and a pair is pruned as soon as its prefixes differ in
more bits than the error budget allows at that depth. The bits form a ring of ``budget + 1`` blocks,
with one trie per block, rotated so that the block comes first. In at least one trie, a matching
pair has no errors in the first block, at most one in the first two, and so on (Qin and Xiao,
"Pigeonring", 2018). This lets the traversal skip the levels where almost no pairs would be pruned.

The upper levels are traversed with Spark joins until both nodes of a pair are small enough for a
single task to finish. This spreads dense regions across many tasks without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.llm.arrays import batch_binary_search
from starchart.llm.batches import Columns, get_group_offsets, map_groups
from starchart.operators.grouping import union_all
from starchart.scratch import materialize

# Number of trie levels descended per round of Spark joins.
_STRIDE_BITS = 4
# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 1 << 16
_NODE_PAIR_COLUMNS = ["trie", "left", "right"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, node_capacity: int = 1 << 16
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of near-duplicate fingerprints.

    ``fingerprints`` has one ``id`` per distinct ``fingerprint``. Each task returns a spanning
    forest rather than all of its edges. ``node_capacity`` is the maximum number of fingerprints a
    task loads for one node, and does not affect the components.
    """
    if not 0 <= max_distance < 64 or node_capacity < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, and node_capacity positive"
        )
    depth = 64 // (max_distance + 1)
    rotations = [
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -shift % 64)
        )
        for shift in range(0, depth * (max_distance + 1), depth)
    ]
    members = fingerprints.select(
        "id", F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    traverse = partial(_traverse_node_pairs, budget=max_distance)
    parent_pairs, stride, edge_dfs = None, 0, []
    while True:
        members = members.withColumn("node", F.shiftrightunsigned("key", 64 - depth))
        nodes = members.groupBy("trie", "node").agg(F.count("*").alias("size"))
        pairs = materialize(
            nodes.selectExpr("trie", "node AS left", "node AS right", "size").filter(
                "size > 1"
            )
            if parent_pairs is None
            else _expand_child_pairs(
                parent_pairs, nodes, stride, _max_errors_at_depth(max_distance, depth)
            )
        )
        small_pair_nodes = _explode_pair_nodes(
            pairs.filter(F.col("size") <= node_capacity)
        )
        pair_members = members.join(small_pair_nodes, ["trie", "node"])
        edge_dfs.append(
            map_groups(
                pair_members,
                _NODE_PAIR_COLUMNS,
                traverse,
                "a bigint, b bigint",
                ["node", "key"],
            )
        )

        parent_pairs = pairs.filter(F.col("size") > node_capacity)
        if parent_pairs.isEmpty():
            return union_all(edge_dfs).distinct()
        members = materialize(
            members.join(
                _explode_pair_nodes(parent_pairs), ["trie", "node"], "left_semi"
            )
        )
        stride = min(_STRIDE_BITS, 64 - depth)
        depth += stride


def _max_errors_at_depth(budget: int, depth: int) -> int:
    """Return the bit errors allowed in the top ``depth`` bits: one per block after the first."""
    return min(budget, (depth - 1) // (64 // (budget + 1)))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *_NODE_PAIR_COLUMNS,
        F.explode(F.array_distinct(F.array("left", "right"))).alias("node"),
    )


def _expand_child_pairs(
    parent_pairs: DataFrame, nodes: DataFrame, stride: int, budget: int
) -> DataFrame:
    """Return the child pairs within the error budget, each with the size of its larger node."""
    pairs = parent_pairs.select(*_NODE_PAIR_COLUMNS)
    for side in ("left", "right"):
        children = nodes.select(
            "trie", F.shiftrightunsigned("node", stride), "node", "size"
        )
        side_children = children.toDF("trie", side, f"{side}_child", f"{side}_size")
        pairs = pairs.join(side_children, ["trie", side])
    return pairs.selectExpr(
        "trie",
        "left_child AS left",
        "right_child AS right",
        "greatest(left_size, right_size) AS size",
    ).filter(f"left <= right AND bit_count(left ^ right) <= {budget}")


class _Trie(NamedTuple):
    """Path-compressed tries over sorted keys, with one array entry per node and the roots first.

    The keys under a node share all but their lowest ``open_bits`` bits. ``member`` is the index of
    one of those keys, and the node's children are at ``child`` and ``child + 1``.
    """

    member: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray


def _build_tries(keys: np.ndarray, offsets: np.ndarray) -> _Trie:
    low, high = offsets[:-1], offsets[1:]
    levels, num_nodes = [], 0
    while len(low):
        diff_mask = keys[low] ^ keys[high - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_mask |= diff_mask >> shift
        has_children = diff_mask > 0
        num_nodes += len(low)
        levels.append(
            (
                low,
                np.bitwise_count(diff_mask),
                num_nodes + 2 * (np.cumsum(has_children) - 1),
            )
        )
        low, high, split_bit = (
            low[has_children],
            high[has_children],
            (diff_mask ^ diff_mask >> 1)[has_children],
        )
        split = batch_binary_search(
            low, high, lambda node, index, bit=split_bit: keys[index] & bit[node] == 0
        )
        low = np.column_stack((low, split)).ravel()
        high = np.column_stack((split, high)).ravel()
    return _Trie(*map(np.concatenate, zip(*levels)))


def _find_close_key_pairs(
    keys: np.ndarray, trie: _Trie, root_pairs: np.ndarray, budget: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of index pairs for keys under ``root_pairs`` within the budget."""
    node_keys = keys[trie.member]
    max_errors = np.array(
        [_max_errors_at_depth(budget, 64 - open_bits) for open_bits in range(64)]
    )
    stack = [root_pairs]
    while stack:
        a, b = pairs = stack.pop()
        open_bits = np.maximum(trie.open_bits[a], trie.open_bits[b])
        within_budget = (
            np.bitwise_count((node_keys[a] ^ node_keys[b]) >> open_bits)
            <= max_errors[open_bits]
        )
        yield trie.member[pairs[:, within_budget & (open_bits == 0) & (a != b)]]

        a, b = pairs[:, within_budget & (open_bits > 0)]
        self_child = trie.child[a[a == b]]
        shallower, other = np.where(
            trie.open_bits[a] >= trie.open_bits[b], (a, b), (b, a)
        )[:, a != b]
        child = trie.child[shallower]
        child_pairs = np.hstack(
            [
                (self_child, self_child),
                (self_child, self_child + 1),
                (self_child + 1, self_child + 1),
                (child, other),
                (child + 1, other),
            ]
        )
        stack += [
            child_pairs[:, i : i + _MAX_FRONTIER_SIZE]
            for i in range(0, child_pairs.shape[1], _MAX_FRONTIER_SIZE)
        ]


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components joined by ``edges`` and return each element's root (lowest index)."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _traverse_node_pairs(members: pa.RecordBatch, budget: int) -> Iterator[Columns]:
    keys = members["key"].to_numpy().view(np.uint64)
    ids = members["id"].to_numpy()
    node_offsets = get_group_offsets(members, [*_NODE_PAIR_COLUMNS, "node"])
    pair_offsets = np.searchsorted(
        node_offsets, get_group_offsets(members, _NODE_PAIR_COLUMNS)
    )
    root_pairs = np.array([pair_offsets[:-1], pair_offsets[1:] - 1])
    components = np.arange(len(keys))
    for edges in _find_close_key_pairs(
        keys, _build_tries(keys, node_offsets), root_pairs, budget
    ):
        components = _union_components(components, edges)
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    needs_edge = ids != min_ids[components]
    yield ids[needs_edge], min_ids[components][needs_edge]
