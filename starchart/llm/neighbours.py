"""Exact nearest-neighbour search using a block matrix join on 8-bit quantised vectors.

Queries and candidates are packed into blocks, and each pair of blocks forms a tile. One integer
matrix product gives all distances between the quantised vectors of a tile. By the triangle
inequality, these differ from the true distances by at most the sum of the two quantisation errors,
which prunes nearly every pair. The remaining pairs are rescored in double precision. The bounds are
conservative, so recall is 1.

Each task processes a panel of tiles: it keeps a few query blocks in memory and streams candidate
blocks against them. A block is therefore shuffled once per panel rather than once per tile, and the
neighbours found so far tighten the bounds for later tiles. Finally, a heap merges each query's
results across panels.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.llm.arrays import run_start_mask
from starchart.llm.batches import (
    Batches,
    Columns,
    get_group_offsets,
    build_list_array,
    map_batches,
)
from starchart.scratch import materialize

_QUANTIZATION_LEVELS = 127
# Maximum length for which a dot product of codes is still exact in single precision.
_MAX_EXACT_TERMS = (1 << 24) // _QUANTIZATION_LEVELS**2
# Number of distance matrix entries, or components of rescored pairs, held in memory at a time.
_CHUNK_SIZE = 1 << 19
# Tolerance for rounding error in the bounds themselves, relative to the vector's norm.
_BOUND_TOLERANCE = 1e-6
# If there are more panels than this, a task processes several of them sequentially.
_MAX_TASKS = 1 << 17


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = 1 << 18,
    panel_blocks: int = 32,
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query, excluding those with the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance between the original vectors; ties are broken
    by the smaller id. A block holds about ``block_values`` components, and a panel about
    ``panel_blocks`` blocks of each input; neither setting affects the result.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate rows count
    once, and distinct queries with the same id share one ranking. Other columns are ignored. A
    query without candidates produces no rows, and empty input gives an empty result.
    """
    if min(k, block_values, panel_blocks) < 1:
        raise ValueError("k, block_values and panel_blocks must be positive")
    panel_top_k = map_batches(
        _build_panels(queries, candidates, block_values, panel_blocks),
        partial(_search_panels, k=k),
        "query_id bigint, scores array<double>, ids array<bigint>",
    )
    return map_batches(
        panel_top_k.repartition("query_id").sortWithinPartitions("query_id"),
        partial(_merge_top_k, k=k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


class _VectorBlock(NamedTuple):
    """Vectors and their quantised form ``codes * scales``, with error bounded by ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> _VectorBlock:
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _QUANTIZATION_LEVELS, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
        return cls(
            ids,
            vectors,
            codes,
            scales,
            errors + _BOUND_TOLERANCE * np.linalg.norm(vectors, axis=1),
        )

    def pack(self) -> tuple:
        """Return the dimensions and each field's bytes, storing vectors as float32 if lossless."""
        with np.errstate(over="ignore"):
            vectors_f32 = self.vectors.astype(np.float32)
        fields = (
            self._replace(vectors=vectors_f32)
            if np.array_equal(vectors_f32, self.vectors)
            else self
        )
        return self.dimensions, *(field.tobytes() for field in fields)

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> _VectorBlock:
        raw = packed.as_py()
        vector_dtype = np.dtype(f"f{len(raw['vectors']) // len(raw['codes'])}")
        dtypes = (np.int64, vector_dtype, np.int8, np.float64, np.float64)
        ids, vectors, codes, scales, errors = (
            np.frombuffer(raw[name], dtype) for name, dtype in zip(cls._fields, dtypes)
        )
        shape = (-1, raw["dimensions"])
        return cls(ids, vectors.reshape(shape), codes.reshape(shape), scales, errors)

    @property
    def dimensions(self) -> int:
        return self.vectors.shape[1]

    def take(self, rows: np.ndarray | slice) -> _VectorBlock:
        return _VectorBlock(*(field[rows] for field in self))


def _build_panels(
    queries: DataFrame, candidates: DataFrame, block_values: int, panel_blocks: int
) -> DataFrame:
    """Replicate blocks to their panels and partition by ``panel``, sorting query blocks first."""
    query_blocks, num_query_buckets = _pack_blocks(queries, block_values)
    candidate_blocks, num_candidate_buckets = _pack_blocks(candidates, block_values)
    num_rows = ceil(num_query_buckets / panel_blocks)
    # Use narrower panels if there would otherwise be fewer panels than cores.
    min_columns = ceil(queries.sparkSession.sparkContext.defaultParallelism / num_rows)
    num_columns = max(
        ceil(num_candidate_buckets / panel_blocks),
        min(num_candidate_buckets, min_columns),
    )
    query_blocks = query_blocks.selectExpr(
        f"lane % {num_rows}", f"explode(sequence(0, {num_columns - 1}))", "block"
    )
    candidate_blocks = candidate_blocks.selectExpr(
        f"explode(sequence(0, {num_rows - 1}))", f"lane % {num_columns}", "block"
    )
    return (
        query_blocks.withColumn("is_candidate", F.lit(False))
        .union(candidate_blocks.withColumn("is_candidate", F.lit(True)))
        .toDF("row", "column", "block", "is_candidate")
        .selectExpr(
            f"bigint(row) * {num_columns} + column AS panel", "is_candidate", "block"
        )
        .repartition(min(num_rows * num_columns, _MAX_TASKS), "panel")
        .sortWithinPartitions("panel", "is_candidate")
    )


def _pack_blocks(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Pack the valid vectors into one or a few blocks per hash bucket (``lane``).

    Returns the blocks and the number of buckets.
    """
    valid_vectors = df.selectExpr(
        "bigint(vec_id) AS id",
        "CAST(embedding AS array<double>) AS vector",
        "size(embedding) AS dimensions",
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    num_buckets = (
        1 + (valid_vectors.agg(F.sum("dimensions")).first()[0] or 0) // block_values
    )
    keys = ["lane", "dimensions"]
    bucketed = valid_vectors.distinct().withColumn(
        "lane", F.pmod(F.hash("id", "vector"), F.lit(num_buckets))
    )

    def pack_groups(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            offsets = get_group_offsets(batch, keys)
            for group in map(batch.slice, offsets, np.diff(offsets)):
                vectors = group["vector"].flatten().to_numpy().reshape(len(group), -1)
                block = _VectorBlock.quantise(group["id"].to_numpy(), vectors)
                yield group["lane"][:1], [block.pack()]

    fields = ", ".join(f"{name}: binary" for name in _VectorBlock._fields)
    ordered = bucketed.repartition(num_buckets, "lane").sortWithinPartitions(*keys)
    packed = map_batches(
        ordered, pack_groups, f"lane int, block struct<dimensions: int, {fields}>"
    )
    return materialize(packed), num_buckets


def _search_panels(batches: Batches, k: int) -> Iterator[Columns]:
    blocks = (
        (panel.as_py(), is_candidate.as_py(), _VectorBlock.unpack(packed))
        for batch in batches
        for panel, is_candidate, packed in zip(*batch.columns)
    )
    for _, panel in groupby(blocks, itemgetter(0)):
        searches = []
        for _, is_candidate, block in panel:
            if is_candidate:
                candidates = _prune_duplicate_candidates(block, k)
                for search in searches:
                    search.meet(candidates)
            else:
                searches.append(_TopKSearch(block, k))
        yield from (search.shortlists() for search in searches)


class _ScoredPairs(NamedTuple):
    """Query-candidate pairs: query ``rows`` within a block, ``scores`` and candidate ``ids``."""

    rows: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    def nearest(self, k: int) -> _ScoredPairs:
        order = np.lexsort((self.ids, self.scores, self.rows))
        top_k = order[_rank_within_groups(self.rows[order]) < k]
        return _ScoredPairs(*(field[top_k] for field in self))


class _TopKSearch:
    """Tracks the ``k`` nearest candidates seen so far for each query in a block."""

    def __init__(self, queries: _VectorBlock, k: int) -> None:
        self._queries, self._k = queries, k
        self._best = _ScoredPairs(
            np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        )
        self._limits = np.full(len(queries.ids), np.inf)

    def meet(self, candidates: _VectorBlock) -> None:
        if candidates.dimensions != self._queries.dimensions:
            return
        results = [self._best]
        step = max(1, _CHUNK_SIZE // len(candidates.ids))
        for start in range(0, len(self._limits), step):
            chunk = slice(start, start + step)
            queries = self._queries.take(chunk)
            rows, columns = _filter_pairs_by_bounds(
                queries, candidates, self._k, self._limits[chunk]
            )
            scores = _compute_distances(queries, candidates, rows, columns)
            results.append(
                _ScoredPairs(start + rows, scores, candidates.ids[columns]).nearest(
                    self._k
                )
            )
        self._best = _ScoredPairs(*map(np.concatenate, zip(*results))).nearest(self._k)
        is_kth = _rank_within_groups(self._best.rows) == self._k - 1
        self._limits[self._best.rows[is_kth]] = self._best.scores[is_kth]

    def shortlists(self) -> Columns:
        rows, scores, ids = self._best
        offsets = np.searchsorted(rows, np.arange(len(self._limits) + 1))
        return (
            self._queries.ids,
            build_list_array(scores, offsets),
            build_list_array(ids, offsets),
        )


def _rank_within_groups(*keys: np.ndarray) -> np.ndarray:
    """Return each row's 0-based position among the rows with equal keys. Rows must be sorted."""
    positions = np.arange(len(keys[0]))
    return positions - np.maximum.accumulate(positions * run_start_mask(*keys))


def _prune_duplicate_candidates(block: _VectorBlock, k: int) -> _VectorBlock:
    """Keep the first ``k + 1`` identical vectors by id.

    Only the first ``k`` can be in the result, or the next one if the query itself is among them.
    """
    order = np.lexsort((block.ids, block.scales, block.errors))
    return block.take(order[_rank_within_groups(*block.vectors[order].T) <= k])


def _filter_pairs_by_bounds(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may be within the query's threshold and k-th smallest upper bound."""
    # NumPy only has fast matrix products for floats, which represent these integers exactly.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_TERMS else np.float64
    )
    left = queries.codes.astype(exact_dtype)
    right = candidates.codes.astype(exact_dtype)
    squared_distances = (
        (left @ right.T) * (-2 * queries.scales[:, None]) * candidates.scales
    )
    squared_distances += (np.square(left).sum(axis=1) * queries.scales**2)[:, None]
    squared_distances += np.square(right).sum(axis=1) * candidates.scales**2
    estimates = np.sqrt(np.maximum(squared_distances, 0))
    errors = queries.errors[:, None] + candidates.errors

    ids_differ = queries.ids[:, None] != candidates.ids
    kth = min(k, len(candidates.ids)) - 1
    upper_bounds = np.partition(
        np.where(ids_differ, estimates + errors, np.inf), kth, axis=1
    )[:, kth]
    return np.nonzero(
        ids_differ
        & ~(estimates - errors > np.minimum(upper_bounds, thresholds)[:, None])
    )


def _compute_distances(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows))
    step = max(1, _CHUNK_SIZE // queries.dimensions)
    for start in range(0, len(rows), step):
        chunk = slice(start, start + step)
        diffs = (
            queries.vectors[rows[chunk]].astype(np.float64)
            - candidates.vectors[columns[chunk]]
        )
        # Sum left to right so that scores, and therefore ties, are bit-identical on every machine.
        scores[chunk] = np.sqrt(np.cumsum(diffs * diffs, axis=1)[:, -1])
    return scores


def _merge_top_k(batches: Batches, k: int) -> Iterator[Columns]:
    """Merge each query's per-panel results by streaming them through a heap of size ``k``."""

    def iter_ranked_rows() -> Iterator[tuple]:
        panel_top_k = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_rows in groupby(panel_top_k, itemgetter(0)):
            pairs = (pair for _, scores, ids in query_rows for pair in zip(scores, ids))
            for rank, (score, neighbour_id) in enumerate(
                heapq.nsmallest(k, pairs), start=1
            ):
                yield query_id, rank, neighbour_id, score

    results = iter_ranked_rows()
    while rows := list(islice(results, 10_000)):
        yield [list(column) for column in zip(*rows)]
