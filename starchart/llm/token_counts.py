"""Per-document token counts for flat, unindexed token files, by scanning for the separator id.

Files are split into blocks at arbitrary token offsets, and each block is scanned independently. A
prefix scan over one summary row per block then gives each block the number of documents that ended
before it and the end offset of the last one, which resolves documents that span blocks. The prefix
scan is also distributed, so skewed file sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.llm.batches import Batches, Columns, build_list_array, map_batches
from starchart.llm.task_files import list_files, open_file
from starchart.operators.running import with_running_max, with_start_offset
from starchart.scratch import materialize

_TASK_BYTES = 128 << 20


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Return one row per document for the files in ``folder``, read as numpy ``dtype`` arrays.

    Each row has the ``file`` name, the document's ``ordinal`` and ``start`` in that file (both
    zero-based), its ``n_tokens`` including the separator, and whether it is ``complete``. Tokens
    after a file's last separator form one incomplete document.

    Consecutive separators produce an empty document of one token, and a document may span any
    number of blocks. An empty file or folder produces no rows. Raises ``ValueError`` if a file's
    size is not a multiple of the token size, which indicates the wrong ``dtype``.
    """
    itemsize = np.dtype(dtype).itemsize
    files = materialize(list_files(spark, folder, pattern))
    is_misaligned = F.col("bytes") % itemsize > 0
    total_bytes, misaligned_uri = files.agg(
        F.sum("bytes"), F.max(F.when(is_misaligned, F.col("uri")))
    ).first()
    if misaligned_uri:
        raise ValueError(f"{misaligned_uri} does not hold whole tokens of type {dtype}")
    blocks = files.selectExpr(
        "uri",
        "name AS file",
        f"bytes div {itemsize} AS file_tokens",
        f"explode(sequence(0, bytes div {itemsize} - 1, {block_tokens})) AS block_start",
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _TASK_BYTES
    )
    scan = partial(
        _scan_blocks, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    scanned = materialize(
        map_batches(
            blocks.repartition(num_partitions),
            scan,
            "file string, block_start bigint, found bigint, last_end bigint, open_end bigint, "
            "ends array<bigint>",
        )
    )
    joined = scanned.join(
        _compute_block_carryover(scanned, block_tokens), ["file", "block_start"], "left"
    )
    spans = F.expr(
        "transform(ends, (end, n) -> struct(if(n = 0, end_before, ends[n - 1]) AS start, end))"
    )
    documents = joined.fillna(0, ["found_before", "end_before"]).select(
        "file", "found_before", "open_end", F.posexplode(spans).alias("place", "span")
    )
    return documents.selectExpr(
        "file",
        "found_before + place AS ordinal",
        "span.start",
        "span.end - span.start AS n_tokens",
        "NOT span.end <=> open_end AS complete",
    )


def _compute_block_carryover(scanned: DataFrame, block_tokens: int) -> DataFrame:
    """Return the prior document count and last end offset for each block after a file's first."""
    shifted = scanned.selectExpr(
        "file", f"block_start + {block_tokens} AS block_start", "found", "last_end"
    )
    window_args = {"order_by": ["block_start"], "within": ["file"]}
    with_offsets = with_start_offset(shifted, "found", **window_args)
    return with_running_max(
        with_offsets, {"end_before": F.col("last_end")}, **window_args
    ).selectExpr("file", "block_start", "start + found AS found_before", "end_before")


def _scan_blocks(
    batches: Batches, separator: int, dtype: str, block_tokens: int
) -> Iterator[Columns]:
    """Yield one row per block with the exclusive end offsets of the documents that end in it."""
    itemsize = np.dtype(dtype).itemsize
    for batch in batches:
        for uri, name, file_tokens, start in zip(*batch.to_pydict().values()):
            end = min(start + block_tokens, file_tokens)
            with open_file(uri) as source:
                tokens = np.frombuffer(
                    source.read_at((end - start) * itemsize, start * itemsize), dtype
                )
            ends = np.flatnonzero(tokens == separator) + start + 1
            incomplete_end = (
                end if end == file_tokens and tokens[-1] != separator else None
            )
            if incomplete_end:
                ends = np.append(ends, incomplete_end)
            ends_array = build_list_array(ends, np.array([0, len(ends)]))
            yield [name], [start], [len(ends)], [ends.max(initial=0)], [
                incomplete_end
            ], ends_array
