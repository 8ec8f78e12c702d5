"""Store token ids as Parquet list columns, laid out for selective reads.

A store is a folder with two tables. ``tokens`` has one file per ``doc_id`` range, with one row per
document, sorted by ``doc_id``. Row groups are sized by token count and every column has a page
index, so a reader can seek to one document without decoding the others, or read lengths without
reading ids. ``shards`` holds the global token offset of each file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starchart.files import HadoopFileSystem, write_parquet
from starchart.llm.batches import Batches, Columns, map_batches, iter_text_chunks
from starchart.llm.documents import to_utf8_bytes
from starchart.llm.task_files import (
    create_output_folder,
    get_part_file_name,
    write_whole,
)
from starchart.llm.tokenizing import make_text_encoder

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_tokens bigint, start bigint"

_IDS_COLUMN_PATH = "ids.list.element"
# Dictionary encoding suits natural text; delta encoding suits ids that are numerically close.
_ENCODINGS = {
    "dictionary": {"use_dictionary": ["shard", _IDS_COLUMN_PATH]},
    "delta": {
        "use_dictionary": False,
        "column_encoding": {_IDS_COLUMN_PATH: "DELTA_BINARY_PACKED"},
    },
}
_CHUNK_BYTES = 2 << 20
_PAGE_BYTES = 128 << 10
_PAGE_ROWS = 256


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    encoding: str = "dictionary",
    row_group_tokens: int = 1 << 22,
    metadata: Sequence[str] = (),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a store to a new or empty folder.

    A row group is closed after the document that brings it to ``row_group_tokens``. Columns listed
    in ``metadata`` are stored in a ``metadata`` struct; all other columns are ignored.

    A null text is treated as empty and encodes to just ``end_id``. Null ``doc_id`` values sort
    first. Rows with the same ``doc_id`` are all written, ordered by the XXH64 hash of their text.
    An empty input produces an empty store.
    """
    if encoding not in _ENCODINGS:
        raise ValueError(f"encoding must be one of {', '.join(_ENCODINGS)}")
    spark = docs.sparkSession
    create_output_folder(spark, folder)
    output_dir = create_output_folder(spark, f"{folder}/tokens")
    encode = make_text_encoder(spark, tokenizer_path, end_id)

    def encode_batches(batches: Batches) -> Batches:
        shard, start = TaskContext.get().partitionId(), 0
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids = encode(chunk["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64) + start
            columns = {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), shard, np.int32),
                "shard_start": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
            yield pa.record_batch(
                columns | ({"metadata": chunk["metadata"]} if metadata else {})
            )
            start = offsets[-1]

    def write_partition(batches: Batches) -> Iterator[Columns]:
        return _write_shard(
            _iter_row_groups(encode_batches(batches), row_group_tokens),
            output_dir,
            encoding,
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        to_utf8_bytes("text").alias("text"),
        *([F.struct(*metadata).alias("metadata")] if metadata else []),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_batches(sorted_texts, write_partition, "shard int, n_tokens bigint")
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    write_parquet(
        shards.withColumn("start", running_total - F.col("n_tokens")),
        f"{folder}/shards",
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start``, ``n_tokens``, ``ids`` and optional ``metadata``.

    ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to skip
    row groups and pages, and unselected columns are pruned. A partially written store has no
    ``shards`` table and cannot be read.
    """
    path = f"{folder}/tokens"
    reader = (
        spark.read
        if HadoopFileSystem(spark, path).names(path)
        else spark.read.schema(_TOKENS_SCHEMA)
    )
    tokens = reader.parquet(path)
    # Safe to broadcast: two numbers per file is smaller than Spark's own file listing.
    shard_offsets = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("shard", "start")
    )
    return tokens.join(F.broadcast(shard_offsets), "shard").select(
        "doc_id",
        (F.col("start") + F.col("shard_start")).alias("start"),
        *tokens.drop("doc_id", "shard", "shard_start").columns,
    )


def _iter_row_groups(batches: Batches, target_tokens: int) -> Iterator[pa.Table]:
    pending, remaining = [], target_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            num_rows = min(
                np.searchsorted(cumulative_tokens, remaining) + 1, len(batch)
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_tokens[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], target_tokens
    if pending:
        yield pa.Table.from_batches(pending)


def _write_shard(
    row_groups: Iterator[pa.Table], output_dir: str, encoding: str
) -> Iterator[Columns]:
    first_group = next(row_groups, None)
    if first_group is None:
        return
    n_tokens = 0
    with (
        write_whole(output_dir, get_part_file_name(".parquet")) as sink,
        pq.ParquetWriter(
            sink,
            first_group.schema,
            compression="zstd",
            data_page_size=_PAGE_BYTES,
            max_rows_per_page=_PAGE_ROWS,
            write_page_index=True,
            sorting_columns=[pq.SortingColumn(0, nulls_first=True)],
            **_ENCODINGS[encoding],
        ) as writer,
    ):
        for group in chain([first_group], row_groups):
            writer.write_table(group, row_group_size=len(group))
            n_tokens += group["n_tokens"].to_numpy().sum()
    yield first_group["shard"][:1].to_numpy(), [n_tokens]
