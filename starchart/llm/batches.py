"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starchart.llm.arrays import find_record_indices, run_start_mask
from starchart.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless already configured.

    Several copies of each batch are held off-heap, so Spark's 64 MB default would put executors
    under memory pressure.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def release_memory() -> None:
    """Release unused memory to the OS so that reused workers do not retain their peak usage.

    Also switch Arrow to the system allocator used by NumPy, as its own pool retains freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield columns that match ``schema``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to each chunk produced by ``iter_text_chunks``."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def iter_text_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    """Split batches evenly into chunks of about ``chunk_bytes`` of ``text``; rows are never split."""
    for batch in batches:
        _, offsets = flatten_binary(batch["text"])
        num_chunks = max(1, round(offsets[-1] / chunk_bytes))
        split_points = np.searchsorted(
            offsets, np.arange(num_chunks) * offsets[-1] // num_chunks
        )
        split_points = np.union1d(split_points, [len(batch)])
        yield from map(batch.slice, split_points, np.diff(split_points))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to sorted batches that each contain many complete groups.

    Keys must be non-null integers, and the caller must ensure that every group is small.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            merged = pa.concat_batches([*pending, batch])
            last_group_start = get_group_offsets(merged, keys)[-2]
            if last_group_start:
                yield from func(merged[:last_group_start])
            pending = [merged[last_group_start:]]
        for batch in pending:
            yield from func(batch)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def get_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each group in a sorted batch, followed by the final end offset."""
    is_group_start = run_start_mask(*(batch[key].to_numpy() for key in keys))
    return np.append(np.flatnonzero(is_group_start), len(batch))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lookup_indices(known_values: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index of each distinct value in the much larger ``known_values``, or -1 if absent."""
    # Probe the small array with the large one to keep the hash table small.
    matches = pc.index_in(known_values, distinct_values)
    indices = np.full(len(distinct_values), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert sorted ranges over concatenated records to record-relative ``SPANS_TYPE`` lists."""
    record_starts = offsets[find_record_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - record_starts, ends - record_starts], ["start", "end"]
    )
    return build_list_array(spans, np.searchsorted(starts, offsets))
