"""Suffix-array deduplication: remove every long byte string that occurs more than once.

A *window* is the first ``length`` bytes of a suffix. The full suffix array of the corpus is never
materialized; it is built bucket by bucket, and only to the depth needed to find equal windows.

1. Each window is assigned to an initial bucket by its minimiser, one of its q-grams. Equal windows
   share a minimiser, as do most adjacent ones, so a run of windows is shuffled as a single *piece*,
   without its text.
2. Buckets with a single suffix are dropped. Identical pieces are deduplicated into one *variant*.
3. The variants of the remaining buckets are joined to their text and sorted by bucket-pointer
   refinement, which makes equal windows adjacent.
4. A bucket with too many variants for one task is first refined across the cluster, by repeating
   these steps on its variants with a longer q-gram. Once q equals ``length``, no bucket is
   oversized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    hash_slices,
    merge_ranges,
    find_record_indices,
    offsets_to_record_indices,
    run_start_mask,
    slice_by_budget,
)
from starchart.llm.batches import (
    SPANS_TYPE,
    Columns,
    build_binary_array,
    flatten_binary,
    flatten_lists,
    get_group_offsets,
    map_groups,
    map_text_chunks,
    build_span_lists,
)
from starchart.llm.documents import DOCUMENT_KEY_TYPE, select_keyed_texts
from starchart.llm.suffix_array import build_suffix_array
from starchart.operators.bloom import attach_few, filter_maybe_present
from starchart.operators.grouping import attach, union_all, filter_groups
from starchart.scratch import materialize

# Number of bytes hashed or suffix-sorted at a time.
_CHUNK_SIZE = 1 << 17
# An odd multiplier (2^64 divided by the golden ratio) that orders q-grams pseudorandomly.
_MINIMISER_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RANGE_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start bigint, end bigint"
# A passage is a substring of a document; ``copies`` is the number of occurrences it represents.
_PASSAGE_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, start bigint, copies bigint, text binary"
)
# ``anchors`` counts the occurrences of the bucket's q-gram in the piece, ``digest`` is a 64-bit
# hash shared by identical pieces, and ``origin`` is the start offset of the parent passage.
_PIECE_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, start bigint, size int, anchors int, copies bigint, bucket bigint, "
    "digest bigint, origin bigint"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, bucket_variants: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for every
    row. All occurrences are removed, including overlapping ones within a text; matches never cross
    document boundaries. A span may split a multi-byte character, so ``kept`` is binary.
    ``bucket_variants`` is the maximum number of variants a task sorts per bucket, and does not
    affect the result.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged, and long texts are
    read in full. Duplicate rows count as repeats of each other and are all returned. A null
    ``doc_id`` is preserved, other columns are ignored, and empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_texts(docs)
    passages = texts.selectExpr("document", "0L AS start", "1L AS copies", "text")
    q_gram_sizes = sorted({max(1, length // 3), length - length // 12, length})
    ranges = union_all(
        _find_repeated_ranges(passages, length, q_gram_sizes, bucket_variants)
    )
    ranges_by_doc = materialize(
        ranges.groupBy("document").agg(
            F.collect_set(F.struct("start", "end")).alias("ranges")
        )
    )
    return map_text_chunks(
        attach_few(texts, ranges_by_doc, ["document"]),
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary",
    )


def _find_repeated_ranges(
    passages: DataFrame, length: int, q_gram_sizes: Sequence[int], bucket_variants: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of byte ranges that together cover the passages' repeated windows."""
    for q in q_gram_sizes:
        pieces = _find_shared_pieces(passages, length, q)
        variants = materialize(
            pieces.groupBy("bucket", "digest").agg(
                F.sum("copies").alias("copies"),
                F.first("anchors").alias("anchors"),
                F.first(F.struct("document", "origin", "start", "size")).alias(
                    "example"
                ),
            )
        )
        duplicate_pieces = filter_groups(
            pieces, ["bucket", "digest"], _location_struct(), F.sum("copies") > 1
        )
        yield materialize(
            duplicate_pieces.selectExpr("document", "start", "start + size AS end")
        )

        unresolved = _attach_variant_text(
            _filter_unresolved_buckets(variants), passages
        )
        is_oversized = (F.col("variants") > bucket_variants) & F.lit(q < length)
        find_repeats = partial(_find_bucket_repeats, length=length)
        yield materialize(
            map_groups(
                unresolved.filter(~is_oversized),
                ["bucket"],
                find_repeats,
                _RANGE_SCHEMA,
            )
        )

        passages = unresolved.filter(is_oversized).select(
            "document", "start", "copies", "text"
        )
        if passages.isEmpty():
            return


def _find_shared_pieces(passages: DataFrame, length: int, q: int) -> DataFrame:
    """Return the pieces of all initial buckets that contain more than one suffix."""
    split_chunk = partial(_split_into_pieces, length=length, q=q)
    pieces = materialize(map_text_chunks(passages, split_chunk, _PIECE_SCHEMA))
    return materialize(
        filter_groups(pieces, ["bucket"], _location_struct(), F.sum("anchors") > 1)
    )


def _location_struct() -> Column:
    return F.struct("document", "start")


def _filter_unresolved_buckets(variants: DataFrame) -> DataFrame:
    """Keep the variants of buckets where some variant must still be checked for repeats."""
    buckets = variants.groupBy("bucket").agg(
        F.count("*").alias("variants"),
        ((F.sum("anchors") > 1) & (F.min("copies") == 1)).alias("contested"),
    )
    return attach(variants, buckets.filter("contested"), ["bucket"], "inner")


def _attach_variant_text(variants: DataFrame, passages: DataFrame) -> DataFrame:
    """Convert each variant to a passage, slicing its text from its example's parent passage."""
    slice_spec = F.struct(
        "example.start", "example.size", "copies", "bucket", "variants"
    )
    by_passage = variants.groupBy(
        "example.document", F.col("example.origin").alias("start")
    )
    slice_specs = materialize(
        by_passage.agg(F.collect_list(slice_spec).alias("wanted"))
    )
    join_keys = ["document", "start"]
    parent_passages = filter_maybe_present(
        passages, slice_specs.select(*join_keys)
    ).join(slice_specs, join_keys)
    return materialize(
        map_text_chunks(
            parent_passages,
            _extract_variant_text,
            f"{_PASSAGE_SCHEMA}, bucket bigint, variants bigint",
        )
    )


def _find_minimisers(data: np.ndarray, length: int, q: int) -> np.ndarray:
    """Return the start offset of each window's lowest-ranked q-gram, taking the leftmost on ties."""
    grams_per_window = length - q + 1
    num_windows = max(0, len(data) - length + 1)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    leading_bytes = np.ndarray(len(data), "<u8", padded, strides=(1,))
    minimisers = np.empty(num_windows, np.uint32)
    for start in range(0, num_windows, _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, num_windows)
        ranks = leading_bytes[start : end + grams_per_window - 1] << 8 * max(0, 8 - q)
        ranks = ranks * _MINIMISER_HASH_MULTIPLIER >> 32 << 32 | np.arange(
            start, start + len(ranks), dtype=np.uint64
        )
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        minimisers[start:end] = ranks
    return minimisers


def _split_into_pieces(chunk: pa.RecordBatch, length: int, q: int) -> Columns:
    """Split passages into pieces, each a run of consecutive windows in the same bucket."""
    data, offsets = flatten_binary(chunk["text"])
    window_ends = offsets[1:] - length + 1
    minimisers = _find_minimisers(data, length, q)
    is_run_start = run_start_mask(minimisers)
    is_run_start[offsets[:-1][offsets[:-1] < window_ends]] = True
    starts = np.flatnonzero(is_run_start)
    starts = starts[starts < window_ends[find_record_indices(offsets, starts)]]
    rows = find_record_indices(offsets, starts)
    buckets = hash_slices(data, minimisers[starts], minimisers[starts] + q)

    # Merge consecutive runs in the same bucket: periodic text selects the same q-gram repeatedly
    # and would otherwise need one piece per byte.
    run_origin = np.maximum.accumulate(starts * run_start_mask(rows, buckets))
    first_runs = np.flatnonzero(
        run_start_mask(run_origin, (starts - run_origin) // length)
    )
    anchor_counts = np.diff(first_runs, append=len(starts))
    starts = starts[first_runs]
    rows = rows[first_runs]
    buckets = buckets[first_runs]

    ends = np.minimum(np.append(starts[1:], len(data)), window_ends[rows]) + length - 1
    passage_starts = chunk["start"].to_numpy()[rows]
    return (
        chunk["document"].take(rows),
        passage_starts + starts - offsets[rows],
        ends - starts,
        anchor_counts,
        chunk["copies"].take(rows),
        buckets.view(np.int64),
        hash_slices(data, starts, ends).view(np.int64),
        passage_starts,
    )


def _extract_variant_text(chunk: pa.RecordBatch) -> Columns:
    data, offsets = flatten_binary(chunk["text"])
    slice_specs, spec_offsets = flatten_lists(chunk["wanted"])
    rows = offsets_to_record_indices(spec_offsets)
    start, size, copies, bucket, num_variants = (
        field.to_numpy() for field in slice_specs.flatten()
    )
    relative_start = start - chunk["start"].to_numpy()[rows]
    text = build_binary_array(
        data[expand_ranges(offsets[rows] + relative_start, size)],
        lengths_to_offsets(size),
    )
    return chunk["document"].take(rows), start, copies, text, bucket, num_variants


def _find_bucket_repeats(variants: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield the ranges of windows that equal an adjacent window in their bucket's suffix array."""
    bucket_offsets = get_group_offsets(variants, ["bucket"])
    bucket_bytes = np.diff(flatten_binary(variants["text"])[1][bucket_offsets])
    for bucket_slice in slice_by_budget(bucket_bytes, _CHUNK_SIZE):
        shard = variants[
            bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
        ]
        data, offsets = flatten_binary(shard["text"])
        is_window = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
        )
        order = build_suffix_array(data, length)
        order = order[is_window[order]]
        windows = sliding_window_view(data, length)[order]
        equals_next = (windows[1:] == windows[:-1]).all(axis=1)
        repeat_starts = order[
            np.append(equals_next, False) | np.append(False, equals_next)
        ]
        starts, ends = merge_ranges(repeat_starts, repeat_starts + length, offsets)
        rows = find_record_indices(offsets, starts)
        shift = shard["start"].to_numpy()[rows] - offsets[rows]
        yield shard["document"].take(rows), starts + shift, ends + shift


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = flatten_binary(chunk["text"])
    ranges, range_offsets = flatten_lists(chunk["ranges"])
    doc_starts = offsets[offsets_to_record_indices(range_offsets)]
    starts, ends = merge_ranges(
        *(doc_starts + endpoint.to_numpy() for endpoint in ranges.flatten()), offsets
    )
    boundaries = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return (
        chunk["document"].field("doc_id"),
        np.diff(offsets),
        build_span_lists(starts, ends, offsets),
        build_binary_array(data[keep_mask], offsets - removed_before),
    )
