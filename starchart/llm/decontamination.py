"""Benchmark decontamination: find training documents that overlap with benchmark items.

A word-level suffix array is built for each corpus shard. Every suffix of every benchmark item is
binary-searched in it, extending the match one word at a time until no candidates remain. This
yields every exact match with its full length and position. The corpus is never shuffled: the
benchmark is broadcast in blocks of bounded size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.llm.arrays import (
    batch_binary_search,
    expand_ranges,
    merge_ranges,
    find_record_indices,
    offsets_to_record_indices,
    slice_by_budget,
)
from starchart.llm.batches import (
    SPANS_TYPE,
    Columns,
    flatten_lists,
    build_list_array,
    map_batches,
    map_text_chunks,
    build_span_lists,
)
from starchart.llm.documents import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    to_utf8_bytes,
    exclude_documents,
)
from starchart.llm.suffix_array import build_suffix_array
from starchart.llm.words import ALPHANUMERIC, split_words
from starchart.operators.grouping import attach, union_all
from starchart.operators.running import with_start_offset
from starchart.scratch import materialize

_SHARD_BYTES = 4 << 20
_BLOCK_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the ``text`` of the benchmark items.

    A match counts if it is at least ``window`` words long, or covers a shorter item entirely.
    Returns the ``document`` key, ``n_words``, the matched word ``spans``, their total length
    ``n_hit``, the ``longest_match``, the ``item_id`` values of the matching ``items`` as sorted
    strings, and a ``contaminated`` flag, set if the row has matches and they cover at least
    ``percent`` percent of its words.

    Null and empty texts have no words, in either input, and long texts are not truncated. An item
    with a null id still matches but is not listed, and a duplicate id is listed once. Duplicate
    rows and null ``doc_id`` values are preserved, and other columns are ignored. An empty benchmark
    leaves all documents uncontaminated, and an empty ``docs`` returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    schema = f"document {DOCUMENT_KEY_TYPE}, n_words bigint, spans {SPANS_TYPE}, longest bigint, items array<string>"
    texts = select_keyed_texts(docs)
    block_hits = [
        materialize(
            map_text_chunks(
                texts, partial(_find_shard_hits, block, window), schema, _SHARD_BYTES
            )
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    doc_hits = attach(
        block_hits[0].select("document", "n_words"),
        _merge_hits(block_hits),
        ["document"],
    )
    return doc_hits.selectExpr(
        "document",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start), 0) AS n_hit",
        "coalesce(longest, 0) AS longest_match",
        "coalesce(items, array()) AS items",
    ).withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, keeping all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, window, percent).filter("contaminated"),
    )


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest exact match for each item that shares at least one word with the corpus.

    Returns ``item_id`` as a string, the ``length`` in words, the ``doc_id``, and the match's start
    position in the document and in the item (``doc_word``, ``item_word``). Ties are broken
    arbitrarily. Nulls, empty texts and duplicates are handled as in ``find_contamination``.
    """
    schema = "item_id string, length bigint, doc_id bigint, doc_word bigint, item_word bigint"
    shard_matches = union_all(
        map_text_chunks(
            select_keyed_texts(docs),
            partial(_find_shard_longest_matches, block),
            schema,
            _SHARD_BYTES,
        )
        for block in _broadcast_benchmark_blocks(benchmark, _BLOCK_BYTES)
    )
    longest_match = F.max(F.struct("length", "doc_id", "doc_word", "item_word"))
    return (
        shard_matches.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items, with their words concatenated as indices into ``vocabulary``."""

    ids: pa.Array
    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


class _Matches(NamedTuple):
    """Suffix array ranges that match benchmark suffixes.

    Each benchmark ``suffix`` has a common prefix of exactly ``length`` words with the ``count``
    suffix array entries starting at index ``slot``.
    """

    suffix: np.ndarray
    slot: np.ndarray
    count: np.ndarray
    length: np.ndarray


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield one or more broadcast blocks, each holding at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    sized_items = items.withColumn(
        "size", F.length("text") + F.length(to_utf8_bytes("item_id")) + 8
    )
    offset_items = with_start_offset(sized_items, "size", ["item_id"])
    offset_items = materialize(
        offset_items.withColumn("block", F.expr(f"start div {block_bytes}"))
    )
    for (block_id,) in sorted(offset_items.select("block").distinct().collect()) or [
        (0,)
    ]:
        table = (
            offset_items.filter(F.col("block") == block_id)
            .select("item_id", "text")
            .toArrow()
        )
        words = split_words(table["text"].combine_chunks(), ALPHANUMERIC)
        block = _BenchmarkBlock(
            table["item_id"].combine_chunks(), *words.encoded(), words.bounds
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block)


def _search_suffix_array(
    texts: pa.Array, items: _BenchmarkBlock, min_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, _Matches]:
    """Return a shard's suffix array, text offsets and all matches of at least ``min_lengths``."""
    words = split_words(texts, ALPHANUMERIC).terminated()
    corpus, vocabulary = words.encoded()
    suffix_array = build_suffix_array(corpus, int(np.diff(items.bounds).max(initial=0)))
    item_codes = (
        pc.index_in(items.vocabulary, vocabulary).fill_null(-1).to_numpy()[items.codes]
    )
    item_ends = items.bounds[1:][offsets_to_record_indices(items.bounds)]

    suffixes = np.arange(len(item_codes))
    low, high = np.zeros_like(suffixes), np.full_like(suffixes, len(corpus))
    matches, length = [np.empty((4, 0), np.int64)], 0

    def find_lower_bound(word: np.ndarray) -> np.ndarray:
        return batch_binary_search(
            low,
            high,
            lambda query, slot: corpus[suffix_array[slot] + length] < word[query],
        )

    while len(suffixes):
        has_next = suffixes + length < item_ends[suffixes]
        next_word = np.where(
            has_next, item_codes.take(suffixes + length, mode="clip"), -1
        )
        new_low = find_lower_bound(next_word)
        new_high = find_lower_bound(next_word + 1)
        # Entries that drop out of the search range at this step match exactly `length` words.
        for start, end in ((low, new_low), (new_high, high)):
            completed = np.array(
                [suffixes, start, end - start, np.full_like(start, length)]
            )
            matches.append(
                completed[:, (start < end) & (length >= min_lengths[suffixes])]
            )
        active = new_low < new_high
        suffixes, low, high, length = (
            suffixes[active],
            new_low[active],
            new_high[active],
            length + 1,
        )
    return suffix_array, words.bounds, _Matches(*np.hstack(matches))


def _find_shard_hits(block: Broadcast, window: int, shard: pa.RecordBatch) -> Columns:
    items: _BenchmarkBlock = block.value
    item_indices = offsets_to_record_indices(items.bounds)
    min_lengths = np.minimum(window, np.diff(items.bounds))[item_indices]
    suffix_array, offsets, matches = _search_suffix_array(
        shard["text"], items, min_lengths
    )

    match_lengths = np.zeros(len(suffix_array), np.int64)
    doc_item_pairs = np.empty(0, np.int64)
    stride = len(items.ids) + 1
    for batch_slice in slice_by_budget(matches.count, 1 << 20):
        suffix, slot, count, length = (column[batch_slice] for column in matches)
        positions = suffix_array[expand_ranges(slot, count)]
        np.maximum.at(match_lengths, positions, np.repeat(length, count))
        batch_pairs = find_record_indices(offsets, positions) * stride + np.repeat(
            item_indices[suffix], count
        )
        doc_item_pairs = np.union1d(doc_item_pairs, batch_pairs)

    positions = np.flatnonzero(match_lengths)
    longest = np.zeros(len(shard), np.int64)
    np.maximum.at(
        longest, find_record_indices(offsets, positions), match_lengths[positions]
    )
    pair_offsets = np.searchsorted(doc_item_pairs, np.arange(len(offsets)) * stride)
    return (
        shard["document"],
        np.diff(offsets) - 1,
        build_span_lists(
            *merge_ranges(positions, positions + match_lengths[positions], offsets),
            offsets,
        ),
        longest,
        build_list_array(items.ids.take(doc_item_pairs % stride), pair_offsets),
    )


def _merge_hits(block_hits: list[DataFrame]) -> DataFrame:
    """Merge the hits from all benchmark blocks into one row per matched document."""
    aggregated = (
        union_all(block_hits)
        .filter("longest > 0")
        .groupBy("document")
        .agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_set("spans")).alias("spans"),
            F.max("longest").alias("longest"),
            F.flatten(F.collect_set("items")).alias("items"),
        )
        .withColumn("items", F.array_sort(F.array_distinct(F.array_compact("items"))))
    )

    def merge_spans(batch: pa.RecordBatch) -> Columns:
        offsets = np.append(0, np.cumsum(batch["n_words"].to_numpy()))
        spans, span_offsets = flatten_lists(batch["spans"])
        endpoints = (
            offsets[offsets_to_record_indices(span_offsets)] + field.to_numpy()
            for field in spans.flatten()
        )
        merged = build_span_lists(*merge_ranges(*endpoints, offsets), offsets)
        return batch["document"], merged, batch["longest"], batch["items"]

    schema = f"document {DOCUMENT_KEY_TYPE}, spans {SPANS_TYPE}, longest bigint, items array<string>"
    return map_batches(aggregated, partial(map, merge_spans), schema)


def _find_shard_longest_matches(block: Broadcast, shard: pa.RecordBatch) -> Columns:
    items: _BenchmarkBlock = block.value
    suffix_array, offsets, matches = _search_suffix_array(
        shard["text"], items, np.ones_like(items.codes)
    )
    by_length = np.argsort(-matches.length, kind="stable")
    item_indices, first_indices = np.unique(
        find_record_indices(items.bounds, matches.suffix[by_length]), return_index=True
    )
    longest = _Matches(*(column[by_length[first_indices]] for column in matches))
    doc_indices = find_record_indices(offsets, suffix_array[longest.slot])
    return (
        items.ids.take(item_indices),
        longest.length,
        shard["document"].field("doc_id").take(doc_indices),
        suffix_array[longest.slot] - offsets[doc_indices],
        longest.suffix - items.bounds[item_indices],
    )
