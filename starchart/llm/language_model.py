"""Distributed training and document scoring for a hashed maximum-entropy language model.

Tokens are whitespace-separated words with A-Z lower-cased, plus one end-of-text token per text. The
most frequent tokens each have a dedicated class in the ``maxent`` model. The others share a class
with words that have the same prefix, hash to one of its symbols, and split that symbol's
probability according to their exact counts. The vocabulary size is therefore unbounded. It stays in
a DataFrame: only a bounded head of frequent tokens is broadcast, and rarer ones are looked up with
a join.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each step, every task
runs gradient updates on its partition, and a shuffle averages the weight deltas row by row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.llm import maxent
from starchart.llm.arrays import offsets_to_record_indices
from starchart.llm.batches import (
    Batches,
    Columns,
    build_list_array,
    map_batches,
    map_text_chunks,
    lookup_indices,
    iter_text_chunks,
)
from starchart.llm.documents import to_utf8_bytes
from starchart.llm.words import NON_SPACE, hash_words, split_words
from starchart.scratch import materialize

_DEDICATED_CLASSES = maxent.NUM_CLASSES // 2
_SHARED_CLASSES = maxent.NUM_CLASSES - _DEDICATED_CLASSES
_SIGNATURE_BYTES = 2
# Bytes per slot in the vocabulary head; every token takes at least one slot.
_SLOT_BYTES = 24

_CHUNK_BYTES = 2 << 20
_COUNT_CHUNK_BYTES = 8 << 20
# Weight deltas are shuffled in stripes of rows, and each task sums those of up to _FAN_IN others.
_STRIPE_ROWS = 128
_FAN_IN = 1024


class _Lexicon(NamedTuple):
    """The vocabulary head, most frequent first, and each symbol's total add-one smoothed count."""

    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def sequences(
        self, codes: np.ndarray, tokens: pa.Array, offsets: np.ndarray
    ) -> maxent.Sequences:
        prefixes = pc.dictionary_encode(pc.binary_slice(tokens, 0, _SIGNATURE_BYTES))
        prefix_classes = (hash_words(prefixes.dictionary) % _SHARED_CLASSES).astype(
            np.int64
        )
        classes = _DEDICATED_CLASSES + prefix_classes[prefixes.indices.to_numpy()]
        hashes = hash_words(tokens)
        buckets = (hashes % maxent.SOFTMAX_WIDTH).astype(np.int64)
        dedicated_classes = (
            pc.index_in(tokens, self.tokens[:_DEDICATED_CLASSES])
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.where(
            dedicated_classes >= 0,
            dedicated_classes * maxent.SOFTMAX_WIDTH,
            classes * maxent.SOFTMAX_WIDTH + buckets,
        )
        return maxent.Sequences(hashes[codes], symbols[codes], offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model; ``vocabulary`` holds the ``count`` of every training ``token``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    weights: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each document's full text as ``score``.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (the number of tokens seen in training)
        and ``base_score`` (the log10 probability under an add-one smoothed unigram model). An
        out-of-vocabulary word gets a smoothed count of one.

        A null or blank text has only the end-of-text token. Duplicate rows and null ``doc_id``
        values are preserved, other columns are ignored, and an empty input returns no rows.
        """
        partial_scores = map_text_chunks(
            docs.select(
                F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
            ),
            partial(_score_chunk, self.lexicon, self.weights),
            "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_ratio double, "
            "rare array<struct<token: binary, repeats: bigint>>",
            _CHUNK_BYTES,
        )
        partial_scores = materialize(
            partial_scores.withColumn("entry", F.monotonically_increasing_id())
        )
        rare_token_stats = (
            partial_scores.select("entry", F.inline("rare"))
            .join(self.vocabulary, "token")
            .groupBy("entry")
            .agg(
                F.sum("repeats").alias("rare_known"),
                F.expr("sum(repeats * log10(count + 1)) AS rare_log_counts"),
            )
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
        return partial_scores.join(rare_token_stats, "entry", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_ratio")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    table_bits: int = 17,
    steps: int = 2,
    epochs: int = 1,
    rate: float = 2.0,
    head_slots: int = 1 << 21,
) -> LanguageModel:
    """Build the vocabulary and train a model on all tokens, treating null texts as empty.

    Each epoch is split into ``steps``, and the tasks' weights are averaged after each step. The
    weight table has ``2 ** table_bits`` rows of 128 bytes. The weights depend on how the input is
    partitioned, but the token counts do not. An empty input gives a model with an empty vocabulary.

    A token is broadcast if its relative frequency is at least the fraction of ``head_slots`` it
    takes up. This bounds the broadcast size and keeps frequent tokens out of the join, even long
    ones.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    counts = map_text_chunks(
        texts, _count_tokens, "token binary, count bigint", _COUNT_CHUNK_BYTES
    )
    vocabulary = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens, distinct_tokens = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    lexicon = sc.broadcast(_build_lexicon(vocabulary, total_tokens / head_slots))

    weights = np.zeros((1 << table_bits, maxent.SOFTMAX_WIDTH), np.float32)
    for step in range(steps * epochs):
        step_docs = docs.filter(F.pmod(F.hash("doc_id"), F.lit(steps)) == step % steps)
        broadcast_weights = sc.broadcast(weights)
        train_fn = partial(_train_partition, lexicon, broadcast_weights, rate)
        weights = weights + _average_weight_deltas(
            step_docs.select(to_utf8_bytes("text").alias("text")), train_fn, weights
        )
        broadcast_weights.unpersist()
    return LanguageModel(
        vocabulary, total_tokens, distinct_tokens, lexicon, sc.broadcast(weights)
    )


def _tokenize_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return token codes, distinct tokens and text offsets; the empty token marks end of text."""
    words = split_words(chunk["text"], NON_SPACE).terminated()
    return *words.encoded(), words.bounds


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    codes, tokens, _ = _tokenize_chunk(chunk)
    return tokens, np.bincount(codes)


def _build_lexicon(vocabulary: DataFrame, count_per_slot: float) -> _Lexicon:
    slots = F.greatest(F.length("token") / _SLOT_BYTES, F.lit(1))
    head = vocabulary.filter(F.col("count") >= slots * count_per_slot).toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = head["token"].combine_chunks()
    counts = head["count"].to_numpy()

    prefix_hash = F.xxhash64(F.substring("token", 1, _SIGNATURE_BYTES))
    shared_class_tokens = vocabulary.filter(
        ~F.col("token").isin(tokens[:_DEDICATED_CLASSES].to_pylist())
    )
    by_symbol = shared_class_tokens.groupBy(
        F.pmod(prefix_hash, F.lit(_SHARED_CLASSES)),
        F.pmod(F.xxhash64("token"), F.lit(maxent.SOFTMAX_WIDTH)),
    )
    # Each shared symbol starts with one unit of mass, reserved for out-of-vocabulary words.
    masses = np.ones((maxent.NUM_CLASSES, maxent.SOFTMAX_WIDTH))
    masses[:_DEDICATED_CLASSES, 1:] = 0
    masses[: min(len(counts), _DEDICATED_CLASSES), 0] += counts[:_DEDICATED_CLASSES]
    for shared_class, bucket, mass in by_symbol.agg(
        F.sum(F.col("count") + 1)
    ).collect():
        masses[_DEDICATED_CLASSES + shared_class, bucket] += mass
    return _Lexicon(tokens, counts, masses.ravel())


def _train_partition(
    lexicon: Broadcast, start: Broadcast, rate: float, batches: Batches
) -> Iterator[Columns]:
    """Train a copy of the ``start`` weights on one partition and yield the deltas in stripes.

    Each stripe row holds the row's delta multiplied by its update count, followed by that count.
    """
    weights = start.value.copy()
    update_counts = np.zeros(len(start.value), np.int64)
    biases = maxent.compute_unigram_logits(lexicon.value.masses)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        maxent.run_sgd_epoch(
            weights,
            update_counts,
            biases,
            lexicon.value.sequences(*_tokenize_chunk(chunk)),
            rate,
        )
    group_id = TaskContext.get().partitionId() // _FAN_IN
    for first_row in (
        np.unique(np.flatnonzero(update_counts) // _STRIPE_ROWS) * _STRIPE_ROWS
    ):
        rows = slice(first_row, first_row + _STRIPE_ROWS)
        weighted_deltas = (weights[rows] - start.value[rows]) * update_counts[
            rows, None
        ]
        yield [group_id], [first_row], [
            np.column_stack((weighted_deltas, update_counts[rows]))
            .astype("f4")
            .tobytes()
        ]


def _sum_stripes(batches: Batches) -> Iterator[Columns]:
    stripes = (row for batch in batches for row in zip(*batch.columns))
    for (group_id, first_row), group_stripes in groupby(stripes, itemgetter(0, 1)):
        total = sum(
            np.frombuffer(payload.as_buffer(), np.float32)
            for _, _, payload in group_stripes
        )
        yield [group_id.as_py() // _FAN_IN], [first_row], [total.tobytes()]


def _average_weight_deltas(
    texts: DataFrame, train_fn: partial, weights: np.ndarray
) -> np.ndarray:
    """Tree-aggregate all partitions' deltas into an average weighted by per-row update counts."""
    schema = "team int, first int, cells binary"
    keys = ["team", "first"]
    stripes = map_batches(texts, train_fn, schema)
    for _ in range(2):
        stripes = map_batches(
            stripes.repartition(*keys).sortWithinPartitions(*keys), _sum_stripes, schema
        )
    sums = np.zeros((len(weights), maxent.SOFTMAX_WIDTH + 1), np.float32)
    for _, first_row, payload in stripes.collect():
        sums[first_row : first_row + _STRIPE_ROWS] += np.frombuffer(
            payload, "f4"
        ).reshape(-1, sums.shape[1])
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def _score_chunk(
    lexicon: Broadcast, weights: Broadcast, chunk: pa.RecordBatch
) -> Columns:
    """Compute each text's partial score, omitting counts of ``rare`` tokens outside the head."""
    head: _Lexicon = lexicon.value
    codes, tokens, offsets = _tokenize_chunk(chunk)
    sequences = head.sequences(codes, tokens, offsets)
    biases = maxent.compute_unigram_logits(head.masses)
    log_ratios = maxent.compute_log_probabilities(
        weights.value, biases, sequences
    ) / math.log(10)
    log_ratios -= np.log10(head.masses[sequences.symbols])

    counts = np.append(head.counts, 0)[lookup_indices(head.tokens, tokens)]
    in_head = (counts > 0)[codes]
    rare_keys, rare_counts = np.unique(
        (offsets_to_record_indices(offsets) * len(tokens) + codes)[~in_head],
        return_counts=True,
    )
    rare_rows, rare_codes = np.divmod(rare_keys, len(tokens))
    rare_tokens = pa.StructArray.from_arrays(
        [tokens.take(rare_codes), rare_counts], ["token", "repeats"]
    )
    return (
        chunk["doc_id"],
        np.diff(offsets),
        np.add.reduceat(in_head, offsets[:-1], dtype=np.int64),
        np.add.reduceat(np.log10(counts + 1)[codes], offsets[:-1]),
        np.add.reduceat(log_ratios, offsets[:-1]),
        build_list_array(
            rare_tokens, np.searchsorted(rare_rows, np.arange(len(offsets)))
        ),
    )
