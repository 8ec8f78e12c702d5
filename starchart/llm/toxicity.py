"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

Based on McMahan et al., "Ad click prediction: a view from the trenches", 2013. Learning rates are
per coordinate, and L1 regularization keeps nearly all weights at exactly zero, so the model is
small. Labelled texts are hash-partitioned into shards of bounded size, each task trains on one
shard, and the weights are averaged. All labelled rows are used, with no sampling.

Features indicate the presence of unigrams, bigrams and skip-grams with a gap of one or two words.
They are normalized by the square root of the text length, so one word cannot dominate the score of
a long text. During training they are also scaled by their log-count ratio between the classes (Wang
and Manning, "Baselines and bigrams", 2012), so a rare insult exceeds the L1 threshold sooner than a
common word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.llm.arrays import offsets_to_record_indices, run_start_mask, splitmix64
from starchart.llm.batches import (
    Batches,
    Columns,
    map_batches,
    prepare_workers,
    release_memory,
    iter_text_chunks,
)
from starchart.llm.documents import to_utf8_bytes
from starchart.llm.words import ALPHANUMERIC, hash_words, split_words
from starchart.scratch import materialize

# Unigrams hash to the first half of the coordinates and word pairs to the second; the bias is last.
_HASH_BITS = 22
_PAIR_OFFSET = 1 << _HASH_BITS
_BIAS_INDEX = 2 * _PAIR_OFFSET
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_FEATURE_VALUE = 0.5
# Length normalization only applies to texts with more words than this.
_SHORT_TEXT_LENGTH = 100
# Pseudo-count, split in proportion to class size, that smooths log-count ratios towards zero.
_PRIOR_COUNT = 16

_CHUNK_BYTES = 512 << 10
_MAX_BROADCAST_LABELS = 2_000_000


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + norm of past gradients)``.

    Toxic texts are the minority class, so they are weighted by ``toxic_weight``.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 6
    toxic_weight: float = 3.0

    def weights(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute weights from the optimizer state; a weight is zero where ``abs(z) <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + norms) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the non-zero ``weights`` and their ``coordinates``."""

    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic; null or empty texts use only the bias."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def scores(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            release_memory()
            dense_weights = np.zeros(_BIAS_INDEX + 1, np.float32)
            dense_weights[broadcast_model.value.coordinates] = (
                broadcast_model.value.weights
            )
            active_mask = dense_weights != 0
            for texts in text_batches:
                chunks = iter_text_chunks(
                    [pa.record_batch([texts], ["text"])], _CHUNK_BYTES
                )
                yield pa.array(
                    np.concatenate(
                        [
                            _predict(chunk, dense_weights, active_mask)
                            for chunk in chunks
                        ]
                    )
                )

        return F.arrow_udf(scores, "double")(to_utf8_bytes(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlConfig = FtrlConfig(),
    shard_bytes: int = 40 << 20,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``docs.text``, joining on ``doc_id``.

    Features come only from the text. Null ids and null labels are dropped, an id with conflicting
    labels is toxic, rows are deduplicated, and a null text is treated as empty. With no training
    examples, every score is 0.5. Each task trains on about ``shard_bytes`` of text; the input
    partitioning does not affect the model.
    """
    doc_labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
    )
    if doc_labels.count() <= _MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    examples = docs.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        doc_labels, "doc_id"
    )
    num_shards = (
        1 + (examples.agg(F.sum(F.length("text") + 64)).first()[0] or 0) // shard_bytes
    )
    sharded_examples = (
        examples.distinct()
        .select("text", "label", F.xxhash64("doc_id", "text").alias("turn"))
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .repartitionById(num_shards, F.col("shard").cast("int"))
        .sortWithinPartitions("turn")
    )
    shard_weights = map_batches(
        sharded_examples,
        partial(_train_shard, settings),
        "coordinate int, weight double",
    )
    mean_weight = (F.sum("weight") / num_shards).cast("float").alias("weight")
    table = shard_weights.groupBy("coordinate").agg(mean_weight).toArrow()
    return ToxicityModel(table["coordinate"].to_numpy(), table["weight"].to_numpy())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def _extract_features(
    chunk: pa.RecordBatch, active_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, coordinate) pairs and each text's normalization factor."""
    words = split_words(chunk["text"], ALPHANUMERIC)
    codes, vocabulary = words.encoded()
    hashes = hash_words(vocabulary)[codes]
    rows = offsets_to_record_indices(words.bounds)
    key_arrays = []
    for distance in (0, *_PAIR_DISTANCES):
        right = slice(distance, None)
        left = slice(0, len(rows[right]))
        feature_hashes = splitmix64(hashes[left] * (2 * distance + 1) + hashes[right])
        coordinates = (feature_hashes >> 64 - _HASH_BITS).view(np.int64) + (
            _PAIR_OFFSET if distance else 0
        )
        mask = rows[left] == rows[right]
        if active_mask is not None:
            mask &= active_mask[coordinates]
        key_arrays.append(rows[right][mask] * _BIAS_INDEX + coordinates[mask])
    keys = np.sort(np.concatenate(key_arrays))
    scales = np.sqrt(
        _SHORT_TEXT_LENGTH / np.maximum(np.diff(words.bounds), _SHORT_TEXT_LENGTH)
    )
    return *np.divmod(keys[run_start_mask(keys)], _BIAS_INDEX), scales


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def _predict(
    chunk: pa.RecordBatch, weights: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    rows, coordinates, scales = _extract_features(chunk, active_mask)
    terms = weights[coordinates] * np.where(
        coordinates < _PAIR_OFFSET, 1, _PAIR_FEATURE_VALUE
    )
    return _sigmoid(
        np.bincount(rows, terms, len(chunk)) * scales + weights[_BIAS_INDEX]
    )


class _Example(NamedTuple):
    """A training example whose ``features`` index into the shard's active coordinates.

    The first ``words`` entries are unigrams, followed by the word pairs and then the bias.
    """

    features: np.ndarray
    words: int
    scale: float
    label: int

    def values(self) -> np.ndarray:
        counts = (self.words, len(self.features) - self.words - 1, 1)
        return np.repeat(
            np.float32([self.scale, self.scale * _PAIR_FEATURE_VALUE, 1]), counts
        )


def _build_examples(batches: Batches) -> tuple[list[_Example], np.ndarray]:
    """Return a shard's examples and active coordinates (the bias and those in two or more texts)."""
    examples = []
    doc_freq = np.zeros(_BIAS_INDEX + 1, np.uint8)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        rows, coordinates, scales = _extract_features(chunk)
        coords_by_text = np.split(
            coordinates, np.searchsorted(rows, np.arange(1, len(chunk)))
        )
        for text_coords, scale, label in zip(
            coords_by_text, scales.tolist(), chunk["label"].to_pylist()
        ):
            text_coords = np.append(text_coords, _BIAS_INDEX).astype(np.int32)
            doc_freq[text_coords] = np.minimum(doc_freq[text_coords] + 1, 2)
            examples.append(
                _Example(
                    text_coords,
                    np.count_nonzero(text_coords < _PAIR_OFFSET),
                    scale,
                    label,
                )
            )

    doc_freq[_BIAS_INDEX] = 2
    active_coords = np.flatnonzero(doc_freq > 1).astype(np.int32)
    for i, (text_coords, num_unigrams, scale, label) in enumerate(examples):
        is_active = doc_freq[text_coords] > 1
        features = np.searchsorted(active_coords, text_coords[is_active]).astype(
            np.int32
        )
        examples[i] = _Example(
            features, np.count_nonzero(is_active[:num_unigrams]), scale, label
        )
    return examples, active_coords


def _compute_log_count_ratios(
    examples: list[_Example], num_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio, or 1 for the bias, which is in every text."""
    doc_freq = np.zeros((2, num_features), np.float32)
    for example in examples:
        doc_freq[example.label, example.features] += 1
    class_sizes = doc_freq[:, -1:] + 1
    clean_rate, toxic_rate = doc_freq / class_sizes + _PRIOR_COUNT / class_sizes.sum()
    return np.append(np.abs(np.log(toxic_rate / clean_rate))[:-1], np.float32(1))


def _train_shard(settings: FtrlConfig, batches: Batches) -> Iterator[Columns]:
    examples, coordinates = _build_examples(batches)
    log_count_ratios = _compute_log_count_ratios(examples, len(coordinates))
    state = np.zeros((len(coordinates), 2), np.float32)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for example in map(examples.__getitem__, rng.permutation(len(examples))):
            z, norms = state.take(example.features, axis=0).T
            weights = settings.weights(z, norms)
            values = example.values() * log_count_ratios.take(example.features)
            error = float(_sigmoid(float(weights @ values))) - example.label
            gradient = error * (settings.toxic_weight if example.label else 1) * values
            new_norms = np.sqrt(norms * norms + gradient * gradient)
            z += gradient - (new_norms - norms) / settings.alpha * weights
            state[example.features, 0], state[example.features, 1] = z, new_norms
    nonzero = np.flatnonzero(np.abs(state[:, 0]) > settings.l1)
    yield coordinates[nonzero], settings.weights(*state[nonzero].T) * log_count_ratios[
        nonzero
    ]
