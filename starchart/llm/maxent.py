"""A maximum-entropy model of the next symbol, with hashed features and a class-factored softmax.

Based on Goodman, "Classes for fast maximum entropy training", 2001, and Mikolov et al., "Strategies
for training large scale neural network language models", 2011. A symbol's probability factors as
P(group) * P(class | group) * P(symbol | class), where a group is a set of classes. In each of these
softmaxes, every context feature hashes to one row of weights, so a symbol touches only a few rows
regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starchart.llm.arrays import expand_ranges, splitmix64

# Number of outputs of each softmax.
SOFTMAX_WIDTH = 32
NUM_CLASSES = SOFTMAX_WIDTH * SOFTMAX_WIDTH
NUM_SYMBOLS = NUM_CLASSES * SOFTMAX_WIDTH


class Sequences(NamedTuple):
    """Concatenated sequences: each word's 64-bit hash and symbol, plus the sequence offsets."""

    words: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray


class _ContextFeature(NamedTuple):
    """A feature of the preceding words at ``distances``, using either the words or their classes."""

    distances: tuple[int, ...]
    of_words: bool = False


_WORD_BIGRAM = _ContextFeature((1,), of_words=True)
_BIGRAM = _ContextFeature((1,))
_TRIGRAM = _ContextFeature((1, 2))
_SKIP = _ContextFeature((2,))
# Features for the group, class and symbol softmaxes, in that order.
_FEATURES = (
    (_WORD_BIGRAM, _BIGRAM, _TRIGRAM, _SKIP),
    (_WORD_BIGRAM, _BIGRAM, _SKIP),
    (_WORD_BIGRAM,),
)

_BATCH_SIZE = 2048
# Pseudo-count added to each row's update count when computing its step size.
_PRIOR_VISITS = 8
# Caps a row's update in one batch at this multiple of its mean gradient.
_MAX_STEP_SIZE = 3


def compute_unigram_logits(masses: np.ndarray) -> list[np.ndarray]:
    """Compute the biases for each softmax: the log of each outcome's share of its parent's mass.

    Every class must have positive mass, but individual symbols may have none.
    """
    levels = (
        masses.reshape(num_parents, SOFTMAX_WIDTH, -1).sum(axis=2)
        for num_parents in (1, SOFTMAX_WIDTH, NUM_CLASSES)
    )
    with np.errstate(divide="ignore"):
        return [
            np.log(level / level.sum(axis=1, keepdims=True)).astype(np.float32)
            for level in levels
        ]


def compute_log_probabilities(
    weights: np.ndarray, biases: list[np.ndarray], sequences: Sequences
) -> np.ndarray:
    """Return the natural log probability of each symbol given the preceding words."""
    log_probs = np.zeros(len(sequences.symbols))
    for positions, rows, logits, targets in _iter_minibatches(
        sequences, biases, len(weights)
    ):
        exp_logits, normalizers = _softmax(weights, rows, logits)
        log_probs[positions] += np.log(
            exp_logits[np.arange(len(exp_logits)), targets] / normalizers
        )
    return log_probs


def run_sgd_epoch(
    weights: np.ndarray,
    update_counts: np.ndarray,
    biases: list[np.ndarray],
    sequences: Sequences,
    learning_rate: float,
) -> None:
    """Run one epoch of mini-batch SGD in place; a row's step size decays with its update count."""
    # Viewing the weights as complex numbers updates two at a time, halving the scatter-adds.
    packed_weights = weights.view(np.complex64).ravel()
    columns = np.arange(SOFTMAX_WIDTH // 2)
    for _, rows, logits, targets in _iter_minibatches(sequences, biases, len(weights)):
        gradient, normalizers = _softmax(weights, rows, logits)
        gradient /= -normalizers[:, None]
        gradient[np.arange(len(gradient)), targets] += 1
        old_counts = update_counts[rows]
        np.add.at(update_counts, rows.ravel(), 1)
        new_counts = update_counts[rows]
        step_sizes = np.minimum(
            learning_rate / np.sqrt(new_counts + _PRIOR_VISITS),
            _MAX_STEP_SIZE / (new_counts - old_counts),
        )
        for feature_rows, step_size in zip(rows, step_sizes.astype(np.float32)):
            flat_indices = (feature_rows[:, None] * len(columns) + columns).ravel()
            np.add.at(
                packed_weights,
                flat_indices,
                (gradient * step_size[:, None]).view(np.complex64).ravel(),
            )


def _hash_contexts(sequences: Sequences) -> dict[_ContextFeature, np.ndarray]:
    """Hash each feature at every position, without crossing sequence boundaries."""
    words, symbols, offsets = sequences
    positions = expand_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    classes = (symbols // SOFTMAX_WIDTH + 1).astype(np.uint64)
    context_hashes = {}
    for feature in set().union(*_FEATURES):
        history = words if feature.of_words else classes
        context_hash = 0
        for distance in feature.distances:
            context_hash = splitmix64(
                context_hash + np.roll(history, distance) * (positions >= distance)
            )
        context_hashes[feature] = context_hash
    return context_hashes


def _iter_minibatches(
    sequences: Sequences, biases: list[np.ndarray], table_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the positions, weight row indices, biases and targets for each softmax and mini-batch.

    Each feature of a softmax hashes into its own range of the weight table, so sparse features do
    not collide with the others. Positions with only one possible outcome are skipped.
    """
    context_hashes = _hash_contexts(sequences)
    rows_per_feature = table_rows // sum(map(len, _FEATURES))
    feature_offset = 0
    for features, bias in zip(_FEATURES, biases):
        parents, targets = np.divmod(
            sequences.symbols // (NUM_SYMBOLS // bias.size), SOFTMAX_WIDTH
        )
        active_positions = np.flatnonzero((bias.max(axis=1) < 0)[parents])
        row_offsets = (
            feature_offset + np.arange(len(features))[:, None]
        ) * rows_per_feature
        feature_offset += len(features)
        for start in range(0, len(active_positions), _BATCH_SIZE):
            positions = active_positions[start : start + _BATCH_SIZE]
            batch_parents = parents[positions]
            batch_contexts = np.array(
                [context_hashes[feature][positions] for feature in features]
            )
            hashes = splitmix64(batch_contexts + batch_parents.astype(np.uint64)) >> 32
            rows = (hashes * rows_per_feature >> 32).view(np.int64) + row_offsets
            yield positions, rows, bias.take(batch_parents, axis=0), targets[positions]


def _softmax(
    weights: np.ndarray, rows: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized probabilities and their row sums.

    ``logits`` holds the biases on input and is overwritten.
    """
    for feature_rows in rows:
        logits += weights.take(feature_rows, axis=0)
    exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
    return exp_logits, exp_logits @ np.ones(SOFTMAX_WIDTH, np.float32)
