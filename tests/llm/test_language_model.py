"""Test the language model's token counts, probability normalization and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starchart.llm import maxent
from starchart.llm.language_model import train_language_model
from tests.llm.support import (
    ascii_lower,
    make_corpus_df,
    make_documents,
    split_on_whitespace,
)
from tests.support.tables import assert_same_rows, values


def tokens_of(row: dict) -> list[str | None]:
    return [*split_on_whitespace(ascii_lower(row.get("text"))), None]


@pytest.mark.parametrize("head_slots", [1 << 10, 1 << 21])
def test_counts_and_base_scores_are_exact(spark, documents, head_slots):
    train_rows = documents[1::2]
    counts = Counter(token for row in train_rows for token in tokens_of(row))
    denominator = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": row.get("doc_id"),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        }
        for row, tokens in zip(documents, map(tokens_of, documents))
    ]
    model = train_language_model(
        make_corpus_df(spark, train_rows), table_bits=12, head_slots=head_slots
    )
    scores_df = model.score(make_corpus_df(spark, documents))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows(scores_df.drop("score"), expected)
    assert all(-math.inf < score < 0 for score in values(scores_df, "score"))


def test_words_outside_broadcast_lexicon_keep_their_counts(spark):
    long_word = "z" * 100
    docs_df = make_corpus_df(spark, make_documents([f"{long_word} {long_word} a"]))
    model = train_language_model(docs_df, table_bits=8, head_slots=4)
    assert model.lexicon.value.tokens.to_pylist() == [b"", b"a"]
    (row,) = model.score(
        make_corpus_df(spark, make_documents([f"{long_word} {long_word}z {long_word}"]))
    ).collect()
    assert (row.n_tokens, row.n_known) == (4, 3)
    assert row.base_score == pytest.approx(math.log10(3 * 1 * 3 * 2 / 8**4))


def test_frequent_long_word_is_broadcast_instead_of_joined(spark):
    url = "http://example.org/terms/of/use/and/other/small/print"
    docs_df = make_corpus_df(
        spark, make_documents(f"word{i} {url}" for i in range(100))
    )
    model = train_language_model(docs_df, table_bits=8, head_slots=16)
    assert model.lexicon.value.tokens.to_pylist() == [b"", url.encode()]


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_language_model(make_corpus_df(spark, []), table_bits=8)
    (row,) = model.score(make_corpus_df(spark, make_documents(["two words"]))).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_learns_word_order_and_skip_grams(spark):
    rng = random.Random(10)

    def generate_sentence() -> list[str]:
        topics = rng.choices(range(12), k=20)
        return " ".join(
            f"open{n} any{rng.randrange(9)} shut{n}" for n in topics
        ).split()

    model = train_language_model(
        make_corpus_df(
            spark, make_documents(" ".join(generate_sentence()) for _ in range(1500))
        )
    )
    words = generate_sentence()
    mismatched_words = [
        word.replace("shut1", "shut2").replace("shut3", "shut4") for word in words
    ]
    texts = [
        " ".join(tokens)
        for tokens in (words, mismatched_words, rng.sample(words, len(words)))
    ]
    fluent, mismatched, shuffled = (
        model.score(make_corpus_df(spark, make_documents(texts)))
        .sort("doc_id")
        .collect()
    )
    assert fluent.score > mismatched.score > shuffled.score
    assert fluent.score > 0.6 * fluent.base_score


def test_learns_distinct_successors_for_words_in_same_class(spark):
    rng = random.Random(18)
    rare_topics = range(300, 400)
    topics = [*range(300)] * 2 + [*rare_topics]
    texts = (
        " ".join(f"open{n} shut{n}" for n in rng.sample(topics, 700)) for _ in range(60)
    )
    model = train_language_model(make_corpus_df(spark, make_documents(texts)))
    texts = [
        " ".join(f"open{n} shut{m}" for n, m in zip(rare_topics, successors))
        for successors in (rare_topics, rare_topics[::-1])
    ]
    matched, mismatched = (
        model.score(make_corpus_df(spark, make_documents(texts)))
        .sort("doc_id")
        .collect()
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score - mismatched.score > len(rare_topics)


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(11)
    weights = rng.normal(size=(256, maxent.SOFTMAX_WIDTH)).astype(np.float32)
    biases = maxent.compute_unigram_logits(rng.uniform(1, 100, maxent.NUM_SYMBOLS))
    symbols = np.array(
        [[5, 900, 17, next_symbol] for next_symbol in range(maxent.NUM_SYMBOLS)]
    ).ravel()
    offsets = np.arange(0, len(symbols) + 1, 4)
    sequences = maxent.Sequences(symbols.astype(np.uint64), symbols, offsets)
    log_probs = maxent.compute_log_probabilities(weights, biases, sequences)
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[::4]) < 1e-5
