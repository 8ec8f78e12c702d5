"""Tests for the toxicity classifier on held-out texts. The insults are synthetic."""

import numpy as np
import pytest

from starchart.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.support import (
    make_corpus_df,
    make_labelled_examples,
    normalize_rows,
    make_documents,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support.tables import values


def train_model(spark, rows: list[dict], labels: list[tuple], **options):
    labels_df = with_clashing_columns(
        spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    return train_toxicity_model(make_corpus_df(spark, rows), labels_df, **options)


def collect_scores(spark, model, rows: list[dict]) -> list[float]:
    scored_df = make_corpus_df(spark, rows).select(
        "doc_id", model.score(spark, "text").alias("score")
    )
    return [score for _, score in values(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark, *make_labelled_examples(2400, seed=1), shard_bytes=300_000
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    rows, labels = make_labelled_examples(500, seed=2)
    predicted = np.array(collect_scores(spark, model, rows)) >= 0.7
    assert (predicted == [toxic for _, toxic in labels]).mean() >= 0.99
    assert len(model.weights) < 500


def test_long_text_is_scored_without_truncation(spark, model):
    filler = "calm " * 300_000
    clean_score, toxic_score = collect_scores(
        spark, model, make_documents([filler, f"{filler} grobnik"])
    )
    assert toxic_score > clean_score


def test_drop_toxic_removes_toxic_rows_and_preserves_edge_cases(spark, model):
    docs_df = make_corpus_df(
        spark,
        [
            *edge_case_documents(),
            {"doc_id": 7, "text": "GROBNIK!"},
            {"text": "grobnik"},
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert normalize_rows(filtered_df.collect()) == normalize_rows(
        make_corpus_df(spark, edge_case_documents()).collect()
    )


def test_training_ignores_duplicates_null_labels_and_row_order(spark):
    rows, labels = make_labelled_examples(300, seed=3)
    baseline = train_model(spark, [*rows, {"doc_id": -1}], [*labels, (-1, 0)])
    noisy = train_model(
        spark,
        [
            {"doc_id": -1, "text": ""},
            {"doc_id": -2, "text": "w1"},
            {"text": "w2"},
            *rows[::-1] * 2,
        ],
        [
            *labels,
            *((doc_id, 0) for doc_id, _ in labels),
            (-1, 0),
            (-2, None),
            (None, 1),
        ],
    )
    assert {*zip(baseline.coordinates, baseline.weights)} == {
        *zip(noisy.coordinates, noisy.weights)
    }


def test_empty_training_set_yields_neutral_scores(spark):
    untrained = train_model(spark, [], [])
    assert (
        collect_scores(spark, untrained, make_documents(["grobnik", "", None]))
        == [0.5] * 3
    )
    assert drop_toxic(make_corpus_df(spark, []), untrained).isEmpty()


def test_single_training_example_does_not_mark_word_as_toxic(spark):
    model = train_model(spark, make_documents(["grobnik"]), [(0, 1)])
    assert (
        len(set(collect_scores(spark, model, make_documents(["grobnik", "other"]))))
        == 1
    )
