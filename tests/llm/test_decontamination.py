"""Test benchmark decontamination against brute-force n-gram lookup, using synthetic items."""

import random

import pytest

from starchart.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    normalize_rows,
    make_documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import read_table_rows, values


def make_benchmark_df(spark, items: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def assert_matches_brute_force(
    spark, rows: list[dict], items: list[tuple], window: int = 13, **options
) -> None:
    actual_df = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items), window, **options
    )
    actual_df = actual_df.select(
        "document.doc_id", "n_words", "n_hit", "items", "contaminated"
    )
    expected = brute_force.contamination(rows, items, window)
    assert normalize_rows(actual_df.collect()) == normalize_rows(expected)


def test_finds_every_ngram_occurrence(spark, sample, documents):
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(sample, "benchmark")
    ]
    leaked_text = edge_case_documents()[7]["text"]
    edge_case_items = [
        (100, None),
        (101, "?!"),
        (None, "ONE"),
        (9, leaked_text),
        (10, leaked_text),
        (10, "it s ok"),
    ]
    assert_matches_brute_force(
        spark, documents, items + edge_case_items + edge_case_items
    )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_overlapping_matches_count_once_for_any_block_size(spark, block_bytes):
    rng = random.Random(6)
    rows = make_documents(
        random_text(rng, rng.randrange(150), vocabulary=2) for _ in range(40)
    )
    items = [
        (item_id, random_text(rng, rng.randint(5, 14), vocabulary=2))
        for item_id in range(12)
    ]
    assert_matches_brute_force(spark, rows, items, window=8, block_bytes=block_bytes)


def test_empty_benchmark_flags_no_documents(spark):
    assert_matches_brute_force(spark, make_documents(["some words", None]), [])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(7)
    item = random_text(rng, 13)
    texts = [
        *(f"{random_text(rng, size)} {item}" for size in (247, 248)),
        item.split(" ", 1)[1],
        None,
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *make_documents(texts),
            *make_documents(texts),
            {"text": item},
            {"text": "clean"},
        ],
    )
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, [(1, item)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id") == [None, 1, 1, 2, 2, 3, 3]


def test_finds_longest_match_per_item(spark):
    docs_df = make_corpus_df(
        spark, make_documents(["a b c x", "y y b c d e z", "d e f", None])
    )
    matches_df = find_longest_matches(
        docs_df, make_benchmark_df(spark, [(1, "A b c d e f"), (2, "q x"), (3, "q")])
    )
    assert values(matches_df, *matches_df.columns) == [
        ("1", 4, 1, 2, 1),
        ("2", 1, 0, 3, 1),
    ]
