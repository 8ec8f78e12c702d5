"""Test suffix array construction and repeated substring removal against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starchart.llm.repeats import remove_repeated_substrings
from starchart.llm.suffix_array import build_suffix_array
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    normalize_rows,
    make_documents,
    random_text,
)


def assert_matches_brute_force(
    spark, rows: list[dict], length: int = 200, **options
) -> None:
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_repeated_substrings(
            make_corpus_df(spark, rows), length, **options
        ).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        brute_force.remove_repeated_spans(rows, length)
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=200))
def test_suffixes_are_sorted(symbols):
    suffix_array = build_suffix_array(np.array(symbols, np.int64), depth=len(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_sorts_large_repetitive_shard_to_requested_depth():
    rng = random.Random(1)
    text = b"".join(rng.choices([b"a" * 90, b"ab" * 40, b"abc" * 9, b"z"], k=4000))
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth=200).tolist()
    prefixes = [text[i : i + 200] for i in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )


def test_removes_all_repeated_substrings(spark, documents):
    assert_matches_brute_force(spark, documents)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    rng = random.Random(2)
    below_threshold, at_threshold, prefix, suffix = (
        random_text(rng, 80)[:size] for size in (199, 200, 150, 150)
    )
    texts = [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"({at_threshold})",
        at_threshold,
        prefix,
        suffix,
        prefix + suffix,
    ]
    assert_matches_brute_force(
        spark, make_documents([*texts, "y" * 200, "z" * 201, "ab" * 101, "é" * 101])
    )


@pytest.mark.parametrize("length", [1, 12, 200])
def test_splitting_oversized_buckets_preserves_matches(spark, length):
    rng = random.Random(length)
    passage = random_text(rng, 60)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        generate_noise() + passage[rng.randrange(30) :][: rng.randrange(170, 210)]
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark,
        make_documents(text + generate_noise() for text in texts),
        length,
        bucket_variants=2,
    )
