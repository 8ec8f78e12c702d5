"""Test SimHash fingerprints and the trie self-join against an all-pairs comparison."""

import random

import numpy as np
import pytest

from starchart.llm.hamming_trie import find_spanning_edges
from starchart.llm.simhash import drop_near_duplicates, find_simhash_groups
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    normalize_rows,
    make_documents,
    random_text,
)
from tests.support.brute_force import find_components
from tests.support.tables import values


def close_pairs(fingerprints: list[int], max_distance: int) -> list[tuple[int, int]]:
    bits = np.array(fingerprints, np.uint64)
    is_close = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return list(map(tuple, np.argwhere(is_close).tolist()))


def test_groups_are_connected_components_of_close_fingerprints(spark, documents):
    fingerprints = [brute_force.fingerprint(row.get("text")) for row in documents]
    doc_ids = [row.get("doc_id") for row in documents]
    expected = [
        (
            doc_ids[member],
            fingerprints[member],
            min({doc_ids[i] for i in component} - {None}, default=None),
        )
        for component in find_components(close_pairs(fingerprints, 3))
        for member in component
    ]
    actual = [
        (row.document.doc_id, row.fingerprint % 2**64, row.first.doc_id)
        for row in find_simhash_groups(make_corpus_df(spark, documents)).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


@pytest.mark.parametrize(
    ("distance", "capacity"), [(0, 1000), (3, 1000), (6, 1000), (3, 120)]
)
def test_trie_join_preserves_components_for_any_partitioning(spark, distance, capacity):
    rng, fingerprints = random.Random(3), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(600):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
            )
    fingerprints = sorted(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "id bigint, fingerprint bigint"
    )
    edges = values(find_spanning_edges(fingerprints_df, distance, capacity), "a", "b")
    expected = [(a, b) for a, b in close_pairs(fingerprints, distance) if a < b]
    assert sorted(find_components(edges)) == sorted(find_components(expected))


@pytest.mark.parametrize(
    ("distance", "capacity"), [(2, 1000), (3, 1000), (4, 1000), (3, 2)]
)
def test_finds_isolated_pairs_regardless_of_which_bits_differ(
    spark, distance, capacity
):
    rng, fingerprints = random.Random(distance), []
    for _ in range(1500):
        fingerprint = rng.getrandbits(64)
        fingerprints += [
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "id bigint, fingerprint bigint"
    )
    edges = values(find_spanning_edges(fingerprints_df, distance, capacity), "a", "b")
    assert edges == [(i + 1, i) for i in range(0, len(fingerprints), 2)]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(4)
    text = random_text(rng, 3000)
    unrelated_text = random_text(rng, 40)
    rows = make_documents(
        [unrelated_text, text.upper(), f"{text} tail", "", None, *[text] * 300]
    )
    docs_df = make_corpus_df(
        spark, [*rows, rows[0], {"text": text}, {"text": "alone and nameless"}]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [None, 0, 1, 3]
