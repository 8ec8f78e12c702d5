"""Test the block matrix nearest-neighbour join against brute-force pairwise distances."""

import math

import numpy as np
import pytest

from starchart.llm.neighbours import find_nearest_neighbours
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns
from tests.support.tables import read_table_rows, values


def assert_full_recall(
    spark, rows: list[tuple], every: int, kind="float", **options
) -> None:
    vectors_df = spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")
    vectors_df = with_clashing_columns(vectors_df)
    actual_df = find_nearest_neighbours(
        vectors_df.filter(f"vec_id % {every} = 0"), vectors_df, **options
    )
    dtype = {"float": np.float32, "double": np.float64}[kind]
    assert values(actual_df, *actual_df.columns) == brute_force.neighbours(
        rows, every, dtype
    )


@pytest.mark.parametrize("block_values", [1 << 18, 1000])
def test_full_recall_for_any_block_size(spark, sample, block_values):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample, "embeddings")
    ]
    assert_full_recall(spark, rows, every=10, block_values=block_values)


@pytest.mark.parametrize("panel_blocks", [2, 32])
def test_panels_cover_each_tile_once_and_preserve_double_precision(spark, panel_blocks):
    rng = np.random.default_rng(9)
    vectors = [
        (1 + 1e-9 * rng.integers(4, size=3 + i % 2)).tolist() for i in range(300)
    ]
    options = {"block_values": 100, "panel_blocks": panel_blocks}
    assert_full_recall(
        spark, list(enumerate(vectors)), every=3, kind="double", **options
    )


def test_handles_differences_below_quantisation_step_and_many_ties(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=8)
    nearby_vectors = centre + 1e-6 * rng.normal(size=(100, 8))
    scaled_vectors = rng.normal(size=(100, 8)) * 10.0 ** rng.integers(
        -30, 30, size=(100, 1)
    )
    vectors = rng.permutation(
        [*nearby_vectors, *scaled_vectors, *[centre] * 100]
    ).tolist()
    assert_full_recall(spark, list(enumerate(vectors)), every=5, block_values=1200)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [1.0, 2.0, 3.0],
        [3e38, -3e38],
    ]
    rows = list(enumerate(invalid_vectors + valid_vectors))
    assert_full_recall(spark, [*rows, rows[7], (None, [1.0, 1.0])], every=1)


def test_empty_input_returns_no_neighbours(spark):
    assert_full_recall(spark, [], every=1)
