"""Test source mixing: targets, repetition limits, and consistency of the three output views."""

import random
from collections import Counter

import numpy as np
import pytest

from starchart.llm.jobs import build_production_mix
from starchart.llm.mixing import mix_sources, permute
from tests.llm.support import make_corpus_df, normalize_rows, split_on_whitespace
from tests.support.tables import values


def expected_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * source_sizes.total()
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def test_sources_meet_targets_using_each_document_at_most_twice(spark, documents):
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in documents:
        source_sizes[row.get("source")] += len(split_on_whitespace(row.get("text")))
    targets = expected_targets(source_sizes)

    docs_df = make_corpus_df(spark, documents)
    mix = build_production_mix(docs_df)
    usage = mix.usage().collect()
    assert normalize_rows((row.doc_id, row.size) for row in usage) == normalize_rows(
        (row.get("doc_id"), len(split_on_whitespace(row.get("text"))))
        for row in documents
    )
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.501)

    output_counts = Counter()
    mixed_df = mix.documents("n_chars")
    assert mixed_df.dtypes == docs_df.dtypes
    for row in mixed_df.collect():
        assert row.n_chars in (None, len(row.text))
        output_counts[row.source] += len(split_on_whitespace(row.text))
    assert output_counts == +sampled_counts


@pytest.fixture(scope="module")
def traceable() -> list[dict]:
    """Return documents whose words encode their document ID and position, skewed to one source."""
    rng = random.Random(9)
    return [
        {
            "doc_id": doc_id,
            "text": "\n".join(
                f"{doc_id}:{position}" for position in range(rng.randrange(60))
            ),
            "source": rng.choice("aaaabcd"),
        }
        for doc_id in range(300)
    ]


def make_small_mix(spark, docs_df, seed: int):
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 9)], "source string, weight int"
    )
    return mix_sources(
        docs_df, weights_df, volume=0.7, block_tokens=16, shard_blocks=8, seed=seed
    )


def test_blocks_are_full_and_contain_exactly_the_sampled_words(spark, traceable):
    mix = make_small_mix(spark, make_corpus_df(spark, traceable), seed=1)
    blocks = mix.blocks().collect()
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.tokens) != 16
    )
    assert max(partial_block_counts.values()) <= 2 and {
        block.source for block in blocks
    } == set("abc")
    sources_per_shard = Counter(
        shard for shard, _ in {(b.shard, b.source) for b in blocks}
    )
    assert np.mean(list(sources_per_shard.values())) > 2.5

    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert max(word_counts.values()) == 2
    assert word_counts == Counter(" ".join(values(mix.documents(), "text")).split())
    counts_by_doc_id = Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )
    assert counts_by_doc_id == +Counter(dict(values(mix.usage(), "doc_id", "taken")))


def test_mix_depends_on_seed_but_not_partitioning(spark, traceable):
    def collect_usage(rows, num_partitions, seed):
        docs_df = make_corpus_df(spark, rows).repartition(num_partitions)
        return values(make_small_mix(spark, docs_df, seed).usage(), "doc_id", "taken")

    baseline = collect_usage(traceable, 1, seed=1)
    assert (
        collect_usage(traceable[::-1], 5, seed=1)
        == baseline
        != collect_usage(traceable, 1, seed=2)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_each_index_once(size):
    shuffled = permute(
        np.arange(size), np.full(size, size), np.full(size, 11, np.uint64)
    )
    assert sorted(shuffled) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(shuffled, np.arange(size))[0, 1]) < 0.1
