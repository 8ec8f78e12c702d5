"""Tests for the generic operators, checked against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starchart.operators.as_of import as_of_join
from starchart.operators.components import connected_components
from starchart.operators.edit_distance import find_similar_records
from starchart.operators.numbering import interleaved_id, number_in_order
from starchart.operators.pairing import TILE_SIZE, find_cooccurring_pairs
from starchart.operators.running import with_previous_value
from starchart.sources.tables import create_report_df
from tests.support.brute_force import find_components, edit_distance
from tests.support.settings import session_settings
from tests.support.tables import values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("within", [[], ["team"]])
def test_number_in_order_matches_row_number(spark, within):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) team", "hash(id) score", "id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = number_in_order(df, "number", ["score", "id"], within)
    partition_clause = "PARTITION BY team" if within else ""
    expected_df = df.selectExpr(
        "id", f"row_number() OVER ({partition_clause} ORDER BY score, id) number"
    )
    assert values(numbered_df, "id", "number") == values(expected_df, "id", "number")


def test_interleaved_ids_are_unique_compact_and_independent_of_partitioning(spark):
    def compute_id_stats(num_partitions):
        df = spark.range(1_000_000, numPartitions=num_partitions)
        numbered_df = df.withColumn("number", interleaved_id(["id"]))
        return numbered_df.selectExpr(
            "count(DISTINCT number)",
            "min(number)",
            "max(number)",
            "bit_xor(xxhash64(id, number))",
        ).first()

    distinct_count, min_id, max_id, _ = compute_id_stats(3)
    assert distinct_count == 1_000_000 and min_id >= 1 and max_id < 3_000_000
    assert compute_id_stats(3) == compute_id_stats(11)


def test_with_previous_value_works_within_and_across_days(spark):
    rng = random.Random(3)
    rows = sorted(
        (
            rng.choice("aab"),
            datetime(2024, 1, 1) + timedelta(hours=rng.randrange(900)),
            number,
        )
        for number in range(300)
    )
    events_df = create_report_df(
        spark, rows, "member string, time timestamp_ntz, number bigint"
    )
    result_df = with_previous_value(
        events_df, "member", "time", F.col("number"), [F.col("number")]
    )
    expected = [
        (row[2], prev_row[2] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *rows], rows)
    ]
    assert values(result_df, "number", "previous") == sorted(expected)


@pytest.mark.parametrize(
    ("max_edits", "bucket_limit"), [(2, 64), (2, 2), (1, 3), (3, 64)]
)
def test_find_similar_records_returns_exactly_the_pairs_within_max_edits(
    spark, max_edits, bucket_limit
):
    rng = random.Random(5)
    alphabet = "ab\N{GRINNING FACE}"
    texts = [
        rng.choice(["", "", "maria "])
        + "".join(rng.choices(alphabet, k=rng.randrange(7)))
        for _ in range(200)
    ]
    records = [
        (n, n % 2, text) for n, text in enumerate(texts + ["aba"] * 3 * TILE_SIZE)
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in itertools.combinations(records, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= max_edits
    ]
    df = create_report_df(spark, records, "number bigint, parity bigint, name string")
    result_df = find_similar_records(
        df, "number", ["parity"], "name", max_edits, bucket_limit
    )
    assert values(result_df, "id_a", "id_b", "distance") == expected


@pytest.mark.parametrize("wide_holders", [0, 1, 3])
def test_cooccurrence_counts_are_exact_with_large_baskets(spark, wide_holders):
    rng = random.Random(7)
    items = range(4 * TILE_SIZE)
    sizes = [2 * TILE_SIZE + 9] * wide_holders + [TILE_SIZE]
    sizes += [rng.randrange(9) for _ in range(150)]
    baskets = [sorted(rng.sample(items, size)) for size in sizes]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]

    df = create_report_df(spark, owner_items, "owner bigint, code bigint")
    result_df = find_cooccurring_pairs(df, "owner", "code")
    expected = sorted((*pair, count) for pair, count in counts.items() if count > 1)
    assert values(result_df, "item_a", "item_b", "holders") == expected


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(11)
    edges = [
        *((node, node + 1) for node in range(1500)),
        *((2000, node) for node in range(2001, 3000)),
        *(tuple(rng.sample(range(4000, 4400), 2)) for _ in range(200)),
    ]
    result_df = connected_components(
        create_report_df(spark, edges + edges[:5], "a bigint, b bigint")
    )
    components_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in components_df.collect()) == find_components(
        edges
    )


def test_as_of_join_picks_latest_start_among_overlapping_versions(spark):
    rng = random.Random(22)

    def random_timestamp(unit):
        return datetime(1969, 12, 31) + rng.randrange(40) * unit

    versions, events = [], []
    for member, unit in enumerate(
        [timedelta(microseconds=1), timedelta(hours=1), timedelta(9999)]
    ):
        for key in range(25):
            end = random_timestamp(unit) if key or member else None
            versions.append((member, (key,), random_timestamp(unit), end))
        events += [
            (member, number, random_timestamp(unit) if number else None)
            for number in range(100)
        ]

    def get_expected_key(member, time):
        valid_versions = [
            (start, key)
            for version_member, (key,), start, end in versions
            if version_member == member
            and time
            and start <= time
            and (end is None or time < end)
        ]
        return max(valid_versions, default=(None, None))[1]

    validity_schema = "effective_from timestamp_ntz, effective_to timestamp_ntz"
    result_df = as_of_join(
        spark.createDataFrame(events, "member int, number int, time timestamp_ntz"),
        spark.createDataFrame(
            versions, f"member int, version struct<key: int>, {validity_schema}"
        ),
        "member",
        "time",
        "number",
    )
    expected = [
        (member, number, get_expected_key(member, time))
        for member, number, time in events
    ]
    assert values(result_df, "member", "number", "version.key") == expected
