"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starchart.catalog import JOBS
from starchart.feeds import screening
from starchart.feeds.resources import ALLERGIES
from starchart.operators.as_of import as_of_join
from starchart.operators.bloom import (
    bloom_semi_join,
    attach_few,
    bloom_anti_join,
    filter_maybe_present,
)
from starchart.operators.grouping import attach, flag_duplicates
from starchart.operators.pairing import tiled_join, with_group_size
from starchart.operators.running import with_previous_value
from starchart.scratch import materialize
from starchart.sources.tables import read_table
from tests.support.settings import session_settings
from tests.support.tables import values

# Lower the thresholds so that Spark treats small test data as large.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which one hot key accounts for a third of the rows."""
    with session_settings(spark, LARGE_SCALE_CONF):
        df = spark.range(120_000, numPartitions=16)
        yield df.selectExpr(
            "if(id % 3 = 0, 0, id DIV 6) AS key", "id", "md5(string(id)) AS text"
        )


def test_attach_splits_hot_key_when_joining_aggregate_back(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key")) > 0.3
    assert largest_task_share(attach(skewed, counts_df, ["key"])) < 0.1


def test_flag_duplicates_distributes_hot_key_without_aqe_skew_join(spark, skewed):
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert (
            largest_task_share(flag_duplicates(skewed, "is_repeat", ["key"], ["id"]))
            < 0.1
        )


def test_tiled_join_distributes_large_group_across_tasks(skewed):
    members_df = with_group_size(
        skewed.filter("key = 0 AND id < 3000").select("key", "id"), ["key"]
    )
    pairs_df = tiled_join(
        members_df, members_df.withColumnRenamed("id", "other"), ["key"], "id"
    )
    assert largest_task_share(pairs_df) < 0.25


def test_as_of_join_distributes_long_overlapping_history_across_tasks(spark, skewed):
    def timestamp_sql(offset_seconds: str) -> str:
        return (
            f"TIMESTAMP_NTZ '2025-03-09' + make_dt_interval(0, 0, 0, {offset_seconds})"
        )

    # Every tenth version is valid for 25 seconds; the rest for one second, followed by a gap.
    df = spark.range(100_000).withColumn("patient", F.lit("hot"))
    versions_df = df.selectExpr(
        "patient",
        "struct(id) AS version",
        f"{timestamp_sql('3 * id')} AS effective_from",
        f"{timestamp_sql('3 * id + if(id % 10 = 0, 25, 1)')} AS effective_to",
    )
    events_df = df.selectExpr(
        "*", f"{timestamp_sql('3 * id + if(id % 7 = 0, 1, 0)')} AS time"
    )
    result_df = as_of_join(events_df, versions_df, "patient", "time", "id")
    expected_expr = (
        "CASE WHEN id % 7 > 0 THEN id WHEN id % 10 < 8 THEN id - id % 10 END"
    )
    assert result_df.filter(f"version.id <=> {expected_expr}").count() == 100_000
    assert largest_task_share(result_df) < 0.1


def test_with_previous_value_distributes_single_day_of_hot_key_across_tasks(
    spark, skewed
):
    time_expr = (
        "TIMESTAMP_NTZ '2025-03-09' + make_dt_interval(0, 0, 0, id DIV 2) AS time"
    )
    df = spark.range(100_000).selectExpr("'hot' AS member", "id", time_expr)
    result_df = with_previous_value(df, "member", "time", F.col("id"), ["id"])
    assert result_df.filter("previous <=> nullif(id - 1, -1)").count() == 100_000
    assert largest_task_share(result_df) < 0.1


def count_unfiltered_shuffles(df, column_pattern: str) -> int:
    """Count the scans that shuffle a matching column without a prior Bloom or verdict filter."""

    def count_scans(node, is_shuffled: bool) -> int:
        name = node.nodeName()
        description = node.simpleString(100)
        if "_bits" in description or (
            name == "Filter" and "invalid_json" in description
        ):
            return 0
        children = [node.children().apply(i) for i in range(node.children().size())]
        sources = [
            child
            for child in children
            if re.search(column_pattern, child.output().toString())
        ]
        child_counts = (
            count_scans(child, is_shuffled or name == "Exchange") for child in sources
        )
        return sum(child_counts) if sources else int(is_shuffled)

    return count_scans(df._jdf.queryExecution().executedPlan().initialPlan(), False)


def test_bloom_joins_avoid_shuffling_unmatched_rows(spark, skewed):
    keys_df = spark.range(1, 3000, 3).toDF("key")
    expected_df = skewed.join(keys_df, "key", "left_semi")
    matched_df = bloom_semi_join(skewed, keys_df)
    unmatched_df = bloom_anti_join(skewed, keys_df)
    assert [
        count_unfiltered_shuffles(df, "text")
        for df in (expected_df, matched_df, unmatched_df)
    ] == [1, 0, 0]
    assert values(matched_df, "id") == values(expected_df, "id")
    assert values(matched_df.union(unmatched_df), "id") == list(range(120_000))
    assert filter_maybe_present(skewed, keys_df).count() < 1.01 * expected_df.count()


def test_attach_few_avoids_shuffling_unmatched_rows(spark, skewed):
    input_df = skewed.withColumn("key", F.nullif("key", F.lit(5)))
    groups_df = spark.range(0, 3000, 5).selectExpr(
        "nullif(id, 5) AS key", "-id AS mark"
    )
    expected_df, result_df = (
        join_fn(input_df, groups_df, ["key"]) for join_fn in (attach, attach_few)
    )
    assert [
        count_unfiltered_shuffles(df, "text") for df in (expected_df, result_df)
    ] == [1, 0]
    assert values(result_df, "id", "mark") == values(expected_df, "id", "mark")


@pytest.mark.parametrize("keeps_text", [False, True])
def test_raw_text_is_shuffled_only_for_rejected_lines(
    spark, sample, skewed, keeps_text
):
    lines_df = read_table(spark, sample, ALLERGIES.lines)
    parsed_df = screening.parse_lines(lines_df, ALLERGIES.reading())
    parsed_df = materialize(
        parsed_df if keeps_text else screening.drop_valid_line_text(parsed_df)
    )
    duplicates_df = screening.find_duplicate_origins(parsed_df)
    rejected_df = screening.rejected_lines(
        parsed_df, ALLERGIES, duplicates_df, None if keeps_text else lines_df
    )
    assert (
        count_unfiltered_shuffles(
            screening.quarantine([rejected_df]), "raw_line|line_text"
        )
        == 0
    )


def test_filtering_validated_lines_does_not_reparse_json(spark, sample, capsys):
    def count_from_json_calls(df):
        return len(
            re.findall(r"from_json\(StructField\(items", get_query_plan(df, capsys))
        )

    validated_df = screening.validate_lines(
        screening.read_feed(spark, sample, ALLERGIES), ALLERGIES
    )
    staged_df = screening.get_staged_rows(
        screening.flatten(validated_df, ALLERGIES), ALLERGIES
    )
    assert count_from_json_calls(staged_df) == count_from_json_calls(validated_df) == 1


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample, capsys):
    plan = get_query_plan(JOBS["monthly_allergy_trend"](spark, sample), capsys)
    assert "ReadSchema: struct<allergen_key:bigint,recorded_date:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(recorded_date)]" in plan
