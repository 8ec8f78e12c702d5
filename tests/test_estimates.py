"""Test approximate aggregates against exact counts, and frequent itemsets against brute force."""

from collections import Counter, defaultdict
from pathlib import Path

from starchart.analytics import allergens
from starchart.analytics import jobs as analytics
from starchart.cross_check import load_sql_statement
from starchart.quality import jobs as quality
from starchart.sources.store import TableStore
from starchart.sources.tables import Star
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    sql_table,
    read_table_rows,
    values,
)


def joined_facts(folder: str) -> list[dict]:
    return sql_table(folder, load_sql_statement("joined_facts")).to_pylist()


def test_patients_per_allergen(spark, folder):
    patient_ids_by_group = defaultdict(list)
    for fact in joined_facts(folder):
        if (
            fact["patient_id"] not in (None, "UNKNOWN")
            and fact["allergen_code"] is not None
        ):
            member_by_level = dict(
                allergen=fact["allergen_code"], category=fact["category"], all="all"
            )
            for group_key in member_by_level.items():
                patient_ids_by_group[group_key].append(fact["patient_id"])
    actual = collect_rows(analytics.approx_patients_per_allergen(spark, folder))

    assert sorted((row["level"], row["member"]) for row in actual) == sorted(
        patient_ids_by_group
    )
    for row in actual:
        ids = patient_ids_by_group[row["level"], row["member"]]
        assert row["facts"] == len(ids)
        assert abs(row["patients_estimate"] - len(set(ids))) <= max(
            2, 0.05 * len(set(ids))
        )


def test_age_quantiles(spark, folder):
    ages_by_category = defaultdict(list)
    for fact in joined_facts(folder):
        if fact["category"] and fact["birth_date"] and fact["recorded_date"]:
            if (age := (fact["recorded_date"].date() - fact["birth_date"]).days) >= 0:
                ages_by_category[fact["category"]].append(age)
    actual = collect_rows(analytics.approx_age_quantiles(spark, folder))

    assert len(actual) == 6 * len(ages_by_category)
    for row in actual:
        ages, quantile = ages_by_category[row["category"]], row["percentile"] / 100
        assert row["facts"] == len(ages) and row["age_days"] in ages
        assert (
            sum(age < row["age_days"] for age in ages)
            <= (quantile + 0.005) * len(ages) + 1
        )
        assert (
            sum(age <= row["age_days"] for age in ages)
            >= (quantile - 0.005) * len(ages) - 1
        )


def test_hot_patients(spark, folder):
    counts = Counter(
        row["patient_id"] for row in read_table_rows(folder, "stg_allergy")
    )
    del counts[None]
    expected = [
        {
            "patient_id": patient_id,
            "records_estimate": count,
            "total_records": counts.total(),
        }
        for patient_id, count in counts.items()
        if count >= 0.002 * counts.total()
    ]
    assert_same_rows(quality.approx_hot_patients(spark, folder), expected)


def test_staging_profile(spark, folder):
    profile = collect_rows(quality.approx_staging_profile(spark, folder))
    assert len(profile) == 26
    for row in profile:
        column_values = [
            record[row["column_name"]]
            for record in read_table_rows(folder, row["table_name"])
        ]
        distinct_count = len(set(column_values) - {None})
        assert (row["row_count"], row["null_count"]) == (
            len(column_values),
            column_values.count(None),
        )
        assert abs(row["distinct_estimate"] - distinct_count) <= 0.03 * distinct_count


def test_frequent_itemsets(spark, folder):
    patients_by_code = defaultdict(set)
    for row in sql_table(folder, load_sql_statement("patient_allergens")).to_pylist():
        patients_by_code[row["allergen_code"]].add(row["patient_id"])
    all_patients = set().union(*patients_by_code.values())

    def extend_itemset(itemset, patients):
        for code in patients_by_code:
            supporting_patients = patients & patients_by_code[code]
            if all(code > item for item in itemset) and len(supporting_patients) >= max(
                3, len(all_patients) / 500
            ):
                yield {
                    "allergen_codes": "|".join([*itemset, code]),
                    "set_size": len(itemset) + 1,
                    "patients": len(supporting_patients),
                    "support": len(supporting_patients) / len(all_patients),
                }
                yield from extend_itemset([*itemset, code], supporting_patients)

    assert_same_rows(
        analytics.frequent_allergen_sets(spark, folder),
        list(extend_itemset([], all_patients)),
    )


def test_frequent_itemsets_handle_patient_with_every_allergen(spark):
    num_codes = 3000
    patients_df = spark.range(2 * num_codes + 1).selectExpr(
        "id patient_key", "string(id) patient_id"
    )
    allergens_df = spark.range(num_codes).selectExpr(
        "id AS allergen_key", "string(id) AS allergen_code"
    )
    facts_df = spark.range(3 * num_codes).selectExpr(
        f"least(id, {2 * num_codes}) AS patient_key",
        f"id % {num_codes} AS allergen_key",
    )
    itemsets_df = allergens.find_frequent_itemsets(
        Star(patients_df, allergens_df, None, None, facts_df), one_in=10_000
    )
    assert values(itemsets_df, "set_size", "patients") == [(1, 3)] * num_codes


def test_mart_is_partitioned_by_year_and_overwritten_on_rerun(spark, awkward, tmp_path):
    for _ in range(2):
        analytics.allergy_event_mart(spark, awkward, str(tmp_path))
    mart_df = TableStore(spark, str(tmp_path)).read("allergy_event_mart")

    assert mart_df.count() == len(read_table_rows(awkward, "fact_allergy_event"))
    assert "recorded_year=1969" in {
        Path(path).parent.name for path in mart_df.inputFiles()
    }
