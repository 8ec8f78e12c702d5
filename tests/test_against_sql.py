"""Check that each job with a reference SQL query returns the same rows on every test dataset."""

import re
from datetime import date

import pytest

from starchart.catalog import JOBS
from starchart.cross_check import load_sql_statement, find_sql_files
from tests.support.tables import assert_same_rows, sql_table


@pytest.mark.parametrize("name", sorted(JOBS.keys() & find_sql_files().keys()))
def test_job_matches_reference_sql(spark, folder, name, capsys):
    result_df = JOBS[name](spark, folder)
    assert_same_rows(result_df, sql_table(folder, load_sql_statement(name)))

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


def test_quarantine_contains_rejected_lines_with_unique_ids(spark, folder):
    rejects_df = JOBS["stage_rejects"](spark, folder)
    assert_same_rows(
        rejects_df.drop("reject_id"),
        sql_table(folder, load_sql_statement("rejected_lines")),
    )
    assert (
        rejects_df.select("reject_id").dropna().distinct().count() == rejects_df.count()
    )


def test_patient_census_supports_multi_decade_range(spark, awkward):
    query = load_sql_statement("patient_census_by_month").replace(
        "2022-01-01", "1999-11-01"
    )
    census_df = JOBS["patient_census_by_month"](spark, awkward, first=date(1999, 11, 1))
    assert_same_rows(census_df, sql_table(awkward, query))
