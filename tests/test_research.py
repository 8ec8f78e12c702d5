"""Tests for the research extract, checked against a plain-Python grouping of the patients."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starchart.analytics import jobs, research
from starchart.sources.store import TableStore
from tests.support.brute_force import ReferenceWarehouse, get_current_patients
from tests.support.tables import values

CLINICAL_COLUMNS = [
    "allergen_code",
    "category",
    "reaction_code",
    "severity",
    "criticality",
]


@pytest.mark.parametrize("least", [2, 5])
def test_each_released_patient_is_one_subject_in_a_k_anonymous_group(
    spark, folder, tmp_path, least
):
    events = defaultdict(list)
    for fact in ReferenceWarehouse(folder).readable(
        ["patient_id", *CLINICAL_COLUMNS, "recorded_date"]
    ):
        patient_id, *clinical_values, recorded_date = fact.values()
        events[patient_id].append(
            (*clinical_values, recorded_date and recorded_date.year)
        )
    groups = {}
    for patient in (
        row for row in get_current_patients(folder) if row["patient_id"] in events
    ):
        decade = patient["birth_date"] and patient["birth_date"].year // 10 * 10
        groups[patient["patient_id"]] = (
            patient["gender"],
            decade,
            patient["state"],
            False,
        )
    group_sizes = Counter(groups.values())
    groups |= {
        pid: (*group[:2], None, True)
        for pid, group in groups.items()
        if group_sizes[group] < least
    }
    group_sizes = Counter(groups.values())
    withheld_ids = {pid for pid, group in groups.items() if group_sizes[group] < least}
    expected = [
        [repr(groups[pid] + e) for e in events[pid]]
        for pid in groups.keys() - withheld_ids
    ]

    actual = defaultdict(list)
    for subject, *fields in jobs.research_extract(
        spark, folder, str(tmp_path), least
    ).collect():
        actual[subject].append(repr(tuple(fields)))
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    report = values(
        TableStore(spark, str(tmp_path)).read(research.WITHHELD_TABLE),
        "patients",
        "facts",
    )
    assert report == [
        (len(withheld_ids), sum(len(events[pid]) for pid in withheld_ids))
    ]


def test_subject_ids_match_only_with_the_same_secret(spark, sample):
    def get_subject_ids(secret):
        return set(
            values(jobs.research_extract(spark, sample, secret=secret), "subject")
        )

    # This is a dummy secret used only for testing.
    assert get_subject_ids("made up") == get_subject_ids("made up") != set()
    assert get_subject_ids(None).isdisjoint(get_subject_ids(None))


def test_extract_violating_k_anonymity_is_not_published(
    spark, sample, tmp_path, monkeypatch
):
    release_all_columns = {"state_hidden": F.lit(False), "is_released": F.lit(True)}
    monkeypatch.setattr(
        research, "_generalise", lambda df, _: df.withColumns(release_all_columns)
    )
    with pytest.raises(RuntimeError, match="fewer than 5"):
        jobs.research_extract(spark, sample, str(tmp_path))
    assert research.EXTRACT_TABLE not in TableStore(spark, str(tmp_path))
