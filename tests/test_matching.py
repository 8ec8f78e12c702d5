"""Test record linkage. All patient data in these tests is synthetic."""

import itertools
import random
import re
from collections import defaultdict
from datetime import date, timedelta
from operator import itemgetter

import pytest

from starchart.matching import jobs, model
from starchart.schema import DIM_PATIENT
from starchart.sources.store import TableStore
from tests.support.brute_force import (
    PATIENT_COLUMNS,
    ReferenceWarehouse,
    find_components,
    get_current_patients,
    edit_distance,
)
from tests.support.tables import assert_same_rows, make_dataframe, collect_rows, values


def pairs_with_same_birth_date(patients: list[dict]):
    for a, b in itertools.combinations(patients, 2):
        if a["birth_date"] and a["birth_date"] == b["birth_date"]:
            yield a, b


def test_similar_patients(spark, folder):
    expected = [
        (a["patient_id"], b["patient_id"], a["birth_date"], distance)
        for a, b in pairs_with_same_birth_date(get_current_patients(folder))
        if None not in (a["full_name"], b["full_name"])
        and (distance := edit_distance(a["full_name"].lower(), b["full_name"].lower()))
        <= 2
    ]
    actual_df = jobs.similar_patients(spark, folder)
    assert values(actual_df, *actual_df.columns) == expected


def test_identity_clusters(spark, folder):
    def get_match_keys(patient):
        name = patient["full_name"]
        phone = re.sub("[^0-9]", "", patient["phone"] or "")
        keys = {("name", name and name.lower()), ("phone", phone or None)}
        return {key for key in keys if key[1] is not None}

    patients = get_current_patients(folder)
    links = [
        (a, b)
        for a, b in pairs_with_same_birth_date(patients)
        if get_match_keys(a) & get_match_keys(b)
    ]
    edges = [
        (a["patient_id"], b["patient_id"])
        for a, b in [*links, *zip(patients, patients)]
    ]
    expected = [
        (node, component[0], len(component))
        for component in find_components(edges)
        for node in component
    ]
    actual_df = jobs.patient_identity_clusters(spark, folder)
    assert values(actual_df, *actual_df.columns) == sorted(expected)


@pytest.fixture(scope="module")
def registry() -> list[dict]:
    """Generate patient versions with shared households, placeholder values and duplicates.

    Each patient ID is prefixed with its ground-truth entity ID.
    """
    rng, versions = random.Random(13), []

    def random_word():
        return "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(5, 8)))

    def random_contact():
        street = f"{rng.randrange(99)} {random_word()}"
        return {"address_line": street, "phone": str(rng.getrandbits(40))}

    for entity_id in range(900):
        if entity_id % 3 == 0:
            family_name = random_word()
            household = random_contact()
        birth_date = date(1940, 1, 1) + timedelta(rng.randrange(25_000))
        patient = {
            "full_name": f"{random_word()} {family_name}",
            "birth_date": birth_date,
            **household,
        }
        if entity_id % 10 == 1:
            patient |= {"birth_date": date(1900, 1, 1), "phone": "000-000"}
        versions.append(patient | {"patient_id": f"{entity_id}/first"})
        if entity_id % 5 == 0:
            name = patient["full_name"]
            name_variant = {
                "full_name": rng.choice([name.upper(), name[1:], f"{name}x"])
            }
            duplicate = (
                patient
                | name_variant
                | rng.choice([{}, random_contact(), {"birth_date": None}])
            )
            # The duplicate then changes address and phone, so only its history has the shared values.
            duplicate |= {"patient_id": f"{entity_id}/second"}
            versions += [duplicate, duplicate | random_contact()]
    return versions


def test_match_model_links_duplicates_but_not_households_or_placeholders(
    spark, registry
):
    scores = collect_rows(
        model.match_probabilities(make_dataframe(spark, DIM_PATIENT, registry))
    )
    predicted_matches = [
        (row["patient_a"].split("/")[0], row["patient_b"].split("/")[0])
        for row in scores
        if row["p_match"] > 0.5
    ]
    true_positives = sum(a == b for a, b in predicted_matches)
    assert (
        true_positives >= 0.97 * len(predicted_matches) and true_positives >= 0.97 * 180
    )


def test_large_duplicate_block_is_linked_without_all_pairs_comparison(spark, registry):
    duplicates = [registry[3] | {"patient_id": f"copy/{i}"} for i in range(500)]
    scores = collect_rows(
        model.match_probabilities(
            make_dataframe(spark, DIM_PATIENT, registry + duplicates)
        )
    )
    candidates_by_patient = defaultdict(set)
    for row in scores:
        candidates_by_patient[row["patient_b"]].add(row["patient_a"])
    assert all(
        len(candidates_by_patient[duplicate["patient_id"]]) == 1
        for duplicate in duplicates
    )


def test_block_members_are_paired_with_min_id_at_any_block_size(spark):
    rng = random.Random(14)
    versions = []
    expected = []
    for size, has_same_name in itertools.product((2, 16, 17, 500), (False, True)):
        block_id = f"{size}-{has_same_name}"
        contact = {"address_line": block_id, "phone": f"{size}0{has_same_name:d}"}
        for member in range(size):
            name = block_id if has_same_name else rng.randbytes(8).hex()
            versions.append(
                {"patient_id": f"{block_id}/{member:03d}", "full_name": name, **contact}
            )
        expected += [
            (f"{block_id}/000", f"{block_id}/{member:03d}") for member in range(1, size)
        ]
    scores_df = model.match_probabilities(make_dataframe(spark, DIM_PATIENT, versions))
    assert values(scores_df, "patient_a", "patient_b") == sorted(expected)


def test_names_are_compared_across_all_versions(spark):
    contact = {"address_line": "1 Mill Row", "phone": "555"}
    versions = [
        {"patient_id": "a", "full_name": "Ada Quill"},
        {"patient_id": "a", "full_name": "Zed Moor", **contact},
        {"patient_id": "b", "full_name": "Ada Quil"},
        {"patient_id": "b", "full_name": "Yvonne Fenwick", **contact},
    ]
    scores_df = model.match_probabilities(make_dataframe(spark, DIM_PATIENT, versions))
    assert values(scores_df, "name_agreement") == ["typo"]


def test_reused_id_is_compared_with_every_matching_patient(spark, registry):
    reused_id_versions = [version | {"patient_id": "reused"} for version in registry]
    reused_id_versions += [
        {"patient_id": "reused", "full_name": f"walk in {n}"} for n in range(20_000)
    ]
    scores_df = model.match_probabilities(
        make_dataframe(spark, DIM_PATIENT, registry + reused_id_versions)
    )
    candidates = values(
        scores_df.filter("patient_b = 'reused'"), "patient_a", "name_agreement"
    )
    assert candidates == sorted(
        {(version["patient_id"], "equal") for version in registry}
    )


def test_match_scores_are_probabilities_of_distinct_ordered_pairs(spark, folder):
    scores = values(
        jobs.patient_match_model(spark, folder), "patient_a", "patient_b", "p_match"
    )
    assert len({(a, b) for a, b, _ in scores}) == len(scores)
    assert all(a < b and "UNKNOWN" not in (a, b) and 0 <= p <= 1 for a, b, p in scores)


def test_master_records(spark, folder, tmp_path):
    actual_df = jobs.patient_master_record(spark, folder, str(tmp_path))
    membership_df = TableStore(spark, str(tmp_path)).read("master_members")
    master_id_by_patient = dict(values(membership_df, "patient_id", "master_id"))
    clusters_df = jobs.patient_identity_clusters(spark, folder)
    assert master_id_by_patient == dict(values(clusters_df, "patient_id", "cluster_id"))

    codes_by_patient = defaultdict(list)
    members_by_master = defaultdict(list)
    for fact in ReferenceWarehouse(folder).readable(["patient_id", "allergen_code"]):
        codes_by_patient[fact["patient_id"]].append(fact["allergen_code"])
    for patient in sorted(
        get_current_patients(folder), key=itemgetter("effective_from", "patient_key")
    ):
        members_by_master[master_id_by_patient[patient["patient_id"]]].append(patient)

    expected = []
    address_columns = ["address_line", "city", "state", "postal_code", "country"]
    for master_id, members in members_by_master.items():
        record = dict.fromkeys(PATIENT_COLUMNS) | {"gender": "unknown"}
        for patient in members:
            update_columns = {
                name for name in PATIENT_COLUMNS if patient[name] is not None
            }
            update_columns -= {"gender"} if patient["gender"] == "unknown" else set()
            update_columns |= (
                set(address_columns)
                if update_columns.intersection(address_columns)
                else set()
            )
            record |= {name: patient[name] for name in update_columns}
        member_codes = [codes_by_patient[patient["patient_id"]] for patient in members]
        allergen_sets = [set(codes) - {"UNKNOWN", None} for codes in member_codes]
        counts = {
            "members": len(members),
            "allergies": sum(map(len, member_codes)),
            "allergens": len(set.union(*allergen_sets)),
            "split_allergens": len(
                set.union(*allergen_sets) - set.intersection(*allergen_sets)
            ),
        }
        expected.append({"master_id": master_id} | record | counts)
    assert_same_rows(actual_df, expected)
