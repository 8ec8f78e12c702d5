"""Evaluate the ML models on held-out rows."""

import os
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from starchart.cross_check import load_sql_statement
from starchart.learning import jobs
from starchart.learning.categories import propose_categories
from starchart.learning.classifier import predict_class_probabilities
from starchart.learning.criticality import held_out_quality, score_criticality
from starchart.schema import STG_ALLERGY
from starchart.sources.store import TableStore
from tests.support.tables import (
    make_dataframe,
    collect_rows,
    sql_table,
    read_table_rows,
    values,
)

LABELS = {"high": 1, "low": 0}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def is_held_out(row: dict) -> bool:
    return row["source_line"] is not None and row["source_line"] % 5 == 0


def label_of(row: dict) -> int | None:
    return LABELS.get((row["criticality"] or "").lower())


def split(folder: str, get_label) -> tuple[dict, list[dict]]:
    """Return training labels by allergen code (the None key holds all labels) and held-out rows."""
    labelled_rows = [
        row
        for row in read_table_rows(folder, "stg_allergy")
        if get_label(row) is not None
    ]
    labels_by_code = defaultdict(list)
    for row in labelled_rows:
        if not is_held_out(row):
            for code in {row["allergen_code"], None}:
                labels_by_code[code].append(get_label(row))
    return labels_by_code, list(filter(is_held_out, labelled_rows))


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    positive_scores, negative_scores = (
        np.array(scores)[np.array(labels) == label] for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_category_model_meets_per_code_mode_baseline(spark, realistic, tmp_path):
    proposals_df = jobs.category_imputation(spark, realistic, str(tmp_path))
    predicted = dict(values(proposals_df, "allergy_id", "predicted_category"))
    labels_by_code, held_out = split(realistic, lambda row: row["category"])
    mode_by_code = {
        code: Counter(sorted(labels)).most_common(1)[0][0]
        for code, labels in labels_by_code.items()
    }

    accuracy = fmean(
        predicted[row["allergy_id"]] == row["category"] for row in held_out
    )
    assert accuracy >= fmean(
        mode_by_code.get(row["allergen_code"], mode_by_code[None]) == row["category"]
        for row in held_out
    )
    (metrics,) = collect_rows(
        TableStore(spark, str(tmp_path)).read("category_proposals_quality")
    )
    assert metrics == {"held_out": len(held_out), "accuracy": pytest.approx(accuracy)}


def test_criticality_model_is_calibrated_and_meets_per_code_mean_baseline(
    spark, realistic, tmp_path
):
    scored_df = jobs.criticality_model(spark, realistic, str(tmp_path))
    p_high = dict(values(scored_df, "allergy_id", "p_high"))
    labels_by_code, held_out = split(realistic, label_of)
    mean_by_code = {
        code: fmean(train_labels) for code, train_labels in labels_by_code.items()
    }
    labels = list(map(label_of, held_out))
    scores = [p_high[row["allergy_id"]] for row in held_out]

    auc = area_under_roc(labels, scores)
    baseline = [
        mean_by_code.get(row["allergen_code"], mean_by_code[None]) for row in held_out
    ]
    assert auc >= area_under_roc(labels, baseline)
    assert fmean(scores) == pytest.approx(fmean(labels), abs=0.05)
    (metrics,) = collect_rows(
        TableStore(spark, str(tmp_path)).read("criticality_scores_quality")
    )
    assert metrics["area_under_roc"] == pytest.approx(auc)


@pytest.mark.parametrize(
    ("model", "prediction", "false_answer"),
    [
        (propose_categories, "predicted_category", {"category": "latex"}),
        (score_criticality, "p_high", {"criticality": "high"}),
    ],
)
def test_held_out_labels_do_not_leak_into_models(
    spark, awkward, model, prediction, false_answer
):
    def predict(rows):
        return dict(
            values(
                model(make_dataframe(spark, STG_ALLERGY, rows)),
                "allergy_id",
                prediction,
            )
        )

    rows = read_table_rows(awkward, "stg_allergy")
    relabelled_rows = [row | false_answer if is_held_out(row) else row for row in rows]
    assert predict(relabelled_rows) == pytest.approx(predict(rows), abs=1e-6)


@pytest.mark.parametrize(
    ("training", "category"), [([], None), (["food", "food"], "food")]
)
def test_models_handle_empty_or_minimal_training_data(spark, training, category):
    rows = [
        {"allergy_id": "known", "category": label, "criticality": "low"}
        for label in training
    ]
    staged_df = make_dataframe(spark, STG_ALLERGY, [*rows, {"allergy_id": "open"}])
    proposals = values(propose_categories(staged_df), "row_role", "predicted_category")
    assert proposals == [("impute", category)]
    assert 0 < values(score_criticality(staged_df), "p_high")[0] <= 0.5


def test_rare_token_determines_prediction_in_large_vocabulary(spark):
    common_df = spark.range(540).selectExpr(
        "transform(sequence(1, 1000), n -> string(id DIV 2 * 1000 + n)) AS tokens",
        "id % 2 AS label",
    )
    rare_df = spark.range(2).selectExpr("array('rare' || id) AS tokens", "id AS label")
    scored_df = predict_class_probabilities(
        common_df.union(rare_df), rare_df, classes=2
    )
    assert all(
        probabilities[label] > 0.6
        for label, probabilities in values(scored_df, "label", "probabilities")
    )


def test_auc_ranks_scores_without_rounding(spark):
    scores_df = spark.range(10).selectExpr(
        "'holdout' row_role", "id DIV 5 label", "id * 1e-9 p_high"
    )
    assert values(held_out_quality(scores_df), "area_under_roc") == [1]


def load_baskets(folder: str) -> dict[str, list[str]]:
    baskets = defaultdict(list)
    for row in sql_table(folder, load_sql_statement("patient_allergens")).to_pylist():
        baskets[row["patient_id"]].append(row["allergen_code"])
    return baskets


def test_all_patients_are_segmented_and_identical_baskets_share_segment(spark, folder):
    baskets = load_baskets(folder)
    rows = collect_rows(jobs.patient_segments(spark, folder))
    basket_sizes = {patient_id: len(codes) for patient_id, codes in baskets.items()}
    assert {row["patient_id"]: row["allergens"] for row in rows} == basket_sizes
    assignments = {
        (frozenset(baskets[row["patient_id"]]), row["segment"]) for row in rows
    }
    assert len(assignments) == len(dict(assignments))


def test_segments_converge_and_reduce_within_cluster_variance(spark, realistic):
    baskets = load_baskets(realistic)
    segment_by_patient = dict(
        values(jobs.patient_segments(spark, realistic), "patient_id", "segment")
    )
    codes = sorted({code for basket in baskets.values() for code in basket})
    points = np.array(
        [np.isin(codes, basket) / len(basket) ** 0.5 for basket in baskets.values()]
    )
    segments = np.array([segment_by_patient[patient_id] for patient_id in baskets])
    assert set(segments) == set(range(8))

    centroids = (points[segments == segment].mean(axis=0) for segment in range(8))
    distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.98
    assert (
        segments.choose(distances).sum()
        <= 0.95 * ((points - points.mean(axis=0)) ** 2).sum()
    )
