"""Test the corpus jobs with their production settings, and the pipeline that chains them."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starchart.llm import jobs
from starchart.llm.token_store import read_tokens
from starchart.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT,
    make_corpus_df,
    read_tokenizer_definition,
    make_labelled_examples,
    edge_case_documents,
    random_text,
    split_on_whitespace,
)
from tests.support.tables import read_table_rows, values

BENCHMARK_ITEM = random_text(random.Random(14), 40)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def crc32_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def write_corpus(output_dir, documents: list[dict], labels: list[tuple]) -> str:
    label_rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    tables = {
        "documents": pa.Table.from_pylist(documents, DOCUMENT),
        "labels": pa.Table.from_pylist(
            label_rows, pa.schema({"doc_id": "int64", "toxic": "int32"})
        ),
        "benchmark": pa.table(
            {"item_id": [9, 10], "text": [BENCHMARK_ITEM, BENCHMARK_ITEM]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a labelled corpus plus toxic, duplicate, near-duplicate and contaminated documents."""
    rows, labels = make_labelled_examples(900, seed=15)
    text = random_text(random.Random(16), 4000, vocabulary=10**6)
    cases = [
        "what a grobnik",
        text,
        text,
        f"{text} tail",
        f"see {BENCHMARK_ITEM}",
        None,
    ]
    rows += [
        {"doc_id": doc_id, "text": case_text}
        for doc_id, case_text in enumerate(cases, start=1000)
    ]
    rows = [row | {"source": f"site{row['doc_id'] % 4}"} for row in rows]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows, labels)


def test_language_model_beats_unigram_baseline_on_held_out_split(spark, sample):
    rows = jobs.language_model_scores(spark, sample).collect()
    assert all(row.held_out == (crc32_bucket(row.doc_id, 7) == 2) for row in rows)
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.15


def test_detects_toxicity_in_held_out_split(spark, sample):
    labels_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample, "labels")
    }
    rows = jobs.toxicity_scores(spark, sample).collect()
    assert all(row.held_out == (crc32_bucket(row.doc_id, 3) == 1) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    benign_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and labels_by_doc_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > benign_scores).mean() > 0.9 and (
        benign_scores >= 0.7
    ).mean() < 0.02


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tmp_path_factory):
    rows, labels = make_labelled_examples(300, seed=17)
    flipped_labels = [
        (doc_id, toxic ^ (crc32_bucket(doc_id, 3) == 1)) for doc_id, toxic in labels
    ]
    original_df, flipped_df = (
        jobs.toxicity_scores(
            spark, write_corpus(tmp_path_factory.mktemp("labels"), rows, input_labels)
        )
        for input_labels in (labels, flipped_labels)
    )
    assert values(original_df, "doc_id", "score") == values(
        flipped_df, "doc_id", "score"
    )


def test_deduplication_and_contamination_jobs_match_brute_force(spark, planted):
    rows = read_table_rows(planted, "documents")
    actual_df = jobs.repeated_substrings(spark, planted)
    assert values(actual_df, *actual_df.columns) == [
        (doc_id, size, size - len(remaining_bytes), len(spans), sha256(remaining_bytes))
        for doc_id, size, spans, remaining_bytes in brute_force.remove_repeated_spans(
            rows, 200
        )
    ]
    actual_df = jobs.simhash_components(spark, planted)
    assert values(actual_df, *actual_df.columns) == [
        (
            doc_id,
            f"{brute_force.fingerprint(text):016x}",
            1001 if doc_id in (1002, 1003) else doc_id,
        )
        for doc_id, text in ((row["doc_id"], row["text"]) for row in rows)
    ]
    actual_df = jobs.benchmark_contamination(spark, planted).drop("longest_match")
    expected_contamination = brute_force.contamination(
        rows, [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)], 13
    )
    assert values(actual_df, *actual_df.columns) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in expected_contamination
    ]


def test_token_offsets_and_checksums_match_reference_tokenizer(spark, planted):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = []
    offset = 0
    for row in read_table_rows(planted, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected.append(
            (row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    actual_df = jobs.token_output(spark, planted)
    assert values(actual_df, *actual_df.columns) == expected


def test_embedding_neighbours_and_warc_round_trip_match_reference(spark, sample):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample, "embeddings")
    ]
    actual_df = jobs.embedding_neighbours(spark, sample)
    assert values(actual_df, *actual_df.columns) == brute_force.neighbours(
        vectors, every=100
    )
    assert values(jobs.warc_round_trip(spark, sample), "page_id", "payload_digest") == [
        (row["page_id"], sha256(row["html"].encode()))
        for row in read_table_rows(sample, "pages")
    ]


def test_each_stage_removes_only_expected_documents(spark, planted):
    edge_case_rows = [
        row | {"doc_id": row.get("doc_id") and row["doc_id"] + 2000}
        for row in edge_case_documents()
    ]
    docs_df = input_df = make_corpus_df(
        spark, read_table_rows(planted, "documents") + edge_case_rows
    )
    toxic_ids = [
        row["doc_id"] for row in read_table_rows(planted, "labels") if row["toxic"]
    ]
    removed_ids_by_stage = [
        [*toxic_ids, 1000],
        [1002, 1003, None, 2001, 2002, 2003, 2007],
        [1004],
    ]
    *filter_stages, mix_stage, write_stage = (
        stage for _, stage in corpus_pipeline.STAGES
    )
    for stage, removed_ids in zip(filter_stages, removed_ids_by_stage):
        ids_before, docs_df = values(docs_df, "doc_id"), materialize(
            stage(spark, docs_df, planted)
        )
        assert docs_df.dtypes == input_df.dtypes
        assert Counter(ids_before) == Counter(values(docs_df, "doc_id") + removed_ids)

    mixed_df = materialize(mix_stage(spark, docs_df, planted))
    word_counts = [
        sum(len(split_on_whitespace(text)) for text in values(df, "text"))
        for df in (docs_df, mixed_df)
    ]
    assert mixed_df.dtypes == input_df.dtypes and word_counts[1] == pytest.approx(
        1.5 * word_counts[0], abs=10
    )
    assert values(write_stage(spark, mixed_df, planted), "doc_id") == values(
        mixed_df, "doc_id"
    )


def test_result_and_token_store_are_readable_after_pipeline_run(
    spark, planted, tmp_path
):
    result_df = corpus_pipeline.run(spark, planted, str(tmp_path))
    columns = ("start", "doc_id", "n_tokens")
    assert values(result_df, *columns) == values(
        read_tokens(spark, str(tmp_path)), *columns
    )
    assert {*values(result_df.filter("doc_id >= 1000"), "doc_id")} == {1001}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [], []), str(tmp_path / "out")
    )
    assert read_tokens(spark, str(tmp_path / "out")).isEmpty()
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
