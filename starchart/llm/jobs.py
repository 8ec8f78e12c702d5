"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.llm.batches import Columns, flatten_lists, map_batches
from starchart.llm.decontamination import find_contamination
from starchart.llm.language_model import train_language_model
from starchart.llm.mixing import SourceMix, assign_cyclic_weights, mix_sources
from starchart.llm.neighbours import find_nearest_neighbours
from starchart.llm.repeats import remove_repeated_substrings
from starchart.llm.simhash import find_simhash_groups
from starchart.llm.token_store import read_tokens, write_tokens
from starchart.llm.tokenizing import get_default_tokenizer_path
from starchart.llm.toxicity import ToxicityModel, train_toxicity_model
from starchart.llm.warc import read_warc, write_warc
from starchart.scratch import new_scratch_path
from starchart.sources.tables import ensure_parallelism

TOXICITY_THRESHOLD = 0.7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven document folds and score every document."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    is_held_out = _is_in_fold(2, of=7)
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarize what remains of each document."""
    return remove_repeated_substrings(
        ensure_parallelism(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return find_simhash_groups(
        ensure_parallelism(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words each document contributes."""
    return build_production_mix(
        ensure_parallelism(read_table(spark, data_dir, "documents"))
    ).usage()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ``vec_id`` is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    model = train_production_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        model.score(spark, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return the records."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_path)
    return read_warc(spark, warc_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "document.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to Parquet, read them back and return their checksums."""
    return write_and_checksum_tokens(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 150% of the word count, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def train_production_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train a toxicity model, holding out one of three label folds."""
    return train_toxicity_model(docs, labels.filter(~_is_in_fold(1, of=3)))


def write_and_checksum_tokens(
    docs: DataFrame, store_path: str | None = None
) -> DataFrame:
    """Write a token store, by default to shared scratch storage, and checksum each document."""
    spark = docs.sparkSession
    store_path = store_path or new_scratch_path(spark, "tokens")
    write_tokens(docs, store_path, get_default_tokenizer_path(), end_id=0)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(
        read_tokens(spark, store_path),
        lambda batches: map(_compute_checksums, batches),
        schema,
    )


def _compute_checksums(batch: pa.RecordBatch) -> Columns:
    ids, offsets = flatten_lists(batch["ids"])
    ids_int32 = ids.to_numpy().astype("<i4", copy=False)
    checksums = [
        zlib.crc32(ids_int32[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return batch["doc_id"], batch["start"], batch["n_tokens"], checksums


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as text, modulo ``of``, is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
