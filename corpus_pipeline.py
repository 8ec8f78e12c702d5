"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables, and processes the previous stage's full output.
Every stage except the last preserves the input columns, including any extra ones. Null text is
treated as empty, long text is read without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starchart.llm import jobs
from starchart.llm.decontamination import decontaminate
from starchart.llm.simhash import drop_near_duplicates
from starchart.llm.toxicity import drop_toxic
from starchart.scratch import run_in_stages, new_scratch_path
from starchart.sources.tables import ensure_parallelism


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic rows; duplicates are treated identically."""
    model = jobs.train_production_toxicity_model(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster; blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with benchmark passages."""
    return decontaminate(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), window=13, percent=5
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by the source mix, truncating to the sampled words and dropping blank rows."""
    return jobs.build_production_mix(docs).documents(length_column="n_chars")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates, and return an index of the locations."""
    return jobs.write_and_checksum_tokens(docs, output)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", remove_benchmark),
    ("source_mixing", mix),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    The token store is written to ``output``, or to the shared scratch directory by default. Only
    the token store and final result are kept; each intermediate result is deleted once the next
    one has been written.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    steps[-1] = partial(steps[-1], output=output or new_scratch_path(spark, "tokens"))
    return run_in_stages(
        ensure_parallelism(jobs.read_table(spark, sf_dir, "documents")), steps
    )
