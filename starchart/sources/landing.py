"""The landing folder: numbered feed lines, written in atomic batches called arrivals.

It retains every delivered line for the feed reports and is the source for the streaming jobs. A
streaming file source cannot compute line numbers, so they are assigned at ingestion.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.files import HadoopFileSystem, write_parquet
from starchart.functions.temporal import timestamp_literal
from starchart.operators.grouping import union_all
from starchart.schema import LANDED_LINES
from starchart.scratch import scratch_scope
from starchart.sources.deliveries import Delivery, run_label
from starchart.sources.ndjson import number_lines, scan_files


def is_landing_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is a landing folder."""
    return HadoopFileSystem(spark, folder).exists(_arrivals_path(folder))


def land_lines(lines_df: DataFrame, landing_folder: str, arrival_name: str) -> None:
    """Atomically write lines as one arrival; do nothing if one with that name already exists."""
    fs = HadoopFileSystem(lines_df.sparkSession, landing_folder)
    arrival_path = f"{_arrivals_path(landing_folder)}/{arrival_name}"
    if not fs.exists(arrival_path):
        temp_path = f"{landing_folder}/_pending/{uuid.uuid4().hex}"
        write_parquet(lines_df.select(*LANDED_LINES.columns), temp_path, dense=True)
        fs.make_folder(_arrivals_path(landing_folder))
        fs.rename(temp_path, arrival_path)


def land_delivery(spark: SparkSession, delivery: Delivery, landing_folder: str) -> None:
    """Number the lines of a delivery's NDJSON files and write both feeds as one arrival."""
    paths = {"patient": delivery.patients, "allergy": delivery.allergies}
    feed_dfs = [
        scan_files(spark, paths[feed]).withColumn("feed", F.lit(feed)) for feed in paths
    ]
    with scratch_scope(spark):
        lines_df = number_lines(
            union_all(feed_dfs), paths.values(), scan_label=["feed"]
        )
        timestamped_df = lines_df.withColumn(
            "delivered_at", timestamp_literal(delivery.load_time)
        )
        land_lines(timestamped_df, landing_folder, run_label(delivery.load_time))


def read_landing(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read all lines currently in the landing folder."""
    return spark.read.schema(LANDED_LINES.ddl).parquet(
        _arrivals_path(landing_folder), recursiveFileLookup=True
    )


def stream_landing(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read the landing folder as a stream. Micro-batches contain only complete arrivals."""
    HadoopFileSystem(spark, landing_folder).make_folder(_arrivals_path(landing_folder))
    # By default, the file source ignores files more than a week older than the newest it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.schema(LANDED_LINES.ddl).parquet(_arrivals_path(landing_folder))


def _arrivals_path(landing_folder: str) -> str:
    return f"{landing_folder}/arrivals"
