"""Read NDJSON files as lines with their source file and physical line number.

Spark reads a large file in multiple splits, and a split's starting line number is not known during
the scan. Each line is therefore tagged with its split and local position, and per-split line counts
are then used to convert positions to line numbers. This avoids reading a whole file in one task.

``source_file`` is the full file path, unless that path contains a partition folder named
``source_file=<percent-encoded name>``. Such a file can also be delivered in chunks, each under a
folder ``first_line=<number of the chunk's first line>``. A name that is not a valid folder name,
such as a very long one, is given as an ``alias``, which the Parquet lookup table ``_names`` at the
feed root maps to the ``source_file``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.files import HadoopFileSystem
from starchart.functions.text import clean_line
from starchart.operators.numbering import LOCAL_POSITION, compute_slice_offsets
from starchart.scratch import materialize

NAMES = "_names"


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` unless every path exists."""
    missing_paths = [
        path for path in paths if not HadoopFileSystem(spark, path).exists(path)
    ]
    if missing_paths:
        raise FileNotFoundError(f"no such feed: {', '.join(missing_paths)}")


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw_line`` along with the metadata columns that ``number_lines`` requires.

    ``path`` is a UTF-8 file or a folder, which is read recursively. Lines end at LF, CRLF or a lone
    CR, and a leading byte-order mark is dropped. An empty folder yields no rows, but a missing path
    raises an error.
    """
    require_paths(spark, path)
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        f"monotonically_increasing_id() AS {LOCAL_POSITION}",
        "value AS raw_line",
    )


def number_lines(
    scanned: DataFrame, paths: Iterable[str], scan_label: Sequence[str] = ()
) -> DataFrame:
    """Replace the metadata from scanning ``paths`` with ``source_file`` and ``source_line``.

    The input is materialized once. To store parsed rows, parse beforehand without dropping any.
    If the input is a union of scans, ``scan_label`` lists the columns that distinguish them.
    """
    scanned = materialize(scanned, dense=True)
    first_line = F.coalesce(_partition_value("first_line").try_cast("bigint"), F.lit(1))
    splits_df = compute_slice_offsets(
        scanned, ["_path", *scan_label], "_split"
    ).withColumns(
        {
            "source_file": F.coalesce(
                _unescape(_partition_value("source_file")), _unescape("_path")
            ),
            "_offset": F.col("_offset") + first_line - 1,
        }
    )
    # Safe to broadcast: one row per split is no more than the driver held to plan the scan. Without
    # the hint, a feed with many files has all its lines shuffled every time they are used.
    splits_df = F.broadcast(materialize(_resolve_aliases(splits_df, paths)))
    return scanned.join(splits_df, ["_path", *scan_label, "_split"]).selectExpr(
        "source_file",
        f"_offset + {LOCAL_POSITION} AS source_line",
        *(
            name
            for name in scanned.columns
            if name not in ("_path", "_split", LOCAL_POSITION)
        ),
    )


def read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the trimmed ``line_text``, source file and line number of each non-blank line."""
    trimmed_df = scan_files(spark, path).withColumn("line_text", clean_line("raw_line"))
    return number_lines(trimmed_df.drop("raw_line"), [path]).filter(
        F.isnotnull("line_text")
    )


def _resolve_aliases(splits_df: DataFrame, paths: Iterable[str]) -> DataFrame:
    spark = splits_df.sparkSession
    lookup_paths = [
        f"{path}/{NAMES}"
        for path in paths
        if HadoopFileSystem(spark, path).exists(f"{path}/{NAMES}")
    ]
    if not lookup_paths:
        return splits_df
    reader = spark.read.schema("alias string, source_file string")
    aliases_df = reader.parquet(
        *(f"{lookup_path}/*.parquet" for lookup_path in lookup_paths)
    ).distinct()
    joined_df = splits_df.withColumnRenamed("source_file", "alias").join(
        aliases_df, "alias", "left"
    )
    return joined_df.withColumn("source_file", F.coalesce("source_file", "alias")).drop(
        "alias"
    )


def _partition_value(name: str) -> Column:
    return _unescape(F.regexp_substr("_path", F.lit(f"(?<=/{name}=)[^/]+(?=/)")))


def _unescape(column: Column | str) -> Column:
    # Preserve literal plus signs in paths; form decoding would turn them into spaces.
    return F.try_url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))
