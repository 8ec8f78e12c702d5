"""Document keys and shared helpers for selecting, deduplicating and filtering documents.

A document is a row with ``doc_id`` and ``text``. Its ``document_key`` combines the id with a hash
of the text, so different texts stay distinct even if their ids are null or duplicated. Other
columns are never referenced by name, so they may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starchart.operators.bloom import (
    bloom_anti_join,
    filter_maybe_present,
    filter_definitely_absent,
)
from starchart.operators.constraints import repeated_keys
from starchart.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a ``DOCUMENT_KEY_TYPE`` key from the id and a hash of the text and ``extra_cols``."""
    content_hash = F.xxhash64(
        docs["text"], docs["text"].isNull(), *(docs[name] for name in extra_cols)
    )
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"), content_hash.alias("content")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and its ``text`` as bytes."""
    return docs.select(
        document_key(docs).alias("document"), to_utf8_bytes("text").alias("text")
    )


def deduplicate_documents(
    docs: DataFrame, keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Keep one arbitrary row per key, returning ``document`` and the full ``row`` as a struct.

    ``keys`` holds the ``document`` key of every row, so that only duplicates need a shuffle.
    """
    duplicate_keys = materialize(repeated_keys(keys, ["document"]).select("document"))
    keyed_rows = _select_keyed_rows(docs, *extra_cols)
    # Spark also applies this limit map-side, so heavily duplicated keys shrink before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = (
        filter_maybe_present(keyed_rows, duplicate_keys)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return filter_definitely_absent(keyed_rows, duplicate_keys).union(
        deduplicated.drop("copy")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded`` on ``document``; a Bloom filter limits the shuffle."""
    keys = materialize(excluded.select("document").distinct())
    return bloom_anti_join(_select_keyed_rows(docs), keys).select("row.*")


def _select_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        document_key(docs, *extra_cols).alias("document"), F.struct("*").alias("row")
    )
