"""SimHash near-deduplication: group documents by the Hamming distance of their fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    hash_slices,
    offsets_to_record_indices,
)
from starchart.llm.batches import Columns, map_text_chunks
from starchart.llm.documents import (
    DOCUMENT_KEY_TYPE,
    deduplicate_documents,
    select_keyed_texts,
)
from starchart.llm.hamming_trie import find_spanning_edges
from starchart.llm.words import NON_SPACE, split_words
from starchart.operators.bloom import bloom_anti_join
from starchart.operators.components import connected_components
from starchart.operators.grouping import salted_join
from starchart.scratch import materialize

# Lookup table: row v holds the eight bits of byte v, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    node_capacity: int = 1 << 16,
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and its group's ``first`` document key.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    lower-cased word shingles. Fingerprints within Hamming distance ``max_distance`` are linked, and
    each connected component is a group. A group's first document has the smallest ``doc_id``; null
    ids sort last, and ties are broken by the smaller text hash.

    A text with fewer than ``shingle_words`` words forms one shingle, and long texts are read in
    full. Null and blank texts have fingerprint zero, which is matched like any other. Duplicate
    rows are all returned, other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_chunk = partial(_compute_fingerprints, shingle_words=shingle_words)
    doc_fingerprints = materialize(
        map_text_chunks(
            select_keyed_texts(docs),
            fingerprint_chunk,
            f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint",
        )
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document")
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(
        unique_fingerprints.selectExpr("fingerprint AS id", "fingerprint"),
        max_distance,
        node_capacity,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = materialize(
        unique_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = grouped.groupBy("component").agg(
        F.min("first")["document"].alias("first")
    )
    labels = salted_join(
        grouped.drop("first"), representatives, ["component"], F.col("fingerprint")
    )
    return salted_join(
        doc_fingerprints, labels.drop("component"), ["fingerprint"], F.col("document")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each group from ``find_simhash_groups``, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = materialize(find_simhash_groups(docs, shingle_words, max_distance))
    duplicate_keys = materialize(
        groups.filter("document != first").select("document").distinct()
    )
    return bloom_anti_join(deduplicate_documents(docs, groups), duplicate_keys).select(
        "row.*"
    )


def _compute_fingerprints(chunk: pa.RecordBatch, shingle_words: int) -> Columns:
    words = split_words(chunk["text"], NON_SPACE)
    data, word_starts = words.spaced()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    rows = offsets_to_record_indices(lengths_to_offsets(shingle_counts))
    shingle_starts = expand_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(shingle_starts + shingle_words, words.bounds[1:][rows])
    hashes = hash_slices(
        data, word_starts[shingle_starts], word_starts[shingle_ends] - 1
    )

    # Counting byte values instead of individual bits takes 8 passes rather than 64.
    fingerprints = np.zeros(len(chunk), np.uint64)
    for shift in range(0, 64, 8):
        byte_values = (hashes >> shift).astype(np.uint8)
        histogram = np.bincount(
            rows * 256 + byte_values, minlength=256 * len(chunk)
        ).reshape(-1, 256)
        majority_bits = (
            2 * (histogram.astype(np.float64) @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
        byte = np.packbits(majority_bits, axis=1, bitorder="little")[:, 0]
        fingerprints |= byte.astype(np.uint64) << shift
    return chunk["document"], fingerprints.view(np.int64)
