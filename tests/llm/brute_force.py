"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from tests.llm.support import ascii_lower, split_on_whitespace


def remove_repeated_spans(rows: list[dict], length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(row.get("text") or "").encode() for row in rows]
    hashes_by_doc = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    expected = []
    for row, text, doc_hashes in zip(rows, texts, hashes_by_doc):
        repeat_mask = bytearray(len(text))
        for i, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected.append((row.get("doc_id"), len(text), spans, remaining_bytes))
    return expected


def fingerprint(text: str | None) -> int:
    """Compute the SimHash of a text's three-word shingles."""
    words = split_on_whitespace(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    encoded_shingles = (" ".join(shingle).encode() for shingle in shingles)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in encoded_shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def contamination(rows: list[dict], items: list[tuple], window: int) -> list[tuple]:
    """Return each document's ID, word count, hit count, matched item IDs and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _normalized_words(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[i : i + window]].add(item_id)
    expected = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for row in rows:
        words = _normalized_words(row.get("text"))
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected.append(
            (
                row.get("doc_id"),
                len(words),
                len(hit_positions),
                sorted_ids,
                is_contaminated,
            )
        )
    return expected


def neighbours(rows: list[tuple], every: int, dtype: type = np.float32) -> list[tuple]:
    """Return the ten nearest neighbours of each vector whose ID is a multiple of ``every``."""
    valid_vectors = {
        (vec_id, tuple(np.array(vector, dtype).tolist()))
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    }
    expected = []
    for query_id, query_vector in sorted(
        row for row in valid_vectors if row[0] % every == 0
    ):
        candidates = sorted(
            (_euclidean_distance(query_vector, vector), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id != query_id and len(vector) == len(query_vector)
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:10], 1)
        ]
    return expected


def _normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def _euclidean_distance(left: tuple, right: tuple) -> float:
    total = 0.0
    for a, b in zip(left, right):
        total += (a - b) * (a - b)
    return math.sqrt(total)
