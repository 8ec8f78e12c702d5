"""Suffix array construction for a single shard, using bucket-pointer refinement.

Based on Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
Suffixes are first bucketed by their leading q symbols, and each has a pointer to its bucket. An
unsorted bucket is sorted by the pointers of the suffixes a fixed offset later, and then split.
Pointers are updated in place, so each refinement improves the sort keys for all later ones.
"""

from __future__ import annotations

import numpy as np

from starchart.llm.arrays import run_start_mask, sort_with_order

# Number of suffixes refined between pointer updates, chosen to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Symbols must be non-negative integers. A suffix that is a prefix of another sorts before it.
    """
    size = len(symbols)
    q_grams, offset = _pack_q_grams(symbols)
    q_grams, order = sort_with_order(q_grams)
    # A pointer is its bucket's first position plus one; zero is reserved for the empty suffix.
    pointers = np.zeros(size + 1, np.int64)

    def split_buckets(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        is_bucket_start = run_start_mask(keys)
        pointers[order[positions]] = (
            np.maximum.accumulate(positions * is_bucket_start) + 1
        )
        return positions[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(positions: np.ndarray) -> np.ndarray:
        suffixes = order[positions]
        offset_pointers = pointers.take(suffixes + offset, mode="clip")
        keys, key_order = sort_with_order(
            (pointers[suffixes] - positions[0]) * (size + 1) + offset_pointers
        )
        order[positions] = suffixes[key_order]
        return split_buckets(positions, keys)

    unsorted = split_buckets(np.arange(size), q_grams)
    while len(unsorted) and offset < depth:
        chunk_starts = np.unique(pointers[order[unsorted[::_CHUNK_SIZE]]]) - 1
        chunks = np.split(unsorted, np.searchsorted(unsorted, chunk_starts[1:]))
        unsorted = np.concatenate([refine_buckets(positions) for positions in chunks])
        offset *= 2
    return order


def _pack_q_grams(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's first q symbols into one integer, and return the integers and q.

    Uses the largest q that still allows a fast sort.
    """
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    q = max(1, (63 - size.bit_length()) // bits_per_symbol)
    padded = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(q, np.int64)))
    q_grams = np.zeros(size, np.int64)
    for offset in range(q):
        q_grams <<= bits_per_symbol
        q_grams |= padded[offset : offset + size]
    return q_grams, q
