"""NumPy helpers for vectorized operations on variable-length records."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import xxhash

# Matches the seed of Spark's ``xxhash64``, so Python tasks and SQL expressions hash identically.
HASH_SEED = 42


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated record, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_record_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the record index of every position in the flattened data."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_record_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the record that contains each given position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all positions in the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first position of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge adjacent or overlapping ranges, never across the record ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_range = run_start_mask(find_record_indices(offsets, starts))
    is_new_range[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_range], max_ends[np.roll(is_new_range, -1)]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive record slices within the size budget; an oversized record gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(find_record_indices(offsets, offsets[start] + budget)))
        yield slice(start, end)
        start = end


def batch_binary_search(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the first position in each range that is not before its target (vectorized bisect).

    ``is_before`` receives the indices of the active searches and the position each one probes.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        before_target = is_before(active, mid)
        low[active[before_target]] = mid[before_target] + 1
        high[active[~before_target]] = mid[~before_target]
        active = active[low[active] < high[active]]
    return low


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative 64-bit keys in ascending order, along with their stable argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack the index into the low bits: sorting plain integers is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte range."""
    raw_bytes = data.tobytes()
    slices = (
        raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, slices, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(starts))
