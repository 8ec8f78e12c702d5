"""Vectorized tokenization of texts into lowercase words."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starchart.llm.arrays import lengths_to_offsets, hash_slices
from starchart.llm.batches import build_binary_array, flatten_binary

_SPACE = ord(" ")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


NON_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class TokenizedTexts(NamedTuple):
    """The words of a chunk of texts; text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the words as bytes, each followed by exactly one space, and their byte offsets."""
        mask = self.data != _SPACE
        mask[1:] |= self.data[:-1] != _SPACE
        return self.data[mask], lengths_to_offsets(self.lengths + 1)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the vocabulary."""
        words = build_binary_array(
            self.data[self.data != _SPACE], lengths_to_offsets(self.lengths)
        )
        encoded = pc.dictionary_encode(words)
        return encoded.indices.to_numpy(), encoded.dictionary

    def terminated(self) -> TokenizedTexts:
        """Append an empty word to each text as a sentinel, since no text can contain one."""
        lengths = np.insert(self.lengths, self.bounds[1:], 0)
        return TokenizedTexts(
            self.data, lengths, self.bounds + np.arange(len(self.bounds))
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split non-null binary texts into words; non-ASCII characters are always part of a word."""
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return TokenizedTexts(data, ends - starts, np.searchsorted(starts, offsets))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value."""
    data, offsets = flatten_binary(words)
    return hash_slices(data, offsets[:-1], offsets[1:])
