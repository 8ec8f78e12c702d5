"""Fast batch tokenization that produces exactly the same ids as the ``tokenizers`` library.

A byte-level BPE never merges across the boundaries of its pre-tokenizer pattern. Texts are
therefore split into pieces at guaranteed boundaries, and the library encodes each distinct piece
once. Uncached pieces are concatenated before encoding, because the library's per-text overhead is
about the cost of encoding a short word. Other tokenizer types receive whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starchart.files import HadoopFileSystem
from starchart.llm.arrays import lengths_to_offsets
from starchart.llm.batches import (
    build_binary_array,
    flatten_binary,
    flatten_lists,
    build_list_array,
    lookup_indices,
)

# A worker clears its piece cache when it exceeds this size.
_CACHE_BYTES = 32 << 20
_PIECES_PER_BATCH = 2048
_PIECES_PER_STRING = 64
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())
# ASCII punctuation that does not usually appear in special tokens.
_PUNCTUATION_PATTERN = rb"""[!"#$%&'()*+,.:;=?@^~-]"""


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


# Bit 0 marks a split between a visible character and whitespace; bit 1 marks a split between an
# ASCII letter or digit and punctuation.
_PIECE_END_FLAGS = (
    _build_byte_mask(rb"[\x21-\xFF]") + 2 * _build_byte_mask(rb"[0-9A-Za-z]")
).astype(np.uint8)
_PIECE_START_FLAGS = (
    _build_byte_mask(rb"[ \t\r\n]") + 2 * _build_byte_mask(_PUNCTUATION_PATTERN)
).astype(np.uint8)
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAYBE_WHITESPACE_MASK = _build_byte_mask(rb"[\x80\x81\x9A\xA0\xC2]")


def get_default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level BPE in the local ``TOKENIZER_DIR`` folder."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def make_text_encoder(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int,
    literal_specials: bool = False,
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an executor-side function that encodes binary texts as id lists ending in ``end_id``.

    With ``literal_specials``, special tokens in the input are encoded as ordinary text. Invalid
    UTF-8 bytes are treated as replacement characters.
    """
    tokenizer_json = HadoopFileSystem(spark, tokenizer_path).read_text(tokenizer_path)
    # Workers reuse a broadcast value across tasks and release it when other work starts.
    encoder = spark.sparkContext.broadcast(
        PieceEncoder(tokenizer_json, literal_specials)
    )
    return lambda texts: encoder.value.encode(texts, end_id)


class PieceEncoder:
    """A lazily loaded tokenizer that caches the token ids of each piece it encodes."""

    def __init__(self, tokenizer_json: str, literal_specials: bool = False) -> None:
        self._definition = tokenizer_json
        self._literal_specials = literal_specials
        self._may_cut = _may_cut(json.loads(tokenizer_json))
        self._known = self._known_ids = _EMPTY_BINARY_ARRAY

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per worker, so disable the library's own parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._literal_specials
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each binary text, followed by ``end_id``."""
        data, text_offsets = flatten_binary(texts)
        is_split = (
            _find_split_points(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        piece_offsets = np.flatnonzero(is_split)
        pieces = pc.dictionary_encode(build_binary_array(data, piece_offsets))
        packed = self._packed_ids(pieces.dictionary).take(pieces.indices)
        id_bytes, byte_offsets = flatten_binary(packed)
        ends = byte_offsets[np.searchsorted(piece_offsets, text_offsets[1:])] // 4
        ids = np.insert(id_bytes.view(np.int32), ends, end_id)
        return build_list_array(ids, lengths_to_offsets(np.diff(ends, prepend=0) + 1))

    def _packed_ids(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed int32 bytes, encoding any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known = self._known_ids = _EMPTY_BINARY_ARRAY
        cache_indices = lookup_indices(self._known, distinct_pieces)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        batch_starts = range(0, len(new_pieces), _PIECES_PER_BATCH)
        ids = (
            self._from_library(new_pieces.slice(start, _PIECES_PER_BATCH))
            for start in batch_starts
        )
        self._known_ids, self._known = (
            pa.concat_arrays([self._known_ids, *ids]),
            pa.concat_arrays([self._known, new_pieces]),
        )
        return self._known_ids.take(cache_indices)

    def _from_library(self, pieces: pa.Array) -> pa.Array:
        pieces = _decode_pieces(pieces)
        if self._may_cut:
            data, offsets = flatten_binary(pieces)
            # Concatenate two pieces only if the pre-tokenizer is guaranteed to split them again.
            is_string_boundary = ~_find_split_points(data)[offsets]
            is_string_boundary[::_PIECES_PER_STRING] = True
            ids, _ = self._ids(
                build_binary_array(data, offsets[is_string_boundary]).cast(pa.string())
            )
            id_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), offsets
            )
        else:
            ids, id_offsets = self._ids(pieces)
        return build_binary_array(ids.view(np.uint8), ids.itemsize * id_offsets)

    def _ids(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode strings with the library, returning the flattened ids and per-string offsets."""
        encodings = self._tokenizer.encode_batch_fast(
            strings.to_pylist(), add_special_tokens=False
        )
        ids, offsets = flatten_lists(
            pa.array([enc.ids for enc in encodings], pa.list_(pa.int32()))
        )
        return ids.to_numpy(), offsets


def _decode_pieces(pieces: pa.Array) -> pa.Array:
    try:
        return pieces.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` where the byte-level pattern always splits."""
    raw = data.tobytes()
    end_flags = np.frombuffer(raw.translate(_PIECE_END_FLAGS), np.uint8)
    start_flags = np.frombuffer(raw.translate(_PIECE_START_FLAGS), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = end_flags[:-1] & start_flags[1:]
    after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] > 0x7F)) + 2
    is_split[after_multibyte[_MAYBE_WHITESPACE_MASK[data[after_multibyte - 2]]]] = False
    return is_split


def _may_cut(config: dict) -> bool:
    """Return whether only the byte-level pattern splits texts and tokens preserve every byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(map(_may_span_split_point, config.get("added_tokens", ())))
    )


def _may_span_split_point(token: dict) -> bool:
    strips_whitespace = token["lstrip"] or token["rstrip"]
    return bool(
        strips_whitespace
        or re.search(rb"\s|" + _PUNCTUATION_PATTERN, token["content"].encode())
    )
