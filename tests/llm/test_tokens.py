"""Tests for encoding, the Parquet token store and the separator scan, against `tokenizers`."""

from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starchart.llm.token_counts import count_tokens
from starchart.llm.token_store import read_tokens, write_tokens
from starchart.llm.tokenizing import PieceEncoder, get_default_tokenizer_path
from tests.llm.support import make_corpus_df, read_tokenizer_definition, make_documents
from tests.support.tables import read_table_rows, values

SPACES = [char for char in map(chr, range(0x3001)) if char.isspace()]
WORDS = ["s", "ll", "The", "42", "<|endoftext|>"]
FRAGMENTS = [*SPACES, *punctuation, *"\x00\x7f€éß漢🙂", *3 * [" ", "'", *WORDS]]


@pytest.mark.parametrize(
    ("name", "literal"),
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_piece_encoder_matches_reference_tokenizer(name, literal):
    encoder = PieceEncoder(read_tokenizer_definition(name), literal)
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    reference.encode_special_tokens = literal

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        actual = encoder.encode(pa.array(texts).cast(pa.binary()), end_id=7).to_pylist()
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()


def test_piece_encoder_handles_many_distinct_pieces_and_invalid_utf8():
    # Synthetic text, some of it deliberately invalid UTF-8.
    delimiters = [
        b" ",
        b"\n\n",
        b"'s ",
        b"$$",
        b"\xff ",
        b" \xe2\x80",
        "\xa0 é".encode(),
    ]
    texts = [
        b"".join(b"w%d%b" % (i, delimiter) for i in range(3000))
        for delimiter in delimiters
    ]
    reference = Tokenizer.from_str(read_tokenizer_definition())
    encodings = (
        reference.encode(text.decode(errors="replace"), add_special_tokens=False)
        for text in texts
    )
    actual = PieceEncoder(read_tokenizer_definition()).encode(pa.array(texts), end_id=0)
    assert actual.to_pylist() == [[*encoding.ids, 0] for encoding in encodings]


def test_token_store_round_trips_ids_in_order(spark, documents, tmp_path):
    reference = Tokenizer.from_str(read_tokenizer_definition())
    texts_df = (
        make_corpus_df(spark, documents)
        .fillna("", "text")
        .withColumn("tie", F.xxhash64("text"))
    )
    rows = values(texts_df, "doc_id", "tie", "text")
    ids_per_doc = [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for *_, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (start, row[0], len(ids), ids)
        for start, row, ids in zip(starts, rows, ids_per_doc)
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(
        make_corpus_df(session, documents), str(tmp_path), get_default_tokenizer_path()
    )
    tokens_df = read_tokens(spark, str(tmp_path))
    assert values(tokens_df, "start", "doc_id", "n_tokens", "ids") == expected
    files = sorted(tmp_path.glob("tokens/*.parquet"))
    assert [
        ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()
    ] == ids_per_doc


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads(
    spark, sample, tmp_path, encoding, stored_as
):
    rows = read_table_rows(sample, "documents")[:200]
    options = {
        "encoding": encoding,
        "row_group_tokens": 20_000,
        "metadata": ["lang", "ids"],
    }
    write_tokens(
        make_corpus_df(spark, rows),
        str(tmp_path),
        get_default_tokenizer_path(),
        **options,
    )
    for file in map(pq.ParquetFile, tmp_path.glob("tokens/*.parquet")):
        for group_index in range(file.num_row_groups):
            lengths = file.read_row_group(group_index, ["n_tokens"])[
                "n_tokens"
            ].to_pylist()
            assert sum(lengths[:-1]) < 20_000
            assert sum(lengths) >= 20_000 or group_index == file.num_row_groups - 1
            doc_id_chunk, ids_chunk = (
                file.metadata.row_group(group_index).column(i) for i in (0, 4)
            )
            assert (
                doc_id_chunk.has_column_index
                and ids_chunk.has_offset_index
                and stored_as in ids_chunk.encodings
            )

    (actual,) = read_tokens(spark, str(tmp_path)).filter("doc_id = 150").collect()
    assert (
        Tokenizer.from_str(read_tokenizer_definition()).decode(actual.ids[:-1])
        == rows[150]["text"]
    )
    assert actual.metadata.asDict() == {"lang": rows[150]["lang"], "ids": "extra"}


def test_write_tokens_does_not_overwrite_existing_store(spark, tmp_path):
    docs_df = make_corpus_df(spark, make_documents(["once"]))
    write_tokens(docs_df, str(tmp_path), get_default_tokenizer_path())
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path), get_default_tokenizer_path())


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1 << 20)]
)
def test_count_tokens_finds_documents_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    # The separator's bytes also occur across the boundary between two of the other tokens.
    separator = 0x0102
    other_tokens = [0x0200, 0x0001, 5]
    tokens_by_file = {
        "mixed +1.bin": np.random.default_rng(12)
        .choice([separator, *other_tokens], 200)
        .tolist(),
        "long.bin": [*other_tokens * 50, separator, separator, 5],
        "open.bin": other_tokens * 5,
        "bare.bin": [separator],
        "empty.bin": [],
    }
    expected = []
    for name, tokens in tokens_by_file.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
        ends = [
            pos
            for pos, token in enumerate(tokens, 1)
            if token == separator or pos == len(tokens)
        ]
        expected += [
            (name, ordinal, start, end - start, tokens[end - 1] == separator)
            for ordinal, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    counts_df = count_tokens(
        spark, str(tmp_path), separator, dtype, block_tokens=block_tokens
    )
    assert values(counts_df, *counts_df.columns) == sorted(expected)


def test_count_tokens_accepts_empty_directory_and_rejects_partial_token(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), separator=0).isEmpty()
    (tmp_path / "ragged.bin").write_bytes(b"\x00\x00\x00")
    with pytest.raises(ValueError, match="whole tokens"):
        count_tokens(spark, str(tmp_path), separator=0)
