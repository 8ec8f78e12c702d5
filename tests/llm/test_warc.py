"""Tests for WARC round trips, revisit records and zstd framing. The pages are synthetic."""

import hashlib
import io
import struct
from datetime import datetime

import pytest
import zstandard

from starchart.llm.warc import read_warc, write_warc
from starchart.llm.warc_format import read_records
from tests.llm.support import with_clashing_columns
from tests.support.tables import assert_same_rows, read_table_rows, values

CAPTURED_AT = datetime(2025, 1, 6, 3)

EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "http://example.org/a b\r\nWARC-Type: forged", ""),
    (2, "http://example.org/é", "é" * 50),
    (None, "", "é" * 50),
    (-3, "http://example.org/", "é" * 50),
    (4, None, "x" * 99),
    (5, None, "x" * 99),
    (6, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 150_000),
    *[(7, None, "twice " * 30)] * 2,
    *((page_id, None, "twice " * 30) for page_id in range(8, 300)),
]


def make_pages_df(spark, rows: list[tuple]):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_clashing_columns(pages_df)


@pytest.fixture(scope="module")
def realistic(sample) -> list[tuple]:
    return [tuple(row.values()) for row in read_table_rows(sample, "pages")]


@pytest.mark.parametrize("kind", ["sample", "odd", "single", "empty"])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, realistic, tmp_path, kind
):
    rows = {
        "sample": realistic,
        "odd": EDGE_CASE_PAGES,
        "single": realistic[:1],
        "empty": [],
    }[kind]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            {other_id for other_id, _, other_html in rows if other_html == html}
            - {None},
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id != first_id
        expected.append(
            {
                "page_id": page_id,
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": first_id if is_revisit else None,
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
                "payload": None if is_revisit else payload,
            }
        )
    output_dir = str(tmp_path / "with space")
    assert write_warc(make_pages_df(spark, rows), output_dir) == len(rows)
    assert_same_rows(
        read_warc(spark, output_dir).drop("url", "archive", "offset", "length"),
        expected,
    )


def test_each_record_decompresses_independently_with_shared_dictionary(
    spark, realistic, tmp_path
):
    write_warc(
        make_pages_df(spark, realistic),
        str(tmp_path),
        CAPTURED_AT,
        archive_bytes=100_000,
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) > 2
    records = read_warc(spark, str(tmp_path)).collect()
    size_without_dictionary = 0
    for record in records:
        content = (tmp_path / record.archive).read_bytes()
        magic, size = struct.unpack("<II", content[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[record.offset : record.offset + record.length]
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D and decompressed.startswith(b"WARC/1.1\r\n")
        assert decompressed.endswith((record.payload or b"") + b"\r\n\r\n")
        _, _, parsed = next(read_records(io.BytesIO(content), record.offset))
        assert parsed.fields["warc-date"] == "2025-01-06T03:00:00Z"
        assert parsed.fields["page-id"] == str(record.page_id)
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert sorted((record.page_id, record.url) for record in records) == [
        row[:2] for row in realistic
    ]
    assert sum(record.length for record in records) < 0.85 * size_without_dictionary


def test_rejects_non_empty_directory_and_truncated_archive(spark, realistic, tmp_path):
    pages_df = make_pages_df(spark, realistic[:3])
    write_warc(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
    assert values(read_warc(spark, str(tmp_path)), "page_id") == [0, 1, 2]
    # Deliberately truncate the archive.
    truncated = next(tmp_path.glob("*.warc.zst")).read_bytes()[:-5]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(truncated)))
