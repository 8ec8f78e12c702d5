"""Read and write web pages as dictionary-compressed WARC archives (``.warc.zst``).

Records are compressed individually, so each can be read by its offset. A Zstandard dictionary,
trained on a bounded sample of the records and embedded in every archive, compresses the markup and
headers they share. Payloads are deduplicated, with duplicates stored as ``revisit`` records.
Duplicates are detected by digest alone, so nearly all other pages are archived without a shuffle.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starchart.llm.batches import Batches, Columns, map_batches, iter_text_chunks
from starchart.llm.documents import to_utf8_bytes
from starchart.llm.task_files import (
    list_files,
    create_output_folder,
    open_file,
    get_part_file_name,
    write_whole,
)
from starchart.llm.warc_format import (
    ArchiveWriter,
    Message,
    encode_record,
    read_records,
)
from starchart.operators.bloom import attach_few
from starchart.operators.grouping import with_first_position
from starchart.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 112 << 10
# Larger pages compress well on their own and are not sampled for dictionary training.
_SAMPLE_PAGE_BYTES = 32 << 10
_CHUNK_BYTES = 4 << 20

_RECORD = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary, archive string, offset bigint, length bigint"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    sample_records: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> int:
    """Archive ``page_id``, ``url`` and ``html`` in a new or empty folder; return the page count.

    Among identical payloads of at least ``revisit_bytes``, the page with the smallest ``page_id``
    is written as the response and the rest as revisits. An archive is closed once it reaches
    ``archive_bytes``. ``captured_at`` defaults to now and is treated as UTC if it is naive.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``; url characters not allowed in a header are percent-encoded. Null ids sort last,
    and duplicate rows are all written, with the same record type. Other columns are ignored. With
    too few records to train on, archives have no dictionary. An empty input produces no archives.
    """
    spark = pages.sparkSession
    output_dir = create_output_folder(spark, folder)
    timestamp = captured_at or datetime.now(UTC)
    date = f"{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%Y-%m-%dT%H:%M:%SZ}"

    captures = pages.select(
        F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "url").alias(
            "page"
        ),
        F.sha2(to_utf8_bytes("html"), 256).alias("digest"),
        to_utf8_bytes("html").alias("text"),
    )
    digest_index = materialize(
        captures.select("page", "digest", F.length("text").alias("size"))
    )
    with_first_page = with_first_position(
        digest_index, ["digest"], F.col("page"), F.col("size") >= revisit_bytes
    )
    revisits = materialize(
        with_first_page.filter("page != first").drop("size").distinct()
    )
    sample = _sample_pages(captures, digest_index, sample_records)
    dictionary = spark.sparkContext.broadcast(
        _train_dictionary(
            [_page_record(date, **row) for row in sample.toArrow().to_pylist()]
        )
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES)
            for row in chunk.to_pylist()
        )
        records = (_page_record(date, **row) for row in rows)
        for archive_index, first_record in zip(count(), records):
            file_name = get_part_file_name(f"-{archive_index:04d}.warc.zst")
            with write_whole(output_dir, file_name) as sink:
                archive = ArchiveWriter(sink, dictionary.value, level)
                archive.write(_info_record(date, file_name))
                for num_written, record in enumerate(
                    chain([first_record], records), start=1
                ):
                    archive.write(record)
                    if sink.tell() >= archive_bytes:
                        break
            yield ([num_written],)

    # Sort so that a retried task splits its records into the same archives.
    join_keys = ["page", "digest"]
    sorted_captures = attach_few(captures, revisits, join_keys).sortWithinPartitions(
        *join_keys
    )
    counts = map_batches(sorted_captures, write_partition, "records bigint")
    return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records of all archives in a folder, with their ``archive`` and ``offset``.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` is the ``page_id`` of the original response. The read
    fails on a digest mismatch or a truncated archive.
    """
    archives = list_files(spark, folder, "*.warc.zst").select("uri", "name")
    return map_batches(archives, _read_archives, _RECORD)


def _sample_pages(
    captures: DataFrame, digest_index: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` small pages, selected by hash for determinism."""
    rank = F.xxhash64("page", "digest")
    small_pages = digest_index.filter(F.col("size") <= _SAMPLE_PAGE_BYTES).select(
        rank.alias("rank")
    )
    (max_rank,) = (
        small_pages.orderBy("rank").limit(sample_size).agg(F.max("rank")).first()
    )
    sampled = captures.filter(
        (F.length("text") <= _SAMPLE_PAGE_BYTES) & (rank <= max_rank)
    )
    return sampled.orderBy(rank).limit(sample_size)


def _train_dictionary(records: list[bytes]) -> bytes:
    size = min(_DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _info_record(date: str, file_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: starchart\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(
    date: str, page: dict, digest: str, text: bytes, first: dict | None = None
) -> bytes:
    """Encode a response record, or a revisit with no payload if ``first`` gives the original page."""
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": _record_id(date, digest, page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if first:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, first["page_id"], first["url"]),
            "WARC-Refers-To-Target-URI": _target_uri(first),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first["page_id"],
        }
    headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(text)}
    response = Message("HTTP/1.1 200 OK", headers, b"" if first else text)
    return encode_record(fields, response.encode())


def _page_row(record: Message) -> tuple:
    fields = record.fields
    response = Message.decode(record.body)
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    payload = response.body if fields["warc-type"] == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    size = int(response.fields["content-length"])
    return (
        page_id,
        fields["warc-target-uri"],
        fields["warc-type"],
        refers_to,
        size,
        digest,
        payload,
    )


def _read_archives(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for archive in (archive for batch in batches for archive in batch.to_pylist()):
        with open_file(archive["uri"]) as source:
            for offset, length, record in read_records(source):
                if record.fields["warc-type"] in ("response", "revisit"):
                    rows.append((*_page_row(record), archive["name"], offset, length))
                    buffered_bytes += len(record.body)
                if buffered_bytes >= _CHUNK_BYTES:
                    yield [list(column) for column in zip(*rows)]
                    rows, buffered_bytes = [], 0
    if rows:
        yield [list(column) for column in zip(*rows)]
