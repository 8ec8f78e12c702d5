"""WARC 1.1 record encoding and framing for Zstandard archives with an embedded dictionary."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# A skippable frame starts with a magic number and its length; this magic number marks a dictionary.
_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D

_RECORD_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 16 << 10


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, header fields and a body."""

    first_line: str
    fields: Mapping[str, object]
    body: bytes

    def encode(self) -> bytes:
        """Serialize the message to its wire format, omitting fields whose value is ``None``."""
        lines = (
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        )
        return (
            "\r\n".join((self.first_line, *lines)).encode()
            + _RECORD_TERMINATOR
            + self.body
        )

    @classmethod
    def decode(cls, content: bytes) -> Message:
        """Parse a serialized message, lowercasing the field names."""
        header, _, body = content.partition(_RECORD_TERMINATOR)
        first_line, *lines = header.decode(errors="replace").split("\r\n")
        parts = (line.partition(":") for line in lines)
        return cls(
            first_line,
            {name.lower(): value.strip(" \t") for name, _, value in parts},
            body,
        )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete, uncompressed WARC record."""
    return (
        Message("WARC/1.1", {**fields, "Content-Length": len(block)}, block).encode()
        + _RECORD_TERMINATOR
    )


class ArchiveWriter:
    """Writes the dictionary in a leading skippable frame, then each record as its own frame."""

    def __init__(self, sink: BinaryIO, dictionary: bytes, level: int) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        if dictionary:
            compressed = zstandard.compress(dictionary)
            sink.write(
                _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
            )

    def write(self, record: bytes) -> None:
        """Append one record."""
        self._sink.write(self._compressor.compress(record))


def read_records(
    source: BinaryIO, offset: int = 0
) -> Iterator[tuple[int, int, Message]]:
    """Yield the offset, compressed length and content of each record, starting at ``offset``."""
    dictionary = _read_dictionary(source)
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    offset = source.seek(max(offset, source.tell()))
    pending = source.read(_READ_BYTES)
    while pending:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not pending:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(frame.decompress(pending))
            pending = frame.unused_data or source.read(_READ_BYTES)
        record = Message.decode(b"".join(parts))
        length = int(record.fields["content-length"])
        if record.body[length:] != _RECORD_TERMINATOR:
            raise ValueError(f"the frame at offset {offset} is not exactly one record")
        end = source.tell() - len(pending)
        yield offset, end - offset, record._replace(body=record.body[:length])
        offset = end


def _read_dictionary(source: BinaryIO) -> bytes:
    source.seek(0)
    magic, size = _FRAME_HEADER.unpack(source.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        source.seek(0)
        return b""
    content = source.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        return zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return content


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
