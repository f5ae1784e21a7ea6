"""Encode and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

CHUNK_BYTES = 1 << 14

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or a record does not match its digest."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record, with its gzip member's offset and header fields keyed by lowercase name."""

    offset: int
    fields: dict[str, str]
    http_header: bytes
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def parse_digest(field: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 digest field into its algorithm name and raw digest."""
    label, _, value = field.partition(":")
    algorithm = label.lower().replace("-", "")
    if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting None fields and adding length and block digest."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = ["WARC/1.1"]
    lines += [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


class _GzipMemberReader:
    """Reads a stream's gzip members sequentially, decompressing on demand."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._compressed, self._n_read = b"", 0
        self._inflated = bytearray()
        self._inflater = None

    def _refill(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(self._chunk_bytes)
            self._n_read += len(self._compressed)
        return bool(self._compressed)

    def begin_next(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._n_read - len(self._compressed) if self._refill() else None

    def _inflate_more(self) -> None:
        if self._inflater.eof:
            raise ValueError("the gzip member ends inside its record")
        if not self._refill():
            raise ValueError("the archive is cut short")
        self._inflated += self._inflater.decompress(
            self._compressed, 4 * self._chunk_bytes
        )
        inflater = self._inflater
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )

    def read(self, size: int) -> bytes:
        while len(self._inflated) < size:
            self._inflate_more()
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def read_header(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES:
                raise ValueError("the header does not end")
            self._inflate_more()
        return self.read(end + len(_BLANK_LINE))[:end]

    def finish(self) -> None:
        """Consume the member's checksum, raising if any unread data precedes it."""
        while not self._inflater.eof and not self._inflated:
            self._inflate_more()
        if self._inflated:
            raise ValueError("the gzip member goes on after its record")


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if (
        not version.startswith("WARC/1.")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError("there is no WARC header with a Content-Length")
    return fields


def _verify_digest(fields: dict[str, str], name: str, data: bytes) -> None:
    if name in fields:
        algorithm, expected_digest = parse_digest(fields[name])
        if hashlib.new(algorithm, data).digest() != expected_digest:
            raise ValueError(f"the {name} does not match")


def _read_record(reader: _GzipMemberReader, offset: int) -> WarcRecord:
    fields = _parse_fields(reader.read_header())
    block = reader.read(int(fields["content-length"]))
    if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("the block does not end where its Content-Length says")
    reader.finish()

    payload_start = 0
    if fields.get("content-type", "").startswith("application/http"):
        header_end = _HTTP_HEADER_END.search(block)
        payload_start = header_end.end() if header_end else len(block)
    record = WarcRecord(offset, fields, block[:payload_start], block[payload_start:])
    _verify_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so its digest can't be checked.
    partial_markers = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields.get("warc-type") != "revisit" and not partial_markers:
        _verify_digest(fields, "warc-payload-digest", record.payload)
    return record


def read_records(
    stream: BinaryIO, name: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[WarcRecord]:
    """Stream and verify an archive's records, keeping only one in memory at a time."""
    reader = _GzipMemberReader(stream, chunk_bytes)
    while (offset := reader.begin_next()) is not None:
        try:
            record = _read_record(reader, offset)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"{name}, record at byte {offset}: {error}"
            ) from error
        yield record
