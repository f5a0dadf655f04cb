"""Serialize individual WARC 1.1 (ISO 28500) records and iterate over the records in a file."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_HEADER_CHUNK_BYTES = 768

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
# Readers that support the field can skip a record without decompressing it; others ignore it.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIPPABLE_GZIP_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"sl", 8)
)
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_SKIPPABLE_GZIP_PREFIX) + _UINT32_PAIR.size


class MalformedArchiveError(ValueError):
    """Raised when a file is corrupt, truncated or not a WARC archive."""


@dataclass(frozen=True)
class Record:
    """A WARC record with ``headers`` keyed by lowercase name and a lazily read block.

    ``read_block`` may be called once, before advancing to the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record as plain bytes or a standalone gzip member, adding ``Content-Length``."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    if any("\n" in line or "\r" in line for line in lines):
        raise ValueError(f"A WARC header cannot hold a line break: {lines}")
    raw_headers = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([raw_headers, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])
    if not compress:
        return record
    compressed = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    member_size = _MEMBER_HEADER_BYTES + len(compressed) + _UINT32_PAIR.size
    skip_lengths, trailer = (
        _UINT32_PAIR.pack(value, len(record))
        for value in (member_size, zlib.crc32(record))
    )
    return b"".join([_SKIPPABLE_GZIP_PREFIX, skip_lengths, compressed, trailer])


def read_records(
    file: BinaryIO, start: int = 0, end: float = float("inf"), offset: int = 0
) -> Iterator[Record]:
    """Yield the records of a seekable file that start in the byte range ``[start, end)``.

    Scanning begins at ``offset``, a known record boundary at or before ``start``. Searching for the
    next header instead could falsely match a WARC header embedded in a payload.

    A compressed file without skip lengths is not splittable. It is read in full by the range in
    which it starts, and its record offsets refer to the decompressed stream.
    """
    while offset < end:
        file.seek(offset)
        header = file.read(_MEMBER_HEADER_BYTES)
        if len(header) < _MEMBER_HEADER_BYTES or not header.startswith(
            _SKIPPABLE_GZIP_PREFIX
        ):
            file.seek(offset)
            if not header.startswith(_GZIP_MAGIC):
                yield from _read_plain_records(file, start, end)
            elif offset >= start:
                yield from _read_plain_records(
                    gzip.GzipFile(fileobj=file), 0, float("inf")
                )
            return
        member_size, _ = _UINT32_PAIR.unpack_from(header, len(_SKIPPABLE_GZIP_PREFIX))
        if member_size <= len(header):
            raise MalformedArchiveError(f"Impossible skip length at byte {offset}")
        if offset >= start:
            yield _read_gzip_record(
                offset, header + _read_exactly(file, member_size - len(header))
            )
        offset += member_size


def parse_http_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and body of an HTTP message, decoding chunked transfer encoding."""
    separator = re.search(rb"\r?\n\r?\n", block)
    raw_headers, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    status_match = re.match(rb"HTTP/\S+ (\d{3})", raw_headers)
    chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", raw_headers)
    return int(status_match[1]) if status_match else None, (
        _decode_chunked_body(body) if chunked else body
    )


def _read_plain_records(stream: BinaryIO, start: int, end: float) -> Iterator[Record]:
    while (offset := stream.tell()) < end and (
        line := stream.readline(_MAX_HEADER_BYTES)
    ):
        raw_headers = bytearray(line)
        while not raw_headers.endswith(_HEADER_TERMINATOR):
            if len(raw_headers) > _MAX_HEADER_BYTES or not (
                line := stream.readline(_MAX_HEADER_BYTES)
            ):
                raise MalformedArchiveError(f"The headers at byte {offset} do not end")
            raw_headers += line
        headers, length = _parse_headers(
            bytes(raw_headers[: -len(_HEADER_TERMINATOR)]), offset
        )
        block_end = stream.tell() + length
        if offset >= start:
            yield Record(offset, headers, lambda: _read_exactly(stream, length))
        stream.seek(block_end)
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise MalformedArchiveError(
                f"The record at byte {offset} is not as long as it says"
            )


def _read_gzip_record(offset: int, member: bytes) -> Record:
    """Decompress just enough of a gzip member to parse its WARC headers."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffer = decompressor.decompress(member, _HEADER_CHUNK_BYTES)
    while _HEADER_TERMINATOR not in buffer:
        if not (
            chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
        ):
            raise MalformedArchiveError(f"The headers at byte {offset} do not end")
        buffer += chunk
    raw_headers, _, buffer = buffer.partition(_HEADER_TERMINATOR)
    headers, length = _parse_headers(raw_headers, offset)

    def read_block() -> bytes:
        content = buffer + decompressor.decompress(decompressor.unconsumed_tail)
        if not decompressor.eof or content[length:] != _HEADER_TERMINATOR:
            raise MalformedArchiveError(
                f"The record at byte {offset} is not as long as it says"
            )
        return content[:length]

    return Record(offset, headers, read_block)


def _parse_headers(raw_headers: bytes, offset: int) -> tuple[dict[str, str], int]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or "warc-type" not in headers
    ):
        raise MalformedArchiveError(f"No WARC record begins at byte {offset}")
    return headers, int(length)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise MalformedArchiveError("The file ends inside a record")
    return content


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is: some crawlers decode it but keep the header."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,12})(;.*)?\s*", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body
