"""Serialize and parse WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import filterfalse
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"

_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_START = re.compile(rb"WARC/[0-9.]+\s*?\n")
_RECORD_END = re.compile(rb"\r?\n\s*WARC/|\s*\Z")
_PADDING = re.compile(rb"\x00*")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BYTES_PER_STEP = 2**14
_MAX_BLOCK_BYTES = 2**31 - 1
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;.*)?\r?\n")


class Record(NamedTuple):
    """Header fields keyed by lowercase name, and the content block (``None`` if truncated)."""

    fields: Mapping[str, str]
    block: bytes | None

    def number(self, name: str) -> int | None:
        """Parse a field as a signed 64-bit integer, or return ``None`` if missing or invalid."""
        value = self.fields.get(name, "")
        is_int64 = (
            re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_int64 else None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), CRLF * 2, block, CRLF * 2])


def read_records(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped WARC file.

    A corrupt region yields one truncated record. Parsing resumes at the next record, which in a
    gzipped file must begin at a gzip member boundary.
    """
    reader_cls = _GzipReader if _MEMBER_START.match(content) else _PlainReader
    stream = reader_cls(content)
    while True:
        fields, resume_offset = {}, None
        try:
            if not (line := next(filterfalse(bytes.isspace, stream), None)):
                return
            resume_offset = stream.place()
            if not _RECORD_START.match(line):
                raise EOFError
            fields = read_fields(stream)
            yield Record(
                fields,
                _read_block(stream, Record(fields, None).number("content-length")),
            )
        except (EOFError, zlib.error):
            yield Record(fields, None)
            stream = reader_cls(
                content,
                reader_cls.next_record(content, resume_offset or stream.place()),
            )


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to an empty line. Leading whitespace marks a continuation line."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    starts = range(0, len(payload), chunk_bytes)
    chunks = [*(payload[start : start + chunk_bytes] for start in starts), b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or ``None`` if that is malformed."""
    stream = io.BytesIO(message)
    stream.readline()
    if not read_fields(stream).get("transfer-encoding", "").lower().endswith("chunked"):
        return stream.read()
    chunks = []
    while size_line := _CHUNK_SIZE.fullmatch(stream.readline()):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (CRLF, b"\n"):
            break
    return None


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_block(stream: _PlainReader | _GzipReader, length: int | None) -> bytes:
    block = stream.read(min(max(length or 0, 0), _MAX_BLOCK_BYTES))
    if len(block) != length or stream.has_overrun(block):
        raise EOFError
    return block


class _PlainReader(io.BytesIO):
    """Reader for an uncompressed file, beginning at offset ``start``."""

    def __init__(self, content: bytes, start: int = 0) -> None:
        super().__init__(content)
        self.seek(start)
        self._content = content

    def has_overrun(self, block: bytes) -> bool:
        """Return whether the last block was truncated and the read ran into the next record."""
        if _RECORD_END.match(self._content, self.tell()):
            return False
        return self.next_record(self._content, self.tell() - len(block)) < self.tell()

    def place(self) -> int:
        """Return the file offset from which to scan for the next record."""
        return self.tell()

    @staticmethod
    def next_record(content: bytes, offset: int) -> int:
        match = _RECORD_START.search(content, offset)
        return match.start() if match else len(content)


class _GzipReader(io.BufferedReader):
    """Reader for a gzipped file, beginning with the member at offset ``start``."""

    def __init__(self, content: bytes, start: int = 0) -> None:
        super().__init__(_GzipMemberStream(content, start), _BYTES_PER_STEP)

    def has_overrun(self, block: bytes) -> bool:
        """Return whether the last block was truncated and the read ran into the next member."""
        return bool(self.readline().strip())

    def place(self) -> int:
        """Return the file offset from which to scan for the next record."""
        return self.raw.start + 1

    @classmethod
    def next_record(cls, content: bytes, offset: int) -> int:
        for match in _MEMBER_START.finditer(content, offset):
            with suppress(EOFError, zlib.error):
                if _RECORD_START.match(
                    cls(content, match.start()).readline(_BYTES_PER_STEP)
                ):
                    return match.start()
        return len(content)


class _GzipMemberStream(io.RawIOBase):
    """Decompresses members in order and, unlike ``gzip``, tracks the current member's ``start``."""

    def __init__(self, content: bytes, start: int) -> None:
        self.start = self._position = start
        self._content = memoryview(content)
        self._inflater = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (
            self._inflater or self._position < len(self._content)
        ):
            if not self._inflater:
                self.start, self._inflater = self._position, zlib.decompressobj(
                    _GZIP_WINDOW
                )
            compressed = self._content[
                self._position : self._position + _BYTES_PER_STEP
            ]
            decompressed = self._inflater.decompress(compressed, len(buffer))
            unconsumed = self._inflater.unused_data or self._inflater.unconsumed_tail
            self._position += len(compressed) - len(unconsumed)
            if self._inflater.eof:
                self._position = _PADDING.match(self._content, self._position).end()
                self._inflater = None
            elif not compressed and not decompressed:
                raise EOFError
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
