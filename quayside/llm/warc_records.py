"""Serializer and streaming reader for WARC 1.1 (ISO 28500) records, stored one per gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16
_MAX_HEADER_BYTES = 2**24


class WarcRecord(NamedTuple):
    """A record with its compressed ``offset``, header fields keyed by lowercase name, and any validation error."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes | None
    problem: str | None


class _CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one correctly framed record."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize a record as one gzip member, omitting None fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records in a file, holding only one in memory at a time.

    Each corrupt byte range yields a single record with no fields, and reading resumes at the next valid gzip member.
    """
    reader, in_corrupt_range = _Members(stream), False
    while (offset := reader.start_next()) is not None:
        try:
            fields, block = _parse_record(reader)
        except (_CorruptRecordError, zlib.error) as error:
            if not in_corrupt_range:
                yield WarcRecord(offset, {}, None, str(error))
            in_corrupt_range = True
            reader.seek_member_after(offset)
        else:
            in_corrupt_range = False
            yield _validate_record(offset, fields, block)


def _parse_record(reader: "_Members") -> tuple[dict[str, str], bytes]:
    header = reader.read_header().decode(errors="replace")
    version, *lines = (
        header.replace("\r\n\t", " ").replace("\r\n ", " ").rstrip("\r\n").split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal() and len(length) < 19):
        raise _CorruptRecordError("not a WARC header")
    block = reader.read(int(length))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _CorruptRecordError("Content-Length does not frame the record")
    return fields, block


def _validate_record(offset: int, fields: dict[str, str], block: bytes) -> WarcRecord:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = (
        None
        if fields.get("warc-type") == "revisit"
        else block.partition(_BLANK_LINE)[2] if is_http else block
    )
    for name, content in (("block", block), ("payload", payload)):
        expected_digest = fields.get(f"warc-{name}-digest")
        if (
            expected_digest
            and content is not None
            and not _matches_digest(content, expected_digest)
        ):
            return WarcRecord(
                offset, fields, payload, f"the {name} does not match its digest"
            )
    return WarcRecord(offset, fields, payload, None)


def _matches_digest(content: bytes, expected_digest: str) -> bool:
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


class _Members:
    """Sequential reader that lazily decompresses the gzip members of a stream with bounded read-ahead."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._compressed = b""
        self._plain = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def start_next(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the stream."""
        self._compressed = self._compressed or self._stream.read(_READ_BYTES)
        self._plain, self._inflater = bytearray(), zlib.decompressobj(_GZIP_WBITS)
        return self._stream.tell() - len(self._compressed) if self._compressed else None

    def read(self, size: int) -> bytes:
        """Read the next ``size`` decompressed bytes, or fewer if the member ends."""
        while len(self._plain) < size and not self._inflater.eof:
            self._inflate()
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def read_header(self) -> bytes:
        """Read up to and including the first blank line."""
        while (end := self._plain.find(_BLANK_LINE)) < 0:
            if self._inflater.eof or len(self._plain) > _MAX_HEADER_BYTES:
                raise _CorruptRecordError("not a WARC header")
            self._inflate()
        return self.read(end + len(_BLANK_LINE))

    def seek_member_after(self, offset: int) -> None:
        """Advance to the next gzip magic number after ``offset``, which may mark the start of a member."""
        self._stream.seek(offset + 1)
        buffer = b""
        while (start := buffer.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._compressed = buffer[start:] if start >= 0 else b""

    def _inflate(self) -> None:
        compressed = self._compressed or self._stream.read(_READ_BYTES)
        if not compressed:
            raise _CorruptRecordError("the file ends within a record")
        self._plain += self._inflater.decompress(compressed, _READ_BYTES)
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
