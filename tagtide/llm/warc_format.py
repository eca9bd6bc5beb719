"""Serialize WARC records (ISO 28500) and recover them from corrupt files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
# The last byte of every gzip member that `compress_member` returns.
MEMBER_END = b"\x00"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_NEXT_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n")
_CONTINUATION = re.compile(rb"[ \t]++([^\r\n]*)\r\n")
_MANDATORY = ("warc-type", "warc-record-id", "warc-date", "content-length")
_LONGEST_START = len(b"WARC/0.18\r\n")
_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record, with the byte range that it or its gzip member occupies in the file."""

    start: int
    stop: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range that contains no valid record, with its first validation failure."""

    start: int
    stop: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails; the message identifies the failed check."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with its length and block digest, omitting fields that are None."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def compress_member(content: bytes, level: int) -> bytes:
    """Compress `content` as a gzip member, appending an empty member if it is 16 MiB or more."""
    member = gzip.compress(content, level, mtime=0)
    return (
        member if member.endswith(MEMBER_END) else member + gzip.compress(b"", mtime=0)
    )


def recover_records(
    archive: BinaryIO, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in file order.

    After a validation failure, scanning resumes at the next gzip header or version line. Candidates
    that also fail extend the same corrupt range, up to the next valid record or member. The archive
    must be seekable; only one record or member of at most `max_record_bytes` is held at a time.
    """
    return _recover_records(archive, max_record_bytes, in_member=False)


def _recover_records(
    archive: BinaryIO, limit: int, in_member: bool
) -> Iterator[Record | CorruptRange]:
    offset, size, corrupt_range = 0, archive.seek(0, io.SEEK_END), None
    while offset < size:
        try:
            if (
                not in_member
                and _read_range(archive, offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                decompressed, stop = _inflate(archive, offset, limit)
                member_items = _recover_records(decompressed, limit, in_member=True)
                items = (
                    item._replace(start=offset, stop=stop) for item in member_items
                )
            else:
                items = [_parse_record(archive, offset, size, limit)]
                stop = items[0].stop
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, size, str(error))
            offset = _find_next_start(archive, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(stop=offset)
        yield from items
        offset, corrupt_range = stop, None
    if corrupt_range:
        yield corrupt_range


def _read_range(archive: BinaryIO, start: int, length: int) -> bytes:
    archive.seek(start)
    return archive.read(length)


def _find_next_start(archive: BinaryIO, start: int, size: int) -> int:
    """Return the offset of the next gzip header or version line, or `size` if there is none."""
    for offset in range(start, size, _CHUNK_BYTES):
        if match := _NEXT_START.search(
            _read_range(archive, offset, _CHUNK_BYTES + _LONGEST_START)
        ):
            return offset + match.start()
    return size


def _inflate(archive: BinaryIO, start: int, limit: int) -> tuple[BinaryIO, int]:
    """Decompress the gzip member at `start` and return its content and end offset."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = io.BytesIO()
    archive.seek(start)
    while not decompressor.eof:
        if not (chunk := archive.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("gzip member is cut off")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        if content.tell() > limit:
            raise _CorruptRecordError("gzip member is too large")
    return content, archive.tell() - len(decompressor.unused_data)


def _read_header(archive: BinaryIO, start: int, limit: int) -> dict[str, str]:
    """Parse the header fields at `start`, leaving the archive positioned at the content block."""
    archive.seek(start)
    if not _VERSION_LINE.fullmatch(archive.readline(_LONGEST_START)):
        raise _CorruptRecordError("no version line")
    fields, line = {}, archive.readline(limit)
    while field := _FIELD.fullmatch(line):
        parts = [field[2]]
        while continuation := _CONTINUATION.fullmatch(line := archive.readline(limit)):
            parts.append(continuation[1])
        fields[field[1].decode().lower()] = (
            b" ".join(parts).decode(errors="replace").strip(" \t")
        )
    if line != b"\r\n" or not all(name in fields for name in _MANDATORY):
        raise _CorruptRecordError("header is incomplete")
    return fields


def _parse_record(archive: BinaryIO, start: int, size: int, limit: int) -> Record:
    fields = _read_header(archive, start, limit)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("length is no number")
    length = int(fields["content-length"])
    end = archive.tell() + length
    if end > size or _read_range(archive, end, len(RECORD_END)) != RECORD_END:
        raise _CorruptRecordError("record does not end at its length")
    if length > limit:
        raise _CorruptRecordError("record is too large")
    block = _read_range(archive, end - length, length)
    if not _is_digest_valid(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest differs")
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
    # Skip the payload digest for chunked or truncated responses: writers disagree on their payload.
    verify_payload = (
        "warc-truncated" not in fields and b"chunked" not in http_head.lower()
    )
    if fields["warc-type"] == "response" and verify_payload:
        if not _is_digest_valid(fields.get("warc-payload-digest", ""), payload):
            raise _CorruptRecordError("payload digest differs")
    return Record(start, end + len(RECORD_END), fields, http_head, payload)


def _is_digest_valid(digest_field: str, content: bytes) -> bool:
    """Verify a base32 or hex digest; a missing digest or unknown algorithm counts as valid."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (base32_digest, digest.hex())
