"""Encode and validate WARC records (ISO 28500), and recover them from possibly corrupt files."""

import base64
import bisect
import contextlib
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Generator, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_START_BYTES = 10
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_PAGE_BYTES = 1 << 23
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CORRUPT_GZIP_MESSAGE = "gzip member is corrupt"


class CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


class Record(NamedTuple):
    """A parsed record. ``fields`` has lowercase keys; ``payload`` is the block without its HTTP headers."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class FileSegment(NamedTuple):
    """A byte range that either holds a ``record`` or is a gap, skipped because of a ``problem``."""

    offset: int
    length: int
    record: Record | None = None
    problem: str | None = None


class _GzipMember(io.RawIOBase):
    """A seekable stream over the decompressed contents of a gzip member.

    ``size`` is the decompressed size, ``end`` the file offset where reading stopped, and ``problem`` the
    error, if any. Only one page is kept in memory; the others are decompressed again on demand from a
    checkpoint of the decompressor state.
    """

    def __init__(self, file: BinaryIO, position: int):
        self._file = file
        self._pages = []
        self._position = 0
        self.size = 0
        self.end = position
        self.problem = None
        decompressor = zlib.decompressobj(wbits=31)
        while not (decompressor.eof or self.problem):
            self._pages.append((self.size, self.end, decompressor.copy()))
            self._page, self.end, self.problem = self._inflate(self.end, decompressor)
            self._page_start, self.size = self.size, self.size + len(self._page)

    def _inflate(
        self, position: int, decompressor
    ) -> tuple[bytearray, int, str | None]:
        page = bytearray()
        self._file.seek(position)
        while not decompressor.eof and len(page) < _PAGE_BYTES:
            if not (data := self._file.read(_READ_BYTES)):
                return page, self._file.tell(), "gzip member is cut off"
            checkpoint = decompressor.copy()
            try:
                page += decompressor.decompress(data)
            except zlib.error:
                # A failed call returns nothing, so retry byte by byte to recover data up to the corruption.
                with contextlib.suppress(zlib.error):
                    for i in range(len(data)):
                        page += checkpoint.decompress(data[i : i + 1])
                return page, self._file.tell(), _CORRUPT_GZIP_MESSAGE
        return page, self._file.tell() - len(decompressor.unused_data), None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self.size)[whence]
        return self._position

    def readinto(self, buffer) -> int:
        page_index = (
            bisect.bisect_right(self._pages, self._position, key=lambda page: page[0])
            - 1
        )
        start, position, decompressor = self._pages[page_index]
        if start != self._page_start:
            self._page_start, self._page = (
                start,
                self._inflate(position, decompressor.copy())[0],
            )
        data = self._page[self._position - start : self._position - start + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its length and block digest, as a separate gzip member if compressed."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level=4, wbits=31) if compress else record


def salvage(file: BinaryIO, size: int, max_record_bytes: int) -> Iterator[FileSegment]:
    """Yield a file's valid records and the gaps between them, which together cover every byte.

    After a validation failure, the scan resynchronizes at the next gzip member or version line that passes
    all checks. Within a member, it resynchronizes on version lines in the same way.
    """
    recovered = {}

    def read_at(position: int) -> Generator[FileSegment, None, int]:
        file.seek(position)
        if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            return (
                yield from _read_member_at(file, position, max_record_bytes, recovered)
            )
        segment = _read_record_at(file, position, max_record_bytes)
        # Skip duplicates: rescanning a damaged member finds any records it stored uncompressed again.
        if position >= recovered.get(segment.record.fields["warc-record-id"], 0):
            yield segment
        return position + segment.length

    return _scan_segments(file, size, _RECORD_START_PATTERN, read_at)


def _scan_segments(
    file: BinaryIO, size: int, start_pattern: re.Pattern, read_at: Callable
) -> Iterator[FileSegment]:
    """Yield the segments from ``read_at`` and the gaps between them.

    ``read_at`` yields the segments at a position and returns the next position, or raises
    ``CorruptRecordError``.
    """
    position, gap = 0, None
    while position < size:
        segments = read_at(position)
        try:
            first = next(segments)
            if gap:
                yield gap._replace(length=position - gap.offset)
            gap = None
            yield first
            position = yield from segments
        except StopIteration as stop:
            position = stop.value
        except CorruptRecordError as error:
            gap = gap or FileSegment(position, 0, problem=str(error))
            position = _find_next_start(file, position + 1, size, start_pattern)
    if gap:
        yield gap._replace(length=size - gap.offset)


def _find_next_start(
    file: BinaryIO, position: int, size: int, start_pattern: re.Pattern
) -> int:
    for start in range(position, size, _READ_BYTES):
        file.seek(start)
        if match := start_pattern.search(file.read(_READ_BYTES + _START_BYTES)):
            return start + match.start()
    return size


def _read_member_at(
    file: BinaryIO, position: int, max_bytes: int, recovered: dict[str, int]
) -> Generator[FileSegment, None, int]:
    """Yield the records and gaps of a gzip member and return its end offset.

    A damaged member raises ``CorruptRecordError``, immediately if it has a single record. Otherwise its
    valid records are yielded first and their ids mapped to its end offset in ``recovered``. If the member
    is corrupt rather than truncated, only records with a block digest are recovered.
    """
    member = _GzipMember(file, position)
    content = io.BufferedReader(member)
    length = 0 if member.problem else member.end - position
    if (
        member.problem
        and _find_next_start(content, 1, member.size, _VERSION_LINE) == member.size
    ):
        raise CorruptRecordError(member.problem)

    def read_at(start: int) -> Generator[FileSegment, None, int]:
        yield (record_segment := _read_record_at(content, start, max_bytes))
        return start + record_segment.length

    for segment in _scan_segments(content, member.size, _VERSION_LINE, read_at):
        if segment.problem and segment.length == member.size:
            raise CorruptRecordError(member.problem or segment.problem)
        if member.problem:
            if segment.problem or (
                member.problem == _CORRUPT_GZIP_MESSAGE
                and not _has_digest(segment.record)
            ):
                continue
            recovered[segment.record.fields["warc-record-id"]] = member.end
        yield segment._replace(offset=position, length=length)
    if member.problem:
        raise CorruptRecordError(member.problem)
    return member.end


def _has_digest(record: Record) -> bool:
    return (
        record.fields.get("warc-block-digest", "").lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _read_record_at(file: BinaryIO, position: int, max_bytes: int) -> FileSegment:
    file.seek(position)
    record = _read_record(file, max_bytes)
    return FileSegment(position, file.tell() - position, record)


def _read_record(file: BinaryIO, max_bytes: int) -> Record:
    fields = _read_header(file)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("content length is no number")
    if (length := int(fields["content-length"])) > max_bytes:
        raise CorruptRecordError("record is too large")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("block does not end where its length says")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest differs")
    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    # Skip chunked payloads, whose digest may have been computed after decoding.
    if has_full_payload and b"chunked" not in http_headers.lower():
        if not _digest_matches(fields.get("warc-payload-digest", ""), payload):
            raise CorruptRecordError("payload digest differs")
    return Record(fields, http_headers, payload)


def _read_header(file: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(file.read(_START_BYTES)):
        raise CorruptRecordError("no version line")
    fields, name, remaining_bytes = {}, None, _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not text.endswith("\r\n"):
            raise CorruptRecordError("header is cut off")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise CorruptRecordError("header is malformed")
        fields[name] = value.strip()
    if not all(name in fields for name in _MANDATORY_FIELDS):
        raise CorruptRecordError("header lacks a mandatory field")
    return fields


def _digest_matches(expected_digest: str, data: bytes) -> bool:
    """Verify ``data`` against a digest. A missing digest or an unsupported algorithm counts as a match."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().rstrip("=").lower(),
    )
