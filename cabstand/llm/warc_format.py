"""Encode WARC 1.1 records, one per gzip member, and read them starting from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

# Some servers use bare LF line endings instead of CRLF.
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)

# Maximum size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 65535

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when there is no complete, valid record at an expected offset."""


@dataclass(frozen=True)
class Record:
    """A WARC record spanning bytes ``start`` to ``end`` of its file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The de-chunked body if the block is an HTTP message, otherwise the raw block."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        if not (separator := _HTTP_HEADER_END_PATTERN.search(self.block)):
            return b""
        body = self.block[separator.end() :]
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(self.block, 0, separator.start())
            else body
        )


def encode_gzip_member(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member, omitting null headers and escaping header line breaks."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header_bytes = "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_FORMAT
    )


class ArchiveReader:
    """Buffered reader for an open ``.warc.gz`` file of ``size`` bytes.

    Corrupt data raises :class:`CorruptArchiveError`. With ``report_damage``, it is instead returned
    as a record of type ``damaged`` that extends to the next verified record boundary.
    """

    def __init__(self, file: BinaryIO, size: int, report_damage: bool = False) -> None:
        self._file = file
        self._size = size
        self._report_damage = report_damage
        self._held_from, self._held = 0, b""

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in a byte range, reading past ``stop`` to complete them.

        Ranges that cover a file yield each record exactly once. The last few records before corrupt
        data cannot be distinguished from payload bytes, so the preceding range handles both those
        records and the corrupt data.
        """
        offset = self._first_boundary(start, stop) if start else 0
        while offset < self._size and (offset < stop or not self._is_boundary(offset)):
            try:
                record = self._record_at(offset)
            except CorruptArchiveError as error:
                if not self._report_damage:
                    raise
                record = self._damage_at(offset, str(error))
            yield record
            offset = record.end

    def _first_boundary(self, start: int, stop: int) -> int:
        """Return the first verified record boundary in a range, or the file size if none exists."""
        return next(
            filter(self._is_boundary, self._magic_offsets(start, stop)), self._size
        )

    def _magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            data = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            match_index = -1
            while (match_index := data.find(_GZIP_MAGIC, match_index + 1)) >= 0:
                yield chunk_start + match_index

    def _is_boundary(self, start: int) -> bool:
        """Check whether consecutive valid records span more than a stored block or reach EOF.

        A payload may be a nested archive whose members appear verbatim in the file and decode
        successfully. Such false positives are confined to one stored block and never reach EOF.
        """
        offset = start
        try:
            while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
                offset = self._record_at(offset).end
        except CorruptArchiveError:
            return False
        return True

    def _damage_at(self, start: int, reason: str) -> Record:
        end = self._first_boundary(start + 1, self._size)
        headers = {
            "warc-type": "damaged",
            "damage": reason,
            "damaged-bytes": str(end - start),
        }
        return Record(start, end, headers, b"")

    def _record_at(self, start: int) -> Record:
        content, end = self._inflate(start)
        header_bytes, _, remainder = content.partition(_BLANK_LINE)
        headers = _parse_headers(header_bytes.decode(errors="replace"))
        content_length = headers.get("content-length", "")
        if not (
            content_length.isdecimal()
            and remainder[int(content_length) :] == _BLANK_LINE
        ):
            raise CorruptArchiveError(
                f"the member at byte {start} is not one whole record"
            )
        return Record(start, end, headers, remainder[: int(content_length)])

    def _inflate(self, start: int) -> tuple[bytes, int]:
        """Decompress a gzip member, verify its checksum and return its content and end offset."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _INFLATE_BYTES)
            offset += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no valid gzip member at byte {start}: {error}"
                ) from error
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                raise CorruptArchiveError(
                    f"the member at byte {start} is cut off or no WARC record"
                )
        return bytes(content), offset - len(decompressor.unused_data)

    def _read(self, offset: int, n_bytes: int) -> bytes:
        stop = min(offset + n_bytes, self._size)
        if offset < self._held_from or stop > self._held_from + len(self._held):
            self._file.seek(offset)
            self._held_from, self._held = offset, self._file.read(_READ_BYTES)
        return self._held[offset - self._held_from : stop - self._held_from]


def _parse_headers(header_text: str) -> dict[str, str]:
    """Unfold and parse the headers after the version line, joining repeated fields with commas."""
    headers: dict[str, str] = {}
    for line in _HEADER_FOLD_PATTERN.sub(" ", header_text).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        headers[name] = (
            value if headers.get(name, value) == value else f"{headers[name]}, {value}"
        )
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if the crawler de-chunked or truncated it."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body
