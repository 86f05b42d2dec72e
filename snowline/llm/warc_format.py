"""Encode and parse WARC 1.1 records, uncompressed or as one gzip member each. Content blocks are read lazily."""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2
_READ_BUFFER_BYTES = 4096
_HEADER_STEP = 512
_MAX_HEADER_BYTES = 16 * 2**20

# A gzip header whose only extra field is "sl", the member's compressed and uncompressed lengths. Crawlers write it
# so that a reader can seek to the next record.
_GZIP_MAGIC = b"\x1f\x8b"
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compression: int | None
) -> bytes:
    """Encode one record, as a gzip member if a `compression` level is given.

    Line breaks in header values are percent-encoded.
    """
    fields = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    raw_header = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([raw_header, _BLANK_LINE, block, _BLANK_LINE])
    if compression is None:
        return record
    body = zlib.compress(record, compression, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _MEMBER_HEADER,
            _MEMBER_START,
            _SKIP_FIELD,
            _MEMBER_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def read_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a function that reads its block.

    The function is only valid until the iterator advances. Unread blocks are skipped without decompression, unless
    their gzip member does not declare its length.
    """
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file_size = file.seek(0, 2)
    file.seek(0)
    stream = _GzipStream(file) if is_gzip else _Stream(file)
    while (raw_header := stream.read_head()) is not None:
        headers = _parse_headers(raw_header)
        remaining = int(headers["content-length"]) + len(_BLANK_LINE)

        def read_block() -> bytes:
            nonlocal remaining
            block, remaining = stream.read(remaining), 0
            return block[: -len(_BLANK_LINE)]

        yield headers, read_block
        stream.skip(remaining)
    if file.tell() > file_size:
        raise CorruptArchiveError("The last record is cut off")


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body if the block is an HTTP message, otherwise the whole block."""
    return (
        block.partition(_BLANK_LINE)[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.lstrip("\r\n").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"A record begins with {raw_header[:40]!r} and has no WARC header"
        )
    return headers


class _Stream:
    """Buffered byte stream over an uncompressed archive."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ahead = bytearray()

    def read_head(self) -> bytes | None:
        """Read up to the next blank line, or return None at the end of the archive."""
        search_start = 0
        while (end := self._ahead.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._ahead) - len(_BLANK_LINE), 0)
            if search_start > _MAX_HEADER_BYTES or not (
                chunk := self._more(_HEADER_STEP)
            ):
                if self._ahead.strip():
                    raise CorruptArchiveError("A record's header has no end")
                return None
            self._ahead += chunk
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        while len(self._ahead) < size:
            self._ahead += self._needed(size - len(self._ahead))
        data = bytes(self._ahead[:size])
        del self._ahead[:size]
        return data

    def skip(self, size: int) -> None:
        remaining = size - len(self._ahead)
        del self._ahead[:size]
        if remaining > 0:
            self._jump(remaining)

    def _needed(self, max_bytes: int) -> bytes:
        if chunk := self._more(max_bytes):
            return chunk
        raise CorruptArchiveError("The last record is cut off")

    def _more(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def _jump(self, size: int) -> None:
        self._file.seek(size, 1)


class _GzipStream(_Stream):
    """Buffered byte stream that decompresses consecutive gzip members."""

    def __init__(self, file: BinaryIO):
        super().__init__(file)
        self._inflater = None
        self._member_end = self._member_left = 0

    def _more(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _READ_BUFFER_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not decompressed:
                raise CorruptArchiveError("The last record is cut off")
            if decompressed:
                return decompressed
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        if header:
            *markers, compressed_size, raw_size = struct.unpack(
                _MEMBER_HEADER, header.ljust(_MEMBER_HEADER_BYTES)
            )
            has_lengths = (
                markers == [_MEMBER_START, _SKIP_FIELD] and compressed_size > 0
            )
            self._member_end, self._member_left = start + compressed_size, (
                raw_size if has_lengths else 0
            )
            self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return bool(header)

    def _jump(self, size: int) -> None:
        if size == self._member_left:
            self._file.seek(self._member_end)
            self._inflater = None
        else:
            while size:
                size -= len(self._needed(min(size, 2**20)))
