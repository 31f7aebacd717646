"""Find record boundaries in a WARC file (ISO 28500) using bounded memory."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)*+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})\r", re.IGNORECASE
)
_SMALL_STEP = 1 << 12
# Also the maximum size of a record header, in bytes.
_LARGE_STEP = 1 << 20
_MAX_START_MARKER_BYTES = 16


class Framing:
    """Split a seekable file into byte ranges, one per record or, if `zipped`, per gzip member."""

    def __init__(self, file: BinaryIO, zipped: bool):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._record_at = self._zipped_record if zipped else self._plain_record
        self._opening = _GZIP_START if zipped else _RECORD_START

    def stretches(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, int, bytes | None]]:
        """Yield (start, end, header) for contiguous byte ranges covering `start` to `stop`.

        A range that is not a valid record has no header and ends at the next valid record.
        """
        while start < stop:
            end, header = self._record_at(start) or (self.next_record(start + 1), None)
            yield start, end, header
            start = end

    def next_record(self, start: int) -> int:
        """Return the offset of the first valid record at or after `start`, or the file size."""
        for offset in range(start, self._size, _LARGE_STEP):
            for match in self._opening.finditer(
                self._read(offset, _LARGE_STEP + _MAX_START_MARKER_BYTES)
            ):
                if self._record_at(offset + match.start()):
                    return offset + match.start()
        return self._size

    def digest(self, start: int, end: int) -> bytes:
        """Return the SHA-256 digest of a byte range as stored, without decompressing it."""
        hasher = hashlib.sha256()
        for offset in range(start, end, _LARGE_STEP):
            hasher.update(self._read(offset, min(_LARGE_STEP, end - offset)))
        return hasher.digest()

    def _read(self, start: int, n_bytes: int) -> bytes:
        self._file.seek(min(start, self._size))
        return self._file.read(n_bytes)

    def _plain_record(self, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and header of the record at `start`, or None if it is malformed."""
        matches = (
            _HEADER_PATTERN.match(self._read(start, size))
            for size in (_SMALL_STEP, _LARGE_STEP)
        )
        header = next(filter(None, matches), None)
        if not header or not (length := _CONTENT_LENGTH_PATTERN.search(header[0])):
            return None
        end = start + header.end() + int(length[1])
        is_terminated = self._read(end, len(RECORD_END)) == RECORD_END
        return (end + len(RECORD_END), header[0]) if is_terminated else None

    def _zipped_record(self, start: int) -> tuple[int, bytes] | None:
        inflater = zlib.decompressobj(wbits=31)
        prefix = b""
        end = start
        try:
            while not inflater.eof and (chunk := self._read(end, _SMALL_STEP)):
                prefix += inflater.decompress(chunk)[: _LARGE_STEP - len(prefix)]
                end += len(chunk)
        except zlib.error:
            return None
        header = _HEADER_PATTERN.match(prefix)
        return (
            (end - len(inflater.unused_data), header[0])
            if inflater.eof and header
            else None
        )
