"""Random access to files by URL, transferring only the byte ranges that are read."""

import io
from http import HTTPStatus
from typing import BinaryIO
from urllib import request

from pyarrow import fs

# Maps Hadoop URI schemes to Arrow schemes for the file systems that Arrow supports.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

_BUFFER_BYTES = 256 * 1024
_TIMEOUT_SECONDS = 60


class HttpRangeReader(io.RawIOBase):
    """A seekable reader for an HTTP resource that sends one range request per read."""

    def __init__(self, url: str):
        self._url = url
        self._position = 0
        self._size = self._fetch(0, 1)[1]

    def _fetch(self, start: int, length: int) -> tuple[bytes, int]:
        """Fetch a byte range and return its content and the total size of the resource."""
        range_request = request.Request(
            self._url, headers={"Range": f"bytes={start}-{start + length - 1}"}
        )
        with request.urlopen(range_request, timeout=_TIMEOUT_SECONDS) as response:
            if response.status != HTTPStatus.PARTIAL_CONTENT:
                raise OSError(f"{self._url} does not serve byte ranges")
            return response.read(), int(
                response.headers["Content-Range"].rpartition("/")[2]
            )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer) -> int:
        length = min(len(buffer), self._size - self._position)
        content = self._fetch(self._position, length)[0] if length > 0 else b""
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def locate(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL to an Arrow file system and path, using credentials from the environment."""
    scheme, colon, rest = url.partition(":")
    return fs.FileSystem.from_uri(ARROW_SCHEMES.get(scheme, scheme) + colon + rest)


def open_url(url: str) -> BinaryIO:
    """Open an HTTP(S) or Arrow-supported URL (file, S3, GCS, HDFS) as a seekable binary file."""
    if url.startswith(("http://", "https://")):
        return io.BufferedReader(HttpRangeReader(url), _BUFFER_BYTES)
    file_system, path = locate(url)
    return file_system.open_input_file(path)
