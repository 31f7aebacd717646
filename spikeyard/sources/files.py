"""Access to small metadata files on any file system available to the Spark session."""

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def url(self) -> str:
        """The percent-encoded URI, as required by Arrow."""
        return quote(self.uri, "/:@")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file with the given name."""
        return self._files.exists(self._make_path(self._path, name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(self._make_path(self._path, pattern))
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        ]

    def data_files(self) -> dict[str, int]:
        """Map file names to sizes in bytes, excluding hidden files that Parquet readers ignore."""
        statuses = self._files.listStatus(self._path)
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {name: size for name, size in sizes.items() if name[0] not in "_."}

    def total_bytes(self) -> int:
        """Return the total size in bytes of everything under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_path = self._make_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._make_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")
