"""Test helpers for inspecting what a job reads and writes."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from spikeyard.runtime import configured


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a query and sum a metric across its scans, such as 'numFiles' or 'numOutputRows'."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply(metric).value() for n in range(scans.size())
    )


def data_files(directory: Path | str, pattern: str = "*") -> set[Path]:
    """Recursively list the Parquet files under the subdirectories matching a glob pattern."""
    return {
        file
        for file in Path(directory).glob(f"{pattern}/**/*.parquet")
        if file.is_file()
    }


@contextmanager
def ruined(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that a job fails if it opens any of them.

    File sizes and timestamps are preserved so that file listings show no change.
    """

    def overwrite(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        overwrite(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            overwrite(file, content)
