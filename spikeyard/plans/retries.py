"""Skip previously rejected files in batch loads until new data arrives for them.

Rejected files are spread across all shards, so retrying them all would scan every raw table on
every run. Instead, a rejected file is marked as *stalled* until `inventory` detects its path in a
raw Parquet file that no earlier load has seen.
"""

from pyspark.sql import DataFrame

from spikeyard.runtime import materialize
from spikeyard.sources.warehouse import Change

STALLED_FILES = "stalled_files"


def reset_stalled_files(change: Change, new_files: DataFrame) -> None:
    """Make stalled files eligible for retry if their `asset_path` appears in `new_files`."""
    if STALLED_FILES in change:
        change.delete(STALLED_FILES, new_files.select("asset_path").distinct())


def exclude_stalled_files(listing: DataFrame, change: Change) -> DataFrame:
    """Filter stalled files out of the listing."""
    if STALLED_FILES not in change:
        return listing
    return materialize(
        listing.join(change.read(STALLED_FILES), "asset_path", "left_anti")
    )


def stall(change: Change, faults: DataFrame) -> None:
    """Mark the files rejected by the current load from the raw tables as stalled."""
    if not faults.isEmpty():
        change.append(STALLED_FILES, faults.select("asset_path").distinct())
