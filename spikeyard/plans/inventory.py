"""An index of the recordings in each raw Parquet file, used for file pruning during loads.

Shard pruning only works for raw tables written by this library, and shards grow with the archive.
The inventory supports any layout: a file's asset paths are read once when it arrives, and after
that the file is scanned only for recordings that it contains.
"""

from pyspark.sql import DataFrame

from spikeyard.operators.keyed import collect_distinct_keys, is_in_values, union_by_name
from spikeyard.plans import retries
from spikeyard.runtime import materialize_with_count
from spikeyard.sources.tables import (
    RAW_TABLE_NAMES,
    RawTables,
    snapshot_paths,
    read_raw_for_files,
)
from spikeyard.sources.warehouse import FILE_NAME, Change, Warehouse

# One row per raw Parquet `file` version and `asset_path` in it; the path is null if it has none.
RAW_INVENTORY = "paths_in_raw_files"
# Maximum file names in a scan filter. Larger scans fall back to shards and return the same rows.
_MOST_NAMED_FILES = 20_000


class RawInventory:
    """A snapshot of a data directory's raw tables for a single load.

    The constructor stages inventory entries for files that arrived since the last load, and resets
    their stalled recordings for retry. Files that arrive later are picked up by the next load.
    """

    def __init__(self, change: Change, data_dir: str):
        self._change = change
        self._source = Warehouse(change.spark, data_dir).snapshot()
        tables = [
            folders
            for name in RAW_TABLE_NAMES
            if (folders := snapshot_paths(self._source, name))
        ]
        if tables:
            self._enter_landed(tables)

    def rows_of(self, recordings: DataFrame) -> RawTables:
        """Read the raw rows of the given recordings from the files that contain them."""
        matching_files = None
        if RAW_INVENTORY in self._change:
            entries = self._change.read(RAW_INVENTORY).join(
                recordings, "asset_path", "left_semi"
            )
            matching_files = collect_distinct_keys(entries, "file", _MOST_NAMED_FILES)
        return read_raw_for_files(self._source, recordings, matching_files)

    def _enter_landed(self, tables: list[list[str]]) -> None:
        change = self._change
        spark = self._change.spark
        file_expr = f"{FILE_NAME} AS file"
        listing = spark.read.load(
            sum(tables, []), "binaryFile", recursiveFileLookup=True
        )
        new_files = listing.selectExpr(
            file_expr, "length AS n_bytes", "modificationTime AS modified_at"
        )
        asset_paths = union_by_name(
            spark.read.schema("asset_path string")
            .parquet(*folders)
            .selectExpr(file_expr, "asset_path")
            for folders in tables
        )
        if RAW_INVENTORY in change:
            indexed_files = change.read(RAW_INVENTORY).drop("asset_path").distinct()
            new_files, n_new_files = materialize_with_count(
                new_files.subtract(indexed_files)
            )
            if not n_new_files:
                return
            if file_names := collect_distinct_keys(
                new_files, "file", _MOST_NAMED_FILES
            ):
                asset_paths = asset_paths.filter(is_in_values("file", file_names))
        entries = change.append(
            RAW_INVENTORY, new_files.join(asset_paths.distinct(), "file", "left")
        )
        retries.reset_stalled_files(change, entries)
