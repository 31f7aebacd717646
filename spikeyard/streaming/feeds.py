"""Streaming sources for new rows in a data folder, from both landing files and committed loads."""

import json

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators.keyed import is_in_values, union_by_name
from spikeyard.schemas import SCHEMAS
from spikeyard.sources.files import Folder
from spikeyard.sources.layouts import WRITE_COLUMN
from spikeyard.sources.tables import table_path
from spikeyard.sources.warehouse import FILE_NAME, Snapshot, Warehouse

# Split a large backlog into micro-batches so that a failure loses at most one batch of work.
FILES_PER_BATCH = 10_000
# By default Spark ignores a new file that is a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, bookmarks: Folder
) -> DataFrame:
    """Read a table as a resumable stream, up to the latest commit.

    The first call saves the table's current folders in `bookmarks`. Later calls also read folders
    appended since then, excluding those written by failed loads or compactions.
    """
    snapshot = Warehouse(spark, data_dir).snapshot()
    if not bookmarks.has(name):
        bookmarks.create_text(name, json.dumps(_initial_offset(snapshot, name)))
    offset = json.loads(bookmarks.read_text(name))
    if snapshot.created_since(name, offset["version"]):
        raise RuntimeError(
            f"{name} was recreated; start the stream again in a new warehouse"
        )

    managed_folders = [
        *offset["own"],
        *snapshot.appended_since(name, offset["version"]),
    ]
    glob_alternatives = (
        ",".join(folder.removeprefix(f"{name}/") for folder in managed_folders)
        or "none"
    )
    # Passing a path as a glob allows it to be a single file or not to exist yet.
    patterns = [f"{path[:-1]}[{path[-1]}]" for path in offset["others"]]
    patterns.append(f"{data_dir}/{name}/{{{glob_alternatives}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=FILES_PER_BATCH,
        maxFileAge=_UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    is_active = ~is_in_values(FILE_NAME, offset["released"])
    return union_by_name(
        reader.parquet(pattern).filter(is_active) for pattern in patterns
    )


def _initial_offset(snapshot: Snapshot, name: str) -> dict:
    landing_paths = [table_path(snapshot.warehouse.root, name)]
    folders = snapshot.tables[name]["folders"] if name in snapshot else landing_paths
    managed_folders = [
        folder for folder in folders if folder.startswith(f"{name}/{WRITE_COLUMN}=")
    ]
    return {
        "version": snapshot.version,
        "own": managed_folders,
        "others": sorted(set(folders) - set(managed_folders)),
        "released": snapshot.released(name),
    }
