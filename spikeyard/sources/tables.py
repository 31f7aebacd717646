"""Readers for a data directory that stores each table as Parquet under `<name>.parquet`.

The directory may also be a warehouse root. Its committed tables then take precedence, so every
job can read the output of a load.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators.keyed import build_key_filter, is_in_values
from spikeyard.schemas import SCHEMAS
from spikeyard.sources.files import Folder
from spikeyard.sources.warehouse import FILE_NAME, Snapshot, Warehouse


class StoredTables(NamedTuple):
    """The four tables that loads append to and reports read from."""

    subjects: DataFrame
    sessions: DataFrame
    neurons: DataFrame
    trials: DataFrame


class RawTables(NamedTuple):
    """Decoded recording files, keyed by `asset_path`. Any table may contain duplicate rows."""

    sessions: DataFrame
    electrodes: DataFrame
    units: DataFrame
    trials: DataFrame

    def named(self, prefix: str) -> dict[str, DataFrame]:
        """Return the tables keyed by `<prefix>_sessions`, `<prefix>_electrodes` and so on."""
        return {f"{prefix}_{name}": df for name, df in self._asdict().items()}


STORED_TABLE_NAMES = StoredTables._fields
RAW_TABLE_NAMES = tuple(f"raw_{name}" for name in RawTables._fields)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def existing_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's current data paths, or an empty list if the table does not exist."""
    return snapshot_paths(Warehouse(spark, data_dir).snapshot(), name)


def snapshot_paths(snapshot: Snapshot, name: str) -> list[str]:
    """Return a table's data paths in a snapshot, falling back to `<name>.parquet` if it exists."""
    if name in snapshot:
        return snapshot.paths(name)
    path = table_path(snapshot.warehouse.root, name)
    return [path] if Folder(snapshot.spark, path).exists() else []


def _read(
    snapshot: Snapshot, name: str, shards: Collection[int] | None = None
) -> DataFrame:
    if name in snapshot:
        return snapshot.read(name, shards)
    path = table_path(snapshot.warehouse.root, name)
    return snapshot.spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_files(
    snapshot: Snapshot, name: str, data_files: Collection[str]
) -> DataFrame:
    if name in snapshot:
        return snapshot.read_files(name, data_files).drop("_file", "_row")
    return _read(snapshot, name).filter(is_in_values(FILE_NAME, data_files))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, in order, from a single snapshot using their declared schemas."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return [_read(snapshot, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table using its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_stored(spark: SparkSession, data_dir: str) -> StoredTables:
    """Read the subjects, sessions, neurons and trials tables."""
    return StoredTables(*read_tables(spark, data_dir, *STORED_TABLE_NAMES))


def read_raw(
    spark: SparkSession, data_dir: str, assets_df: DataFrame | None = None
) -> RawTables:
    """Read the raw tables, optionally filtered to the asset paths in `assets_df`.

    For raw tables written by this library, only the shards containing those paths are scanned.
    """
    if assets_df is None:
        return RawTables(*read_tables(spark, data_dir, *RAW_TABLE_NAMES))
    return read_raw_for_files(Warehouse(spark, data_dir).snapshot(), assets_df)


def read_raw_for_files(
    snapshot: Snapshot, assets_df: DataFrame, data_files: Collection[str] | None = None
) -> RawTables:
    """Read the given assets' raw rows from their shards, or from the Parquet `data_files` if set."""
    filter_by_asset = build_key_filter(assets_df, "asset_path")
    if data_files is not None:
        return RawTables(
            *(
                filter_by_asset(_read_files(snapshot, name, data_files))
                for name in RAW_TABLE_NAMES
            )
        )
    is_sharded = any(name in snapshot for name in RAW_TABLE_NAMES)
    shards = snapshot.shards_of(assets_df, "asset_path") if is_sharded else None
    return RawTables(
        *(filter_by_asset(_read(snapshot, name, shards)) for name in RAW_TABLE_NAMES)
    )
