"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned JSON commit file then lists each table's folders and
any *released* (logically removed) files in them, and readers use the latest commit. A failed job
therefore exposes no partial writes, a DataFrame stays pinned to the version it was read from, and
no file is ever overwritten or deleted. Only one writer at a time is supported. A concurrent writer
fails on commit, but only on file systems with atomic rename, such as HDFS and local disks; on an
object store, callers must serialise writers themselves.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, max_by, struct
from pyspark.sql.types import StructType

from spikeyard.operators.keyed import lookup, is_in_values, union_by_name
from spikeyard.runtime import run_concurrently, new_scratch_path
from spikeyard.sources import layouts
from spikeyard.sources.files import Folder
from spikeyard.sources.layouts import SHARD_COLUMN, WRITE_COLUMN, Layout

# Config key for a new warehouse's shard count. Defaults to one shard per cluster core.
SHARDS_SETTING = "spark.spikeyard.shards"
# SQL expression for a row's source file. For managed files, the table location is stripped.
FILE_NAME = f"substring_index(_metadata.file_path, '/{WRITE_COLUMN}=', -1)"

_VERSION = "_version"
_LEAST_SHARDS = 8
# Each bucket is read by one task. It is skewed above both this size and this multiple of the mean.
_HOT_BUCKET_BYTES = 256 * 2**20
_HOT_BUCKET_FACTOR = 2


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _is_external(folder: str) -> bool:
    """Return whether a folder is external (a full URI) rather than managed (a relative path)."""
    return ":/" in folder


def _parse_write_id(folder: str) -> str:
    return re.search(f"/{WRITE_COLUMN}=([^/]+)", folder)[1]


def _parse_commit_version(folder: str) -> int:
    """Return the commit version that a managed folder was written for."""
    return int(_parse_write_id(folder)[:10])


def _parent_folder(name: str, file: str) -> str:
    return f"{name}/{WRITE_COLUMN}={posixpath.dirname(file)}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from any plan using it."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


class Warehouse:
    """A set of tables stored under `root`, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse"))
        self.commits = Folder(spark, f"{self.root}/_commits")

    def latest_version(self) -> int:
        """Return the latest commit version, using binary search to avoid a slow file listing."""
        low, high = 0, 1
        while self.commits.has(_commit_filename(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.commits.has(_commit_filename(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def begin(self) -> "Change":
        """Begin a transaction on top of the latest commit."""
        return Change(self)

    def publish(self, **tables: DataFrame) -> "Snapshot":
        """Replace the given tables in one commit."""
        change = self.begin()
        change.write(replace=tables)
        return change.commit()


class Snapshot:
    """A consistent view of a warehouse. `batches` maps each stream to its last applied batch ID."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = spark = warehouse.spark
        self.version = warehouse.latest_version()
        if self.version:
            state = json.loads(
                warehouse.commits.read_text(_commit_filename(self.version))
            )
        else:
            default_shards = max(spark.sparkContext.defaultParallelism, _LEAST_SHARDS)
            n_shards = int(spark.conf.get(SHARDS_SETTING, str(default_shards)))
            state = {"tables": {}, "batches": {}, "notes": {}, "n_shards": n_shards}
        self.tables: dict[str, dict] = state["tables"]
        self.batches: dict[str, int] = state["batches"]
        self.n_shards: int = state["n_shards"]
        self._notes: dict[str, dict] = state["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, shards: Collection[int] | None = None) -> DataFrame:
        """Read a table using the schema it was created with, optionally pruning to `shards`."""
        if name not in self:
            raise KeyError(f"{self.warehouse.root} has no table {name!r}")
        df, keys = self._scan(name, self._folders(name, shards)), self.tables[name].get(
            "keys"
        )
        if self.tables[name].get("has_superseded"):
            latest_row = max_by(struct(*df.columns), _VERSION).alias("newest")
            columns = [
                column if column in keys else f"newest.{column}"
                for column in df.columns
            ]
            df = df.groupBy(*keys).agg(latest_row).select(*columns)
        return df.drop(_VERSION) if keys else df

    def shards_of(self, df: DataFrame, key: str) -> set[int]:
        """Return the shard IDs that the values of the `key` column map to."""
        return set(df.agg(collect_set(layouts.shard_id(key, self.n_shards))).first()[0])

    def layout(self, name: str) -> Layout:
        """Return the storage layout used when writing to a table."""
        return Layout(**self.tables[name]["layout"])

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folders. Callers must exclude its `released` files."""
        return [self._resolve(folder) for folder in self._folders(name)]

    def released(self, name: str) -> list[str]:
        """Return the `FILE_NAME` of each logically removed file in a table's folders."""
        return self.tables.get(name, {}).get("released", [])

    def files(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each active file in a table, keyed by `FILE_NAME`."""
        return self._list(name, self._folders(name))

    def read_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Read the current rows in `files`, adding source `_file` and `_row` index columns."""
        if not (folders := self._holders(name, files)):
            schema = self._schema(name).add("_file", "string").add("_row", "long")
            return empty_dataframe(self.spark, schema)
        metadata_exprs = f"{FILE_NAME} AS _file", "_metadata.row_index AS _row"
        df = self._scan(name, folders, *metadata_exprs).filter(
            is_in_values("_file", files)
        )
        if not self.tables[name].get("has_superseded"):
            return df
        keys = self.tables[name]["keys"]
        versions_df = self._scan(name, self._folders(name))
        latest_df = versions_df.groupBy(*keys).agg(F.max(_VERSION).alias(_VERSION))
        return lookup(df, latest_df, latest_df.columns, "left_semi")

    def appended_since(self, name: str, version: int) -> list[str]:
        """Return the folders appended after `version`, relative to the warehouse root."""
        table = self.tables.get(name, {})
        return [
            folder
            for folder in table.get("appended", [])
            if _parse_commit_version(folder) > version
        ]

    def created_since(self, name: str, version: int) -> bool:
        """Return whether the table was created or recreated after `version`."""
        return self.tables.get(name, {}).get("created", 0) > version

    def recall(self, cache_key: str):
        """Return the value cached by `Change.note`, or None if absent or its tables changed."""
        entry = self._notes.get(cache_key)
        return (
            entry["value"]
            if entry and entry["about"] == self._contents(entry["about"])
            else None
        )

    def unused_paths(self) -> list[str]:
        """Return paths orphaned by replaced data or failed writes, excluding in-progress writes."""
        root, unused = Folder(self.spark, self.warehouse.root), []
        active = {
            folder for table in self.tables.values() for folder in table["folders"]
        }
        active_write_ids = {
            _parse_write_id(folder) for folder in active if not _is_external(folder)
        }
        for write_dir in root.find(f"*/{WRITE_COLUMN}=*"):
            if _parse_write_id(write_dir) in active_write_ids:
                unused += sorted(set(self._partitions(write_dir)) - active)
            elif _parse_commit_version(write_dir) <= self.version:
                unused.append(write_dir)
        for name in self.tables:
            files = (
                file
                for file in self.released(name)
                if _parent_folder(name, file) in active
            )
            unused += [f"{name}/{WRITE_COLUMN}={file}" for file in files]
        return [self._resolve(path) for path in unused]

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _contents(self, names: Iterable[str]) -> dict[str, list]:
        """Fingerprint each table's data. External folder sizes detect appends by other writers."""

        def get_fingerprint(name: str) -> list:
            external_folders = filter(_is_external, self._folders(name))
            sizes = [
                Folder(self.spark, folder).total_bytes() for folder in external_folders
            ]
            return [self.tables[name]["stamp"], *sizes]

        return {name: get_fingerprint(name) if name in self else [] for name in names}

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _resolve(self, folder: str) -> str:
        return folder if _is_external(folder) else f"{self.warehouse.root}/{folder}"

    def _partitions(self, write_dir: str) -> list[str]:
        """Return the partition folders of `write_dir`, or the folder itself if unpartitioned."""
        columns = self.layout(write_dir.split("/")[0]).partition_columns
        if not columns:
            return [write_dir]
        partitions = Folder(self.spark, self._resolve(write_dir)).find(
            "/".join(f"{c}=*" for c in columns)
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _folders(self, name: str, shards: Collection[int] | None = None) -> list[str]:
        def should_scan(folder: str) -> bool:
            if _is_external(folder):
                return (
                    not self.tables[name]["awaits_files"]
                    or Folder(self.spark, folder).exists()
                )
            shard_match = re.search(rf"/{SHARD_COLUMN}=(\d+)", folder)
            return shards is None or not shard_match or int(shard_match[1]) in shards

        return list(filter(should_scan, self.tables[name]["folders"]))

    def _holders(self, name: str, files: Collection[str]) -> list[str]:
        """Return the table folders that may contain any of `files`."""
        parents = {_parent_folder(name, file) for file in files}
        folders = self._folders(name)
        return [
            folder
            for folder in folders
            if folder in parents or parents and _is_external(folder)
        ]

    def _list(self, name: str, folders: list[str]) -> dict[str, int]:
        if not folders:
            return {}
        files_df = self.spark.read.format("binaryFile").load(
            [*map(self._resolve, folders)]
        )
        active_df = files_df.filter(~is_in_values(FILE_NAME, self.released(name)))
        return dict(active_df.selectExpr(FILE_NAME, "length").collect())

    def _scan(self, name: str, folders: list[str], *extra_exprs: str) -> DataFrame:
        """Scan the given table folders. Spark prunes released files during file listing."""
        schema = self._schema(name)
        released = self.released(name)
        affected = self._holders(name, released)
        # Filter only folders with released files, unless splitting the scan would lose bucketing.
        to_filter = set(
            folders if affected and self.layout(name).n_buckets else affected
        )
        scans = []
        for group, excluded in (
            (set(folders) - to_filter, []),
            (set(folders) & to_filter, released),
        ):
            if group:
                df = self._open(name, sorted(group)).filter(
                    ~is_in_values(FILE_NAME, excluded)
                )
                scans.append(
                    df.selectExpr(
                        *(f"`{column}`" for column in schema.names), *extra_exprs
                    )
                )
        return union_by_name(scans) if scans else empty_dataframe(self.spark, schema)

    def _open(self, name: str, folders: list[str]) -> DataFrame:
        """Read folders, using bucketing unless skewed: Spark splits hot keys only in a shuffle."""
        schema = self._schema(name)
        layout = self.layout(name)
        sizes = self.tables[name]["bucket_bytes"]
        skew_limit = max(
            _HOT_BUCKET_BYTES, _HOT_BUCKET_FACTOR * sum(sizes) / max(len(sizes), 1)
        )
        if sizes and max(sizes) <= skew_limit:
            location = Folder(self.spark, self._resolve(name)).uri
            write_ids = map(_parse_write_id, folders)
            return layouts.read_bucketed(
                self.spark, location, list(write_ids), schema, layout
            )
        options = {"basePath": self._resolve(name)} if layout.split_by else {}
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*map(self._resolve, folders))


class Change(Snapshot):
    """A transaction whose writes are visible only to itself until `commit` publishes them all."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._committed = self._describe()

    def create(self, name: str, schema: StructType, bucketed: bool = False) -> None:
        """Create an empty table with the layout registered for `name`, replacing any old one."""
        n_buckets = self.n_shards if bucketed else 0
        self.tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "layout": layouts.LAYOUTS.get(name, Layout())
            ._replace(n_buckets=n_buckets)
            ._asdict(),
            "created": self.version + 1,
            "stamp": uuid.uuid4().hex,
            "folders": [],
            "appended": [],
            "released": [],
            "bucket_bytes": [0] * n_buckets,
        }

    def drop(self, *names: str) -> None:
        """Drop the tables if they exist. Their files are kept for readers of earlier versions."""
        for name in names:
            self.tables.pop(name, None)

    def adopt(
        self,
        name: str,
        paths: Sequence[str],
        schema: StructType,
        released: Iterable[str] = (),
    ) -> None:
        """Register Parquet paths as an external table, including files that land there later."""
        self.create(name, schema)
        folders = [Folder(self.spark, path) for path in paths]
        self.tables[name] |= {
            "created": 0,
            "folders": [folder.uri for folder in folders],
            "released": list(released),
            "awaits_files": not all(folder.exists() for folder in folders),
        }

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating it if needed, and read the new rows back."""
        if name not in self:
            self.create(name, df.schema)
        write_dir, folders = self._write(name, self.gather(name, df))
        if folders:
            self.tables[name]["appended"].append(write_dir)
            self.tables[name]["stamp"] = write_dir
        return self._scan(name, folders)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read the new rows back."""
        self.create(name, df.schema)
        return self.append(name, df)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, superseding rows with the same keys from earlier commits.

        Merge-on-read: only `df` is written; readers take the latest row per key until compaction.
        """
        existed = name in self
        self.append(name, df.withColumn(_VERSION, lit(self.version + 1)))
        self.tables[name] |= {"keys": list(keys), "has_superseded": existed}

    def delete(
        self, name: str, keys_df: DataFrame, shards: Collection[int] | None = None
    ) -> None:
        """Delete rows that match `keys_df` on all of its columns, using null-safe equality.

        The scan is pruned to `shards` if given, and only files containing matches are rewritten.
        """
        if not (folders := self._folders(name, shards)):
            return
        target_df = self._scan(name, folders, f"{FILE_NAME} AS _file")
        matched_df = lookup(target_df, keys_df, keys_df.columns, "left_semi")
        if files := matched_df.agg(collect_set("_file")).first()[0]:
            retained_df = lookup(
                self.read_files(name, files), keys_df, keys_df.columns, "left_anti"
            )
            self.rewrite(name, files, self.gather(name, retained_df))
            self.tables[name]["stamp"] = uuid.uuid4().hex

    def gather(self, name: str, df: DataFrame) -> DataFrame:
        """Conform `df` to a table's schema and partition it for the table's layout."""
        schema = self._schema(name)
        conformed_df = df.select(*schema.names).to(schema)
        return layouts.gather(conformed_df, self.layout(name), self.n_shards)

    def rewrite(self, name: str, files: Collection[str], df: DataFrame) -> DataFrame:
        """Replace `files` with `df`, preserving its partitioning, and read the new rows back."""
        table = self.tables[name]
        affected = [
            folder for folder in self._holders(name, files) if not _is_external(folder)
        ]
        _, new_folders = self._write(name, df)
        table["released"] = sorted({*table["released"], *files})
        emptied = set(affected) - {
            _parent_folder(name, file) for file in self._list(name, affected)
        }
        table["folders"] = [
            folder for folder in table["folders"] if folder not in emptied
        ]
        table["released"] = [
            f for f in table["released"] if _parent_folder(name, f) not in emptied
        ]
        if table["folders"] == new_folders:
            table.pop("has_superseded", None)
        return self._scan(name, new_folders)

    def staged(self, name: str) -> DataFrame:
        """Return the uncommitted rows that this transaction has appended to a table."""
        write_dirs = tuple(self.appended_since(name, self.version))
        return self._scan(
            name, [path for path in self._folders(name) if path.startswith(write_dirs)]
        )

    def note(self, cache_key: str, value, about: Iterable[str]) -> None:
        """Cache a JSON value that is invalidated when the data of any table in `about` changes."""
        self._notes[cache_key] = {"value": value, "about": self._contents(about)}

    def write(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append to some tables and overwrite others concurrently."""
        actions = [partial(self.append, *table) for table in (append or {}).items()]
        actions += [partial(self.replace, *table) for table in (replace or {}).items()]
        run_concurrently(self.spark, actions)

    def commit(self) -> Snapshot:
        """Publish the writes, if any. Raises FileExistsError if another writer committed first."""
        state = self._describe()
        if state != self._committed:
            self.warehouse.commits.create_text(
                _commit_filename(self.version + 1), state
            )
            self.version += 1
            self._committed = state
        return self

    def _write(self, name: str, df: DataFrame) -> tuple[str, list[str]]:
        table = self.tables[name]
        layout = self.layout(name)
        write_dir = f"{name}/{WRITE_COLUMN}={self.version + 1:010d}-{uuid.uuid4().hex}"
        target = Folder(self.spark, self._resolve(write_dir))
        layouts.write(df, layout, target.uri)
        if layout.n_buckets:
            for file, n_bytes in target.data_files().items():
                table["bucket_bytes"][layouts.parse_bucket_id(file)] += n_bytes
        folders = self._partitions(write_dir)
        table["folders"] = [*table["folders"], *folders]
        return write_dir, folders

    def _describe(self) -> str:
        state = {"tables": self.tables, "batches": self.batches, "notes": self._notes}
        return json.dumps(state | {"n_shards": self.n_shards}, sort_keys=True)
