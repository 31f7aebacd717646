"""Spark data source for the archive's binary recordings.

Spark first builds a *work list* from metadata alone. It holds each requested recording's location
and the *group* it is read in. Each group is one input partition whose task fetches its own
recordings, so file contents are never shuffled and only the requested files are opened.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spikeyard.operators.keyed import prefilter_by_key_hash, union_by_name
from spikeyard.runtime import materialize, new_scratch_path, repartition_across_cores
from spikeyard.schemas import SCHEMAS
from spikeyard.sources import nwb, remote
from spikeyard.sources.files import Folder
from spikeyard.sources.recordings import OK, UNREADABLE
from spikeyard.sources.warehouse import empty_dataframe

# Recordings read by URL are split across tasks in chunks of this size.
PIECE_BYTES = 512 * 2**20
_FILES_PER_GROUP = 1000
_BLOBS_AT_ONCE = 8
_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"


class RecordingSource(api.DataSource):
    """Data source for the recordings in the work list at `path`, in `sources.recordings` format."""

    @classmethod
    def name(cls) -> str:
        return "nwb"

    def schema(self) -> StructType:
        return nwb.CHUNK_SCHEMA

    def reader(self, schema: StructType) -> "RecordingReader":
        return RecordingReader(self.options["path"])


class RecordingReader(api.DataSourceReader):
    """Reader with one partition per group. Filters on `asset_path` prune groups and files."""

    def __init__(self, work_list_url: str):
        self._work_list = work_list_url
        self._wanted = pc.field("asset_path").is_valid()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        path_field = pc.field("asset_path")
        unsupported_filters = []
        for condition in filters:
            match condition:
                case api.EqualTo(("asset_path",), value):
                    self._wanted &= path_field == value
                case api.In(("asset_path",), values):
                    self._wanted &= path_field.isin(values)
                case api.StringStartsWith(("asset_path",), value):
                    self._wanted &= pc.starts_with(path_field, value)
                case _:
                    unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> list[api.InputPartition]:
        batches = self._open().to_batches(["group"], filter=self._wanted)
        groups = {
            group for batch in batches for group in batch["group"].unique().to_pylist()
        }
        return [api.InputPartition(group) for group in sorted(groups)]

    def read(self, partition: api.InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        partition_filter = self._wanted & (pc.field("group") == partition.value)
        yield from _read_group(self._open().to_batches(filter=partition_filter))

    def _open(self) -> ds.Dataset:
        file_system, path = remote.locate(self._work_list)
        return ds.dataset(path, filesystem=file_system)


def _read_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    items = [item for batch in batches for item in batch.to_pylist()]
    yield from _read_stored(items) if "store_file" in items[0] else _read_remote(items)


def _read_stored(items: list[dict]) -> Iterator[pa.RecordBatch]:
    """Decode the requested blobs from one Parquet file, skipping row groups that contain none."""
    paths_by_row, offset = {}, 0
    for item in items:
        paths_by_row.setdefault(item["store_row"], []).append(item["asset_path"])
    file_system, path = remote.locate(items[0]["store_file"])
    with pq.ParquetFile(path, filesystem=file_system, buffer_size=1 << 20) as reader:
        for row_group in range(reader.num_row_groups):
            row_range = range(
                offset, offset := offset + reader.metadata.row_group(row_group).num_rows
            )
            last_row = max(
                (row for row in paths_by_row if row in row_range), default=-1
            )
            batches = (
                reader.iter_batches(_BLOBS_AT_ONCE, [row_group], ["content"])
                if last_row >= 0
                else []
            )
            blobs = (blob for batch in batches for blob in batch["content"])
            for row, blob in zip(range(row_range.start, last_row + 1), blobs):
                for asset_path in paths_by_row.get(row, []):
                    yield nwb.decode(asset_path, partial(io.BytesIO, blob.as_py()))


def _read_remote(items: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for item in items:
        open_file = partial(remote.open_url, item["content_url"] or "")
        yield nwb.decode(item["asset_path"], open_file, item["piece"], item["n_pieces"])


def _read_blobs(spark: SparkSession, store: Sequence[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS["blobs"]).parquet(*store)


def _stored_work(listing: DataFrame, store: Sequence[str]) -> DataFrame:
    """Locate each listed file in the blob store by URL, with one group per Spark input split."""
    locations_df = _read_blobs(listing.sparkSession, store).selectExpr(
        "content_url",
        "_metadata.file_path AS store_file",
        "_metadata.row_index AS store_row",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS group",
    )
    matched_df = listing.select("asset_path", "content_url").join(
        locations_df, "content_url"
    )
    return matched_df.dropDuplicates(["asset_path"])


def _plan_remote_reads(listing: DataFrame) -> DataFrame:
    n_files, n_bytes = listing.selectExpr(
        "count(*)", "nvl(sum(double(size_bytes)), 0)"
    ).first()
    n_cores = listing.sparkSession.sparkContext.defaultParallelism
    n_groups = math.ceil(
        max(n_cores, n_files / _FILES_PER_GROUP, n_bytes / PIECE_BYTES)
    )
    n_chunks_expr = f"greatest(ceil(size_bytes / {PIECE_BYTES}), 1) AS n_pieces"
    return (
        listing.selectExpr("asset_path", "content_url", n_chunks_expr)
        .selectExpr("*", "explode(sequence(0, n_pieces - 1)) AS piece")
        .selectExpr("*", f"pmod(hash(asset_path) + piece, {n_groups}) AS group")
    )


def read_recordings(listing: DataFrame, store: Sequence[str] = ()) -> DataFrame:
    """Return a lazy `RecordingSource` scan of the listed files.

    `listing` has one row per `asset_path`, with `content_url` and `size_bytes`. `store` holds the
    Parquet paths of a `blobs` table; files missing from it produce no rows. Without a store, tasks
    fetch byte ranges from each URL, and large files are split across tasks.
    """
    spark = listing.sparkSession
    work_df = _stored_work(listing, store) if store else _plan_remote_reads(listing)
    work_list_path = new_scratch_path(spark, "work")
    work_df.hint("rebalance", "group").sortWithinPartitions("group").write.parquet(
        work_list_path
    )
    spark.conf.set(_PUSHDOWN_SETTING, "true")
    spark.dataSource.register(RecordingSource)
    scan_df = spark.read.format(RecordingSource.name()).load(
        Folder(spark, work_list_path).url
    )
    # Spark only replans a Python data source for queries that have a filter. An unfiltered query
    # would inherit the previous query's pushed filters.
    return scan_df.filter("status IS NOT NULL")


def read_groups(listing: DataFrame, store: Sequence[str] = ()) -> DataFrame:
    """Read every listed file, using the same grouping and decoding as `read_recordings`.

    This has no filter pushdown, but avoids Python data source planning, for which Spark starts
    six processes that hold their memory for the rest of the session.
    """
    work_df = _stored_work(listing, store) if store else _plan_remote_reads(listing)
    return (
        repartition_across_cores(work_df, "group")
        .groupBy("group")
        .applyInArrow(_read_group, nwb.CHUNK_SCHEMA)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "content" not in batch.schema.names:
            yield from _read_remote(batch.to_pylist())
            continue
        for path, content in zip(batch["asset_path"], batch["content"]):
            yield nwb.decode(path.as_py(), partial(io.BytesIO, content.as_py()))


def _read_through_spark(listing: DataFrame, store: Sequence[str]) -> DataFrame:
    """Read recordings when Arrow cannot open the file system. Blobs are decoded in the scan stage."""
    if not store:
        return repartition_across_cores(_plan_remote_reads(listing)).mapInArrow(
            _decode_batches, nwb.CHUNK_SCHEMA
        )
    blobs_df = prefilter_by_key_hash(
        _read_blobs(listing.sparkSession, store), listing, "content_url"
    )
    decoded_df = blobs_df.toDF("asset_path", "content").mapInArrow(
        _decode_batches, nwb.CHUNK_SCHEMA
    )
    by_url_df = decoded_df.withColumnRenamed("asset_path", "content_url")
    return by_url_df.join(listing, "content_url").select(*nwb.CHUNK_SCHEMA.names)


def decode_files(
    listing: DataFrame,
    store: Sequence[str] = (),
    read: Callable[..., DataFrame] = read_groups,
) -> DataFrame:
    """Decode each listed file once with `read` and materialize the result in a scratch table.

    Every file appears in the output. If any chunk fails, the whole file yields one error row.
    """
    spark = listing.sparkSession
    if listing.isEmpty():
        return empty_dataframe(spark, nwb.CHUNK_SCHEMA)
    uris = (
        Folder(spark, path).uri for path in (*store, new_scratch_path(spark, "work"))
    )
    arrow_supported = all(urlsplit(uri).scheme in remote.ARROW_SCHEMES for uri in uris)
    chunks_df = materialize(
        (read if arrow_supported else _read_through_spark)(listing, store)
    )
    if store:
        missing_df = listing.join(chunks_df, "asset_path", "left_anti").selectExpr(
            "asset_path",
            f"'{UNREADABLE}' AS status",
            "'Not in the file store' AS error",
        )
        return union_by_name(
            [chunks_df, materialize(missing_df.withColumn("fetched", lit(False)))]
        )
    failed_chunks_df = chunks_df.filter(f"status != '{OK}'").drop("recording")
    failed_files_df = materialize(failed_chunks_df.dropDuplicates(["asset_path"]))
    return union_by_name(
        [chunks_df.join(failed_files_df, "asset_path", "left_anti"), failed_files_df]
    )
