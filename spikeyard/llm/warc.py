"""Write web pages as WARC files and hash WARC records directly from storage.

Tasks receive paths and byte ranges and stream the data themselves, so file size is not limited.
Storage is accessed through Arrow file systems: local and shared disks, HDFS, S3 and GCS.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lag,
    lit,
    octet_length,
    replace,
    sha2,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spikeyard.llm.expressions import or_empty
from spikeyard.llm.frames import stage
from spikeyard.llm.warc_framing import RECORD_END, Framing
from spikeyard.operators.keyed import union_by_name
from spikeyard.runtime import repartition_across_cores
from spikeyard.sources import remote
from spikeyard.sources.files import Folder

_HEADER = (
    "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:%s>\r\nWARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
)
_TARGET_URI_PATTERN = re.compile(rb"\nWARC-Target-URI:[ \t]*([^\r]*)", re.IGNORECASE)
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000
_SPLIT_KEY = ["replica", "file", "split"]
# A row with a null hash is a marker whose offset and length give the range scanned for a split.
_SCAN_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "split": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "target_uri": pa.string(),
        "is_sound": pa.bool_(),
        "hash": pa.binary(),
    }
)


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = remote.locate(folder)
    records = (record.as_py() for batch in batches for record in batch["record"])
    members = (gzip.compress(record, compresslevel=6, mtime=0) for record in records)
    for file_index, first_member in enumerate(members):
        name = f"pages-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", None, _BUFFER_BYTES
        ) as file:
            n_bytes = 0
            for member in chain([first_member], members):
                if (n_bytes := n_bytes + file.write(member)) >= file_bytes:
                    break
        yield pa.record_batch({"file": [name], "size": [n_bytes]})


def write_pages(
    pages: DataFrame, folder: str, date: str, file_bytes: int = 10**9
) -> DataFrame:
    """Write rows of `page_id`, `url` and `html` to a new folder; return each `file` and its `size`.

    Each partition streams its pages into files of about `file_bytes`, with one gzip member per
    record. A retried task overwrites the same files. A null URL or page becomes an empty string,
    line breaks are stripped from URLs, and rows are not deduplicated. Empty input writes nothing.
    `date` is the capture time, such as '2024-01-01T00:00:00Z'.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    html = or_empty("html")
    url = translate(or_empty("url"), "\r\n", "")
    record_id = sha2(concat_ws("\n", "page_id", url, html), 256)
    header = format_string(_HEADER, record_id, lit(date), url, octet_length(html))
    record = concat(header, html, lit(RECORD_END.decode())).cast("binary")
    writer = partial(_write_files, target.url, file_bytes)
    return stage(
        pages.select(record.alias("record")).mapInArrow(
            writer, "file string, size long"
        )
    )


def list_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the `replica`, `file`, `url` and `size` of the WARC files under each replica's folder.

    Files are not opened. Zero-byte files are treated as missing and omitted.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return union_by_name(
        reader.load(folder, pathGlobFilter="*.{warc,warc.gz}").select(
            lit(replica).alias("replica"),
            replace("path", lit(f"{Folder(spark, folder).uri}/")).alias("file"),
            col("_metadata.file_path").alias("url"),
            col("length").alias("size"),
        )
        for replica, folder in folders.items()
    )


def _scan_split(split: dict) -> Iterator[tuple]:
    key = [split[name] for name in _SPLIT_KEY]
    with io.BufferedReader(remote.open_url(split["url"]), _BUFFER_BYTES) as file:
        framing, scan_start = (
            Framing(file, split["file"].endswith(".gz")),
            split["entry"],
        )
        end = scan_start = (
            framing.next_record(split["split"]) if scan_start is None else scan_start
        )
        for start, end, header in framing.stretches(scan_start, split["stop"]):
            uri_match = _TARGET_URI_PATTERN.search(header or b"")
            uri = uri_match[1].decode(errors="replace") if uri_match else None
            yield *key, start, end - start, uri, header is not None, framing.digest(
                start, end
            )
    yield *key, scan_start, end - scan_start, None, None, None


def _scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = (split for batch in batches for split in batch.to_pylist())
    for rows in batched(chain.from_iterable(map(_scan_split, splits)), _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_SCAN_SCHEMA)


def hash_records(files: DataFrame, split_bytes: int = 128 << 20) -> DataFrame:
    """Return the location, `target_uri`, `is_sound` and `hash` of each record in `files`.

    `files` is the output of `list_replicas`. Corrupt byte ranges are also reported as records, so
    every byte is hashed. A task reads the records that start in one file split, beginning at the
    first one it detects. If that offset differs from where the previous split's scan ended, such as
    when one record embeds another, the split is rescanned from that end offset. The result
    therefore matches a sequential read of each file. Empty input returns no rows.
    """

    def scan(input_splits: DataFrame) -> DataFrame:
        repartitioned = repartition_across_cores(input_splits, *_SPLIT_KEY)
        return stage(
            repartitioned.mapInArrow(_scan_splits, from_arrow_schema(_SCAN_SCHEMA))
        )

    starts = f"explode(sequence(0, size - 1, {split_bytes})) AS split"
    splits = files.selectExpr("replica", "file", "url", "size", starts)
    splits = stage(
        splits.withColumn("stop", expr(f"least(split + {split_bytes}, size)"))
    )
    scanned = scan(splits.withColumn("entry", expr("IF(split = 0, 0L, NULL)")))
    file_window = Window.partitionBy("replica", "file").orderBy("split")
    while True:
        extents = scanned.where("hash IS NULL")
        expected = extents.withColumn(
            "entry", lag(expr("offset + length")).over(file_window)
        )
        misaligned = stage(
            expected.where("entry != offset").select(*_SPLIT_KEY, "entry")
        )
        if misaligned.isEmpty():
            return scanned.where("hash IS NOT NULL").drop("split")
        rescanned = scan(splits.join(misaligned, _SPLIT_KEY))
        scanned = stage(
            scanned.join(misaligned, _SPLIT_KEY, "left_anti").unionByName(rescanned)
        )
