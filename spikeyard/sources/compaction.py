"""Small-file compaction using bin packing that preserves data clustering.

Files are merged only within a partition or bucket, and only with files adjacent on the column
whose ranges overlap least. A merged file spans no more of that column than its inputs did, which
preserves data skipping. Files of at least half the target size are never read. Planning uses one
row of statistics per small file.
"""

import math
import posixpath
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import DatetimeType, IntegralType, StringType

from spikeyard.runtime import run_concurrently
from spikeyard.sources import layouts
from spikeyard.sources.warehouse import Change

# Maximum files merged per pass, which bounds the size of the broadcast file-to-bin mapping.
_FILES_PER_PASS = 50_000
_SUMMARY_CHARS = 256

ColumnRanges = Mapping[str, Sequence]


def compact_small_files(change: Change, table_name: str, file_bytes: float) -> None:
    """Stage merges until each partition or bucket has at most one file under `file_bytes / 2`.

    Small files are mostly overhead, so a merged file may still be small and need another pass.
    """
    layout = change.layout(table_name)
    prev_count = math.inf
    while True:
        sizes = {
            file: size
            for file, size in change.files(table_name).items()
            if size < file_bytes / 2
        }
        groups = defaultdict(list)
        for file in sorted(sizes):
            groups[_partition_key(file, layout)].append(file)
        if unsharded_files := groups.pop(None, [])[:_FILES_PER_PASS]:
            inputs = change.read_files(table_name, unsharded_files)
            _replace_files(
                change,
                table_name,
                unsharded_files,
                inputs,
                change.gather(table_name, inputs),
            )
            continue
        candidates = [
            file for files in groups.values() if len(files) > 1 for file in files
        ]
        if not 0 < len(candidates) < prev_count:
            return
        selected, prev_count = set(candidates[:_FILES_PER_PASS]), len(candidates)
        column_ranges = _column_ranges(change.read_files(table_name, selected))
        inputs = (
            _sort_files([f for f in files if f in selected], column_ranges)
            for files in groups.values()
        )
        bins = [
            b
            for sorted_files in inputs
            for b in pack_bins(sorted_files, sizes, file_bytes)
            if len(b) > 1
        ]
        _merge_bins(change, table_name, bins)


def pack_bins(
    files: Sequence[str], sizes: Mapping[str, int], capacity: float
) -> Iterator[list]:
    """Pack files into bins in order, starting a new bin when `capacity` would be exceeded."""
    current_bin, bin_bytes = [], 0
    for file in files:
        if current_bin and bin_bytes + sizes[file] > capacity:
            yield current_bin
            current_bin, bin_bytes = [], 0
        current_bin.append(file)
        bin_bytes += sizes[file]
    yield current_bin


def _partition_key(file: str, layout: layouts.Layout) -> str | int | None:
    """Return the key files must share to be merged, or None for a file outside its table's shards."""
    if layout.n_buckets:
        return layouts.parse_bucket_id(file)
    if not layout.sharded:
        return ""
    return (
        posixpath.dirname(file).partition("/")[2]
        if f"/{layouts.SHARD_COLUMN}=" in file
        else None
    )


def _column_ranges(rows: DataFrame) -> list[ColumnRanges]:
    """Collect per-file min/max values for each potential key column, omitting all-null files."""
    column_exprs = [
        (
            f"left(`{field.name}`, {_SUMMARY_CHARS})"
            if dtype == StringType()
            else f"`{field.name}`"
        )
        for field in rows.schema
        if isinstance(dtype := field.dataType, IntegralType | StringType | DatetimeType)
        and not field.name.startswith("_")
    ]
    min_max_exprs = (
        F.expr(f"array(min({expr}), max({expr}))") for expr in column_exprs
    )
    file_stats = rows.groupBy("_file").agg(count("*"), *min_max_exprs).collect()
    return [
        {stats[0]: stats[index] for stats in file_stats if stats[index][0] is not None}
        for index in range(2, 2 + len(column_exprs))
    ]


def _count_overlaps(files: Sequence[str], ranges: ColumnRanges) -> int:
    """Count file pairs with overlapping ranges. A file with no range overlaps every file."""
    bounds = [ranges[file] for file in files if file in ranges]
    lows = sorted(low for low, _ in bounds)
    highs = sorted(high for _, high in bounds)
    n_overlaps = sum(
        bisect_right(lows, high) - bisect_left(highs, low) for low, high in bounds
    )
    return n_overlaps + len(files) ** 2 - len(bounds) ** 2


def _sort_files(files: list[str], column_ranges: Sequence[ColumnRanges]) -> list[str]:
    """Sort files by the column whose ranges overlap least. Ties keep their input order."""
    ranges = min(column_ranges, key=partial(_count_overlaps, files), default={})
    return sorted(files, key=lambda file: ranges.get(file, []))


def _merge_bins(change: Change, table_name: str, bins: list[list[str]]) -> None:
    """Rewrite each bin as a single file, preserving row order."""
    assignments = [
        (file, bin_id, pos)
        for bin_id, files in enumerate(bins)
        for pos, file in enumerate(files)
    ]
    plan_df = change.spark.createDataFrame(
        assignments, "_file string, _bin int, _turn int"
    )
    files = [file for file, _, _ in assignments]
    layout = change.layout(table_name)
    source_df = df = change.read_files(table_name, files)
    if layout.sharded:
        df = source_df.withColumn(
            layouts.SHARD_COLUMN, layouts.shard_id(layout.key, change.n_shards)
        )
    packed_df = (
        df.join(broadcast(plan_df), "_file")
        .repartitionById(len(bins), col("_bin"))
        .sortWithinPartitions(*layout.partition_columns, "_turn", "_row")
    )
    _replace_files(
        change, table_name, files, source_df, packed_df.drop(*plan_df.columns, "_row")
    )


def _replace_files(
    change: Change,
    table_name: str,
    files: list[str],
    old_df: DataFrame,
    new_df: DataFrame,
) -> None:
    written_df = change.rewrite(table_name, files, new_df)
    dfs = old_df.select(*written_df.columns), written_df
    old_checksum, new_checksum = run_concurrently(
        change.spark, [partial(_checksum, df) for df in dfs]
    )
    if old_checksum != new_checksum:
        raise OSError(f"The rewritten files of {table_name} differ from the old ones")


def _checksum(rows: DataFrame) -> tuple:
    """Compute an order-independent checksum. Hashing the JSON captures which columns are null."""
    row_hash = "CAST(xxhash64(to_json(struct(*)), *) AS DECIMAL(20, 0))"
    return tuple(rows.selectExpr("count(*)", f"sum({row_hash})").first())
