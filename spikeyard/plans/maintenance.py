"""Maintenance jobs for a warehouse that has accumulated many batch and streaming writes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from spikeyard.operators.keyed import union_by_name
from spikeyard.runtime import run_concurrently
from spikeyard.sources.compaction import compact_small_files
from spikeyard.sources.warehouse import Change, Warehouse


def compact_tables(
    spark: SparkSession, data_dir: str, file_mib: float = 128
) -> DataFrame:
    """Compact the small files of a warehouse's tables into files of about `file_mib` MiB each.

    Only adjacent files are merged, to preserve data skipping, and files of at least half the target
    size are left untouched. New files replace the old ones in a single commit, after their rows are
    verified to match. Returns per-table statistics, including file counts before and after.
    """
    change = Warehouse(spark, data_dir).begin()
    if not change.tables:
        raise FileNotFoundError(f"{data_dir} holds no warehouse")
    compact = partial(_compact_table, change, file_bytes=file_mib * 2**20)
    reports = run_concurrently(
        spark, [partial(compact, name) for name in change.tables]
    )
    change.commit()
    return union_by_name(reports)


def unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories and files that the latest warehouse version no longer references.

    Jobs never delete anything. These paths are safe to delete once no reader of an earlier version
    is running and every stream has caught up.
    """
    paths = Warehouse(spark, data_dir).snapshot().unused_paths()
    return spark.createDataFrame([(path,) for path in paths], "path string")


def _compact_table(change: Change, name: str, file_bytes: float) -> DataFrame:
    files_before = change.files(name)
    compact_small_files(change, name, file_bytes)
    file_sizes_after = change.files(name).values()

    df = change.read(name)
    null_count_expr = " + ".join(
        f"count_if(`{column}` IS NULL)" for column in df.columns
    )
    spike_count_expr = (
        "nvl(sum(array_size(spike_times)), 0)" if "spike_times" in df.columns else "0L"
    )
    return df.select(
        lit(name).alias("table_name"),
        expr("count(*) AS n_rows"),
        count_distinct(df.columns[0]).alias("n_keys"),
        expr(f"{null_count_expr} AS n_nulls"),
        expr(f"{spike_count_expr} AS n_spikes"),
        expr(f"{len(files_before)}L AS files_before"),
        expr(f"{len(file_sizes_after)}L AS files_after"),
        expr(f"{sum(file_sizes_after)}L AS bytes_after"),
    )
