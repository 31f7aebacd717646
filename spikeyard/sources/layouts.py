"""Physical Parquet table layouts that enable data skipping.

Only built-in Spark features are used: partitioning, bucketing and Parquet Bloom filters.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

# Partition columns that identify the write and the shard. They are not exposed to readers.
WRITE_COLUMN = "write"
SHARD_COLUMN = "_shard"

# Spark's hash function returns its seed for a null input.
_HASH_OF_NULL = 42
_BLOOM_FILTER_FPP = 1e-5
# Number of candidate Bloom filter sizes, halving from 1 MiB, that Parquet picks from per row group.
_BLOOM_SIZES = 10


class Layout(NamedTuple):
    """A table's physical layout, based on the string column `key` used for lookups and joins.

    A `sharded` table is partitioned by `split_by`, if set, and then by a hash of the key. Any
    other table with a key has a Bloom filter on it in each row group, and is also bucketed if
    `n_buckets` is set.
    """

    key: str | None = None
    sharded: bool = False
    split_by: str | None = None
    n_buckets: int = 0

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns within a single write."""
        return (
            [name for name in (self.split_by, SHARD_COLUMN) if name]
            if self.sharded
            else []
        )


_BY_PATH = Layout("asset_path", sharded=True)
_BY_SESSION = Layout("session_id")
LAYOUTS = {
    "raw_sessions": _BY_PATH,
    "raw_electrodes": _BY_PATH,
    "raw_units": _BY_PATH,
    "raw_trials": _BY_PATH,
    "sessions": _BY_SESSION,
    "neurons": _BY_SESSION,
    "trials": _BY_SESSION,
    "vertices": Layout("home", sharded=True, split_by="label"),
    "edges": Layout("home", sharded=True, split_by="type"),
}


def shard_id(key: str, n_shards: int) -> Column:
    """Return a row's shard ID, which equals its bucket ID in a table with `n_shards` buckets."""
    return expr(f"pmod(hash({key}), {n_shards})")


def null_shard_id(n_shards: int) -> int:
    """Return the shard ID for rows with a null key."""
    return _HASH_OF_NULL % n_shards


def parse_bucket_id(file: str) -> int:
    """Parse the bucket ID from the name of a bucketed table's data file."""
    return int(re.findall(r"_(\d+)\.c\d+", file)[-1])


def gather(df: DataFrame, layout: Layout, n_shards: int) -> DataFrame:
    """Rebalance rows by output partition or bucket, so not every task writes a file to each one.

    Adaptive query execution splits skewed keys across multiple tasks.
    """
    if layout.n_buckets:
        sharded_df = df.withColumn(SHARD_COLUMN, shard_id(layout.key, layout.n_buckets))
        return sharded_df.hint("rebalance", SHARD_COLUMN).drop(SHARD_COLUMN)
    if not layout.sharded:
        return df
    sharded_df = df.withColumn(SHARD_COLUMN, shard_id(layout.key, n_shards))
    rebalanced_df = sharded_df.hint("rebalance", *layout.partition_columns)
    return rebalanced_df.sortWithinPartitions(
        *layout.partition_columns, layout.key, df.columns[0]
    )


def write(df: DataFrame, layout: Layout, output_path: str) -> None:
    """Write `df` to a new directory without repartitioning. Sharded tables need `SHARD_COLUMN`."""
    writer = df.write.format("parquet")
    key = layout.key
    if layout.sharded:
        writer = writer.partitionBy(*layout.partition_columns)
    elif key:
        # Parquet omits the Bloom filter for dictionary-encoded column chunks.
        options = {
            f"parquet.enable.dictionary#{key}": False,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.fpp#{key}": _BLOOM_FILTER_FPP,
            f"parquet.bloom.filter.candidates.number#{key}": _BLOOM_SIZES,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        writer = writer.options(**options)
    if not layout.n_buckets:
        writer.save(output_path)
        return
    # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
    table_name = f"spikeyard_{uuid.uuid4().hex}"
    writer.bucketBy(layout.n_buckets, key).sortBy(key).saveAsTable(
        table_name, path=output_path
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession,
    location: str,
    write_ids: Sequence[str],
    schema: StructType,
    layout: Layout,
) -> DataFrame:
    """Read the given writes under `location` as one bucketed table, with a partition per write.

    This lets joins and aggregations on the key avoid a shuffle.
    """
    definition = f"""({schema.toDDL()}, {WRITE_COLUMN} STRING) USING parquet PARTITIONED BY ({WRITE_COLUMN})
        CLUSTERED BY ({layout.key}) SORTED BY ({layout.key}) INTO {layout.n_buckets} BUCKETS
        LOCATION '{re.sub(r"['\\]", r"\\\g<0>", location)}'"""
    table_name = f"spikeyard_{hashlib.sha256(definition.encode()).hexdigest()[:32]}"
    partitions = " ".join(
        f"PARTITION ({WRITE_COLUMN} = '{write_id}')" for write_id in write_ids
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
    return spark.table(table_name).filter(col(WRITE_COLUMN).isin(*write_ids))
