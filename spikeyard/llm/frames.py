"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    nvl,
    struct,
)

from spikeyard.operators.keyed import lookup, union_by_name
from spikeyard.operators.ordered import with_preceding_aggregates
from spikeyard.runtime import new_scratch_path

ROW = "_row"
_SIEVE_WORDS = 1 << 21
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared checkpoint directory and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    A job then needs only enough local disk for its largest step rather than all steps combined.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    prev_setting = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLES, prev_setting)
    return spark.read.schema(rows.schema).parquet(path)


def wrap(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack each input row into a struct alongside `extra_cols` to avoid column name collisions."""
    return rows.select(struct("*").alias(ROW), *extra_cols)


def unwrap(wrapped: DataFrame, *results: str) -> DataFrame:
    """Unpack the original rows, adding the `results` columns or replacing any of the same name."""
    row = col(ROW)
    for name in results:
        row = row.withField(name, col(name))
    return wrapped.select(row.alias(ROW)).select(f"{ROW}.*")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and possible matches without shuffling them.

    The keys of `lookup_df` populate a broadcast Bloom filter of at most `_SIEVE_WORDS` longs.
    """
    word_index = expr(f"pmod(xxhash64({key}) >> 6, {_SIEVE_WORDS})").alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bloom_filter = broadcast(
        stage(lookup_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits")))
    )
    joined = rows.select("*", word_index).join(bloom_filter, "_word", "left")
    is_absent = nvl(col("_bits"), lit(0)).bitwiseAND(bit_mask) == 0
    unmatched, candidates = (
        joined.filter(cond).drop("_word", "_bits") for cond in (is_absent, ~is_absent)
    )
    return unmatched, candidates


def sparse_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a `lookup_df` that matches few `rows`, shuffling only the possible matches."""
    unmatched, candidates = split_by_bloom_filter(rows, lookup_df, key)
    return union_by_name([lookup(candidates, lookup_df, [key], "left"), unmatched])


def add_storage_order_index(rows: DataFrame, name: str) -> DataFrame:
    """Add column `name` with each row's zero-based index in Parquet write order.

    Spark reads the largest files first, so a sorted table is not read back in order. Indices are
    derived from per-file row counts, which avoids sorting the rows. Filtered-out rows leave gaps,
    and input that is not read directly from Parquet is staged first.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        wrapped = wrap(
            rows,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("in_file"),
        )
    except AnalysisException:
        return add_storage_order_index(stage(rows), name)
    files = stage(wrapped.groupBy("file").agg(expr("max(in_file) + 1 AS n_rows")))
    # Sort by path length first, since part numbers can exceed their zero-padded width.
    files = files.selectExpr("*", "0 AS folder", "length(file) AS n_chars")
    offsets = with_preceding_aggregates(
        files, ["folder"], ["n_chars", "file"], start=("sum", "n_rows")
    )
    numbered = wrapped.join(stage(offsets.select("file", "start")), "file")
    return unwrap(numbered.withColumn(name, col("start") + col("in_file")), name)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], columns: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan; `columns` is like 'a: int, b: string'."""
    row_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{columns}>>")
    return spark.range(1, numPartitions=1).select(inline(row_array))
