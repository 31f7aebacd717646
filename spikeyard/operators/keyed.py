"""Key-based joins and filters that stay parallel under heavy data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_TOP_K_SALTS = 1024
_SIEVE_SLOTS = 1 << 22
_MOST_PUSHED_KEYS = 2000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` on `keys` with null-safe equality, so that hot keys can be split.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle. An aggregate joined on its own grouping key does not, leaving the hot key in one task.
    Null-safe equality forces a separate shuffle for each side, and adds no cost when Spark finds
    the table small enough to broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_shuffle_hint(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join with `table` is broadcast.

    Spark estimates sizes from compressed files and ignores the rows that `explode` adds, so it
    would otherwise broadcast tables that need a hundred times their estimated size in memory.
    """
    return table.hint("merge")


def prefilter_by_key_hash(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `wanted`, plus some false positives, without shuffling `rows`.

    Only the keys' hash buckets are broadcast. There are at most `_SIEVE_SLOTS` buckets, regardless
    of the number of keys.
    """
    bucket = expr(f"pmod(hash({key}), {_SIEVE_SLOTS})")
    wanted_buckets = broadcast(wanted.select(bucket.alias("_slot")).distinct())
    return rows.join(wanted_buckets, bucket == col("_slot"), "left_semi")


def restrict(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `wanted` on `key`, dropping most unmatched rows before the shuffle."""
    return lookup(
        prefilter_by_key_hash(rows, wanted, key), wanted.select(key), [key], "left_semi"
    )


def is_in_values(text: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for the SQL expression `text`. Unlike `isin`, this takes one call."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return expr(f"{text} IN ({literals})" if literals else "false")


def collect_distinct_keys(rows: DataFrame, key: str, max_keys: int) -> list | None:
    """Collect a column's distinct non-null values, or return None if there are over `max_keys`."""
    values = [
        value for (value,) in rows.select(key).dropna().distinct().take(max_keys + 1)
    ]
    return values if len(values) <= max_keys else None


def build_key_filter(wanted: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows whose non-null string `key` is in `wanted`.

    Up to `_MOST_PUSHED_KEYS` keys are pushed down to the scan, where Parquet skips row groups using
    min/max statistics, dictionaries and Bloom filters. Larger key sets fall back to `restrict`.
    """
    values = collect_distinct_keys(wanted, key, _MOST_PUSHED_KEYS)
    if values is None:
        return partial(restrict, wanted=wanted.select(key).dropna(), key=key)
    condition = is_in_values(key, values)
    return lambda rows: rows.filter(condition)


def colocate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make each key's rows adjacent within one partition, or several if the key is hot.

    Rebalancing on a hash of the keys stops Spark from reusing the partitioning for a later
    aggregation, which would prevent it from splitting a hot key.
    """
    rebalanced = rows.withColumn("_hash", xxhash64(*keys)).hint("rebalance", "_hash")
    return rebalanced.sortWithinPartitions("_hash").drop("_hash")


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def union_with_new_flag(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the stored and incoming rows, flagging the incoming ones with `is_new`."""
    return union_by_name(
        [
            stored.selectExpr("*", "false AS is_new"),
            incoming.selectExpr("*", "true AS is_new"),
        ]
    )


def count_by(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count rows per key into a column called `name`."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle."""
    first_row = min_by(struct(*rows.columns), struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_winner")).select("_winner.*")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, with nulls sorting first."""
    last_row = max_by(struct(*rows.columns), struct(*order))
    return rows.groupBy(*keys).agg(last_row.alias("_winner")).select("_winner.*")


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `incoming` into `stored`, replacing rows with matching keys and inserting the rest."""
    return lookup(
        stored, with_shuffle_hint(incoming.select(*keys)), keys, "left_anti"
    ).unionByName(incoming)


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key by `order`, with their 1-based rank in `rank_col`.

    For a small `k`, Spark's window group limit keeps only `k` rows per key in each task before the
    shuffle. Above that optimization's threshold, a salted first pass reduces hot keys instead.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rows = limit_per_group(rows, *keys, pmod(xxhash64(*rows.columns), _TOP_K_SALTS))
    return limit_per_group(rows, *keys)
