"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow by a constant factor. Its size depends on the
range of the values, not on the row count. Merging sums the bucket counts, so results never depend
on how the rows were partitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, ln, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the non-negative `value_col` per key, as rows of `bucket` (null for zero) and `n`."""
    bucket = when(
        col(value_col) > 0, ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the count `n` and the named quantiles per key, accurate to within `RELATIVE_ERROR`."""
    key_window = Window.partitionBy(*keys)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_counts = sketches.select(
        *keys,
        coalesce(bucket_value, lit(0.0)).alias("value"),
        F.sum("n").over(key_window.orderBy("bucket")).alias("n_up_to"),
        F.sum("n").over(key_window).alias("n_all"),
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("n_all").alias("n"),
        *(
            expr(f"min(value) FILTER (WHERE n_up_to >= {probability}D * n_all)").alias(
                name
            )
            for name, probability in probabilities.items()
        ),
    )
