"""Row numbers, running aggregates and exact percentiles over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows into blocks, process each block locally, and carry one summary row between blocks.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    get,
    lit,
    spark_partition_id,
)

from spikeyard.operators.keyed import lookup
from spikeyard.runtime import materialize_with_count

# SQL templates that merge a block's local aggregate with the one carried from preceding blocks.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
# monotonically_increasing_id() is documented to count a partition's rows in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add a column `name` of consecutive row numbers by `order`, starting at `after + 1`."""
    blocks, n_after_first_block = materialize_with_count(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            f"monotonically_increasing_id() % {1 << _POSITION_BITS} AS _position",
        ),
        "_block > 0",
    )
    counts = (
        dict(blocks.groupBy("_block").count().collect()) if n_after_first_block else {}
    )
    block_sizes = (counts.get(block, 0) for block in range(max(counts, default=0)))
    offsets = list(accumulate(block_sizes, initial=after + 1))
    block_offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_block")
    return blocks.withColumn(name, block_offset + col("_position")).drop(
        "_block", "_position"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over preceding rows with the same keys, excluding the current row.

    Each aggregate is a pair of 'sum', 'min' or 'max' and a SQL expression. With no preceding rows,
    sum is 0 and min and max are null. `order` should break all ties, as tied rows share a block.
    """
    blocks, n_after_first_block = materialize_with_count(
        df.repartitionByRange(*keys, *order).withColumn("_block", spark_partition_id()),
        "_block > 0",
    )
    agg_exprs = {
        name: F.expr(f"{func}({expr})") for name, (func, expr) in aggregates.items()
    }
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)

    row_window = preceding.partitionBy("_block", *keys).orderBy(*order)
    local_aggs = blocks.withColumns(
        {name: agg.over(row_window) for name, agg in agg_exprs.items()}
    )

    block_window = preceding.partitionBy(*keys).orderBy("_block")
    carried_aggs = (
        blocks.groupBy("_block", *keys)
        .agg(*(agg.alias(name) for name, agg in agg_exprs.items()))
        .select(
            "_block",
            *keys,
            count("*").over(block_window).alias("_earlier_blocks"),
            *(
                F.expr(f"{func}({name})").over(block_window).alias(f"_carried_{name}")
                for name, (func, _) in aggregates.items()
            ),
        )
        .filter("_earlier_blocks > 0" if n_after_first_block else "false")
    )
    # Only a block's first key can span earlier blocks, so at most one row per block is broadcast.
    return lookup(
        local_aggs, broadcast(carried_aggs), ["_block", *keys], "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{_COMBINE_TEMPLATES[func].format(name, f'_carried_{name}')} AS {name}"
            for name, (func, _) in aggregates.items()
        ),
    )


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per key and distinct value, as input for `percentile`.

    Within each key, `n_equal` counts rows with that value, `n_below` rows with a smaller value and
    `n_total` all rows. Any `extra_aggs` are also computed per key and value.
    """
    value_counts = df.groupBy(*keys, value).agg(
        count("*").alias("n_equal"), *extra_aggs
    )
    ranked = with_preceding_aggregates(
        value_counts, keys, [value], n_below=("sum", "n_equal")
    )
    return lookup(ranked, df.groupBy(*keys).agg(count("*").alias("n_total")), keys)


def percentile(value: str, quantile: float) -> Column:
    """Build an exact, linearly interpolated percentile aggregate over `rank_values` output."""
    position = f"{quantile}D * (n_total - 1)"
    lower = f"max(IF(n_below <= floor({position}), {value}, NULL))"
    upper = f"max(IF(n_below <= ceil({position}), {value}, NULL))"
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
