"""Tests that core operators stay exact and spread work across partitions under key skew."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, inline, lit, size, spark_partition_id

from spikeyard.operators import blocks, keyed, ordered
from tests.building import make_df
from tests.comparing import assert_rows, rows_of


@pytest.fixture
def skewed(spark, like_a_cluster):
    choice = random.Random(3).choice
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    values = [None, *range(-5, 40)]
    return make_df(
        spark, "key id value", [(choice(keys), n, choice(values)) for n in range(600)]
    )


@pytest.fixture
def one_hot_key(spark, like_a_cluster, configure):
    """Return a DataFrame where half the rows share a key, scaling AQE size limits down to match."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    return spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id", "id * (id % 2) AS key"
    )


def count_hot_key_partitions(df) -> int:
    rows_with_partition = rows_of(df.select("*", spark_partition_id()))
    return len(
        {row[-1] for row in rows_with_partition if row[df.columns.index("key")] == 0}
    )


def test_aggregate_lookup_splits_hot_key(one_hot_key):
    totals = keyed.count_by(one_hot_key, ["key"], "n")
    assert count_hot_key_partitions(one_hot_key.join(totals, "key")) == 1
    assert count_hot_key_partitions(keyed.lookup(one_hot_key, totals, ["key"])) >= 4


def test_downstream_aggregation_preserves_skew_split(one_hot_key, capsys):
    totals = keyed.colocate_by_key(one_hot_key, ["key"]).groupBy("key").sum("id")
    totals.collect()
    totals.explain()
    assert "skewed" in capsys.readouterr().out


def test_pack_rows_splits_hot_key_and_preserves_all_rows(one_hot_key):
    packed = blocks.pack_rows(one_hot_key, ["key"], "members")
    assert count_hot_key_partitions(packed) >= 4
    assert packed.agg(F.max(size("members"))).first()[0] <= blocks.BLOCK_ROWS
    assert_rows(packed.select(inline("members"), "key"), one_hot_key)


def test_preceding_aggregates_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.min("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    aggregates = {f"value_{agg}": (agg, "value") for agg in ("sum", "min", "max")}
    actual = ordered.with_preceding_aggregates(
        skewed, ["key"], [desc("id")], **aggregates
    )
    assert_rows(actual, expected)


def test_rows_are_numbered_without_gaps_across_partitions(skewed):
    numbered = ordered.number_rows(skewed, ["key", "id"], "number", after=41)
    sorted_rows = rows_of(skewed.orderBy("key", "id"))
    assert_rows(
        numbered, [(*row, number) for number, row in enumerate(sorted_rows, start=42)]
    )


def test_percentiles_are_exact(skewed):
    quantiles = (0.0, 0.5, 0.9, 1.0)
    non_null = skewed.dropna(subset=["value"])
    ranked = ordered.rank_values(non_null, ["key"], "value")
    actual = ranked.groupBy("key").agg(
        *(ordered.percentile("value", q) for q in quantiles)
    )
    rows = rows_of(non_null)
    expected = [
        (
            key,
            *np.quantile(
                [value for k, _, value in rows if k == key], quantiles
            ).tolist(),
        )
        for key in {row[0] for row in rows}
    ]
    assert_rows(actual, expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_with_and_without_salting(skewed, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    key_counts, expected = Counter(), []
    for row in rows_of(skewed.orderBy(desc("id"))):
        key_counts[row[0]] += 1
        if key_counts[row[0]] <= 3:
            expected.append((*row, key_counts[row[0]]))
    assert_rows(keyed.top_k(skewed, ["key"], [desc("id")], 3, "rank"), expected)
