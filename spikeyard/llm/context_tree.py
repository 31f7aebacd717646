"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with a context tree over the preceding
bytes. Every node computes a Krichevsky-Trofimov estimate from its counts. Estimates are mixed over
all depths: each node weights its own against its children's by their training-data likelihood.

The tree is stored as one table per depth: sums are aggregated bottom-up and mixtures are propagated
top-down by joins. A `node` is a long with the decision in its low eight bits and the context above
them, most recent byte lowest.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ln
from pyspark.sql.types import LongType

from spikeyard.llm.batches import sliding_uint64, flatten_to_bytes, concat_ranges
from spikeyard.llm.frames import stage
from spikeyard.llm.lexicon import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    count_tokens,
    sum_over_tokens,
)
from spikeyard.operators.keyed import with_shuffle_hint

# This byte never occurs in UTF-8. It marks the end of each text and left-pads the initial context.
BOUNDARY = 0xFF
MOST_DEPTH = 6


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte and end-of-text marker with its `depth` preceding bytes into one integer."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    row_offsets = offsets + np.arange(len(offsets))
    padded = np.insert(data, np.concatenate([np.zeros(7, int), offsets[1:]]), BOUNDARY)
    ngrams = sliding_uint64(padded).view(np.int64)
    n_padded_ngrams = np.minimum(np.diff(row_offsets), depth)
    n_valid_bytes = concat_ranges(np.ones_like(n_padded_ngrams), n_padded_ngrams)
    ngrams[concat_ranges(row_offsets[:-1], n_padded_ngrams)] |= -1 << 8 * n_valid_bytes
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return pa.ListArray.from_arrays(row_offsets.astype(np.int32), ngrams)


def _log_gamma(x: Column) -> Column:
    """Compute log-gamma with Stirling's series, shifted by the recurrence for error below 1e-11."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = reduce(mul, (x + step for step in range(8)))
    return (
        (z - 0.5) * ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - ln(rising_factorial)
    )


def _explode_bit_decisions(ngrams_df: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows with each decision's leaf `node` and observed `bit`."""
    return ngrams_df.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "*",
        "(token & ~255L) | shiftright(token & 255 | 256, place + 1) AS node",
        "bit_get(token, place) AS bit",
    )


def _ancestor(depth: int) -> Column:
    return col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def compute_tree_weights(ngrams_df: DataFrame, depth: int) -> list[DataFrame]:
    """Return one node table per depth, root first, with each estimate's mixture weight as `own`."""
    zeros, ones = col("zeros"), col("ones")
    log_estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    ) - math.log(math.pi)
    count_exprs = ["sum(n_train * (1 - bit)) AS zeros", "sum(n_train * bit) AS ones"]
    leaves_df = (
        _explode_bit_decisions(ngrams_df).groupBy("node").agg(*map(expr, count_exprs))
    )
    levels = [
        stage(leaves_df.withColumns({"log_weighted": log_estimate, "own": lit(1.0)}))
    ]
    for parent_depth in reversed(range(depth)):
        parents_df = (
            levels[0]
            .groupBy(_ancestor(parent_depth).alias("node"))
            .agg(
                *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
            )
            .withColumn("lead", log_estimate - col("log_weighted"))
            .selectExpr(
                "node",
                "zeros",
                "ones",
                "log_weighted + greatest(lead, 0) + log1p(exp(-abs(lead))) - ln(2) AS log_weighted",
                "1 / (1 + exp(-lead)) AS own",
            )
        )
        levels.insert(0, stage(parents_df))
    return levels


def score_ngrams(ngrams_df: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Compute each n-gram's `score`: the log10 probability of its last byte given its context."""
    mixture_exprs = [
        "node",
        "p_zero + unspent * own * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
        "p_one + unspent * own * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "unspent * (1 - own) AS unspent",
    ]
    mixture_df = levels[0].selectExpr(
        "*", "0D AS p_zero", "0D AS p_one", "1D AS unspent"
    )
    for depth, children_df in enumerate(levels[1:]):
        parents_df = mixture_df.selectExpr(*mixture_exprs).withColumnRenamed(
            "node", "parent"
        )
        mixture_df = children_df.withColumn("parent", _ancestor(depth)).join(
            with_shuffle_hint(parents_df), "parent"
        )
    return (
        _explode_bit_decisions(ngrams_df)
        .join(with_shuffle_hint(mixture_df.selectExpr(*mixture_exprs)), "node")
        .groupBy("token", "n_all")
        .agg(expr("sum(log10(IF(bit = 1, p_one, p_zero))) AS score"))
    )


def score(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    depth: int = 4,
    most_broadcast: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return each row's `keys`, the log10 probability `score` of its `text`, and `bits_per_byte`.

    The model is trained on all rows where `train` is true (null counts as false), including
    duplicates, and is then frozen. Texts are read in full as UTF-8 with ASCII letters lowercased,
    and the end-of-text marker counts as a byte. Null text is treated as empty. With no training
    rows, each byte costs 8 bits. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 <= depth <= MOST_DEPTH:
        raise ValueError(f"depth must be between 0 and {MOST_DEPTH}")
    tokenizer = Tokenizer(partial(_extract_ngrams, depth=depth), LongType())
    ngrams_df = stage(count_tokens(docs, tokenizer))
    scores_df = stage(score_ngrams(ngrams_df, compute_tree_weights(ngrams_df, depth)))
    return sum_over_tokens(docs, keys, tokenizer, scores_df, most_broadcast).select(
        *keys, "score", expr("-score / log10(2) / n_tokens AS bits_per_byte")
    )
