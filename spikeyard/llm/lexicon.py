"""Count the tokens in a corpus and sum per-token values over each document.

The token table grows with the corpus, so it is never broadcast in full. A bounded number of the
most frequent tokens, which cover most of the text, are broadcast for map-side lookup. All other
tokens go through a shuffle join, where none is frequent enough to be a hot key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from spikeyard.llm.batches import sizes_to_offsets, chunk_text_batches
from spikeyard.llm.frames import ROW, stage
from spikeyard.operators.keyed import with_shuffle_hint

MAX_BROADCAST_TOKENS = 1 << 18
_MAX_PENDING_COUNTS = 1 << 20


class Tokenizer(NamedTuple):
    """A function that splits an Arrow array of texts into token lists, and the token data type."""

    split: Callable[[pa.Array], pa.ListArray]
    token_type: DataType


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by("token", use_threads=False)
    summed = groups.aggregate([("n_train", "sum"), ("n_all", "sum")])
    return summed.rename_columns({"n_train_sum": "n_train", "n_all_sum": "n_all"})


def _count_batches(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer) -> Iterator:
    pending = []
    for chunk in chunk_text_batches(batches):
        for is_train in (True, False):
            texts = chunk["text"].filter(pc.equal(chunk["train"], is_train))
            tokens, counts = tokenizer.split(texts).flatten().value_counts().flatten()
            n_train = pc.multiply(counts, int(is_train))
            pending.append(
                pa.table({"token": tokens, "n_train": n_train, "n_all": counts})
            )
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield from _merge_counts(pending).to_batches()
            pending = []
    if pending:
        yield from _merge_counts(pending).to_batches()


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each `token` in `text`, over the rows where `train` is true and over all rows."""
    schema = StructType().add("token", tokenizer.token_type).add("n_train", "long")
    return (
        docs.selectExpr("nvl(text, '') AS text", "nvl(train, false) AS train")
        .mapInArrow(
            partial(_count_batches, tokenizer=tokenizer), schema.add("n_all", "long")
        )
        .groupBy("token")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )


def _find_frequency_threshold(token_table: DataFrame, max_tokens: int) -> int:
    """Return the smallest power-of-two `n_all` threshold that at most `max_tokens` tokens meet."""
    n_tokens = 0
    for bit_length, count in sorted(
        token_table.groupBy(length(F.bin("n_all"))).count().collect(), reverse=True
    ):
        n_tokens += count
        if n_tokens > max_tokens:
            return 1 << bit_length
    return 1


def _sum_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, frequent: Broadcast
) -> Iterator:
    """Sum the values of each row's frequent tokens, and list the remaining tokens in `rare`."""
    frequent_tokens = frequent.value["token"].combine_chunks()
    values = frequent.value.drop_columns("token")
    weights = {
        name: np.append(values[name].to_numpy(), 0.0) for name in values.column_names
    }
    for chunk in chunk_text_batches(batches):
        token_lists = tokenizer.split(chunk["text"])
        tokens, row_indices = (
            token_lists.flatten(),
            token_lists.value_parent_indices().to_numpy(),
        )
        token_indices = (
            pc.index_in(tokens, frequent_tokens)
            .fill_null(len(frequent_tokens))
            .to_numpy()
        )
        is_rare = token_indices == len(frequent_tokens)
        rare_offsets = sizes_to_offsets(
            np.bincount(row_indices[is_rare], minlength=len(chunk))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                ROW: chunk[ROW],
                "n_tokens": token_lists.value_lengths().cast(pa.int64()),
                "rare": pa.ListArray.from_arrays(rare_offsets, tokens.filter(is_rare)),
                **{
                    name: np.bincount(
                        row_indices, weight[token_indices], len(chunk)
                    ).astype(float)
                    for name, weight in weights.items()
                },
            }
        )


def sum_over_tokens(
    docs: DataFrame,
    keys: Sequence[str],
    tokenizer: Tokenizer,
    token_table: DataFrame,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return each row's `keys`, `n_tokens` and the sum of each value column over its tokens.

    `token_table` must have a row for every `token` in the texts, with its count `n_all` and value
    columns of type double.
    """
    value_columns = [
        name for name in token_table.columns if name not in ("token", "n_all")
    ]
    is_frequent = col("n_all") >= _find_frequency_threshold(
        token_table, max_broadcast_tokens
    )
    frequent = (
        token_table.filter(is_frequent)
        .select("token", *value_columns)
        .toArrow()
        .combine_chunks()
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(frequent)

    texts = docs.select(struct(*keys).alias(ROW), expr("nvl(text, '') AS text"))
    schema = StructType([texts.schema[ROW]]).add("n_tokens", "long")
    schema.add("rare", ArrayType(tokenizer.token_type))
    for name in value_columns:
        schema.add(name, "double")
    frequent_sums = texts.mapInArrow(
        partial(_sum_batches, tokenizer=tokenizer, frequent=frequent_broadcast), schema
    )
    frequent_sums = stage(
        frequent_sums.withColumn("row_id", monotonically_increasing_id())
    )

    rare_sums = (
        frequent_sums.select("row_id", explode("rare").alias("token"))
        .join(with_shuffle_hint(token_table.filter(~is_frequent)), "token")
        .groupBy("row_id")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in value_columns))
    )
    totals = (f"{name} + nvl(rare_{name}, 0) AS {name}" for name in value_columns)
    joined = frequent_sums.join(with_shuffle_hint(rare_sums), "row_id", "left")
    return joined.selectExpr(f"{ROW}.*", "n_tokens", *totals)
