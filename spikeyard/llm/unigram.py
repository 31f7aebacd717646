"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for context models."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from spikeyard.llm.batches import sizes_to_offsets
from spikeyard.llm.frames import stage
from spikeyard.llm.lexicon import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    count_tokens,
    sum_over_tokens,
)


def _tokenize_lowercase(texts: pa.Array) -> pa.ListArray:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, tokens.values.filter(is_word))


def score(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    most_broadcast: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return each row's `keys`, `n_tokens`, `n_known`, `train_tokens` and log10 probability `score`.

    Tokens are the ASCII-lowercased words plus one end-of-text token; null text is treated as empty.
    The model is trained on every row where `train` is true, including duplicates.
    """
    tokenizer = Tokenizer(_tokenize_lowercase, StringType())
    counts = stage(count_tokens(docs, tokenizer))
    n_words, vocab_size = counts.selectExpr(
        "nvl(sum(n_train), 0)", "count_if(n_train > 0)"
    ).first()
    n_eos = docs.filter("train").count()
    n_train = n_words + n_eos
    eos_in_vocab = int(n_eos > 0)
    denominator = n_train + vocab_size + eos_in_vocab + 1

    token_scores = counts.selectExpr(
        "token",
        "n_all",
        "double(n_train > 0) AS known",
        f"log10((n_train + 1) / {denominator}) AS score",
    )
    return sum_over_tokens(docs, keys, tokenizer, token_scores, most_broadcast).select(
        *keys,
        (col("n_tokens") + 1).alias("n_tokens"),
        (col("known").cast("long") + eos_in_vocab).alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (col("score") + math.log10((n_eos + 1) / denominator)).alias("score"),
    )
