"""Sentence embeddings trained on the input corpus with latent semantic analysis (LSA).

Texts are represented as TF-IDF vectors and projected onto the top singular subspace. Words that
occur in similar contexts get similar vectors, so texts can be similar without sharing a word.
Subspace iteration is implemented with joins; only a square Gram matrix of order `EMBEDDING_DIM` is
collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, xxhash64

from spikeyard.functions.text import words
from spikeyard.functions.vectors import vector_sum
from spikeyard.operators.keyed import count_by, lookup
from spikeyard.runtime import materialize

EMBEDDING_DIM = 96

_ITERATIONS = 3
_EPSILON = 1e-12
# Digits beyond this precision depend on task completion order.
_DECIMALS = 6


def _build_postings(texts: DataFrame) -> DataFrame:
    """Return the sublinear term frequency (`weight`) of each `word` in each distinct text."""
    distinct_texts = (
        texts.select("text").distinct().withColumn("text_key", xxhash64("text"))
    )
    tokens = distinct_texts.select("text_key", explode(words("text")).alias("word"))
    return tokens.groupBy("text_key", "word").agg(expr("1 + ln(count(*)) AS weight"))


def _multiply_by_postings(
    postings: DataFrame, vectors: DataFrame, output_key: str, size: int
) -> DataFrame:
    """Multiply vectors, keyed by their first column, by the sparse postings matrix."""
    weighted = lookup(postings, vectors, vectors.columns[:1])
    return weighted.groupBy(output_key).agg(
        vector_sum("vector", size, "weight").alias("vector")
    )


def _orthonormalize(basis: DataFrame, size: int) -> DataFrame:
    """Orthonormalize the columns of the word-vector matrix using symmetric orthogonalization."""

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(-1, size)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["vector"]) for batch in batches)
        total = sum((block.T @ block for block in blocks), np.zeros((size, size)))
        yield pa.record_batch(
            {"place": np.arange(total.size), "product": total.ravel()}
        )

    gram = np.zeros((size, size))
    partial_sums = basis.select("vector").mapInArrow(
        compute_partial_gram, "place long, product double"
    )
    for flat_index, product in partial_sums.groupBy("place").sum("product").collect():
        gram.flat[flat_index] = product
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > _EPSILON * eigvals[-1]
    whitening_matrix = (
        eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]) @ eigvecs[:, nonzero].T
    )

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        whitened = to_matrix(vectors) @ whitening_matrix
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * size, whitened.ravel()
        )

    return basis.withColumn("vector", whiten("vector"))


def learn_word_vectors(texts: DataFrame, size: int = EMBEDDING_DIM) -> DataFrame:
    """Learn an IDF-weighted `vector` for every `word` in the `text` column."""
    term_freqs = materialize(_build_postings(texts))
    n_texts = term_freqs.select("text_key").distinct().count()
    idf = count_by(term_freqs, ["word"], "n").selectExpr(
        "word", f"ln(1 + {n_texts} / n) AS idf"
    )
    tf_idf = lookup(term_freqs, idf, ["word"]).withColumn(
        "weight", expr("weight * idf")
    )
    normalize_expr = (
        "weight / sqrt(sum(weight * weight) OVER (PARTITION BY text_key)) AS weight"
    )
    postings = materialize(tf_idf.selectExpr("text_key", "word", normalize_expr))

    random_init_expr = (
        f"transform(sequence(1, {size}), i -> xxhash64(word, i) / {2.0**63})"
    )
    basis = idf.selectExpr("word", f"{random_init_expr} AS vector")
    for _ in range(_ITERATIONS):
        text_vectors = _multiply_by_postings(postings, basis, "text_key", size)
        basis = _orthonormalize(
            materialize(_multiply_by_postings(postings, text_vectors, "word", size)),
            size,
        )
    scale_expr = f"transform(vector, v -> round(v * idf, {_DECIMALS})) AS vector"
    return basis.join(idf, "word").selectExpr("word", scale_expr)


def embed(
    texts: DataFrame, word_vectors: DataFrame, size: int = EMBEDDING_DIM
) -> DataFrame:
    """Add an L2-normalized `embedding` of `text`, or zeros if all words are out of vocabulary."""
    text_vectors = _multiply_by_postings(
        _build_postings(texts), word_vectors, "text_key", size
    )
    norm_expr = "sqrt(aggregate(vector, 0D, (total, v) -> total + v * v))"
    unit_vector_expr = f"transform(vector, v -> float(round(nvl(try_divide(v, length), 0), {_DECIMALS})))"
    return (
        lookup(
            texts.withColumn("text_key", xxhash64("text")),
            text_vectors,
            ["text_key"],
            "left",
        )
        .withColumn("vector", expr(f"nvl(vector, array_repeat(0D, {size}))"))
        .withColumn(
            "embedding",
            expr(f"transform(array({norm_expr}), length -> {unit_vector_expr})[0]"),
        )
        .drop("text_key", "vector")
    )
