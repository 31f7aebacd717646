"""Keyword and embedding-based search over image labels and descriptions."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    expr,
    pandas_udf,
    size,
)

from spikeyard.functions.text import words
from spikeyard.operators.keyed import lookup
from spikeyard.schemas import IMAGE_KEY


def search_by_word(searches: DataFrame, stimuli: DataFrame) -> DataFrame:
    """Find images with every query term in their label or description, by joining on `word`."""
    query_terms = (
        searches.select(
            "search_id", array_distinct(words("search_text")).alias("words")
        )
        .selectExpr(
            "search_id", "size(words) AS n_words", "explode_outer(words) AS word"
        )
        .dropna()
    )
    image_terms = stimuli.select(
        IMAGE_KEY,
        size(words("label")).alias("label_length"),
        concat(words("label"), words("description")).alias("words"),
    ).selectExpr(
        IMAGE_KEY, "label_length", "posexplode_outer(words) AS (position, word)"
    )
    postings = (
        image_terms.join(query_terms, "word", "left_semi")
        .groupBy(IMAGE_KEY, "word")
        .agg(
            expr("bool_or(position < label_length) AS in_label"),
            expr("count_if(position >= label_length) AS n_occurrences"),
        )
    )
    return (
        lookup(postings, query_terms, ["word"])
        .groupBy("search_id", IMAGE_KEY)
        .agg(
            expr("count(*) = max(n_words) AS complete"),
            expr("bool_or(in_label) AS in_label"),
            expr("sum(n_occurrences) AS n_occurrences"),
        )
        .where("complete")
        .drop("complete")
    )


class Encoder(NamedTuple):
    """A text encoder that adds an `embedding` of `text`. Its `name` is stored with each vector."""

    name: str
    embed: Callable[[DataFrame], DataFrame]


def create_model_encoder(name: str, load_model: Callable[[], object]) -> Encoder:
    """Create an encoder from any model with `encode(list of texts)`, loaded once per task."""

    @pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            yield pd.Series(list(model.encode(texts.tolist())))

    return Encoder(name, lambda texts: texts.withColumn("embedding", encode("text")))


def create_sentence_encoder(name: str) -> Encoder:
    """Create an encoder from a pretrained `sentence_transformers` model (optional dependency)."""

    def load_model() -> object:
        from sentence_transformers import SentenceTransformer

        return SentenceTransformer(name)

    return create_model_encoder(name, load_model)


def stimulus_texts(stimuli: DataFrame) -> DataFrame:
    """Concatenate each image's label and description into a `text` column."""
    return stimuli.select(
        IMAGE_KEY, "label", concat_ws(". ", "label", "description").alias("text")
    )
