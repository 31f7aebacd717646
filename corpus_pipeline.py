"""Pipeline that converts raw documents into token ids in training order.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the
shared checkpoint directory, so executor loss never recomputes a completed stage. All stages except
the last return the `documents` schema and drop any extra columns. Texts are never truncated, and
empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, xxhash64

from spikeyard.llm import bpe, curriculum, jaccard, jobs, pii, quality
from spikeyard.llm.frames import add_storage_order_index, stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts; keep duplicates."""
    return quality.drop_rejected(docs.select(*COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, and all rows without words.

    Exact duplicates are also removed. Null ids sort last, and ties on id are broken by a hash.
    """
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` for modified texts. No rows are dropped.

    Duplicate rows are masked identically, and overlapping spans get one tag. Null text stays null.
    """
    docs = docs.select(*COLUMNS, xxhash64("text").alias("original"))
    n_chars = expr("IF(xxhash64(text) = original, n_chars, length(text))")
    return (
        pii.redact(docs, pii.find_spans(docs))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix, in training order, excluding those without words.

    Duplicate rows count separately, and null is its own source. Tie-breaking is deterministic.
    """
    positioned_df = jobs.assign_mix_positions(
        jobs.with_word_count(docs.select(*COLUMNS))
    )
    return curriculum.build_training_order(positioned_df).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token `ids` and `n_tokens`; null text yields no tokens.

    `sequence` is a unique row index in storage order, which is also the training order.
    Duplicate rows get the same token ids but distinct sequence numbers.
    """
    indexed_df = add_storage_order_index(docs, "sequence").select(*COLUMNS, "sequence")
    encoded_df = bpe.encode(indexed_df, jobs.load_tokenizer())
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a data directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
