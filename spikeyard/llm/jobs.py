"""Jobs that run the corpus operators on a data directory with their production settings."""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from spikeyard.llm import (
    bpe,
    context_tree,
    curriculum,
    decontamination,
    fixity,
    jaccard,
    licenses,
    manifest,
    permutation_index,
    pii,
    quality,
    suffix_dedup,
    unigram,
    vector_codes,
    warc,
)
from spikeyard.llm.expressions import digest, split_words
from spikeyard.llm.frames import stage
from spikeyard.llm.pii_mentions import KINDS
from spikeyard.operators.keyed import lookup
from spikeyard.sources.files import Folder
from spikeyard.sources.tables import table_path

# Weights at the start, middle and end of training: decreasing, increasing and peaking midway. They
# average 3, 1 and 2.
SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1, 3, 1))
TOKEN_BUDGET = 1.5
MOST_EPOCHS = 2
PHASES = 60
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(folder, "documents"))


def load_tokenizer(path: str | None = None) -> dict:
    """Load the vocabulary at `path`, defaulting to the standard one in `$TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        path or str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add the number of words as `size`."""
    return docs.withColumn("size", size(split_words("text")).cast("long"))


def assign_mix_positions(sized_docs: DataFrame) -> DataFrame:
    """Assign mix positions to documents with a `size`, using the standard schedules and budget."""
    schedules = curriculum.assign_schedules_round_robin(sized_docs, SCHEDULES)
    return curriculum.assign_positions(
        sized_docs, schedules, TOKEN_BUDGET, MOST_EPOCHS, n_phases=PHASES
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in each document, to determine what may be used for training."""
    return licenses.scan(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    index = permutation_index.build_index(vectors)
    search_params = permutation_index.tune_search_params(index, vectors, k)
    neighbours = permutation_index.search(
        index, vectors.filter("vec_id % 100 = 0"), k, *search_params
    )
    return stage(neighbours).orderBy("query_id", "rank")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against the norms for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.evaluate_quality(read_documents(spark, data_dir))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "broken_rules"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the training mix and report each document's sampled word count and positions."""
    sized_docs = with_word_count(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    return curriculum.attach_sequence_numbers(
        assign_mix_positions(stage(sized_docs))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "sequences",
    )


def score_texts(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Score every document with context-tree weighting and with a unigram baseline.

    Both models are trained on six sevenths of the documents, selected by a checksum of the id.
    """
    held_out = expr("crc32(CAST(doc_id AS string)) % 7 <=> 2")
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        digest("text").alias("text_digest"),
        (~held_out).alias("train"),
    )
    baseline = unigram.score(docs, ["doc_id", "train", "text_digest"])
    scores = context_tree.score(docs, ["text_digest"], depth).dropDuplicates(
        ["text_digest"]
    )
    return lookup(
        baseline.withColumnRenamed("score", "base_score"), scores, ["text_digest"]
    ).select(
        "doc_id",
        (~col("train")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, both rule matches and those inferred from context."""
    docs = read_documents(spark, data_dir)
    rule_spans = expr("filter(spans, span -> span.by_rule)")
    return pii.annotate(docs, pii.find_spans(docs)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.components(
        jaccard.build_shingle_sets(read_documents(spark, data_dir))
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize what remains of each document."""
    return suffix_dedup.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def tokenize_and_restore(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, load_tokenizer(tokenizer)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate corrupt WARC records; each subdirectory of `data_dir` is one replica."""
    replica_dirs = {
        name: f"{data_dir}/{name}" for name in Folder(spark, data_dir).find("*")
    }
    records = warc.hash_records(warc.list_replicas(spark, replica_dirs))
    return fixity.audit(fixity.build_trees(records), list(replica_dirs))


def _find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    index = decontamination.index_benchmark(
        spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    return decontamination.find_leaks(read_documents(spark, data_dir), index)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs = read_documents(spark, data_dir)
    return decontamination.annotate(
        docs, _find_benchmark_leaks(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def decontaminate(
    spark: SparkSession, data_dir: str, whole_documents: bool = False
) -> DataFrame:
    """Remove benchmark passages, or drop contaminated documents if `whole_documents` is set."""
    clean_fn = (
        decontamination.drop_contaminated
        if whole_documents
        else decontamination.remove_spans
    )
    return clean_fn(
        read_documents(spark, data_dir), _find_benchmark_leaks(spark, data_dir)
    )


def publish_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Write the documents' Merkle manifest to a new directory, and return every row's proof."""
    new_manifest = manifest.build_manifest(read_documents(spark, data_dir))
    manifest.write_manifest(new_manifest, manifest_dir)
    root = lit(new_manifest.root).cast("string").alias("root")
    return manifest.attach_proofs(new_manifest).select(
        "doc_id", "leaf", "subroot", root, "proof"
    )


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Check each document against a published manifest to detect modifications."""
    published_manifest = manifest.read_manifest(spark, manifest_dir)
    return verification_report(published_manifest, read_documents(spark, data_dir))


def verification_report(
    published_manifest: manifest.Manifest, docs: DataFrame
) -> DataFrame:
    """Run `manifest.verify` and replace each proof with a digest of its sibling hashes."""
    siblings = "array_join(transform(proof, step -> concat(step.left, step.right)), '')"
    return manifest.verify(published_manifest, docs).selectExpr(
        *("doc_id", "leaf", "subroot", "root"),
        f"sha2({siblings}, 256) AS proof_sha256",
        *("folded_root", "verified"),
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to four bytes, and report the error per vector and per label."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    encoded, codebooks, _ = vector_codes.compress(
        vectors.select("vec_id", "embedding", "label")
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.ravel().tolist()))
    return lookup(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
