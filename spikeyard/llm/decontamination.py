"""Detect and remove benchmark contamination in a training corpus.

The hashes of the benchmark's word n-grams are broadcast as a set. Every document n-gram is probed
against it map-side, and only the hits are materialized as text and checked for an exact match with
the benchmark. Clean text is never shuffled, and everything runs in the JVM.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. Matching therefore ignores ASCII whitespace, punctuation and case.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from spikeyard.llm.expressions import bind, digest, or_empty
from spikeyard.llm.frames import sparse_left_join, stage, unwrap, wrap
from spikeyard.operators.keyed import lookup, union_by_name

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Java regexes use a lookup table for single characters, but would test ranges sequentially.
_ESCAPED_SEPARATORS = "".join(rf"\x{ord(char):02X}" for char in _SEPARATORS)
_BEFORE_WORD = f"(?<=[{_ESCAPED_SEPARATORS}])(?=[^{_ESCAPED_SEPARATORS}])"
# Each n-gram row references a chunk of this many words, regardless of the text's length.
_WORDS_PER_CHUNK = 256


class BenchmarkIndex(NamedTuple):
    """A benchmark's distinct n-grams, stored in `windows` as `item_id`, `gram` and `hash`."""

    windows: DataFrame
    n_windows: int
    # Distinct n-gram lengths in words, ascending.
    widths: list[int]


def _tokenize(text_col: str) -> Column:
    from_chars = string.ascii_uppercase + _SEPARATORS
    normalized = translate(
        or_empty(text_col), from_chars, string.ascii_lowercase.ljust(len(from_chars))
    )
    return array_remove(split(normalized, " "), "")


def _explode_windows(tokenized: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `words` into one row per n-gram, with its `start`, `width` and `hash`."""
    step, max_width = _WORDS_PER_CHUNK, max(widths)
    chunks = f"""transform(sequence(0, size(words), {step}),
                           first -> slice(words, first + 1, {step + max_width - 1}))"""
    # xxhash64 ignores null arguments, so one expression handles all widths.
    hash_args = ", ".join(
        f"IF(width > {k}, piece[at + {k}], NULL)" for k in range(max_width)
    )
    return (
        tokenized.selectExpr("*", f"posexplode({chunks}) AS (piece_number, piece)")
        .drop("words")
        .withColumn("width", explode(lit(widths)))
        .filter("size(piece) >= width")
        .withColumn(
            "at", expr(f"explode(sequence(0, least(size(piece) - width, {step - 1})))")
        )
        .selectExpr(
            "*",
            f"piece_number * {step} + at AS start",
            f"xxhash64({hash_args}) AS hash",
        )
    )


def _ngram_text() -> Column:
    return expr("array_join(slice(piece, at + 1, width), ' ') AS gram")


def index_benchmark(items: DataFrame, width: int = 10) -> BenchmarkIndex:
    """Index all n-grams of `width` words in a DataFrame of `item_id` and `text`.

    A shorter item produces a single n-gram, and an item with no words or null text produces none.
    Rows that share an id are treated as one item. Other columns are ignored.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    tokenized = items.select("item_id", _tokenize("text").alias("words"))
    tokenized = stage(
        tokenized.withColumn("own_width", least(size("words"), lit(width)))
    )
    widths = sorted(
        tokenized.filter("own_width > 0").agg(collect_set("own_width")).first()[0]
    )
    item_ngrams = _explode_windows(tokenized, widths or [width]).filter(
        "width = own_width"
    )
    ngrams = stage(item_ngrams.select("item_id", _ngram_text(), "hash").distinct())
    return BenchmarkIndex(ngrams, ngrams.count(), widths or [width])


def find_hits(
    docs: DataFrame, index: BenchmarkIndex, most_hashes: int = 4_000_000
) -> DataFrame:
    """Return `text_digest`, word offsets `start` and `end`, and `gram` for each benchmark match.

    Identical texts are deduplicated. About `most_hashes` hashes are broadcast at a time; a larger
    benchmark is batched by hash, which gives the same result with one document scan per batch.
    """
    tokenized = docs.select(
        digest("text").alias("text_digest"), _tokenize("text").alias("words")
    )
    ngrams = _explode_windows(tokenized, index.widths)
    n_batches = max(1, math.ceil(index.n_windows / most_hashes))

    def probe_batch(batch: int) -> DataFrame:
        hashes = (
            index.windows.filter(f"pmod(hash, {n_batches}) = {batch}")
            .select("hash")
            .distinct()
        )
        hits = ngrams.join(broadcast(hashes), "hash", "left_semi")
        end = expr("start + width AS end")
        return stage(hits.select("text_digest", "start", end, _ngram_text()).distinct())

    candidates = union_by_name(map(probe_batch, range(n_batches)))
    return lookup(
        candidates, index.windows.select("gram").distinct(), ["gram"], "left_semi"
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent hits into sorted `hit_spans`."""
    text_window = Window.partitionBy("text_digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("opens_run", col("start") > prev_max_end)
        .withColumn("run", count_if("opens_run").over(text_window))
        .groupBy("text_digest", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_digest")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("hit_spans"))
    )


def find_leaks(
    docs: DataFrame, index: BenchmarkIndex, most_hashes: int = 4_000_000
) -> DataFrame:
    """Return `text_digest`, `hit_spans` and sorted matching `item_ids` per contaminated text.

    Items with a null id contribute to `hit_spans` but are omitted from `item_ids`.
    """
    hits = find_hits(docs, index, most_hashes)
    ngrams = hits.select("text_digest", "gram").distinct()
    items = (
        lookup(ngrams, index.windows.select("gram", "item_id"), ["gram"])
        .groupBy("text_digest")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return stage(_merge_hit_spans(hits.drop("gram")).join(items, "text_digest"))


def annotate(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids` to every row of `docs`.

    Results depend only on `text`, so duplicate rows and rows with duplicate or null ids are all
    kept and annotated. Null or empty text has no words, and long text is never truncated. Other
    columns are preserved unless an output column has the same name. Empty input produces empty
    output.
    """
    n_words = size(
        array_remove(split(or_empty("text"), f"[{_ESCAPED_SEPARATORS}]+"), "")
    ).cast("long")
    keyed = wrap(docs, digest("text").alias("text_digest"), n_words.alias("n_words"))
    array_cols = {
        name: expr(f"nvl({name}, array())") for name in ("hit_spans", "item_ids")
    }
    n_hit = expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    joined = lookup(keyed, leaks, ["text_digest"], "left").withColumns(array_cols)
    return unwrap(joined.withColumn("n_hit", n_hit), "n_words", "n_hit", *array_cols)


def _with_spans(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    keyed = wrap(docs, digest("text").alias("text_digest"))
    return sparse_left_join(
        keyed, leaks.select("text_digest", "hit_spans"), "text_digest"
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram. Rows with null text are kept."""
    return unwrap(_with_spans(docs, leaks).filter("hit_spans IS NULL"))


def remove_spans(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all rows.

    All other characters are preserved, and null text stays null. The words on either side of a
    removed span become adjacent and can form a new n-gram; rerun detection if that matters.
    """
    text = col("_row.text")
    spans = col("hit_spans")

    def concat_unmatched(tokens: Column) -> Column:
        # Token 0 is whatever precedes the first word, so word n is token n + 1.
        starts = array_prepend(transform(spans, lambda span: span["end"] + 1), 0)
        ends = array_append(
            transform(spans, lambda span: span["start"] + 1), size(tokens)
        )
        unmatched = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return substr(array_join(flatten(unmatched), ""), lit(2))

    stripped = bind(split(concat(lit(" "), text), _BEFORE_WORD), concat_unmatched)
    cleaned = when(spans.isNull(), text).otherwise(stripped)
    return unwrap(_with_spans(docs, leaks).withColumn("text", cleaned), "text")
