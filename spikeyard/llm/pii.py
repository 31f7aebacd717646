"""PII detection and redaction using bootstrapped contextual extraction.

Validated matches of fixed rules serve as seeds. The words around them become context patterns,
which form a bipartite graph with the values they surround. Confidence propagates from values to
patterns and back (as in Snowball: Agichtein and Gravano, 2000), so the pattern 'call {}', learned
from international phone numbers, also finds a local number that no rule matches.
"""

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    desc,
    encode,
    explode,
    expr,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    max_by,
    product,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from spikeyard.llm import pii_mentions
from spikeyard.llm.expressions import bind, digest
from spikeyard.llm.frames import ROW, sparse_left_join, stage, unwrap, wrap
from spikeyard.operators.keyed import count_by, lookup, union_by_name

# Smoothing pseudocount of misses per pattern, so a few chance seed hits can't give high confidence.
_PRIOR_MISSES = 2


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract the candidate mentions of each distinct text, keyed by `text_digest`.

    Keeps all seeds, plus other mentions that neither overlap a seed nor lie within a longer one.
    """
    # Compute the digest first: in the same select as the generator it is recomputed per mention.
    texts = docs.select("text", digest("text").alias("text_digest"))
    mentions = texts.select(
        "text_digest", inline(pii_mentions.extract_mentions(col("text")))
    )
    is_seed = col("seed_kind").isNotNull()
    start = col("start")
    end = col("end")
    asc_window = Window.partitionBy("text_digest").orderBy(
        start, end.desc(), "before", "after"
    )
    desc_window = Window.partitionBy("text_digest").orderBy(start.desc())
    is_suppressed = (
        (F.max(when(is_seed, end)).over(asc_window) > start)
        | (F.min(when(is_seed, start)).over(desc_window) < end)
        | (
            F.max(end).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
            >= end
        )
    )
    return (
        mentions.filter(is_seed | (end - start >= pii_mentions.MIN_CHARS))
        .distinct()
        .withColumn("is_wanted", is_seed | ~is_suppressed.eqNullSafe(True))
        .filter("is_wanted")
        .drop("is_wanted")
    )


def score_patterns(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    """Score each (`pattern`, `kind`) as the smoothed fraction of its values known as that kind."""
    return (
        lookup(edges, known_values, ["value"])
        .groupBy("pattern", "kind")
        .agg(expr(f"sum(confidence) / (max(n_values) + {_PRIOR_MISSES}) AS confidence"))
    )


def score_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the most likely `kind` per `value`, with the noisy-OR of its patterns' confidences."""
    return (
        lookup(edges, patterns, ["pattern"])
        .groupBy("value", "kind")
        .agg(F.round(1 - product(1 - col("confidence")), 9).alias("confidence"))
        .groupBy("value")
        .agg(expr("max(struct(confidence, kind)) AS best"))
        .select("value", "best.kind", "best.confidence")
    )


def bootstrap(
    mentions: DataFrame, seeds: DataFrame, min_confidence: float, hops: int
) -> DataFrame:
    """Return `value`, `kind` and `confidence` for the seeds and the values learned from context.

    Each hop scores patterns against the values known so far. `hops` limits the graph distance
    between a learned value and a seed, which bounds semantic drift.
    """
    patterns = pii_mentions.context_patterns(col("before"), col("after"))
    pairs = mentions.select("value", explode(patterns).alias("pattern")).distinct()
    edges = stage(lookup(pairs, count_by(pairs, ["pattern"], "n_values"), ["pattern"]))
    seeds = seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    seeds = stage(seeds.withColumn("confidence", lit(1.0)))
    learned = seeds.limit(0)
    for _ in range(hops):
        pattern_scores = score_patterns(edges, seeds.unionByName(learned))
        value_scores = score_values(
            edges, pattern_scores.filter(col("confidence") >= min_confidence)
        )
        previous = learned
        learned = stage(value_scores.join(seeds, "value", "left_anti"))
        if learned.subtract(previous).isEmpty():
            break
    return seeds.unionByName(learned)


def find_spans(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    min_confidence: float = 0.7,
    hops: int = 3,
) -> DataFrame:
    """Find the PII spans of each distinct text: `text_digest`, `kind`, `start`, `end`, `by_rule`.

    Seeds come from rule matches, detected credentials (kind 'secret') and the optional
    `known_values` table of `value` and `kind`, such as customer numbers. Every mention of a seed or
    learned value gets a span. Matches of different rules may overlap. Very long texts are scanned
    in full, and an empty table returns no spans.
    """
    mentions = stage(find_mentions(docs))
    rule_matches = mentions.filter("seed_kind IS NOT NULL").withColumn(
        "kind", col("seed_kind")
    )
    secrets = mentions.filter(pii_mentions.is_secret(col("value"), col("before")))
    seed_sources = (
        rule_matches,
        secrets.withColumn("kind", lit("secret")),
        known_values,
    )
    seeds = union_by_name(
        df.select("value", "kind") for df in seed_sources if df is not None
    )
    identifiers = bootstrap(mentions, seeds, min_confidence, hops)
    value_matches = lookup(mentions.filter("seed_kind IS NULL"), identifiers, ["value"])
    columns = [
        "text_digest",
        "kind",
        "start",
        "end",
        "seed_kind IS NOT NULL AS by_rule",
    ]
    return rule_matches.selectExpr(*columns).union(value_matches.selectExpr(*columns))


def _with_text_digest(docs: DataFrame) -> DataFrame:
    return wrap(docs, digest("text").alias("text_digest"))


def _collect_spans(spans: DataFrame, *fields: Column | str) -> DataFrame:
    """Collect each text's spans into a sorted `spans` array."""
    sorted_spans = sort_array(collect_list(struct(*fields)))
    return stage(spans.groupBy("text_digest").agg(sorted_spans.alias("spans")))


def annotate(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a `spans` column with each row's spans from `find_spans`, sorted by kind, then start.

    Rule kinds sort first, in rule order, followed by other kinds by name. Null and empty texts have
    no spans. Duplicate rows and texts get the same spans and count once during bootstrapping.
    Ids are ignored, and an existing `spans` column is replaced.
    """
    kinds = array(*map(lit, pii_mentions.KINDS), "kind")
    kind_order = array_position(kinds, col("kind")).alias("order")
    spans_by_text = _collect_spans(spans, kind_order, "kind", "start", "end", "by_rule")
    joined = _with_text_digest(docs).join(spans_by_text, "text_digest", "left")
    output_spans = transform("spans", lambda span: span.dropFields("order"))
    return unwrap(joined.withColumn("spans", coalesce(output_spans, array())), "spans")


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans, keeping the kind of the earliest span (the longest on ties)."""
    window = Window.partitionBy("text_digest").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") >= prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("text_digest", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            max_by("kind", "opens").alias("kind"),
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted, disjoint spans with tags. Uses UTF-32 for constant-time access by offset."""

    def build_masked_text(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading byte order mark, so prepend one to keep the slice intact.
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_tag_and_gap(span: Column, i: Column) -> Column:
            gap_end = coalesce(get(spans, i + 1)["start"], length(text))
            return concat(
                format_string("<%S>", span["kind"]), slice_text(span["end"], gap_end)
            )

        masked_suffix = array_join(transform(spans, render_tag_and_gap), "")
        return concat(left(text, spans[0]["start"]), masked_suffix)

    return when(spans.isNull(), text).otherwise(
        bind(encode(text, "UTF-32"), build_masked_text)
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `docs` with each span from `find_spans` replaced by a tag such as <EMAIL>.

    Overlapping spans get a single tag. Null texts and texts without spans pass through unchanged
    and are not shuffled. All other columns are preserved.
    """
    spans_by_text = _collect_spans(_merge_overlaps(spans), "start", "end", "kind")
    joined = sparse_left_join(_with_text_digest(docs), spans_by_text, "text_digest")
    return unwrap(
        joined.withColumn("text", _mask_spans(col(ROW)["text"], col("spans"))), "text"
    )
