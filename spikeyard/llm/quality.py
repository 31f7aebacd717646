"""Quality rules whose thresholds adapt to each language and source.

The texts are scanned once. Quantile sketches of the metrics give every (language, source) its own
outlier thresholds (Tukey fences), which are joined back to the documents. The fences lie well
outside the quartiles, so a clean source loses no rows, unlike with a fixed percentile cutoff.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spikeyard.llm import quantile_sketch
from spikeyard.llm.expressions import (
    array_sum,
    bind,
    or_empty,
    split_words,
    window_hashes,
)
from spikeyard.llm.frames import ROW, stage, unwrap, wrap
from spikeyard.operators.keyed import lookup


class Rule(NamedTuple):
    """A non-negative SQL expression over the metrics that must not be an outlier in its group."""

    name: str
    expression: str
    # Floor for the interquartile range, needed for example when most values are zero.
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.4, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.02),
    Rule("capitals", "n_capitals / word_chars", 0.03),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    Rule("stutter", "n_stutters / n_words", 0.025),
)
GROUP_KEYS = ("lang", "source")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WIDTH = 5
# Ratios are noisier in shorter texts, so their fences widen by sqrt(STEADY_WORDS / n_words).
STEADY_WORDS = 250


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WIDTH)
        return array_sum(
            transform(starts, lambda start, i: least(get(starts, i + 1) - start, width))
        )

    windows = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    n_covered = bind(
        bind(sort_array(windows), find_repeated_starts), count_covered_words
    )
    return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)


def compute_metrics(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """Return the `keep` column, group keys, text metrics and `base_failed` for each input row."""
    text = or_empty("text")

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind(
                window_hashes(words, REPEAT_WIDTH), _count_repeated_words
            ),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics_struct = bind(
        split_words(text),
        lambda words: bind(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    metrics = docs.select(keep, *GROUP_KEYS, inline(array(metrics_struct)))
    return metrics.withColumn("base_failed", expr(base_failed_sql))


def sketch_metrics(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per group and `rule` over all rows that pass the base rules.

    Sketches from several batches can be stored, unioned and passed to `fit_fences` together.
    """
    stack_args = ", ".join(
        f"'{rule.name}', double({rule.expression})" for rule in rules
    )
    values = metrics.filter("NOT base_failed").selectExpr(
        *GROUP_KEYS, f"stack({len(rules)}, {stack_args}) AS (rule, value)"
    )
    return quantile_sketch.sketch(values, [*GROUP_KEYS, "rule"], "value")


def fit_fences(sketches: DataFrame, least_docs: int = 50) -> DataFrame:
    """Compute `quartiles` per group: a map from each rule to its `low` and `high` quartile.

    A group with fewer than `least_docs` documents falls back to its language's merged sketch, or
    to the corpus-wide sketch if the language is also too small.
    """

    def compute_quartiles(keys: Sequence[str], min_docs: int) -> DataFrame:
        merged = quantile_sketch.merge(sketches, keys)
        quartiles = quantile_sketch.quantiles(merged, keys, low=0.25, high=0.75).filter(
            f"n >= {min_docs}"
        )
        return quartiles.select(*keys, struct("low", "high").alias(f"by_{keys[-1]}"))

    min_docs_by_level = {
        ("rule", *GROUP_KEYS): least_docs,
        ("rule", "lang"): least_docs,
        ("rule",): 0,
    }
    candidates = reduce(
        lambda df, keys: lookup(
            df, compute_quartiles(keys, min_docs_by_level[keys]), keys, "left"
        ),
        min_docs_by_level,
        sketches.select("rule", *GROUP_KEYS).distinct(),
    )
    entry = struct("rule", coalesce("by_source", "by_lang", "by_rule"))
    return candidates.groupBy(*GROUP_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("quartiles")
    )


def _violates_rule(rule: Rule, iqr_multiplier: float) -> Column:
    value = expr(rule.expression)
    quartiles = col("quartiles")[rule.name]
    iqr = greatest(quartiles["high"] - quartiles["low"], lit(rule.least_spread))
    margin = iqr_multiplier * iqr * expr(f"sqrt(greatest(1, {STEADY_WORDS} / n_words))")
    too_high = value > quartiles["high"] + margin
    return (
        too_high | (value < quartiles["low"] - margin) if rule.two_sided else too_high
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    least_docs: int = 50,
) -> DataFrame:
    """Return the `compute_metrics` columns, the names of the `broken_rules` and a `kept` flag.

    A value violates a rule if it is more than `iqr_multiplier` interquartile ranges outside its
    group's quartiles. Every input row gets a result, and duplicate rows each count. A null or empty
    text has no words and fails the base rules; a null language or source forms its own group.
    Texts are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    return _apply_rules(stage(compute_metrics(docs)), rules, iqr_multiplier, least_docs)


def _apply_rules(
    metrics: DataFrame, rules: Sequence[Rule], iqr_multiplier: float, least_docs: int
) -> DataFrame:
    fences = fit_fences(stage(sketch_metrics(metrics, rules)), least_docs)
    violations = array_compact(
        array(
            *(when(_violates_rule(rule, iqr_multiplier), rule.name) for rule in rules)
        )
    )
    return (
        lookup(metrics, stage(fences), GROUP_KEYS, "left")
        .withColumn(
            "broken_rules", when(col("base_failed"), array()).otherwise(violations)
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("quartiles")
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    least_docs: int = 50,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns.

    Each row is staged with its metrics, so only the per-group fences have to be joined to it.
    """
    metrics = stage(compute_metrics(wrap(docs, "text", *GROUP_KEYS), keep=ROW))
    return unwrap(
        _apply_rules(metrics, rules, iqr_multiplier, least_docs).filter("kept")
    )
