"""An exact Jaccard self-join on word n-grams by vertical partitioning (Rong et al., 2017).

All n-grams are sorted in one global order, rarest first, which is partitioned into fragments. A
document's *segment* is the subset of its n-grams in one fragment. The overlap of two documents is
counted per fragment and summed per pair. Four lossless filters reduce the candidate pairs:

- Texts with too many n-grams found in no other text cannot match and are pruned early.
- Identical shingle sets are deduplicated.
- Prefix filter: two sets must share n-grams early enough in the order (`prefix_paths`).
- Bitmap filter: the Hamming distance between their bitmaps must not exceed the symmetric
  difference that the threshold allows (Sandes et al., 2020).

Texts are identified by 96-bit hashes and sets by 128-bit hashes, enough for trillions of each.
N-grams use shorter hashes, since a collision matters only within one pair of texts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    explode,
    explode_outer,
    expr,
    first,
    isnull,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spikeyard.llm import prefix_paths
from spikeyard.llm.expressions import lower_ascii, or_empty, split_words, window_hashes
from spikeyard.llm.frames import ROW, split_by_bloom_filter, stage, unwrap, wrap
from spikeyard.operators.keyed import count_by, lookup, union_by_name, top_k
from spikeyard.operators.traversal import symmetrize_edges, connected_components

# A token is an n-gram's global sort key: its frequency bucket, then a hash of the sets it is in.
_HASH_BITS = 57
# A fragment is half of a frequency bucket.
_FRAGMENT_SHIFT = _HASH_BITS - 1
# Oversampling factor for screening, applied to the fraction of unique n-grams that isolates a text.
_SCREEN_SURPLUS = 1.5
# Number of 64-bit words in a set's bitmap.
_BITMAP_WORDS = 32


class ShingleSets(NamedTuple):
    """A corpus prepared for a self-join at a similarity threshold of `percent`."""

    # Per input row: `doc_id`, `text_key`, `set_id` and the set's size `n`.
    members: DataFrame
    # Per distinct set that may match: `set_id`, `n`, the sorted `tokens` it shares with other sets
    # and their `runs`.
    ordered: DataFrame
    percent: int


def build_shingle_sets(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> ShingleSets:
    """Convert the texts into sets of `width`-word shingles, lowercasing ASCII letters.

    A text with fewer words is one shingle. A text that is null or has no words gives the empty set,
    which matches nothing. Every row is a separate document, even if its id is null or duplicated.
    Long texts are not truncated. Columns other than `doc_id` and `text` are ignored, and an empty
    table gives no sets. Set ids are unique numbers that are valid only within this result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select("doc_id", "text", *_text_hashes())
    shingles = array_distinct(
        window_hashes(split_words(lower_ascii("text")), width, True)
    )
    isolated = stage(
        _find_isolated_texts(
            texts.select("hash", "crc", shingles.alias("shingles")), percent
        )
    )
    set_key = "concat_ws('/', xxhash64(shingles), xxhash64(0, shingles))"
    sets = stage(
        texts.join(isolated, ["hash", "crc"], "left")
        .withColumn("shingles", when(isnull("n"), sort_array(shingles)))
        .withColumn("text_key", concat_ws(":", "hash", "crc"))
        .selectExpr(
            "doc_id",
            "text_key",
            f"IF(n IS NULL, {set_key}, text_key) AS set_key",
            "monotonically_increasing_id() AS row_id",
            "bigint(nvl(n, size(shingles))) AS n",
            "shingles",
        )
    )
    set_id = F.min("row_id").alias("set_id")
    members = lookup(sets, sets.groupBy("set_key").agg(set_id), ["set_key"])
    members = members.select("doc_id", "text_key", "set_id", "n")
    grouped_sets = sets.filter("size(shingles) > 0").groupBy("set_key", "n")
    distinct_sets = grouped_sets.agg(set_id, first("shingles").alias("shingles"))
    return ShingleSets(
        members, stage(_apply_global_token_order(distinct_sets, percent)), percent
    )


def _text_hashes() -> tuple[Column, Column]:
    text = or_empty("text")
    return xxhash64(text).alias("hash"), crc32(text).alias("crc")


def _find_isolated_texts(texts: DataFrame, percent: int) -> DataFrame:
    """Return the `hash`, `crc` and set size `n` of texts with too many unique n-grams to match.

    Only the n-grams in one hash range are checked.
    """
    sample_fraction = _SCREEN_SURPLUS * (100 - percent) / 100
    hash_bound = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
    sampled_shingles = F.filter("shingles", lambda shingle: shingle < hash_bound)
    # This is the join's largest shuffle, so pack the size and checksum into one long.
    packed = expr("shiftleft(bigint(size(shingles)), 32) | crc AS packed")
    return (
        texts.select("hash", packed, sampled_shingles.alias("screened"))
        .select("hash", "packed", explode_outer("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("hash").alias("hash"),
            F.max("hash").alias("other_hash"),
            F.max("packed").alias("packed"),
        )
        .filter("hash = other_hash")
        .groupBy("hash", "packed")
        .agg(count("shingle").alias("n_own"))
        .selectExpr(
            "hash", f"packed % {1 << 32} AS crc", "shiftright(packed, 32) AS n", "n_own"
        )
        .filter(f"100 * (n - n_own) < {percent} * n")
        .drop("n_own")
    )


def _apply_global_token_order(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared `tokens` and their `runs`, ending with an empty sentinel run.

    N-grams that occur in the same sets are interchangeable, so they get consecutive tokens.
    """
    postings = distinct_sets.select("set_id", "n", explode("shingles").alias("shingle"))
    run = (
        f"shiftleft(ceil(log2(count(*))), {_HASH_BITS})"
        f" | shiftrightunsigned(bit_xor(xxhash64(set_id)), {64 - _HASH_BITS}) AS run"
    )
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), expr(run)
    )
    starts = """filter(sequence(0, size(shared)),
                       at -> NOT get(shared, at - 1) <=> get(shared, at))"""
    tokens = """flatten(transform(slice(starts, 2, size(starts)), (stop, k) ->
                    sequence(shared[stop - 1], shared[stop - 1] + (stop - starts[k] - 1))))"""
    runs = """transform(starts, at ->
                  struct(nvl(get(shared, at), -1) AS token, size(shared) - at AS rest))"""
    return (
        lookup(
            postings, shingle_counts.filter("n_sets > 1").drop("n_sets"), ["shingle"]
        )
        .groupBy("set_id", "n")
        .agg(sort_array(collect_list("run")).alias("shared"))
        .filter(f"100L * size(shared) >= {percent} * n")
        .withColumn("starts", expr(starts))
        .selectExpr("set_id", "n", f"{tokens} AS tokens", f"{runs} AS runs")
    )


def _explode_prefixes(sets: ShingleSets) -> DataFrame:
    """Return a row per run in each set's prefix; `rest` counts the tokens from that run onward."""
    return prefix_paths.build_single_run_paths(sets.ordered, sets.percent)


def _meets_threshold_sql(overlap: str, percent: int) -> str:
    """Build a SQL predicate: `overlap` meets the threshold for sets of sizes `n` and `other_n`."""
    return f"{100 + percent}L * {overlap} >= {percent} * (n + other_n)"


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({c: f"other_{c}" for c in df.columns if c != "token"})


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    endpoints = [
        "least(set_id, other_set_id) AS src",
        "greatest(set_id, other_set_id) AS dst",
    ]
    return matches.selectExpr(*endpoints).filter("src != dst").distinct()


def _star_candidates(sets: ShingleSets) -> DataFrame:
    """Pair each set with one representative per prefix token; output is linear in group size."""
    prefixes = _explode_prefixes(sets)
    representative = max_by(
        struct("set_id", "n", "rest"), expr("struct(rest / n, set_id)")
    )
    centres = (
        prefixes.groupBy("token")
        .agg(representative.alias("centre"))
        .select("token", "centre.*")
    )
    matches = lookup(prefixes, _add_other_prefix(centres), ["token"])
    return _distinct_pairs(
        matches.filter(_meets_threshold_sql("least(rest, other_rest)", sets.percent))
    )


def _cross_component_candidates(sets: ShingleSets, prefixes: DataFrame) -> DataFrame:
    """Return all pairs of sets with different `component`s that pass the prefix filter.

    Sets with identical filter inputs are tested as one group, so the members of a large component
    are never paired with each other.
    """
    group_keys = ["token", "other_component", "other_n", "other_rest"]
    paths = prefix_paths.choose_most_selective_paths(
        sets.ordered, prefixes, sets.percent
    )
    smaller_set_paths = _add_other_prefix(
        paths.filter(prefix_paths.can_match_larger_set_sql(sets.percent))
    )
    matches = (
        lookup(paths, smaller_set_paths.select(*group_keys).distinct(), ["token"])
        .filter("component != other_component AND other_n <= n")
        .filter(_meets_threshold_sql("least(rest, other_rest)", sets.percent))
    )
    return _distinct_pairs(matches.join(smaller_set_paths, group_keys))


def _filter_sets_in_pairs(sets: ShingleSets, pairs: DataFrame) -> DataFrame:
    set_ids = pairs.selectExpr("explode(array(src, dst)) AS set_id").distinct()
    return sets.ordered.join(stage(set_ids), "set_id")


def _plausible(sets: ShingleSets, candidates: DataFrame) -> DataFrame:
    """Prune candidate pairs with the bitmap filter before their tokens are compared.

    Each token flips one bit. Shared tokens cancel, so the Hamming distance between two bitmaps is
    at most the size of the symmetric difference of their token sets.
    """
    candidates = stage(candidates)
    bitmap_word_exprs = (
        f"bit_xor(IF(token div 64 % {_BITMAP_WORDS} = {word}, shiftleft(1L, int(token & 63)), 0))"
        for word in range(_BITMAP_WORDS)
    )
    bitmaps = stage(
        _filter_sets_in_pairs(sets, candidates)
        .selectExpr(
            "set_id", "n", "size(tokens) AS n_tokens", "explode(tokens) AS token"
        )
        .groupBy("set_id", "n", "n_tokens")
        .agg(expr(f"array({', '.join(bitmap_word_exprs)}) AS bits"))
    )
    hamming_distance = " + ".join(
        f"bit_count(bits[{k}] ^ other_bits[{k}])" for k in range(_BITMAP_WORDS)
    )
    return stage(
        candidates.join(bitmaps.withColumnRenamed("set_id", "src"), "src")
        .join(
            _add_other_prefix(bitmaps).withColumnRenamed("other_set_id", "dst"), "dst"
        )
        .filter(
            _meets_threshold_sql(
                f"((n_tokens + other_n_tokens - ({hamming_distance})) div 2)",
                sets.percent,
            )
        )
        .select("src", "dst")
    )


def _links(sets: ShingleSets, candidates: DataFrame) -> DataFrame:
    """Return the candidate pairs whose overlap, summed over all fragments, meets the threshold."""
    fragment_expr = f"shiftright(token, {_FRAGMENT_SHIFT})"
    segments = _filter_sets_in_pairs(sets, candidates).selectExpr(
        "set_id",
        "n",
        f"""inline(transform(
            array_distinct(transform(tokens, token -> {fragment_expr})),
            part -> named_struct(
                'fragment', part, 'segment', filter(tokens, token -> {fragment_expr} = part))))""",
    )
    dst_segments = segments.toDF("dst", "other_n", "fragment", "other_segment")
    return (
        candidates.join(segments.withColumnRenamed("set_id", "src"), "src")
        .join(dst_segments, ["dst", "fragment"])
        .groupBy("src", "dst", "n", "other_n")
        .agg(expr("sum(size(array_intersect(segment, other_segment))) AS overlap"))
        .filter(_meets_threshold_sql("overlap", sets.percent))
        .selectExpr("src", "dst", "overlap / (n + other_n - overlap) AS similarity")
    )


def find_similar_pairs(sets: ShingleSets) -> DataFrame:
    """Return all similar pairs of distinct sets, as set ids `src` and `dst` and a `similarity`.

    `sets.members` maps each set to its documents. The output is quadratic in the size of a
    near-duplicate group; that of `components` is not.
    """
    prefixes = _explode_prefixes(sets).withColumn("component", col("set_id"))
    return _links(sets, _plausible(sets, _cross_component_candidates(sets, prefixes)))


def count_links(sets: ShingleSets) -> DataFrame:
    """Return each input row's `doc_id` and `n_links`, the number of other rows similar to it.

    Rows with identical sets are counted without being paired. A row with no words has no links.
    """
    member_counts = stage(count_by(sets.members.filter("n > 0"), ["set_id"], "n_links"))
    pairs = symmetrize_edges(stage(find_similar_pairs(sets).select("src", "dst")))
    totals = (
        lookup(pairs, member_counts.withColumnRenamed("set_id", "dst"), ["dst"])
        .selectExpr("src AS set_id", "n_links")
        .union(member_counts.selectExpr("set_id", "n_links - 1"))
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    link_counts = lookup(sets.members, totals, ["set_id"], "left")
    return link_counts.selectExpr("doc_id", "nvl(n_links, 0) AS n_links")


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `component` with the root it was merged into, if any."""
    joined = df.join(roots, "component", "left")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    edges = stage(edges.select("src", "dst"))
    vertices = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    labels = connected_components(vertices, edges)
    return stage(labels.selectExpr("id AS component", "component AS root"))


def _cluster_members(sets: ShingleSets) -> DataFrame:
    """Return the members of non-empty sets, each with an arbitrary label for its `component`.

    The first pass links sets to their group representatives. The second tests every remaining pair
    that could still merge two components, so no connection is missed.
    """
    initial_label = col("set_id")
    star_pairs = stage(_star_candidates(sets))
    first_pass_roots = _find_component_roots(_links(sets, star_pairs))

    prefixes = _relabel_components(
        _explode_prefixes(sets).withColumn("component", initial_label), first_pass_roots
    )
    untested_pairs = _cross_component_candidates(sets, prefixes).join(
        star_pairs, ["src", "dst"], "left_anti"
    )
    cross_edges = _links(sets, _plausible(sets, untested_pairs))
    for endpoint in ("src", "dst"):
        relabeled = _relabel_components(
            cross_edges.withColumnRenamed(endpoint, "component"), first_pass_roots
        )
        cross_edges = relabeled.withColumnRenamed("component", endpoint)

    members = sets.members.filter("n > 0").withColumn("component", initial_label)
    return _relabel_components(
        _relabel_components(members, first_pass_roots),
        _find_component_roots(cross_edges),
    )


def components(sets: ShingleSets) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row.

    A connected component's id is its minimum `doc_id`, and is null only if all its ids are null.
    """
    members = stage(_cluster_members(sets))
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    clustered = lookup(members, groups, ["component"]).selectExpr(
        "doc_id", "n AS n_shingles", "component_id", "component_size"
    )
    return clustered.union(
        sets.members.filter("n = 0").selectExpr("doc_id", "n", "doc_id", "1L")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all its columns.

    Ties are broken by content hash. All rows with no words are kept. Rows in singleton components
    are not shuffled here.
    """
    key = concat_ws(":", "text_key", "doc_id").alias("key")
    members = stage(_cluster_members(build_shingle_sets(docs, width, percent)))
    canonical_key = min_by(key, struct(isnull("doc_id"), "doc_id", "text_key"))
    groups = members.groupBy("component").agg(
        canonical_key.alias("keeper"), count("*").alias("size")
    )
    duplicates = lookup(members, groups.filter("size > 1"), ["component"])
    keep_flags = stage(
        duplicates.select(key, (key == col("keeper")).alias("stays")).distinct()
    )

    text_key = concat_ws(":", *_text_hashes()).alias("text_key")
    keyed_rows = wrap(docs, "doc_id", text_key).select(ROW, key)
    singletons, possible_duplicates = split_by_bloom_filter(
        keyed_rows, keep_flags, "key"
    )
    retained_rows = stage(
        lookup(possible_duplicates, keep_flags, ["key"], "left").filter(
            "nvl(stays, true)"
        )
    )
    content_hash = xxhash64(col(ROW).cast("string"))
    canonical_rows = top_k(
        retained_rows.filter("stays"), ["key"], [content_hash], 1, "copy"
    )
    output_parts = (singletons, retained_rows.filter("stays IS NULL"), canonical_rows)
    return unwrap(union_by_name(part.select(ROW) for part in output_parts))
