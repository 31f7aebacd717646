"""A prefix filter for the Jaccard join that stays selective on texts built from boilerplate.

N-grams that occur in exactly the same sets, such as those of one passage, form a *run* in the global
order. Two matching sets share a first run early in that order, a second soon after it, and so on.
A *path* is such a sequence of runs. Each set emits every path that skips few enough n-grams to still
reach the similarity threshold, so matching sets share a path of each length.

Single-run paths are the standard prefix filter, under which all texts that start with the same
boilerplate become candidate pairs. Longer paths are tried only for those hot keys. Path length
affects the cost of the join, never its result.

A path row holds `set_id`, the set's size `n` and `n_runs`, the path hash `token`, the maximum
possible overlap `rest`, the `next` run's index, and an upper bound `n_longer` on its extensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from spikeyard.llm.frames import stage
from spikeyard.operators.keyed import lookup, union_by_name

# Maximum path length in runs. Sets that still share a path of this length are all compared.
_LONGEST_PATH = 8
# Try longer paths above this ratio of candidate pairs to the maximum rows a trial could write.
# A trial usually writes a third of those rows, so this is roughly the break-even point.
_PAIRS_PER_ROW = 0.5
# Sets with a lower average run length are edited copies; longer paths only duplicate their pairs.
_SHORTEST_PASSAGE = 2


def can_match_larger_set_sql(threshold_pct: int) -> str:
    """Return a SQL predicate for whether a path can still match a set of equal or greater size."""
    return f"{100 + threshold_pct}L * rest >= {2 * threshold_pct} * n"


def _extend_paths(
    paths: DataFrame, threshold_pct: int, *passthrough_cols: str
) -> DataFrame:
    """Extend each path by every one of its set's `runs` that keeps the threshold reachable.

    Every set ends with the same empty sentinel run, which a path repeats once it reaches it.
    """
    extended = paths.selectExpr(
        *("set_id", "n", "n_runs", "token", "next", *passthrough_cols),
        "rest - runs[next].rest AS matched",
        "posexplode(slice(runs, next + 1, n_longer)) AS (skipped, run)",
    ).selectExpr(
        *("set_id", "n", "n_runs", *passthrough_cols),
        "xxhash64(token, run.token) AS token",
        "matched + run.rest AS rest",
        "least(next + skipped + 1, n_runs - 1) AS next",
    )
    return _filter_viable_paths(extended, threshold_pct)


def _filter_viable_paths(paths: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep paths that can still match and add `n_longer`; a skipped run costs at least one n-gram."""
    max_extensions = expr(
        f"int(least(n_runs - next, rest - ({threshold_pct} * n + 99) div 100 + 1))"
    )
    return paths.withColumn("n_longer", max_extensions).filter("n_longer > 0")


def build_single_run_paths(ordered: DataFrame, threshold_pct: int) -> DataFrame:
    """Build single-run paths from sets whose `runs` each hold a `token` and remaining size `rest`."""
    empty_paths = ordered.selectExpr(
        *("set_id", "n", "runs", "size(runs) AS n_runs"),
        *("0L AS token", "runs[0].rest AS rest", "0 AS next"),
    )
    return _extend_paths(
        _filter_viable_paths(empty_paths, threshold_pct), threshold_pct
    )


def _find_shared_paths(
    paths: DataFrame, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return the paths shared across components, and their `n_pairs` and `n_longer` per `first` run.

    The costs also include `surplus`, which is positive if runs are long enough to be passages.
    """
    keys = ["first", "token"]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_longer", "surplus")]
    counts = stage(
        paths.withColumn("surplus", expr(f"n - {_SHORTEST_PASSAGE} * n_runs"))
        .groupBy(*keys, "component")
        .agg(
            expr("double(count(*)) AS n_sets"),
            expr(f"count_if({can_match_larger_set_sql(threshold_pct)}) AS n_smaller"),
            *sum_exprs,
        )
        .groupBy(*keys)
        .agg(
            expr("sum(n_sets) * sum(n_smaller) - sum(n_sets * n_smaller) AS n_pairs"),
            *sum_exprs,
        )
        .filter("n_pairs > 0")
    )
    costs = counts.groupBy("first").agg(F.sum("n_pairs").alias("n_pairs"), *sum_exprs)
    return lookup(paths, counts.select(keys), keys), costs


def choose_most_selective_paths(
    ordered: DataFrame, prefixes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Replace single-run paths with those that yield the fewest candidate pairs across `component`s.

    The length is chosen per first run from counts, without materialising any pairs. Trials stop
    once the pairs left to prune no longer outnumber the sets. Any two matching sets in different
    components share at least one returned path.
    """
    single_run_paths = stage(prefixes.withColumn("first", col("token")))
    n_sets = ordered.count()
    paths, costs = _find_shared_paths(single_run_paths, threshold_pct)
    costs = costs.withColumn("fewest", col("n_pairs"))
    trials = [(paths, costs)]
    extend_condition = f"surplus > 0 AND fewest > {_PAIRS_PER_ROW} * n_longer"
    while len(trials) < _LONGEST_PATH:
        hot_keys = costs.filter(extend_condition).select("first", "fewest")
        if hot_keys.selectExpr("nvl(sum(fewest), 0)").first()[0] <= n_sets:
            break
        hot_paths = lookup(paths, hot_keys, ["first"]).join(
            ordered.select("set_id", "runs"), "set_id"
        )
        paths, costs = _find_shared_paths(
            stage(_extend_paths(hot_paths, threshold_pct, "first", "component")),
            threshold_pct,
        )
        costs = hot_keys.join(costs, "first", "left").fillna(0)
        costs = stage(costs.withColumn("fewest", least("fewest", "n_pairs")))
        trials.append((paths, costs))
    if len(trials) == 1:
        return single_run_paths

    paths, costs = (
        union_by_name(
            df.withColumn("length", lit(length)) for length, df in enumerate(dfs, 1)
        )
        for dfs in zip(*trials)
    )
    best_lengths = costs.groupBy("first").agg(
        expr("min_by(length, struct(n_pairs, length)) AS length")
    )
    return stage(lookup(paths, best_lengths, ["first", "length"]))
