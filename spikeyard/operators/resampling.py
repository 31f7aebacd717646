"""Permutation tests and bootstrap confidence intervals.

Random number generators are seeded from keys in the data, so draws are deterministic across
reruns, task retries and repartitioning.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    expr,
    isnotnull,
    pandas_udf,
    posexplode_outer,
    sort_array,
    xxhash64,
)

from spikeyard.functions.numbers import is_finite
from spikeyard.operators.keyed import lookup
from spikeyard.operators.ordered import with_preceding_aggregates
from spikeyard.runtime import materialize, repartition_across_cores

BOOTSTRAP_BLOCK = 2048
_SHUFFLE_TRIALS_PER_LEVEL = 30


def _create_rng(*keys: int) -> np.random.Generator:
    return np.random.default_rng([int(key) % 2**64 for key in keys])


def permutation_p_value(seed_col: str, hist_col: str, n_perms: int) -> Column:
    """Return the two-sided permutation p-value for the difference between old and new means.

    A permutation only determines how many old labels fall on each histogram level, which is one
    multivariate hypergeometric draw. Its cost therefore does not grow with the number of trials.
    """

    def estimate_p(
        seed: int, levels: np.ndarray, n_old: np.ndarray, n_new: np.ndarray
    ) -> float:
        sizes = n_old + n_new
        method = "count" if sizes.mean() < _SHUFFLE_TRIALS_PER_LEVEL else "marginals"
        samples = _create_rng(seed).multivariate_hypergeometric(
            sizes, n_old.sum(), n_perms, method
        )
        expected = (sizes @ levels) * (n_old.sum() / sizes.sum())
        # Deviations from the expected total are multiples of 1 / n_trials; use half as a tolerance.
        observed = abs(n_old @ levels - expected) - 0.5 / sizes.sum()
        return (1 + np.count_nonzero(abs(samples @ levels - expected) > observed)) / (
            1 + n_perms
        )

    @pandas_udf("double")
    def p_value_udf(
        seeds: pd.Series, levels: pd.Series, n_old: pd.Series, n_new: pd.Series
    ) -> pd.Series:
        return pd.Series(map(estimate_p, seeds, levels, n_old, n_new), dtype=float)

    return p_value_udf(
        seed_col, f"{hist_col}.level", f"{hist_col}.n_old", f"{hist_col}.n_new"
    )


def _sample_block_counts(
    seed: int, n_values: int, block: int, block_size: int, n_resamples: int
) -> np.ndarray:
    """Sample how many of each resample's `n_values` draws fall in the given block.

    Draws are split binomially between the two halves of the block range, recursively. Each split
    is seeded by its range, so all blocks compute the same split without coordination.
    """
    n_draws = np.full(n_resamples, n_values)
    low, high = 0, -(-n_values // block_size)
    while high - low > 1:
        middle = (low + high) // 2
        p_left = (
            (middle - low)
            * block_size
            / (min(high * block_size, n_values) - low * block_size)
        )
        n_left = _create_rng(seed, low, high).binomial(n_draws, p_left)
        if block < middle:
            n_draws, high = n_left, middle
        else:
            n_draws, low = n_draws - n_left, middle
    return n_draws


def region_rate_bootstrap(
    neurons: DataFrame,
    n_resamples: int,
    confidence: float,
    block_size: int = BOOTSTRAP_BLOCK,
) -> DataFrame:
    """Compute each region's mean of session mean rates, with a percentile bootstrap interval.

    Each resample draws exactly as many sessions as the region has, as in the standard bootstrap,
    but no task holds more than `block_size` sessions of a region.
    """

    def resample_block(
        seed: int, n_sessions: int, block: int, rates: np.ndarray
    ) -> np.ndarray:
        n_draws = _sample_block_counts(seed, n_sessions, block, block_size, n_resamples)
        samples = _create_rng(seed, block, block + 1).choice(rates, n_draws.sum())
        return (
            np.bincount(
                np.repeat(np.arange(n_resamples), n_draws), samples, n_resamples
            )
            / n_sessions
        )

    @pandas_udf("array<double>")
    def partial_means_udf(
        seeds: pd.Series, sizes: pd.Series, blocks: pd.Series, rates: pd.Series
    ) -> pd.Series:
        return pd.Series(map(resample_block, seeds, sizes, blocks, rates))

    region_key = ["brain_region"]
    session_rates = materialize(
        neurons.where(isnotnull("session_id") & is_finite("mean_firing_rate"))
        .groupBy(*region_key, "session_id")
        .agg(avg("mean_firing_rate").alias("rate"))
    )
    region_stats = session_rates.groupBy(*region_key).agg(
        expr("count(*) AS n_sessions"),
        expr("avg(rate) AS region_mean"),
        expr("min(rate) AS least_rate"),
        expr("max(rate) AS greatest_rate"),
    )
    blocks = (
        with_preceding_aggregates(
            session_rates, region_key, ["session_id"], position=("sum", "1")
        )
        .groupBy(*region_key, expr(f"position div {block_size} AS block"))
        .agg(expr("sort_array(collect_list(struct(position, rate))).rate AS rates"))
    )
    partial_means = partial_means_udf(
        xxhash64(*region_key), "n_sessions", "block", "rates"
    )
    distributions = (
        repartition_across_cores(lookup(blocks, region_stats, region_key))
        .select(*region_key, posexplode_outer(partial_means).alias("resample", "part"))
        .groupBy(*region_key, "resample")
        .agg(F.sum("part").alias("mean"))
        .groupBy(*region_key)
        .agg(sort_array(collect_list("mean")).alias("means"))
    )
    n_tail = int(n_resamples * (1 - confidence) / 2)
    # Clamp the bounds, since floating-point summation can land just outside the range of the rates.
    return lookup(region_stats, distributions, region_key).selectExpr(
        *region_key,
        "n_sessions",
        "region_mean",
        f"least(greatest(means[{n_tail}], least_rate), greatest_rate) AS ci_low",
        f"least(greatest(means[{n_resamples - 1 - n_tail}], least_rate), greatest_rate) AS ci_high",
    )
