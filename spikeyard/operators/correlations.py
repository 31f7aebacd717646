"""Trial-to-trial noise correlations between simultaneously recorded neurons."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, avg, expr, inline

from spikeyard.operators.blocks import (
    TILE_KEY,
    replicate_to_tiles,
    count_neuron_blocks,
    tile_sides,
)
from spikeyard.operators.keyed import lookup
from spikeyard.operators.responses import (
    filter_categorized_trials,
    build_response_arrays,
    to_trial_matrix,
)
from spikeyard.runtime import materialize, repartition_across_cores

BLOCK_NEURONS = 256
SLICE_TRIALS = 16_384

_TILE_SUMS_SCHEMA = (
    "neuron_a long, neuron_b long, n_trials long, same_region boolean, "
    "ab double, aa double, bb double"
)


def noise_correlations(
    neurons: DataFrame,
    trials: DataFrame,
    block_neurons: int = BLOCK_NEURONS,
    slice_trials: int = SLICE_TRIALS,
) -> DataFrame:
    """Compute the within-category response correlation for each pair of neurons in a session.

    The output necessarily has one row per pair. It is computed as a tiled matrix product with
    tiles bounded in both neurons and trials, so large sessions increase the task count rather than
    the task size. No intermediate row is created per pair and trial.
    """
    sliced_trials = with_trial_slice(filter_categorized_trials(trials), slice_trials)
    arrays = build_response_arrays(
        neurons, sliced_trials, "trial_id", "category_name", apart=["trial_slice"]
    )
    tiles = replicate_to_tiles(
        _compute_residuals(materialize(arrays)),
        count_neuron_blocks(neurons, block_neurons),
    )
    tile_key = [*TILE_KEY, "trial_slice"]
    return (
        repartition_across_cores(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_compute_tile_sums, _TILE_SUMS_SCHEMA)
        .groupBy("neuron_a", "neuron_b")
        .agg(
            expr("sum(n_trials) AS n_trials"),
            expr("bool_or(same_region) AS same_region"),
            expr("try_divide(sum(ab), sqrt(sum(aa) * sum(bb))) AS correlation"),
        )
        .filter("correlation IS NOT NULL")
    )


def with_trial_slice(trials: DataFrame, slice_trials: int) -> DataFrame:
    """Add a `trial_slice` hash bucket, using as few buckets per session as the size allows."""
    n_slices = expr(f"ceil(count(*) / {slice_trials}) AS n_slices")
    long_sessions = trials.groupBy("session_id").agg(n_slices).filter("n_slices > 1")
    return (
        lookup(trials, materialize(long_sessions), ["session_id"], "left")
        .withColumn("trial_slice", expr("pmod(xxhash64(trial_id), nvl(n_slices, 1))"))
        .drop("n_slices")
    )


def _compute_residuals(arrays: DataFrame) -> DataFrame:
    """Subtract each neuron's per-category mean response from the `build_response_arrays` output."""
    category_means = (
        arrays.select("neuron_id", inline(arrays_zip("category_name", "response")))
        .groupBy("neuron_id", "category_name")
        .agg(avg("response").alias("mean"))
        .groupBy("neuron_id")
        .agg(
            expr("map_from_entries(collect_list(struct(category_name, mean))) AS means")
        )
    )
    residual = expr(
        "zip_with(response, category_name, (n, category) -> n - means[category])"
    )
    return (
        arrays.join(category_means, "neuron_id")
        .withColumn("residual", residual)
        .drop("response", "category_name", "means")
    )


def _compute_tile_sums(tile: pa.Table) -> pa.Table:
    """Compute sums of squares and cross-products over a tile's trials for each neuron pair."""
    neurons, residuals = to_trial_matrix(tile, "residual")
    ids = neurons["neuron_id"].to_numpy()
    regions = neurons["brain_region"]
    gram = residuals @ residuals.T
    sides = tile_sides(neurons)
    a, b = np.nonzero(np.triu(sides[:, None] != sides))
    return pa.table(
        {
            "neuron_a": ids[a],
            "neuron_b": ids[b],
            "n_trials": np.full(len(a), residuals.shape[1]),
            "same_region": pc.equal(regions.take(a), regions.take(b)).fill_null(False),
            "ab": gram[a, b],
            "aa": gram[a, a],
            "bb": gram[b, b],
        }
    )
