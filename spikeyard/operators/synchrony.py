"""Spike-time synchrony between simultaneously recorded neurons.

Each task merges its spikes into one timeline and compares only nearby spikes. This avoids a cross
join of spikes, and only qualifying neuron pairs are emitted as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeyard.functions.vectors import vector_sum
from spikeyard.operators.blocks import (
    BLOCK_SPIKES,
    TILE_KEY,
    Timeline,
    replicate_to_tiles,
    count_neuron_blocks,
    count_time_blocks,
    tile_sides,
)
from spikeyard.operators.coincidences import (
    CoincidenceCriteria,
    split_into_time_blocks,
    find_frequent_pairs,
)
from spikeyard.operators.keyed import count_by, lookup
from spikeyard.operators.traversal import symmetrize_edges, connected_components
from spikeyard.runtime import (
    materialize,
    materialize_with_count,
    repartition_across_cores,
)

# Bounds memory use, since a tile holds one histogram per neuron pair.
BLOCK_NEURONS = 256


def _iter_close_spike_pairs(
    timeline: Timeline, sides: np.ndarray, max_lag: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for spikes on different tile sides at most `max_lag` apart.

    The forward scan is vectorized over all spikes and skips runs of spikes on the same side.
    """
    times = np.append(timeline.times, np.inf)
    sides = np.append(sides[timeline.owners], -1)
    run_ends = np.flatnonzero(np.diff(sides, append=-2)) + 1
    next_run_start = run_ends.repeat(np.diff(run_ends, prepend=0))
    earlier = later = np.arange(len(timeline.times))
    while len(earlier):
        later = later + 1
        later = np.where(sides[later] == sides[earlier], next_run_start[later], later)
        within_lag = np.flatnonzero(times[later] - times[earlier] <= max_lag)
        earlier = earlier[within_lag]
        later = later[within_lag]
        yield earlier, later


def cross_correlograms(
    neurons: DataFrame,
    bin_seconds: float,
    bins_per_side: int,
    block_neurons: int = BLOCK_NEURONS,
    block_spikes: int = BLOCK_SPIKES,
) -> DataFrame:
    """Compute a histogram of spike lags for each neuron pair with nearby spikes.

    Histograms have `bins_per_side` bins on either side of 0. Nearly every pair produces a row, so
    sessions with many neurons are partitioned into tiles of pairs. Sessions with many spikes are
    partitioned by time, which replicates only the spikes at block boundaries; each lag is then
    counted in the time block of its earlier spike.
    """
    max_lag = (bins_per_side + 0.01) * bin_seconds

    def compute_histograms(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("neuron_id")
        block_timeline = timeline = Timeline(tile["spike_times"])
        ids = tile["neuron_id"].to_numpy()
        block_weights = timeline.weights
        if "margin" in tile.column_names:
            timeline = Timeline(tile["spike_times"], tile["margin"])
            block_weights = timeline.weights * np.isin(
                timeline.times, block_timeline.times
            )
        counts = np.zeros((len(ids), len(ids), 2 * bins_per_side), dtype=np.int64)
        for earlier, later in _iter_close_spike_pairs(
            timeline, tile_sides(tile), max_lag
        ):
            first = timeline.owners[earlier]
            second = timeline.owners[later]
            lags = (timeline.times[later] - timeline.times[earlier]) * np.sign(
                second - first
            )
            bins = np.floor(lags / bin_seconds).astype(np.int64) + bins_per_side
            pair_idx = np.minimum(first, second) * len(ids) + np.maximum(first, second)
            in_range = (bins >= 0) & (bins < 2 * bins_per_side)
            weights = (block_weights[earlier] * timeline.weights[later])[in_range]
            np.add.at(
                counts.reshape(-1),
                (pair_idx * 2 * bins_per_side + bins)[in_range],
                weights,
            )
        a, b = np.nonzero(counts.any(axis=2))
        return pa.table(
            {
                "neuron_a": ids[a],
                "neuron_b": ids[b],
                "session_id": pa.repeat(tile["session_id"][0], len(a)),
                "counts": pa.ListArray.from_arrays(
                    np.arange(len(a) + 1) * 2 * bins_per_side, counts[a, b].ravel()
                ),
                "n_lags": counts[a, b].sum(axis=1),
            }
        )

    block_counts = count_neuron_blocks(neurons, block_neurons)
    schema = "neuron_a long, neuron_b long, session_id string, counts array<long>, n_lags long"

    def correlate_tiles(df: DataFrame, *extra_keys: str) -> DataFrame:
        keys = [*TILE_KEY, *extra_keys]
        tiles = repartition_across_cores(replicate_to_tiles(df, block_counts), *keys)
        return tiles.groupBy(*keys).applyInArrow(compute_histograms, schema)

    large_sessions, n_large = materialize_with_count(
        count_time_blocks(neurons, block_neurons, block_spikes)
    )
    trains = neurons.select("session_id", "neuron_id", "spike_times")
    if not n_large:
        return correlate_tiles(trains)
    time_blocks = split_into_time_blocks(
        lookup(trains, large_sessions, ["session_id"]), max_lag
    )
    return (
        correlate_tiles(time_blocks.withColumnRenamed("block", "stretch"), "stretch")
        .groupBy("neuron_a", "neuron_b", "session_id")
        .agg(
            vector_sum("counts", 2 * bins_per_side).alias("counts"),
            F.sum("n_lags").alias("n_lags"),
        )
        .unionByName(
            correlate_tiles(trains.join(large_sessions, "session_id", "left_anti"))
        )
    )


def find_duplicate_units(
    neurons: DataFrame,
    tolerance: float,
    min_spikes: int,
    min_match_fraction: float,
    block_spikes: int = BLOCK_SPIKES,
) -> DataFrame:
    """Find neurons that share at least `min_match_fraction` of their spikes with another neuron."""

    def compute_threshold(
        n_spikes: np.ndarray, n_other: np.ndarray, duration: float
    ) -> np.ndarray:
        return np.where(n_spikes >= min_spikes, min_match_fraction * n_spikes, np.inf)

    return (
        find_frequent_pairs(
            neurons,
            CoincidenceCriteria(tolerance, True, compute_threshold),
            block_spikes,
        )
        .selectExpr("neuron_id", "other_id", "n_spikes", "n_close AS n_matched")
        .selectExpr("*", "n_matched / n_spikes AS share")
        .filter(f"share >= {min_match_fraction}D")
    )


def find_neuron_assemblies(
    neurons: DataFrame,
    tolerance: float,
    min_coincidences: int,
    min_chance_ratio: float,
    block_spikes: int = BLOCK_SPIKES,
) -> DataFrame:
    """Find connected components of neurons coinciding at least `min_chance_ratio` times chance."""
    factor = min_chance_ratio * 2 * tolerance

    def compute_threshold(
        n_spikes: np.ndarray, n_other: np.ndarray, duration: float
    ) -> np.ndarray:
        chance_threshold = (
            factor * n_spikes * n_other / duration if duration else np.inf
        )
        return np.maximum(chance_threshold, min_coincidences)

    edges = materialize(
        find_frequent_pairs(
            neurons,
            CoincidenceCriteria(tolerance, False, compute_threshold),
            block_spikes,
        )
        .filter(f"neuron_id < other_id AND n_close >= {min_coincidences}")
        .filter(f"n_close * span >= {factor}D * n_spikes * n_other")
        .selectExpr("neuron_id AS src", "other_id AS dst")
    )
    degrees = count_by(
        symmetrize_edges(edges).selectExpr("src AS id"), ["id"], "n_links"
    )
    return (
        connected_components(neurons.selectExpr("neuron_id AS id"), edges)
        .join(degrees, "id", "left")
        .selectExpr(
            "id AS neuron_id",
            "component AS assembly_id",
            "component_size AS assembly_size",
            "coalesce(n_links, 0) AS n_links",
        )
    )
