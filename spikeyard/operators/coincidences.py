"""Find the few neuron pairs in each session whose spikes frequently coincide.

A session with too many spikes for one task is partitioned by time: each spike goes to one block,
or to two if it is near a boundary. A pair that meets the overall threshold must meet a prorated
threshold in at least one block. The first pass generates these candidate pairs, and the second
counts only the candidates across all blocks.

More time blocks lower the per-block threshold, until most pairs would be candidates by chance.
Sessions are therefore split by time only while that threshold stays well above chance, and blocks
that are still too large are split by neuron.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, expr, pandas_udf, size

from spikeyard.functions.numbers import is_finite
from spikeyard.operators.blocks import (
    TILE_KEY,
    Timeline,
    replicate_to_tiles,
    list_offsets,
    tile_sides,
)
from spikeyard.operators.firing import explode_spikes
from spikeyard.operators.keyed import lookup, union_by_name
from spikeyard.runtime import (
    materialize,
    materialize_with_count,
    repartition_across_cores,
)

# Time bins are assigned to blocks round-robin. Each bin is this many times the coincidence
# tolerance (`reach`), so few spikes fall near a boundary.
_SLOT_REACHES = 400
# Minimum coincidence threshold per time block for a pair of a session's average-length trains.
_LEAST_DUE = 8
_COUNTERS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 20
_ROUNDING_FACTOR = 1 - 1e-9
_PAIR_COLUMNS = ["neuron_id", "other_id", "n_spikes", "n_other", "span"]


class CoincidenceCriteria(NamedTuple):
    """The time tolerance for coincident spikes and the count threshold for an ordered pair."""

    reach: float
    # If true, a spike counts at most once per other neuron, even if several of its spikes match.
    once_per_spike: bool
    # Computes the threshold from both neurons' spike counts and the session's span. Must be
    # non-decreasing in the spike counts.
    needed: Callable[[np.ndarray, np.ndarray, float], np.ndarray]


def find_frequent_pairs(
    neurons: DataFrame, wanted: CoincidenceCriteria, block_spikes: int
) -> DataFrame:
    """Return the ordered pairs whose `n_close` meets the threshold, within rounding error.

    Each row also has `neuron_id`, `other_id`, `n_spikes`, `n_other` and the session's `span`.
    """
    trains = neurons.where("session_id IS NOT NULL")
    large_sessions, n_large = materialize_with_count(
        plan_partitions(trains, wanted, block_spikes)
    )
    trains = trains.select("session_id", "neuron_id", "spike_times")
    pairs = _count_per_block(
        trains.join(large_sessions, "session_id", "left_anti"), ["session_id"], wanted
    )
    if not n_large:
        return pairs

    def count_per_tile(df: DataFrame) -> DataFrame:
        tiles = replicate_to_tiles(
            df, large_sessions.selectExpr("session_id", "n_groups AS n_blocks")
        )
        return _count_per_block(tiles, [*TILE_KEY, "stretch"], wanted)

    time_plan = large_sessions.selectExpr(
        "session_id", "span", "n_blocks", "n_blocks > 1 AS is_cut"
    )
    time_blocks = split_into_time_blocks(
        lookup(trains, time_plan, ["session_id"]), wanted.reach
    )
    time_blocks = materialize(time_blocks.withColumnRenamed("block", "stretch"))
    unsplit_trains = time_blocks.where("NOT is_cut")
    split_trains = time_blocks.where("is_cut")
    candidates = count_per_tile(split_trains).groupBy("neuron_id")
    partners = candidates.agg(collect_set("other_id").alias("partners"))
    partial_counts = count_per_tile(split_trains.join(partners, "neuron_id", "left"))
    total_counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("n_close").alias("n_close")
    )
    return union_by_name([pairs, count_per_tile(unsplit_trains), total_counts])


def plan_partitions(
    trains: DataFrame, wanted: CoincidenceCriteria, block_spikes: int
) -> DataFrame:
    """Plan how to partition each session with more than `block_spikes` spikes.

    Returns the session's `span`, time block count (`n_blocks`) and neuron group count (`n_groups`).
    Long trains are split by time, which replicates almost no data; sessions with many short trains
    are split by neuron. A single train that exceeds the block size is always split.
    """

    @pandas_udf("double")
    def compute_threshold(mean: pd.Series, span: pd.Series) -> pd.Series:
        return pd.Series(
            [float(wanted.needed(n, n, seconds)) for n, seconds in zip(mean, span)]
        )

    time_bounds = F.min("spike_time").alias("first"), F.max("spike_time").alias("last")
    capped_blocks = f"floor(least(due / {_LEAST_DUE}, ceil(total / {block_spikes})))"
    return (
        explode_spikes(trains)
        .groupBy("session_id", "neuron_id")
        .agg(count("*").alias("n"), *time_bounds)
        .groupBy("session_id")
        .agg(
            F.sum("n").alias("total"),
            avg("n").alias("mean"),
            F.max("n").alias("longest"),
            (F.max("last") - F.min("first")).alias("span"),
        )
        .where(f"total > {block_spikes}")
        .withColumn("due", compute_threshold("mean", "span"))
        .selectExpr(
            "*",
            f"greatest({capped_blocks}, ceil(longest / {block_spikes})) AS n_blocks",
        )
        .selectExpr("*", f"ceil(total / n_blocks / {block_spikes}) AS n_groups")
        .select("session_id", "span", "n_blocks", "n_groups")
    )


def split_into_time_blocks(trains: DataFrame, tolerance: float) -> DataFrame:
    """Return `spike_times` per neuron and `block`, with spikes just outside the block in `margin`.

    `trains` must include each session's `n_blocks`. Its other columns are passed through.
    """
    passthrough_cols = [
        name for name in trains.columns if name not in ("spike_times", "n_blocks")
    ]
    bin_width = _SLOT_REACHES * tolerance or 1.0

    def block_at(shift: float) -> str:
        return f"pmod(floor((spike_time + {shift}D) / {bin_width}D), n_blocks)"

    block_exprs = ", ".join(block_at(sign * 2 * tolerance) for sign in (-1, 0, 1))
    return (
        trains.withColumn("finite", F.filter("spike_times", is_finite))
        .withColumn("n_spikes", size("finite").cast("long"))
        .selectExpr("*", "explode(finite) AS spike_time")
        .selectExpr("*", f"explode(array_distinct(array({block_exprs}))) AS block")
        .groupBy(*passthrough_cols, "block", "n_spikes")
        .agg(
            expr(
                f"collect_list(spike_time) FILTER (WHERE block = {block_at(0)}) AS spike_times"
            ),
            expr(
                f"collect_list(spike_time) FILTER (WHERE block != {block_at(0)}) AS margin"
            ),
        )
    )


def _count_per_block(
    df: DataFrame, keys: list[str], wanted: CoincidenceCriteria
) -> DataFrame:
    def count_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_block(pa.Table.from_batches(batches).sort_by("neuron_id"), wanted)

    schema = "neuron_id long, other_id long, n_spikes long, n_other long, span double, n_close long"
    return (
        repartition_across_cores(df, *keys)
        .groupBy(*keys)
        .applyInArrow(count_group, schema)
    )


def _count_block(
    block: pa.Table, wanted: CoincidenceCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield counts for the pairs in `partners` if present, else for those meeting the threshold.

    The threshold is prorated by the fraction of the neuron's spikes that fall in this block.
    """
    source = neighbors = Timeline(block["spike_times"])
    totals = source.sizes
    span = float(np.ptp(source.times)) if len(source.times) else 0.0
    if "margin" in block.column_names:
        neighbors = Timeline(block["spike_times"], block["margin"])
        totals = block["n_spikes"].to_numpy()
        span = block["span"][0].as_py()
    ids = block["neuron_id"].to_numpy()
    fractions = _ROUNDING_FACTOR * source.sizes / np.maximum(totals, 1)
    sides = (
        tile_sides(block)
        if "low_block" in block.column_names
        else np.arange(len(block))
    )

    for neurons, counts in _count_coincidences(source, neighbors, wanted):
        if "partners" in block.column_names:
            partners = block["partners"].take(neurons)
            row = np.arange(len(neurons)).repeat(np.diff(list_offsets(partners)))
            partner_ids = pc.list_flatten(partners).to_numpy()
            b = ids.searchsorted(partner_ids) % len(ids)
            in_block = ids[b] == partner_ids
            row, b, threshold = row[in_block], b[in_block], 1
        else:
            min_threshold = np.min(
                wanted.needed(totals[neurons], 0, span) * fractions[neurons]
            )
            row, b = np.divmod(
                np.flatnonzero(counts >= max(min_threshold, 1)), len(ids)
            )
            threshold = (
                wanted.needed(totals[neurons[row]], totals[b], span)
                * fractions[neurons[row]]
            )
        a, n_close = neurons[row], counts[row, b]
        columns = [ids[a], ids[b], totals[a], totals[b], np.full(len(a), span), n_close]
        if (is_match := (n_close >= threshold) & (sides[a] != sides[b])).any():
            yield pa.record_batch(columns, [*_PAIR_COLUMNS, "n_close"]).filter(is_match)


def _find_neighbor_ranges(
    times: np.ndarray, all_times: np.ndarray, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return the start index and count of the `all_times` within `tolerance` of each time.

    `all_times` must contain every value in `times`.
    """
    padding = tolerance / _ROUNDING_FACTOR + np.spacing(np.abs(times))
    low = all_times.searchsorted(times - padding)
    high = all_times.searchsorted(times + padding, "right")
    while (too_early := times - all_times[low] > tolerance).any():
        low += too_early
    while (too_late := all_times[high - 1] - times > tolerance).any():
        high -= too_late
    return low, high - low


def _count_coincidences(
    source: Timeline, neighbors: Timeline, wanted: CoincidenceCriteria
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of active neurons and their coincidence counts with every other neuron."""
    low, n_neighbors = _find_neighbor_ranges(
        source.times, neighbors.times, wanted.reach
    )
    n_neurons = len(source.sizes)
    active = np.flatnonzero(source.sizes)
    batch_size = max(1, _COUNTERS_PER_BATCH // n_neurons)
    for start in range(0, len(active), batch_size):
        neurons = active[start : start + batch_size]
        spikes = source.spikes_of(neurons[0], neurons[-1])
        counts = np.zeros((len(neurons), n_neurons), np.int64)
        split_points = (
            np.flatnonzero(np.diff(n_neighbors[spikes].cumsum() // _PAIRS_PER_BATCH))
            + 1
        )
        for chunk in np.split(spikes, split_points):
            sizes = n_neighbors[chunk]
            neighbor_idx = np.repeat(
                low[chunk] - (sizes.cumsum() - sizes), sizes
            ) + np.arange(sizes.sum())
            if wanted.once_per_spike:
                multiplicity = neighbors.previous[neighbor_idx] < low[chunk].repeat(
                    sizes
                )
            else:
                multiplicity = neighbors.weights[neighbor_idx]
            row_offsets = np.repeat(
                neurons.searchsorted(source.owners[chunk]) * n_neurons, sizes
            )
            weights = source.weights[chunk].repeat(sizes) * multiplicity
            np.add.at(
                counts.reshape(-1),
                row_offsets + neighbors.owners[neighbor_idx],
                weights,
            )
        counts[np.arange(len(neurons)), neurons] = 0
        yield neurons, counts
