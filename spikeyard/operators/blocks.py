"""Split arbitrarily large groups into bounded blocks for vectorized processing within a task."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, struct

from spikeyard.operators.keyed import colocate_by_key, lookup
from spikeyard.runtime import materialize

BLOCK_ROWS = 4096
BLOCK_SPIKES = 4_000_000
TILE_KEY = ["session_id", "low_block", "high_block"]


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return np.concatenate(
        [[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]
    )


def pack_rows(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Collect each key's rows into arrays of at most `BLOCK_ROWS` structs in `output_col`.

    Unlike `collect_list`, this never holds a whole group in memory: a hot key is spread over
    several tasks and produces many arrays. Rows are assigned to a key's arrays arbitrarily.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_start = np.arange(len(batch)) % BLOCK_ROWS == 0
            for key in keys:
                codes = (
                    batch[key]
                    .dictionary_encode(null_encoding="encode")
                    .indices.to_numpy()
                )
                is_start[1:] |= codes[1:] != codes[:-1]
            starts = np.flatnonzero(is_start)
            arrays = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch[output_col]
            )
            yield batch.select(keys).take(starts).append_column(output_col, arrays)

    payload = struct(*(column for column in df.columns if column not in keys))
    schema = df.select(*keys, array(payload).alias(output_col)).schema.toNullable()
    return (
        colocate_by_key(df, keys)
        .select(*keys, payload.alias(output_col))
        .mapInArrow(pack_batches, schema)
    )


def count_neuron_blocks(neurons: DataFrame, block_neurons: int) -> DataFrame:
    """Return `n_blocks` for each session with too many neurons for one block.

    The result is small. Materializing it exposes its size to Spark, which can then avoid shuffling
    the spike trains.
    """
    n_blocks = expr(f"ceil(count(*) / {block_neurons}) AS n_blocks")
    return materialize(
        neurons.groupBy("session_id").agg(n_blocks).filter("n_blocks > 1")
    )


def count_time_blocks(
    neurons: DataFrame, block_neurons: int, block_spikes: int
) -> DataFrame:
    """Count time blocks (`n_blocks`) for each session whose neuron blocks have too many spikes."""
    spikes_per_block = (
        f"sum(array_size(spike_times)) / ceil(count(*) / {block_neurons})"
    )
    n_blocks = expr(f"ceil({spikes_per_block} / {block_spikes}) AS n_blocks")
    return neurons.groupBy("session_id").agg(n_blocks).filter("n_blocks > 1")


def replicate_to_tiles(df: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate neuron rows so that any two neurons in a session share a tile (a pair of blocks).

    Tiles are keyed by `TILE_KEY`. Most sessions have one block, so one tile and no replication.
    """
    return (
        lookup(
            df.filter("session_id IS NOT NULL"), block_counts, ["session_id"], "left"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(neuron_id), nvl(n_blocks, 1)) AS block",
            "explode(sequence(0, nvl(n_blocks, 1) - 1)) AS partner",
        )
        .selectExpr(
            *df.columns,
            "block",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def tile_sides(tile: pa.Table) -> np.ndarray:
    """Return a side label for each row of a tile with one row per neuron.

    Pairs with different labels are emitted by this tile only.
    """
    if tile["low_block"][0] == tile["high_block"][0]:
        return np.arange(len(tile))
    return tile["block"].to_numpy()


class Timeline:
    """Finite spikes from spike train columns, sorted by time. Neurons are identified by row index.

    Duplicate timestamps within a train are merged into one spike, weighted by their count.
    """

    def __init__(self, *trains: pa.ChunkedArray):
        rows = np.arange(len(trains[0]))
        times = np.concatenate(
            [pc.list_flatten(column).to_numpy() for column in trains]
        )
        neuron_idx = np.concatenate(
            [rows.repeat(np.diff(list_offsets(column))) for column in trains]
        )
        order = np.flatnonzero(np.isfinite(times))
        order = order[times[order].argsort(kind="stable")]
        times = times[order]
        neuron_idx = neuron_idx[order]
        self.sizes = np.bincount(neuron_idx, minlength=len(rows))

        is_first = (np.diff(times, prepend=np.nan) != 0) | (
            np.diff(neuron_idx, prepend=-1) != 0
        )
        self.times = times[is_first]
        self.owners = neuron_idx[is_first]
        self.weights = np.diff(np.flatnonzero(is_first), append=len(times))

    @cached_property
    def _by_neuron(self) -> np.ndarray:
        return self.owners.argsort(kind="stable")

    @cached_property
    def previous(self) -> np.ndarray:
        """For each spike, the index of the same neuron's previous spike, or -1 if there is none."""
        same_neuron_idx = np.flatnonzero(np.diff(self.owners[self._by_neuron]) == 0)
        previous = np.full(len(self.times), -1)
        previous[self._by_neuron[same_neuron_idx + 1]] = self._by_neuron[
            same_neuron_idx
        ]
        return previous

    def spikes_of(self, first: int, last: int) -> np.ndarray:
        """Return the spike indices of neurons `first` through `last`, inclusive."""
        bounds = self.owners.searchsorted([first, last + 1], sorter=self._by_neuron)
        return self._by_neuron[slice(*bounds)]
