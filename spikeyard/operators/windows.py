"""Find each neuron's spikes within the time windows of its session.

A range join would shuffle one row per spike. Instead, each spike train is joined as a single row to
its session's windows, packed into bounded arrays, and each window is located by binary search.
Spark has no such function for arrays, so that step runs in NumPy. The results are aggregated in
the same task, so neuron-window pairs are not shuffled either.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, inline
from pyspark.sql.types import ArrayType

from spikeyard.operators.blocks import list_offsets, pack_rows
from spikeyard.operators.keyed import lookup
from spikeyard.runtime import configured, materialize
from spikeyard.schemas import LONG, SPIKE_TRAIN, record

_SEARCH_RESULT_TYPE = record(
    train=SPIKE_TRAIN, n_before=ArrayType(LONG), n_spikes=ArrayType(LONG)
)
# Limits the spikes and windows copied at a time. A chunk may exceed this by one row.
_MAX_VALUES_PER_CHUNK = 1 << 16
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _search_chunk(trains: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.StructArray:
    """Return the spike counts before and within each window, and each row's sorted `train`.

    `train` is empty if the input was already sorted. Null times become NaN, which sorts last and
    so falls outside every window.
    """
    raw_spikes = trains.flatten().to_numpy(zero_copy_only=False)
    spikes = raw_spikes.copy()
    bounds = np.column_stack([starts.flatten(), ends.flatten()])
    positions = np.empty(bounds.shape, dtype=np.int64)
    train_offsets = list_offsets(trains)
    window_offsets = list_offsets(starts)
    spans = zip(pairwise(train_offsets.tolist()), pairwise(window_offsets.tolist()))
    for (train_lo, train_hi), (window_lo, window_hi) in spans:
        train = spikes[train_lo:train_hi]
        train.sort()
        positions[window_lo:window_hi] = train.searchsorted(bounds[window_lo:window_hi])
    start_indices, end_indices = positions.T
    sizes = np.diff(train_offsets)
    reordered = (
        np.diff(np.flatnonzero(spikes != raw_spikes).searchsorted(train_offsets)) > 0
    )
    sorted_offsets = np.append(0, np.cumsum(sizes * reordered))
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(sorted_offsets, spikes[reordered.repeat(sizes)]),
            pa.ListArray.from_arrays(window_offsets, start_indices),
            pa.ListArray.from_arrays(
                window_offsets, np.maximum(end_indices - start_indices, 0)
            ),
        ],
        _SEARCH_RESULT_TYPE.names,
    )


def _search_batch(
    trains: pa.Array, starts: pa.Array, ends: pa.Array
) -> Iterator[pa.StructArray]:
    """Search a batch in bounded chunks to avoid copying it all at once."""
    chunk_ids = (list_offsets(trains) + list_offsets(starts))[
        :-1
    ] // _MAX_VALUES_PER_CHUNK
    for lo, hi in pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(trains)]):
        yield _search_chunk(trains[lo:hi], starts[lo:hi], ends[lo:hi])


@arrow_udf(_SEARCH_RESULT_TYPE)
def _locate_spikes(trains: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.concat_arrays(_search_batch(trains, starts, ends))


@arrow_udf(ArrayType(LONG))
def _count_spikes(trains: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        result.field("n_spikes") for result in _search_batch(trains, starts, ends)
    )


def count_between(start_col: str, end_col: str) -> Column:
    """Count the spikes in [`start_col`, `end_col`) for each window in `with_windows` output."""
    return _count_spikes("spike_times", f"windows.{start_col}", f"windows.{end_col}")


def with_windows(neurons: DataFrame, windows: DataFrame, *group_cols: str) -> DataFrame:
    """Join each neuron to its session's packed `windows` arrays, using a null-safe join.

    Windows that differ in any of `group_cols` are packed into separate arrays.
    """
    trains = neurons.select("session_id", "neuron_id", "brain_region", "spike_times")
    return lookup(
        trains,
        pack_rows(windows, ["session_id", *group_cols], "windows"),
        ["session_id"],
    )


def explode_windows(packed: DataFrame, *measure_cols: str) -> DataFrame:
    """Explode `windows` into one row per window, with its fields and its value of each measure."""
    other_cols = [
        name
        for name in packed.columns
        if name not in ("spike_times", "windows", *measure_cols)
    ]
    exploded = packed.select(*other_cols, inline(arrays_zip("windows", *measure_cols)))
    return exploded.select(*other_cols, "windows.*", *measure_cols)


def counts_per_window(
    neurons: DataFrame, windows: DataFrame, **intervals: tuple[str, str]
) -> DataFrame:
    """Count spikes per neuron and window of its session, including windows with no spikes.

    Each interval names the window's start (inclusive) and end (exclusive) columns. The result also
    has `neuron_id`, `brain_region` and all window columns.
    """
    counts = {name: count_between(*interval) for name, interval in intervals.items()}
    return explode_windows(
        with_windows(neurons, windows).withColumns(counts), *intervals
    )


def spikes_per_window(
    neurons: DataFrame, windows: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Like `counts_per_window` for one interval, returning `n_spikes` and the sorted `spikes`.

    Spikes are sliced row by row, so no batch outgrows its input even when windows overlap heavily.
    """
    search_result = _locate_spikes(
        "spike_times", f"windows.{start_col}", f"windows.{end_col}"
    )
    located = (
        with_windows(neurons, windows)
        .withColumn("found", search_result)
        .select("*", "found.*")
    )
    sorted_train = expr("IF(size(train) > 0, train, nvl(spike_times, train))")
    return (
        explode_windows(
            located.drop("found").withColumn("train", sorted_train),
            "n_before",
            "n_spikes",
        )
        .withColumn("spikes", expr("slice(train, int(n_before) + 1, int(n_spikes))"))
        .drop("train", "n_before")
    )


def compute_totals(totals: DataFrame) -> DataFrame:
    """Materialize a small aggregate over windows, limiting Arrow batches to a few MB.

    Each row holds a whole spike train and its windows, so default-sized batches are very large.
    """
    with configured(totals.sparkSession, _SMALL_BATCH_CONF):
        return materialize(totals)
