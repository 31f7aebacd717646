"""Test that searching for spikes in time windows is exact and has low memory overhead."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from spikeyard.operators import windows
from tests.building import make_df, table
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    "search", [windows._locate_spikes, windows._count_spikes], ids=["locate", "count"]
)
def test_spike_search_does_not_copy_entire_batch(search):
    trains = pa.array([np.arange(2000.0)] * 1000)
    starts, ends = (pa.array([np.arange(50.0) + offset] * 1000) for offset in (0, 3))
    tracemalloc.start()
    try:
        result = search.func(trains, starts, ends)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result) == len(trains)
    assert max(peak_bytes, result.nbytes) < trains.nbytes / 4


def test_returns_sorted_spikes_regardless_of_input_order(spark):
    ascending = np.arange(30_000.0).tolist()
    trains = [
        ascending,
        ascending[::-1],
        None,
        [],
        [7.0, None, 5.0, np.nan, 5.0],
        [6.0],
    ] * 3
    rows = [
        {"neuron_id": n, "session_id": "S", "spike_times": t}
        for n, t in enumerate(trains)
    ]
    windows_df = make_df(spark, "session_id opens closes", [("S", 5.0, 8.0)])
    neurons = table(spark, "neurons", rows).coalesce(1)
    actual = windows.spikes_per_window(neurons, windows_df, "opens", "closes")
    expected = [
        sorted(time for time in train or [] if time in (5, 6, 7)) for train in trains
    ]
    assert_rows(actual.select("neuron_id", "spikes"), list(enumerate(expected)))


def test_compute_totals_limits_arrow_batch_size(spark):
    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    trains = spark.range(2000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 1000) AS t"
    )
    totals = trains.mapInArrow(measure_batches, "n_bytes long").selectExpr(
        "max(n_bytes) AS largest"
    )
    assert windows.compute_totals(totals).first().largest < 5 * 2**20
