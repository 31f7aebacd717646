"""Tests for small-file compaction: file selection and reads after compaction."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spikeyard.plans import ingest, loading, maintenance
from spikeyard.sources import compaction
from spikeyard.sources.tables import RAW_TABLE_NAMES, STORED_TABLE_NAMES, read_table
from spikeyard.sources.warehouse import Change, Warehouse
from spikeyard.streaming import jobs as streams
from tests.building import write_data_dir, append_tables, recording
from tests.comparing import assert_rows, rows_of
from tests.scanning import sum_scan_metric


def make_daily_files(spark, days: list[int], rows_per_day: int = 300):
    day_expr = f"array({', '.join(map(str, days))})[int(id div {rows_per_day})]"
    df = spark.range(rows_per_day * len(days), numPartitions=len(days))
    return df.selectExpr(
        f"sha2(concat(id, '/', {day_expr}), 512) AS noise", f"{day_expr} AS day"
    )


def test_compaction_merges_adjacent_files_and_skips_full_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    days = random.Random(1).sample(range(24), 24)
    transaction = warehouse.begin()
    transaction.append("events", make_daily_files(spark, days[:12]))
    transaction.append(
        "events",
        make_daily_files(spark, days[12:]).union(make_daily_files(spark, [24], 1500)),
    )
    sizes_before = transaction.commit().files("events")
    rows = rows_of(warehouse.read("events"))
    full_file = max(sizes_before, key=sizes_before.get)

    file_mib = 6.5 * min(sizes_before.values()) / 2**20
    report = maintenance.compact_tables(spark, warehouse.root, file_mib)
    assert_rows(report.select("files_before", "files_after"), [(25, 5)])
    assert sizes_before.keys() & warehouse.snapshot().files("events").keys() == {
        full_file
    }
    events = warehouse.read("events")
    assert_rows(events, rows)
    for day in (0, 11, 12):
        assert (
            sum_scan_metric(events.filter(events.day == day), "numOutputRows")
            == 6 * 300
        )
    assert len(warehouse.snapshot().unused_paths()) == 1 + 12

    maintenance.compact_tables(spark, warehouse.root, file_mib)
    assert warehouse.latest_version() == 2


def test_files_arriving_after_compaction_are_read_and_loaded(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "a b", recording("a.nwb", "A", [("Hip", [])], n_trials=1)
    )
    for neuron_id in (1, 2):
        append_tables(
            data_dir, neurons=[{"neuron_id": neuron_id, "brain_region": "Old"}]
        )
    transaction = Warehouse(spark, data_dir).begin()
    loading.bootstrap_tables(
        transaction, data_dir, *STORED_TABLE_NAMES, *RAW_TABLE_NAMES
    )
    transaction.commit()
    file_counts = (
        maintenance.compact_tables(spark, data_dir).select("files_after").distinct()
    )
    assert_rows(file_counts, [(1,)])

    late = {"neurons": [{"neuron_id": 3, "brain_region": "Old"}]}
    write_data_dir(data_dir, late, recording("b.nwb", "B", [("Amy", [])]))
    summary = streams.stream_region_summary(spark, data_dir, str(tmp_path / "live"))
    assert_rows(summary.select("brain_region", "n_neurons"), [("Old", 3)])
    ingest.incremental_ingest(
        spark, data_dir, warehouse_dir := str(tmp_path / "elsewhere")
    )
    neurons = read_table(spark, warehouse_dir, "neurons").select(
        "neuron_id", "brain_region"
    )
    assert_rows(neurons, [(1, "Old"), (2, "Old"), (3, "Old"), (4, "Hip"), (5, "Amy")])


def test_rewrite_with_data_loss_is_not_committed(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    rewrite = Change.rewrite
    warehouse.publish(numbers=spark.range(9, numPartitions=3))
    monkeypatch.setattr(
        Change, "rewrite", lambda *a: rewrite(*a[:-1], a[-1].filter("id != 4"))
    )
    with pytest.raises(OSError, match="differ"):
        maintenance.compact_tables(spark, warehouse.root)
    assert warehouse.read("numbers").count() == 9


@given(st.lists(st.integers(0, 49), min_size=1))
def test_bins_preserve_order_and_all_but_last_are_over_half_full(sizes):
    bins = list(compaction.pack_bins(range(len(sizes)), sizes, 100))
    assert [file for bin_files in bins for file in bin_files] == list(range(len(sizes)))
    bin_sizes = [sum(sizes[file] for file in bin_files) for bin_files in bins]
    assert max(bin_sizes) <= 100 and all(n_bytes > 50 for n_bytes in bin_sizes[:-1])
