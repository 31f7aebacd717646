"""Tests that loads open only the raw Parquet files holding their recordings, for any writer."""

import pytest

from spikeyard.plans import ingest, inventory
from spikeyard.sources.tables import RAW_TABLE_NAMES, read_raw, table_path
from spikeyard.sources.warehouse import Warehouse
from spikeyard.streaming import jobs as streams
from tests.building import write_data_dir, append_tables, make_df, recording
from tests.comparing import assert_rows
from tests.scanning import data_files, ruined, sum_scan_metric

ONE_UNIT = [("Hip", [1.0, 2.0])]


@pytest.mark.parametrize("load", [ingest.incremental_ingest, streams.stream_ingest])
def test_load_skips_raw_files_without_matching_recordings(spark, tmp_path, load):
    old = recording("old.nwb", "Old", ONE_UNIT, 1), recording(
        "faulty.nwb", None, ONE_UNIT
    )
    data_dir = write_data_dir(tmp_path / "a b", *old)
    warehouse_dir = str(tmp_path / "warehouse")
    files_to_skip = data_files(data_dir, "raw_*")
    early = recording("early.nwb", "Early", ONE_UNIT * 2, 3)
    late_assets = early.pop("assets")
    load(spark, append_tables(data_dir, **early), warehouse_dir)

    write_data_dir(
        data_dir, recording("new.nwb", "New", ONE_UNIT, 2), assets=late_assets
    )
    with ruined(files_to_skip):
        sessions = load(spark, data_dir, warehouse_dir).select(
            "session_id", "n_neurons", "n_trials"
        )
    assert_rows(sessions, [("Early", 2, 3), ("New", 1, 2), ("Old", 1, 1)])


def test_full_scan_fallback_matches_pruned_scan(spark, tmp_path, monkeypatch):
    for name in "abc":
        data_dir = write_data_dir(tmp_path, recording(f"{name}.nwb", name, ONE_UNIT, 2))
    requested_paths = make_df(spark, "asset_path", [("b.nwb",), ("absent.nwb",)])
    raw_inventory = inventory.RawInventory(Warehouse(spark).begin(), data_dir)
    pruned_tables = raw_inventory.rows_of(requested_paths)
    monkeypatch.setattr(inventory, "_MOST_NAMED_FILES", 3)
    for pruned, unpruned in zip(pruned_tables, raw_inventory.rows_of(requested_paths)):
        assert (
            sum_scan_metric(pruned, "numFiles"),
            sum_scan_metric(unpruned, "numFiles"),
        ) == (1, 3)
        assert_rows(pruned, unpruned)


def test_inventory_reads_tables_externally_partitioned_by_asset_path(spark, tmp_path):
    flat_dir = write_data_dir(
        tmp_path / "flat", *(recording(f"{n}.nwb", n, ONE_UNIT, 2) for n in "ab")
    )
    data_dir = str(tmp_path / "split")
    for name, df in zip(RAW_TABLE_NAMES, read_raw(spark, flat_dir)):
        df.write.partitionBy("asset_path").parquet(table_path(data_dir, name))
    requested_paths = make_df(spark, "asset_path", [("b.nwb",)])
    trials = (
        inventory.RawInventory(Warehouse(spark).begin(), data_dir)
        .rows_of(requested_paths)
        .trials
    )
    assert sum_scan_metric(trials, "numFiles") == 1
    assert_rows(trials.select("asset_path", "id"), [("b.nwb", 0), ("b.nwb", 10)])
