"""Integration tests that run sequences of jobs against the same warehouse."""

import json
from pathlib import Path

import pytest

from spikeyard.operators import keyed, normalize
from spikeyard.plans import graph, ingest, ingest_steps, loading, maintenance, reports
from spikeyard.sources import layouts
from spikeyard.sources.tables import STORED_TABLE_NAMES, read_table
from spikeyard.sources.warehouse import Warehouse
from spikeyard.streaming import jobs as streams
from tests.building import write_data_dir, append_tables, recording
from tests.comparing import assert_rows, rows_of
from tests.test_loading import assert_graph_agrees_with_tables, assert_same_tables
from tests.test_sources import DOCUMENT

STORED_TABLES = {
    "subjects": [{"subject_id": "P"}],
    "sessions": [{"session_id": "A", "subject_id": "P", "nwb_asset_path": "a.nwb"}],
    "neurons": [
        {"neuron_id": 7, "session_id": "A", "unit_index": 0, "brain_region": "Hip"}
    ],
}
REDELIVERED = recording("a2.nwb", "A", [("Amy", [1.0])], subject_id="R")


def make_new_recording(session_id: str) -> dict:
    return recording(
        f"{session_id}.nwb",
        session_id,
        [("Hip", [1.0]), ("Ctx", [])],
        2,
        subject_id="Q",
    )


def count_partitions(warehouse: Warehouse, table_name: str) -> int:
    snapshot = warehouse.snapshot()
    layout = snapshot.layout(table_name)
    if not layout.sharded:
        return 1
    shard = layouts.shard_id(layout.key, snapshot.n_shards)
    return snapshot.read(table_name).select(layout.split_by, shard).distinct().count()


@pytest.fixture
def folder(tmp_path) -> str:
    return write_data_dir(
        tmp_path / "data", STORED_TABLES, REDELIVERED, make_new_recording("B")
    )


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


@pytest.mark.parametrize(
    "earlier",
    [
        [graph.load_graph, ingest_steps.insert_new_subjects],
        [ingest.incremental_ingest, graph.detach_delete_sessions],
    ],
)
def test_load_syncs_graph_with_tables_regardless_of_earlier_jobs(
    spark, folder, warehouse, earlier
):
    for job in [*earlier, ingest.incremental_ingest]:
        job(spark, folder, folder)
    assert_graph_agrees_with_tables(warehouse)


def test_ingest_report_derives_loaded_status_from_warehouse_sessions(
    spark, folder, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    ingest.incremental_ingest(spark, folder, warehouse_dir)
    expected = [
        ("a2.nwb", "skipped", "A", 0, 0),
        ("B.nwb", "already_loaded", None, 0, 0),
    ]
    assert_rows(ingest.ingest_report(spark, folder, warehouse_dir), expected)


def test_decoding_upserts_raw_tables_by_asset_path(spark, folder):
    append_tables(
        folder, uploads=[{"upload_path": "u.json", "content": json.dumps(DOCUMENT)}]
    )
    for _ in range(2):
        ingest.scan_recordings(spark, folder, folder)
        unit_counts = (
            read_table(spark, folder, "raw_units").groupBy("asset_path").count()
        )
        assert_rows(unit_counts, [("a2.nwb", 1), ("B.nwb", 2), ("u.json", 2)])


def test_incremental_load_is_append_only_after_compaction(
    spark, folder, warehouse, monkeypatch
):
    append_tables(folder, **recording("C.nwb", "C", [("Hip", [])]))
    ingest.incremental_ingest(spark, folder, folder)
    file_counts = maintenance.compact_tables(spark, folder).select(
        "table_name", "files_after"
    )
    assert_rows(
        file_counts,
        [
            (name, count_partitions(warehouse, name))
            for name in warehouse.begin().tables
        ],
    )
    maintenance.compact_tables(spark, folder)
    compacted = warehouse.snapshot()
    assert compacted.version == 2

    monkeypatch.delattr(normalize, "greatest_id")
    ingest.incremental_ingest(
        spark, append_tables(folder, **make_new_recording("D")), folder
    )
    for name in ("neurons", "vertices", "edges"):
        assert warehouse.snapshot().files(name).keys() > compacted.files(name).keys()
    assert_rows(
        warehouse.read("neurons").select("neuron_id"), [(n,) for n in range(7, 13)]
    )
    assert_graph_agrees_with_tables(warehouse)


@pytest.mark.parametrize(("pushed_keys", "sieve_slots"), [(0, 1), (0, 1000), (10, 1)])
def test_load_selects_only_pending_rows_and_scans_raw_units_and_trials_once(
    spark, folder, warehouse, like_a_cluster, monkeypatch, pushed_keys, sieve_slots
):
    monkeypatch.setattr(keyed, "_MOST_PUSHED_KEYS", pushed_keys)
    monkeypatch.setattr(keyed, "_SIEVE_SLOTS", sieve_slots)
    append_tables(folder, **recording("a.nwb", "A", [("Hip", None)]))
    txn = warehouse.begin()
    loading.bootstrap_tables(txn, folder, *STORED_TABLE_NAMES)
    pending = loading.find_pending(read_table(spark, folder, "assets"), txn)
    load = loading.Load.from_raw_tables(txn, pending, folder)
    assert_rows(
        load._raw.units.select("asset_path").distinct(), [("a2.nwb",), ("B.nwb",)]
    )

    # Corrupt the raw unit and trial files so that any second scan fails.
    for table in ("raw_units", "raw_trials"):
        for file in Path(folder).glob(f"{table}.parquet/*.parquet"):
            file.write_bytes(b"ruined")
    load.write()
    snapshot = txn.commit()
    assert (snapshot.read("neurons").count(), snapshot.read("trials").count()) == (3, 2)


def test_loaded_upload_is_not_reparsed(spark, folder, monkeypatch):
    parsed_paths = []
    original_decode = ingest.decode_uploads

    def decode_spy(uploads):
        parsed_paths.append(rows_of(uploads.select("upload_path")))
        return original_decode(uploads)

    monkeypatch.setattr(ingest, "decode_uploads", decode_spy)
    for path in ("first", "second"):
        append_tables(
            folder, uploads=[{"upload_path": path, "content": json.dumps(DOCUMENT)}]
        )
        neurons = ingest.ingest_uploads(spark, folder, folder)
    assert parsed_paths == [[("first",)], [("second",)]]
    assert_rows(
        neurons.select("neuron_id", "session_id"), [(7, "A"), (8, "S1"), (9, "S1")]
    )


def test_reports_show_replaced_session_until_graph_is_reconciled(
    spark, folder, warehouse
):
    graph.replace_session_graph(spark, folder, folder)
    assert_rows(reports.brain_regions(spark, folder), [("Hip", 1)])
    assert_rows(reports.brain_regions(spark, folder, stored=True), [("Amy", 1)])
    assert_rows(
        reports.experiment_flow(spark, folder, stored=True).select("subject_id"),
        [("R",)],
    )

    expected_repairs = [
        ("vertex", "Neuron:7", "Neuron:7", "update"),
        ("vertex", "Subject:R", "Subject:R", "remove"),
        ("vertex", "BrainRegion:Amy", "BrainRegion:Amy", "remove"),
        ("edge", "Subject:R", "Session:A", "remove"),
        ("edge", "Subject:P", "Session:A", "add"),
        ("edge", "Neuron:7", "BrainRegion:Amy", "remove"),
        ("edge", "Neuron:7", "BrainRegion:Hip", "add"),
    ]
    assert_rows(graph.reconcile_graph(spark, folder, folder), expected_repairs)
    assert graph.reconcile_graph(spark, folder, folder).isEmpty()
    assert_rows(reports.brain_regions(spark, folder, stored=True), [("Hip", 1)])


def test_session_refresh_persists_across_reruns_and_later_loads(
    spark, folder, warehouse
):
    expected = [("A", "R", 1, ["Amy"]), ("B", "Q", 2, ["Ctx", "Hip"])]
    for _ in range(2):
        assert_rows(ingest.refresh_graph_and_report(spark, folder, folder), expected)
    assert warehouse.latest_version() == 1

    report = ingest.refresh_graph_and_report(
        spark, append_tables(folder, **make_new_recording("C")), folder
    )
    assert_rows(report, [*expected, ("C", "Q", 2, ["Ctx", "Hip"])])
    assert_rows(warehouse.read("brain_regions"), [("Amy", 1), ("Ctx", 2), ("Hip", 2)])
    assert_rows(
        warehouse.read("neurons").filter("neuron_id = 7").select("brain_region"),
        [("Hip",)],
    )


def test_refresh_after_load_matches_standalone_refresh(spark, data_dir, tmp_path):
    standalone, preloaded = (
        Warehouse(spark, str(tmp_path / name)) for name in ("alone", "after")
    )
    ingest.incremental_ingest(spark, data_dir, preloaded.root)
    results = [
        ingest.refresh_graph_and_report(spark, data_dir, w.root)
        for w in (standalone, preloaded)
    ]
    assert_rows(*results)
    assert_same_tables(standalone, preloaded)


def test_stream_counts_committed_rows_exactly_once(spark, folder, warehouse, tmp_path):
    def count_neurons_by_region():
        summary = streams.stream_region_summary(spark, folder, str(tmp_path / "live"))
        return summary.select("brain_region", "n_neurons")

    assert_rows(count_neurons_by_region(), [("Hip", 1)])
    warehouse.begin().append("neurons", read_table(spark, folder, "neurons"))
    ingest.incremental_ingest(spark, folder, folder)
    maintenance.compact_tables(spark, folder)
    assert_rows(count_neurons_by_region(), [("Hip", 2), ("Ctx", 1)])

    late_start_summary = streams.stream_session_summary(
        spark, folder, str(tmp_path / "late")
    )
    assert_rows(late_start_summary, [("A", "P", None, 1, 0), ("B", "Q", None, 2, 2)])
    ingest.create_tables(spark, folder, folder)
    with pytest.raises(RuntimeError, match="recreated"):
        count_neurons_by_region()
