"""Test streaming jobs across restarts with late, duplicate and replayed input."""

import math
import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spikeyard.operators import validation
from spikeyard.runtime import CHECKPOINT_DIR_KEY
from spikeyard.sources.warehouse import Change, Warehouse
from spikeyard.streaming import arrivals, graph_sync, jobs
from tests.building import write_data_dir, append_tables, read_rows, recording, utc
from tests.comparing import assert_rows


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return write_data_dir(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, folder, warehouse):
    """Return a helper that appends input rows and runs a job on all available data."""

    def append_and_run(job, **tables):
        return job(spark, append_tables(folder, **tables), warehouse.root)

    return append_and_run


def test_ingests_files_in_listing_order(run, folder, warehouse):
    unit = [("Hip", [1.0])]
    append_tables(
        folder, **recording("a.nwb", "X", unit * 2, listed_at=utc(2024, 1, 2))
    )
    first = recording("b.nwb", "X", unit, n_trials=2, listed_at=utc(2024, 1, 1))
    assert_rows(run(jobs.stream_ingest, **first), [("X", None, "b.nwb", 1, 2)])

    append_tables(folder, assets=first["assets"])
    sessions = run(
        jobs.stream_ingest, **recording("0.nwb", "Y", unit, 1, utc(2024, 1, 3))
    )
    assert_rows(sessions, [("X", None, "b.nwb", 1, 2), ("Y", None, "0.nwb", 1, 1)])
    assert_rows(warehouse.read("trials").select("trial_id"), [(1,), (2,), (3,)])
    ids = ["Session:X", "Session:Y", "Neuron:1", "Neuron:2", "BrainRegion:Hip"]
    assert_rows(
        warehouse.read("vertices").select("id"), [(vertex_id,) for vertex_id in ids]
    )


def test_retries_only_quarantined_files_with_new_rows(run, warehouse, monkeypatch):
    late = recording("late.nwb", "X", [("Hip", [1.0])])
    invalid = recording("faulty.nwb", None)
    listing = late.pop("assets") + invalid.pop("assets")
    assert_rows(run(jobs.stream_ingest, assets=listing, **invalid), [])

    inspected_paths = []
    original_inspect = validation.inspect_files

    def spy_inspect(files, raw):
        inspected_paths.extend(row.asset_path for row in files.collect())
        return original_inspect(files, raw)

    monkeypatch.setattr(validation, "inspect_files", spy_inspect)
    late["raw_sessions"] += recording("unlisted.nwb", "Y")["raw_sessions"]
    assert_rows(run(jobs.stream_ingest, **late), [("X", None, "late.nwb", 1, 0)])
    run(jobs.stream_ingest, assets=listing)
    assert inspected_paths == ["late.nwb"] and warehouse.latest_version() == 2
    assert_rows(warehouse.read("quarantine"), [("faulty.nwb", "no_identifier", 1)])


def test_retries_ready_file_after_batch_failure(run, monkeypatch):
    def fail_inspection(files, raw):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(validation, "inspect_files", fail_inspection)
        run(jobs.stream_ingest, **recording("a.nwb", "X", [("Hip", [1.0])]))
    assert_rows(run(jobs.stream_ingest), [("X", None, "a.nwb", 1, 0)])


def test_timers_emit_file_after_inactivity_then_evict_state(
    spark, folder, warehouse, monkeypatch
):
    def append_and_ingest(**tables):
        append_tables(folder, **tables)
        time.sleep(0.1)
        return jobs.stream_ingest(spark, folder, warehouse.root, settle_seconds=0.05)

    monkeypatch.setattr(arrivals, "MEMORY_SECONDS", 1)
    file = recording("a.nwb", "X", [("Hip", [1.0])], n_trials=2)
    trials = file.pop("raw_trials")
    assert_rows(append_and_ingest(**file), [])
    assert_rows(append_and_ingest(raw_trials=trials), [])
    assert_rows(append_and_ingest(), [("X", None, "a.nwb", 1, 2)])
    time.sleep(1)
    append_and_ingest()
    assert (
        spark.read.format("statestore")
        .load(f"{warehouse.root}/_checkpoints/ingest")
        .isEmpty()
    )


def test_streams_single_file_table_without_scratch_copy(spark, sample_dir, warehouse):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = set(scratch_dir.iterdir())
    summary = jobs.stream_region_summary(spark, sample_dir, warehouse.root)
    assert summary.groupBy().sum("n_neurons").first()[0] == len(
        read_rows(sample_dir, "neurons")
    )
    assert set(scratch_dir.iterdir()) == paths_before


def test_late_listing_updates_daily_aggregate(run):
    def make_asset(path, listed_day, size):
        listed_at = utc(2024, 5, listed_day)
        return {
            "asset_path": path,
            "modified_at": utc(2024, 5, 1),
            "listed_at": listed_at,
            "size_bytes": size,
        }

    daily_totals = run(
        jobs.stream_asset_arrivals,
        assets=[make_asset("a.nwb", 9, 5), make_asset("b.NWB", 9, None)],
    )
    assert_rows(daily_totals, [(date(2024, 5, 1), 2, 1, 5, 2)])
    daily_totals = run(
        jobs.stream_asset_arrivals, assets=[make_asset("a.nwb", 2, 7)] * 2
    )
    assert_rows(daily_totals, [(date(2024, 5, 1), 2, 1, 7, 1)])


def test_unit_electrode_join_buffers_unmatched_rows_across_restarts(run):
    file = recording("a.nwb", "X", [("Hip", [1.0, 2.0]), (None, None), ("Never", [])])
    units = file["raw_units"]
    electrodes = file["raw_electrodes"]
    assert_rows(
        run(
            jobs.stream_unit_regions,
            raw_units=units[:1],
            raw_electrodes=electrodes[1:2],
        ),
        [],
    )
    expected = [("a.nwb", 0, "Hip", 2), ("a.nwb", 1, None, None)]
    for _ in range(2):
        matched = run(
            jobs.stream_unit_regions,
            raw_units=units[1:] * 2,
            raw_electrodes=electrodes[:1],
        )
        assert_rows(matched, expected)


def test_counts_distinct_sessions_across_batches(run):
    def neuron(neuron_id, session_id, region, rate):
        return {
            "neuron_id": neuron_id,
            "session_id": session_id,
            "brain_region": region,
            "mean_firing_rate": rate,
        }

    run(
        jobs.stream_region_summary,
        neurons=[neuron(5, "A", None, 4.0), neuron(6, None, "R", math.nan)],
    )
    regions = run(
        jobs.stream_region_summary,
        neurons=[neuron(2, "A", None, 4.0), neuron(1, "B", None, 1.0)],
    )
    assert_rows(
        regions, [(None, 3, 2, 3.0, 1.0, 4.0, 2), ("R", 1, 0, None, None, None, None)]
    )


def test_session_counts_update_from_neuron_and_trial_streams(run):
    run(
        jobs.stream_session_summary,
        subjects=[{"subject_id": "P", "institution": "Clinic"}],
        sessions=[{"session_id": "A", "subject_id": "P"}, {"session_id": "Idle"}],
        neurons=[{"neuron_id": 1, "session_id": "A"}, {"neuron_id": 2}],
    )
    trials = [{"trial_id": 1, "session_id": "A"}, {"trial_id": 2, "session_id": "B"}]
    sessions = run(jobs.stream_session_summary, trials=trials)
    assert_rows(sessions, [("A", "P", "Clinic", 1, 1), ("B", None, None, 0, 1)])


def test_processes_new_file_with_old_modification_time(run, folder):
    run(jobs.stream_session_summary, trials=[{"trial_id": 1, "session_id": "A"}])
    append_tables(folder, trials=[{"trial_id": 2, "session_id": "A"}])
    os.utime(max(Path(folder, "trials.parquet").iterdir()), (1e9, 1e9))
    assert_rows(run(jobs.stream_session_summary), [("A", None, None, 0, 2)])


def test_stream_without_input_files_returns_empty_result(spark, warehouse, tmp_path):
    (tmp_path / "assets.parquet").mkdir()
    assert_rows(jobs.stream_asset_arrivals(spark, str(tmp_path), warehouse.root), [])


def test_edge_stays_pending_until_both_vertices_exist(run, warehouse):
    neurons = [{"neuron_id": 1, "session_id": "A", "brain_region": "R"}]
    edges = run(jobs.stream_graph_sync, subjects=[{"subject_id": "P"}], neurons=neurons)
    assert_rows(edges, [("Neuron:1", "BrainRegion:R", "LOCATED_IN")])

    edges = run(
        jobs.stream_graph_sync,
        sessions=[{"session_id": "A", "subject_id": "P"}],
        neurons=neurons,
    )
    path = ["Subject:P", "Session:A", "Neuron:1", "BrainRegion:R"]
    assert_rows(edges.drop("type"), list(zip(path, path[1:])))
    assert_rows(
        warehouse.read("vertices").select("id"), [(vertex_id,) for vertex_id in path]
    )
    assert warehouse.read(graph_sync.PENDING_EDGES).isEmpty()


def test_replaying_committed_batch_does_not_duplicate_alerts(run, monkeypatch):
    def make_image(name, value):
        return {"external_image_file": name, "embedding": [value] * 32}

    original_commit = Change.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        raise InterruptedError

    searches = [{"search_id": 1, "embedding": [1.0] * 32}]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Change, "commit", commit_then_fail)
        run(
            jobs.stream_search_matches,
            searches=searches,
            stimuli=[make_image("a", 2.0), make_image("b", -1.0)],
        )
    alerts = run(jobs.stream_search_matches, stimuli=[make_image("c", 1.0)])
    assert_rows(alerts, [(1, "a", None, 1.0), (1, "c", None, 1.0)])
