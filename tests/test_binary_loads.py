"""Tests for incremental loads of binary recordings into raw tables, stored tables and the graph."""

import io
import math
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from spikeyard.operators import normalize
from spikeyard.operators.integrity import KeyViolationError
from spikeyard.plans import ingest, ingest_steps, reports
from spikeyard.plans.loading import QUARANTINE
from spikeyard.runtime import materialize
from spikeyard.sources import archive, nwb, remote
from spikeyard.sources.tables import read_table, table_path
from spikeyard.sources.warehouse import Warehouse
from tests.building import write_data_dir, append_tables, read_rows, recording, utc
from tests.comparing import assert_rows
from tests.scanning import data_files, ruined
from tests.test_sources import DATASETS

LOCATION = "general/extracellular_ephys/electrodes/location"


def make_upload(path: str, identifier: str, day: int = 1, **overrides) -> dict:
    """Build the asset and blob rows for a synthetic recording with two units and one trial."""
    content = io.BytesIO()
    url = f"store://{path}/{day}"
    np.savez(content, **DATASETS | {"identifier": identifier} | overrides)
    timestamps = {"modified_at": utc(2024, 1, day), "listed_at": utc(2024, 1, day)}
    return {
        "assets": [{"asset_path": path, "content_url": url, **timestamps}],
        "blobs": [{"content_url": url, "content": content.getvalue()}],
    }


def parse_valid_recording(content: bytes | None) -> tuple[dict, list[tuple]] | None:
    """Return a file's datasets and each unit's region and spike train, or None if it is invalid."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    datasets = dict(np.load(io.BytesIO(content)))
    if not set(nwb.REQUIRED_DATASETS) <= set(datasets):
        return None
    trains, electrodes = (
        np.split(
            datasets[f"units/{name}"], datasets[f"units/{name}_index"].astype(int)
        )[:-1]
        for name in ("spike_times", "electrodes")
    )
    values = [
        *datasets["units/origClusterID"],
        *datasets.get("intervals/trials/stimCategory", []),
    ]
    if (
        not all(
            len(indices) and 0 <= indices[0] < len(datasets[LOCATION])
            for indices in electrodes
        )
        or any(len(train) > 1 and train[0] == train[-1] for train in trains)
        or not all(-(2**31) - 1 < value < 2**31 for value in values)
    ):
        return None
    return datasets, [
        (str(datasets[LOCATION][e[0]]), t.tolist()) for e, t in zip(electrodes, trains)
    ]


def load_serially(data_dir: str) -> tuple[list[tuple], list[tuple], set[str]]:
    """Return the session summary, neurons and rejected paths from a serial reference load."""
    sessions = {
        row["session_id"]: tuple(row.values())
        for row in read_rows(data_dir, "sessions")
    }
    columns = ("session_id", "brain_region", "spike_times")
    neurons = [tuple(map(row.get, columns)) for row in read_rows(data_dir, "neurons")]
    n_trials = Counter(row["session_id"] for row in read_rows(data_dir, "trials"))
    blobs = {row["content_url"]: row["content"] for row in read_rows(data_dir, "blobs")}

    def version_sort_key(row):
        size, url = row["size_bytes"], row["content_url"]
        return (
            row["modified_at"],
            -math.inf if size is None else size,
            url is not None,
            url,
        )

    assets = sorted(read_rows(data_dir, "assets"), key=version_sort_key)
    urls = {row["asset_path"]: row["content_url"] for row in assets}
    rejected = set()
    for path in sorted(
        {p for p in urls if p.endswith(".nwb")} - {s[3] for s in sessions.values()}
    ):
        datasets, units = parse_valid_recording(blobs.get(urls[path])) or (None, None)
        if not datasets:
            rejected.add(path)
        elif (session_id := datasets["identifier"].item()) not in {
            neuron[0] for neuron in neurons
        }:
            subject = datasets.get("general/subject/subject_id", np.array(None)).item()
            try:
                date = datetime.fromisoformat(datasets["session_start_time"].item())
            except (KeyError, ValueError):
                date = None
            sessions.setdefault(session_id, (session_id, subject, date, path))
            neurons += [(session_id, *unit) for unit in units]
            n_trials[session_id] += len(datasets.get("intervals/trials/id", []))

    summary = []
    for session_id, session in sessions.items():
        session_neurons = [neuron for neuron in neurons if neuron[0] == session_id]
        n_spikes = sum(len(n[2] or []) for n in session_neurons)
        regions = {n[1] for n in session_neurons} - {None}
        summary.append(
            (
                *session,
                len(session_neurons),
                n_trials[session_id],
                n_spikes,
                len(regions),
            )
        )
    return summary, neurons, rejected


def test_sample_load_matches_serial_reference_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    summary, neurons, rejected = load_serially(sample_dir)
    assert len(neurons) > len(read_rows(sample_dir, "neurons"))
    for _ in range(2):
        assert_rows(ingest.ingest_nwb_files(spark, sample_dir, warehouse.root), summary)
    assert warehouse.latest_version() == 1
    stored = warehouse.read("neurons")
    assert_rows(stored.select("session_id", "brain_region", "spike_times"), neurons)
    assert {row.asset_path for row in warehouse.read(QUARANTINE).collect()} == rejected


def test_load_opens_only_new_updated_and_late_arriving_files(
    spark, tmp_path, monkeypatch
):
    late = make_upload("late.nwb", "L")
    invalid = make_upload("b.nwb", "B", **{"units/spike_times": [1.0, 1.0]})
    data_dir = write_data_dir(
        tmp_path / "a b", make_upload("a.nwb", "A"), invalid, assets=late.pop("assets")
    )
    warehouse = Warehouse(spark, data_dir)
    with monkeypatch.context() as patch, pytest.raises(
        KeyViolationError, match="sessions foreign"
    ):
        patch.setattr(
            normalize, "new_subjects", lambda files, subjects, order: subjects
        )
        ingest.ingest_nwb_files(spark, data_dir, data_dir)
    assert warehouse.latest_version() == 0

    loaded = ingest.ingest_nwb_files(spark, data_dir, data_dir)
    assert_rows(loaded, [("A", "P1", utc(2020, 1, 1, 15), "a.nwb", 2, 1, 2, 2)])
    expected_quarantine = [("b.nwb", "zero_span", 1), ("late.nwb", "unreadable", 1)]
    assert_rows(warehouse.read(QUARANTINE), expected_quarantine)

    opened_paths = []
    decode_files = archive.decode_files

    def decode_files_spy(listing, store):
        opened_paths.extend(row.asset_path for row in listing.collect())
        return decode_files(listing, store)

    monkeypatch.setattr(archive, "decode_files", decode_files_spy)
    redelivered = make_upload("a2.nwb", "A", **{LOCATION: ["Pons", "Pons"]})
    write_data_dir(
        data_dir,
        late,
        redelivered,
        make_upload("a.nwb", "Ignored", 2),
        make_upload("b.nwb", "B", 2),
    )
    loaded = ingest.ingest_nwb_files(spark, data_dir, data_dir)
    assert sorted(opened_paths) == ["a2.nwb", "b.nwb", "late.nwb"]
    assert_rows(
        loaded.select("session_id", "n_regions"), [("A", 2), ("B", 2), ("L", 2)]
    )
    assert warehouse.read(QUARANTINE).isEmpty()
    neuron_regions = warehouse.read("vertices").select("db_id", "brain_region").dropna()
    assert_rows(
        neuron_regions,
        list(enumerate(["Pons"] * 2 + ["Insula", "Amygdala"] * 2, start=1)),
    )


def test_file_skipped_by_another_load_still_updates_graph(spark, tmp_path):
    stored = {
        "sessions": [{"session_id": "A", "nwb_asset_path": "a.nwb"}],
        "neurons": [
            {"neuron_id": 7, "session_id": "A", "unit_index": 0, "brain_region": "Hip"}
        ],
    }
    data_dir = write_data_dir(
        tmp_path, stored, make_upload("a2.nwb", "A", 2), recording("a2.nwb", "A")
    )
    ingest.incremental_ingest(spark, data_dir, data_dir)
    ingest.ingest_nwb_files(spark, data_dir, data_dir)
    assert_rows(reports.brain_regions(spark, data_dir, stored=True), [("Insula", 1)])
    assert_rows(reports.brain_regions(spark, data_dir), [("Hip", 1)])


def test_decoded_version_is_listed_but_not_reopened(spark, tmp_path):
    def publish(name: str, identifier: str, day: int) -> str:
        upload = make_upload(f"{name}.nwb", identifier, day)
        (tmp_path / name).write_bytes(upload["blobs"][0]["content"])
        url = {"content_url": (tmp_path / name).as_uri()}
        return append_tables(tmp_path / "data", assets=[upload["assets"][0] | url])

    def decode() -> list[tuple]:
        summary = ingest.decode_nwb_files(spark, data_dir, data_dir)
        return sorted(summary.select("asset_path", "identifier").collect())

    publish("a", "A", 1)
    data_dir = publish("b", "B", 1)
    assert decode() == [("a.nwb", "A"), ("b.nwb", "B")]
    files_before = data_files(data_dir)
    with ruined([tmp_path / "a"]):
        assert decode() == [("a.nwb", "A"), ("b.nwb", "B")]
        assert data_files(data_dir) == files_before
        publish("b", "Corrected", 2)
        assert decode() == [("a.nwb", "A"), ("b.nwb", "Corrected")]
    headers, units = (
        read_table(spark, data_dir, name) for name in ("raw_sessions", "raw_units")
    )
    assert_rows(headers.select("identifier"), [("A",), ("Corrected",)])
    assert units.count() == 4


def test_manifest_skips_stored_sessions_on_any_file_system(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(remote, "ARROW_SCHEMES", {})
    stored = {"sessions": [{"session_id": "A", "nwb_asset_path": "a.nwb"}]}
    missing_blob = {"assets": make_upload("c.nwb", "C")["assets"]}
    data_dir = write_data_dir(
        tmp_path,
        stored,
        make_upload("a.nwb", "A"),
        make_upload("b.nwb", "B"),
        missing_blob,
    )
    ingest_steps.discover_assets(spark, data_dir, data_dir)
    summary = ingest.decode_nwb_files(spark, data_dir, data_dir, from_manifest=True)
    assert_rows(
        summary.select("asset_path", "n_units"), [("b.nwb", 2), ("c.nwb", None)]
    )


def test_source_has_one_partition_per_group_and_pushes_down_path_filters(
    spark, tmp_path, like_a_cluster, capsys
):
    for subject in "pqr":
        uploads = [make_upload(f"{subject}/{n}.nwb", f"{subject}{n}") for n in range(2)]
        data_dir = write_data_dir(tmp_path, *uploads)
    listing = read_table(spark, data_dir, "assets")
    store = [table_path(data_dir, "blobs")]
    recordings = archive.read_recordings(listing, store)
    assert recordings.rdd.getNumPartitions() == 3

    archive._stored_work(listing, store).explain()
    assert "content:binary" not in capsys.readouterr().out
    recordings.explain()
    assert "Exchange" not in capsys.readouterr().out

    with ruined(Path(store[0], f"{n}.parquet") for n in (0, 2)):
        filtered = recordings.filter(
            "asset_path LIKE 'q/%' AND asset_path IN ('p/0.nwb', 'q/1.nwb')"
        )
        assert_rows(filtered.select("recording.identifier"), [("q1",)])
        assert recordings.filter("asset_path = 'unlisted.nwb'").isEmpty()
    assert recordings.count() == 6


def test_load_reads_only_required_groups_and_bypasses_data_source(
    spark, tmp_path, monkeypatch
):
    for subject in "pq":
        data_dir = write_data_dir(tmp_path, make_upload(f"{subject}.nwb", subject))
    listing = read_table(spark, data_dir, "assets")
    store = [table_path(data_dir, "blobs")]
    assert_rows(
        archive.read_groups(listing, store).selectExpr("to_json(struct(*))"),
        archive.read_recordings(listing, store).selectExpr("to_json(struct(*))"),
    )

    work_items = materialize(
        archive._stored_work(listing.filter("asset_path = 'q.nwb'"), store)
    )
    monkeypatch.setattr(archive, "_stored_work", lambda listing, store: work_items)
    monkeypatch.delattr(archive, "RecordingSource")
    with ruined([Path(store[0], "0.parquet")]):
        decoded = archive.decode_files(listing.filter("asset_path = 'q.nwb'"), store)
    assert_rows(decoded.select("recording.identifier"), [("q",)])
