"""Test decoding of JSON and binary recordings, and HTTP range reads."""

import io
import json
import zipfile
from unittest import mock

import numpy as np
import pytest

from spikeyard.operators.assets import listed_recordings
from spikeyard.plans import ingest
from spikeyard.schemas import SCHEMAS
from spikeyard.sources import archive, nwb, remote
from spikeyard.sources.tables import read_table
from spikeyard.sources.uploads import decode_uploads
from spikeyard.sources.warehouse import Warehouse
from tests.building import write_data_dir, append_tables, read_rows, table, utc
from tests.comparing import assert_rows, rows_of

# One synthetic recording, as a JSON document and as NWB datasets.
DOCUMENT = {
    "identifier": "S1",
    "session_start_time": "2020-01-01T10:00:00-05:00",
    "institution": "Clinique é",
    "subject": {"subject_id": "P1", "age": "P30Y"},
    "electrodes": [{"location": "Amygdala"}, {"location": "Insula"}],
    "units": [
        dict(
            electrodes=[1],
            spike_times=[0.5, 0.25],
            origclusterid=7,
            isolationdist=20,
            snr=2.5,
        ),
        dict(
            electrodes=[0], spike_times=[], origclusterid=8, isolationdist=30, snr=0.5
        ),
    ],
    "trials": [{"id": 10, "stimcategory": 3, "stim_phase": "learn"}],
}
DATASETS = {
    "identifier": b"S1",
    "session_start_time": b"2020-01-01T10:00:00-05:00",
    "general/institution": "Clinique é".encode(),
    "general/subject/subject_id": "P1",
    "general/subject/age": "P30Y",
    "general/extracellular_ephys/electrodes/location": [b"Amygdala", b"Insula"],
    "units/waveform_mean": np.zeros((2, 50)),
    "units/electrodes": [1, 0],
    "units/electrodes_index": [1, 2],
    "units/IsolationDist": [20, 30],
    "units/spike_times": [0.5, 0.25],
    "units/spike_times_index": np.array([2, 2], dtype=np.uint8),
    "units/origClusterID": [7, 8],
    "units/SNR": np.array([2.5, 0.5], dtype=np.float32),
    "intervals/trials/id": [10],
    "intervals/trials/stimCategory": [3],
    "intervals/trials/stim_phase": [b"learn"],
}
RAW_ROWS = {
    "raw_sessions": [
        DOCUMENT | DOCUMENT["subject"] | {"session_start_time": utc(2020, 1, 1, 15)}
    ],
    "raw_electrodes": [
        row | {"electrode_index": n} for n, row in enumerate(DOCUMENT["electrodes"])
    ],
    "raw_units": [row | {"unit_index": n} for n, row in enumerate(DOCUMENT["units"])],
    "raw_trials": DOCUMENT["trials"],
}


def assert_raw_tables(spark, warehouse_dir: str, path: str) -> None:
    for name, rows in RAW_ROWS.items():
        actual = Warehouse(spark, warehouse_dir).read(name)
        assert actual.schema == SCHEMAS[name]
        assert_rows(
            actual, table(spark, name, [row | {"asset_path": path} for row in rows])
        )


def test_ingests_json_documents_into_raw_tables(spark, tmp_path):
    valid = {"upload_path": "a.json", "content": json.dumps(DOCUMENT, indent=2)}
    folder = write_data_dir(tmp_path, uploads=[valid, valid, {"upload_path": "b.json"}])
    ingest.scan_recordings(spark, folder, folder)
    assert_raw_tables(spark, folder, "a.json")
    assert_rows(
        Warehouse(spark, folder).read("broken_files"), [("b.json", "unreadable")]
    )


def test_upload_must_be_single_complete_json_object(spark):
    text = json.dumps(DOCUMENT)
    # Valid and deliberately corrupted documents, keyed by expected status.
    cases = {
        "ok": [text, f"\n {text} \n"],
        "incomplete": ["{}", json.dumps(DOCUMENT | {"subject": None})],
        "unreadable": [
            *(text[:end] for end in range(len(text))),
            *(
                text + suffix
                for suffix in ("}", "]", " x", ",", text, f",{text}", "]}")
            ),
            *(
                text + suffix
                for suffix in ('],"x":[1', f'],"documents":[{text},{text}', ",{}]}")
            ),
            *("null", "7", '"text"', "[]", f"[{text}]"),
            text.replace('"', "'"),
            text.replace("2.5", "two"),
        ],
    }
    expected = [
        (content, status) for status, contents in cases.items() for content in contents
    ]
    uploads = table(
        spark, "uploads", [{"upload_path": c, "content": c} for c, _ in expected]
    )
    assert_rows(decode_uploads(uploads).select("asset_path", "status"), expected)


@pytest.mark.parametrize("size_bytes", [None, 3 * archive.PIECE_BYTES])
def test_ingests_remote_recordings_in_single_or_multiple_splits(
    spark, tmp_path, size_bytes
):
    # A NumPy archive maps dataset paths to arrays just as an HDF5 file does.
    np.savez(tmp_path / "sound", **DATASETS)
    np.savez(tmp_path / "bare", identifier="S2")
    (tmp_path / "junk.npz").write_bytes(b"not a recording")
    listing = [
        {
            "asset_path": f"{name}.nwb",
            "content_url": (tmp_path / f"{name}.npz").as_uri(),
            "size_bytes": size_bytes,
        }
        for name in ("sound", "bare", "junk", "missing")
    ]
    folder = append_tables(tmp_path, assets=[*listing, {"asset_path": "no url.nwb"}])
    report = ingest.decode_nwb_files(spark, folder, folder)
    assert_raw_tables(spark, folder, "sound.nwb")
    unreadable = [
        (f"{name}.nwb", "unreadable", None) for name in ("junk", "missing", "no url")
    ]
    expected = [("sound.nwb", "ok", 2), ("bare.nwb", "incomplete", None), *unreadable]
    assert_rows(report.select("asset_path", "status", "n_spikes"), expected)


def test_decoded_blobs_match_numpy(spark, sample_dir, tmp_path):
    report = ingest.decode_nwb_files(spark, sample_dir, str(tmp_path))
    blobs = {
        row["content_url"]: row["content"] for row in read_rows(sample_dir, "blobs")
    }
    listing = listed_recordings(read_table(spark, sample_dir, "assets"))
    statuses, units = [], []
    for path, url in rows_of(listing.select("asset_path", "content_url")):
        file = io.BytesIO(blobs.get(url))
        if not zipfile.is_zipfile(file):
            statuses.append((path, "unreadable"))
        elif not set(nwb.REQUIRED_DATASETS) <= set(
            datasets := np.load(io.BytesIO(file.getvalue()))
        ):
            statuses.append((path, "incomplete"))
        else:
            statuses.append((path, "ok"))
            trains = np.split(
                datasets["units/spike_times"], datasets["units/spike_times_index"]
            )
            units += [
                (path, index, train.tolist()) for index, train in enumerate(trains[:-1])
            ]
    assert units
    assert_rows(report.select("asset_path", "status"), statuses)
    raw_units = Warehouse(spark, str(tmp_path)).read("raw_units")
    assert_rows(raw_units.select("asset_path", "unit_index", "spike_times"), units)


class FakeWebServer:
    """Serve HTTP range requests for a single in-memory resource, without network access."""

    def __init__(self, content: bytes, status: int = 206):
        self.content = content
        self.status = status
        self.bytes_sent = 0

    def __call__(self, request, timeout):
        first, last = map(
            int, request.headers["Range"].removeprefix("bytes=").split("-")
        )
        self.bytes_sent += last + 1 - first
        headers = {"Content-Range": f"bytes {first}-{last}/{len(self.content)}"}
        response = mock.MagicMock(status=self.status, headers=headers)
        response.__enter__.return_value = response
        response.read.return_value = self.content[first : last + 1]
        return response


def test_fetches_only_required_byte_ranges(monkeypatch):
    buffer = io.BytesIO()
    np.savez(buffer, signal=np.zeros(2_000_000), **DATASETS)
    server = FakeWebServer(buffer.getvalue())
    monkeypatch.setattr(remote.request, "urlopen", server)
    with remote.open_url("https://archive.invalid/a.nwb") as file, np.load(
        file
    ) as datasets:
        assert datasets["units/spike_times"].tolist() == [0.5, 0.25]
    assert server.bytes_sent < len(server.content) / 20


def test_raises_when_server_ignores_range_header(monkeypatch):
    monkeypatch.setattr(
        remote.request, "urlopen", FakeWebServer(b"whole file", status=200)
    )
    with pytest.raises(OSError, match="byte ranges"):
        remote.open_url("https://archive.invalid/a.nwb")
