"""Test ingestion steps on a small input batch against hand-computed results."""

from math import inf, nan

import pytest

from spikeyard.catalog import JOBS
from tests.building import write_data_dir, recording, utc
from tests.comparing import assert_rows

LISTED, HELD = utc(2024, 1, 1), utc(2020, 5, 6)
NEW_RECORDING = recording(
    "b.nwb",
    "B",
    [("Amy", [3, 1, nan]), (None, [])],
    2,
    subject_id="Q",
    session_start_time=HELD,
)
NEW_RECORDING["raw_units"][0] |= {
    "origclusterid": -2.9,
    "isolationdist": nan,
    "snr": inf,
}
NEW_RECORDING["raw_trials"][1] |= {"stimcategory": 4.7, "new_old_labels_recog": "NA"}
UNRESOLVED_RECORDING = recording("c.nwb", "C", [("Hip", None)]) | {
    "raw_electrodes": [],
    "assets": [],
}
STORED_TABLES = {
    "subjects": [{"subject_id": "P"}],
    "sessions": [{"session_id": "A", "subject_id": "P", "nwb_asset_path": "a.nwb"}],
    "neurons": [
        {"neuron_id": 7, "session_id": "A", "unit_index": 0, "brain_region": "Hip"},
        {"neuron_id": 4, "session_id": "A", "unit_index": 1},
    ],
}
# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "pending_assets": (
        "asset_path modified_at",
        [("a2.nwb", LISTED), ("b.nwb", LISTED)],
    ),
    "session_metadata": (
        "asset_path session_id subject_id session_date",
        [
            ("a.nwb", "A", None, None),
            ("a2.nwb", "A", None, None),
            ("b.nwb", "B", "Q", HELD),
            ("c.nwb", "C", None, None),
        ],
    ),
    "unit_regions": (
        "asset_path unit_index resolved brain_region",
        [
            ("b.nwb", 0, True, "Amy"),
            ("b.nwb", 1, True, None),
            ("c.nwb", 0, False, None),
        ],
    ),
    "spike_trains": (
        "asset_path unit_index spike_times n_spikes",
        [
            ("b.nwb", 0, [3.0, 1.0, nan], 3),
            ("b.nwb", 1, [], 0),
            ("c.nwb", 0, None, None),
        ],
    ),
    "unit_quality": (
        "asset_path unit_index orig_cluster_id isolation_dist snr",
        [
            ("b.nwb", 0, -2, None, inf),
            ("b.nwb", 1, 1, None, None),
            ("c.nwb", 0, 1, None, None),
        ],
    ),
    "normalize_trials": (
        "asset_path trial_index stim_category new_old_labels_recog",
        [("b.nwb", 0, 1, None), ("b.nwb", 10, 4, "NA")],
    ),
    "skip_loaded_sessions": ("asset_path session_id", [("b.nwb", "B"), ("c.nwb", "C")]),
    "assign_ids": (
        "neuron_id session_id unit_index",
        [(8, "B", 0), (9, "B", 1), (10, "C", 0)],
    ),
    "append_sessions": (
        "asset_path status session_id n_neurons n_trials",
        [
            ("a2.nwb", "skipped", "A", 0, 0),
            ("b.nwb", "loaded", "B", 2, 2),
            ("c.nwb", "rejected", None, 0, 0),
        ],
    ),
    "experiment_flow_all": ("*", [("P", "A", None, 7, 0, "Hip", "Hip")]),
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    existing = recording("a.nwb", "A"), recording("a2.nwb", "A")
    return write_data_dir(
        tmp_path_factory.mktemp("delivery"),
        STORED_TABLES,
        *existing,
        NEW_RECORDING,
        NEW_RECORDING,
        UNRESOLVED_RECORDING
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_ingestion_step_returns_expected_rows(spark, delivery, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows(JOBS[name](spark, delivery).select(*columns.split()), expected_rows)
