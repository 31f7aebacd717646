"""End-to-end load tests: hand-computed results, conflicting files, reruns and failure recovery."""

import pytest

from spikeyard.operators import graph
from spikeyard.operators.validation import InvalidRecordingError
from spikeyard.plans import ingest, ingest_steps, reports
from spikeyard.plans.graph_store import read_graph
from spikeyard.plans.loading import QUARANTINE, Load, read_stored_tables
from spikeyard.sources.tables import STORED_TABLE_NAMES, read_raw
from spikeyard.sources.warehouse import Warehouse
from tests.building import write_data_dir, append_tables, recording, utc
from tests.comparing import assert_rows, rows_of

FOUR_FILES = [
    recording(
        f"{session_id.lower()}.nwb",
        session_id,
        units,
        n_trials,
        subject_id=subject_id,
        age=age,
        session_start_time=utc(2020, 1, day),
    )
    for session_id, day, subject_id, age, n_trials, units in [
        ("A", 2, "P1", "30", 2, [("Hip", [1, 2, 3]), ("Amy", [0.5]), ("Hip", [])]),
        ("B", 1, "P1", "31", 0, [("Hip", [0, 1, 2]), ("Hip", [10, 10.5])]),
        ("C", 3, "P2", "40", 1, [("Amy", [2, 4, 6, 10]), ("Ctx", []), ("Hip", [5, 9])]),
        ("D", 4, "P2", "40", 1, []),
    ]
]
EXPECTED_REPORTS = {
    "session_summary": [
        ("B", "P1", "30", None, None, utc(2020, 1, 1), 2, 0),
        ("A", "P1", "30", None, None, utc(2020, 1, 2), 3, 2),
        ("C", "P2", "40", None, None, utc(2020, 1, 3), 3, 1),
        ("D", "P2", "40", None, None, utc(2020, 1, 4), 0, 1),
    ],
    "region_firing_summary": [
        ("Hip", 5, 3, 1.5, 0, 4),
        ("Amy", 2, 2, 0.75, 0.5, 1),
        ("Ctx", 1, 1, 0, 0, 0),
    ],
    "region_ranked_neurons": [
        ("Amy", "A", 2, 1, 1),
        ("Amy", "C", 6, 0.5, 2),
        ("Ctx", "C", 7, 0, 1),
        ("Hip", "B", 5, 4, 1),
        ("Hip", "A", 1, 1.5, 2),
        ("Hip", "B", 4, 1.5, 3),
        ("Hip", "C", 8, 0.5, 4),
        ("Hip", "A", 3, 0, 5),
    ],
    "region_spike_distribution": [
        ("Amy", 5, 2, 4.5, 0.5, 10),
        ("Hip", 10, 4, 4.35, 0, 10.5),
    ],
    "region_session_zscores": [
        ("Amy", "A", 1, 0.75, 1),
        ("Amy", "C", 0.5, 0.75, -1),
        ("Ctx", "C", 0, 0, 0),
        ("Hip", "B", 2.75, 1.3333, 1.4069),
        ("Hip", "A", 0.75, 1.3333, -0.5793),
        ("Hip", "C", 0.5, 1.3333, -0.8276),
    ],
    "graph_summary": [
        (["Neuron"], 8),
        (["Session"], 4),
        (["BrainRegion"], 3),
        (["Subject"], 2),
    ],
    "brain_regions": [("Hip", 5), ("Amy", 2), ("Ctx", 1)],
    "multi_region_sessions": [
        ("A", ["Amy", "Hip"], 3),
        ("C", ["Amy", "Ctx", "Hip"], 3),
    ],
}
ONE_UNIT = [("Hip", [3.0, 1.0, 2.0])]


def assert_graph_agrees_with_tables(warehouse: Warehouse) -> None:
    snapshot = warehouse.snapshot()
    for stored, derived in zip(
        read_graph(snapshot), graph.build_graph(*read_stored_tables(snapshot)[:3])
    ):
        assert_rows(stored, derived)


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for name in (*STORED_TABLE_NAMES, *graph.Graph._fields):
        assert_rows(actual.read(name), expected.read(name))


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory) -> Warehouse:
    folder = write_data_dir(tmp_path_factory.mktemp("four_files"), *FOUR_FILES)
    ingest.rebuild_and_report(spark, folder, folder)
    return Warehouse(spark, folder)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_reports_match_hand_computed_results(spark, rebuilt, name):
    assert_rows(rebuilt.read(name), EXPECTED_REPORTS[name])
    assert_rows(
        getattr(reports, name)(spark, rebuilt.root),
        EXPECTED_REPORTS[name],
        ordered=True,
    )


@pytest.mark.parametrize("name", ["experiment_flow", "neuron_clusters"])
def test_stored_graph_paths_match_paths_derived_from_tables(spark, rebuilt, name):
    assert rebuilt.read(name).count() == 8
    assert_rows(rebuilt.read(name), getattr(reports, name)(spark, rebuilt.root))


def test_incremental_loads_with_retry_match_full_rebuild(
    spark, rebuilt, tmp_path, monkeypatch
):
    for file in FOUR_FILES[:2]:
        folder = append_tables(tmp_path, **file)
    warehouse = Warehouse(spark, folder)
    ingest.incremental_ingest(spark, folder, folder)
    write_data_dir(tmp_path, *FOUR_FILES[2:])

    original_write_table = Load.write_table

    def fail_on_trials(load, name):
        if name == "trials":
            raise InterruptedError
        return original_write_table(load, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "write_table", fail_on_trials)
        ingest.incremental_ingest(spark, folder, folder)
    assert len(list((tmp_path / "neurons").iterdir())) == 2
    assert [df.count() for df in read_stored_tables(warehouse.snapshot())] == [
        1,
        2,
        5,
        2,
    ]

    ingest.incremental_ingest(spark, folder, folder)
    assert_same_tables(warehouse, rebuilt)


def test_handles_conflicting_files_and_late_arriving_data(spark, tmp_path):
    late_recording = recording("late.nwb", "L", ONE_UNIT)
    late_electrodes = late_recording.pop("raw_electrodes")
    folder = write_data_dir(
        tmp_path,
        recording("1.nwb", "X", n_trials=2),
        recording("2.nwb", "X", [("Hip", [2, 2])], n_trials=4),
        recording("3.nwb", "X", ONE_UNIT, n_trials=1),
        recording("4.nwb", "X", ONE_UNIT, n_trials=8),
        recording("5.nwb", "Stored", n_trials=3),
        late_recording,
        sessions=[{"session_id": "Stored"}],
    )
    warehouse = Warehouse(spark, folder)

    def run_ingest():
        return ingest.incremental_ingest(spark, folder, folder).drop(
            "subject_id", "session_date"
        )

    with pytest.raises(InvalidRecordingError, match="2.nwb: zero_span"):
        ingest.incremental_ingest(spark, folder, folder, strict=True)
    expected = [("X", "1.nwb", 1, 3), ("Stored", None, 0, 3)]
    assert_rows(run_ingest(), expected)
    expected_errors = [
        ("2.nwb", "zero_span", 1),
        ("late.nwb", "unresolved_electrode", 1),
    ]
    assert_rows(warehouse.read(QUARANTINE), expected_errors)
    assert_rows(
        warehouse.read("neurons"), [(1, "X", 0, "Hip", 3, -3, [3, 1, 2], 1, None, None)]
    )

    assert_rows(run_ingest(), expected)
    assert warehouse.latest_version() == 1

    append_tables(folder, raw_electrodes=late_electrodes)
    assert_rows(run_ingest(), [*expected, ("L", "late.nwb", 1, 0)])
    assert_rows(warehouse.read(QUARANTINE), expected_errors[:1])
    dry_run_counts = ingest.ingest_report(spark, folder).groupBy("status").count()
    assert_rows(
        dry_run_counts,
        [("already_loaded", 2), ("rejected", 1), ("skipped", 2), ("loaded", 1)],
    )
    assert_graph_agrees_with_tables(warehouse)


def test_upload_ingest_is_idempotent_and_accounts_for_every_file(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    first_result = ingest.ingest_uploads(spark, odd_dir, warehouse.root)
    assert_rows(ingest.ingest_uploads(spark, odd_dir, warehouse.root), first_result)
    assert warehouse.latest_version() == 1
    assert_graph_agrees_with_tables(warehouse)
    errors = rows_of(warehouse.read(QUARANTINE))
    assert {"unreadable", "incomplete"} < {reason for _, reason, _ in errors}
    assert (
        len({path for path, _, _ in errors}) + warehouse.read("load_log").count() == 40
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest_steps.append_trials, "trials"),
        (ingest_steps.insert_new_subjects, "subjects"),
        (ingest_steps.insert_new_sessions, "sessions"),
    ],
)
def test_ingest_step_is_idempotent(spark, odd_dir, tmp_path, job, table):
    warehouse = Warehouse(spark, str(tmp_path))
    job(spark, odd_dir, warehouse.root)
    first_result = warehouse.read(table)
    job(spark, odd_dir, warehouse.root)
    assert_rows(warehouse.read(table), first_result)


def test_validation_splits_raw_rows_into_valid_and_quarantined_by_file(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    invalid_paths = {
        row[0]
        for row in rows_of(
            ingest_steps.validate_recordings(spark, odd_dir, warehouse.root)
        )
    }
    for name, df in read_raw(spark, odd_dir)._asdict().items():
        rows = rows_of(df)
        assert_rows(
            warehouse.read(f"quarantined_{name}"),
            [r for r in rows if r[0] in invalid_paths],
        )
        assert_rows(
            warehouse.read(f"sound_{name}"),
            [r for r in rows if r[0] not in invalid_paths],
        )
    with pytest.raises(InvalidRecordingError, match=min(invalid_paths)):
        ingest_steps.validate_recordings(spark, odd_dir, strict=True)


def test_manifest_report_and_violations_are_written(spark, tmp_path):
    folder = write_data_dir(
        tmp_path,
        *FOUR_FILES,
        sessions=[
            {"session_id": "A", "nwb_asset_path": "a.nwb", "subject_id": "nobody"}
        ],
        neurons=[{"neuron_id": 7, "session_id": "B"}, {"neuron_id": 7}],
    )
    for job in (
        ingest_steps.discover_assets,
        ingest.ingest_report,
        ingest_steps.check_integrity,
    ):
        job(spark, folder, folder)
    warehouse = Warehouse(spark, folder)
    assert_rows(
        warehouse.read("manifest").select("asset_path"),
        [("b.nwb",), ("c.nwb",), ("d.nwb",)],
    )
    assert_rows(warehouse.read("ingest_totals"), [(4, 1, 0, 1, 2, 3, 2)])
    violations = [
        ("sessions", "foreign_key", '{"subject_id":"nobody"}', 1),
        ("neurons", "foreign_key", '{"session_id":"B"}', 1),
        ("neurons", "primary_key", '{"neuron_id":7}', 2),
        ("raw_sessions", "primary_key", '{"identifier":"A"}', 1),
    ]
    assert_rows(warehouse.read("violations"), violations)
