"""Tests for primary and foreign key validation of staged rows before a commit."""

import pytest

from spikeyard.operators import integrity, keyed
from spikeyard.operators.integrity import KeyViolationError
from spikeyard.plans import ingest, ingest_steps, loading
from spikeyard.sources.tables import STORED_TABLE_NAMES
from spikeyard.sources.warehouse import Warehouse
from tests.building import write_data_dir, recording, table
from tests.comparing import assert_rows

# Simulate pre-existing violations in the stored tables: an orphaned row and a duplicate ID.
INVALID_TABLES = {
    "subjects": [{"subject_id": "P"}],
    "sessions": [{"session_id": "A", "subject_id": "gone"}],
    "neurons": [{"neuron_id": 1}, {"neuron_id": 5}, {"neuron_id": 5}],
}


def test_rejects_orphan_rows_until_parent_rows_exist(spark, tmp_path):
    folder = write_data_dir(
        tmp_path, INVALID_TABLES, recording("b.nwb", "B", n_trials=2, subject_id="Q")
    )
    with pytest.raises(
        KeyViolationError, match='trials foreign_key {"session_id":"B"} in 2'
    ):
        ingest_steps.append_trials(spark, folder, folder, strict=True)
    with pytest.raises(
        KeyViolationError, match='sessions foreign_key {"subject_id":"Q"} in 1'
    ):
        ingest_steps.insert_new_sessions(spark, folder, folder, strict=True)
    assert Warehouse(spark, folder).latest_version() == 0

    ingest_steps.insert_new_subjects(spark, folder, folder)
    ingest_steps.insert_new_sessions(spark, folder, folder, strict=True)
    assert ingest_steps.append_trials(spark, folder, folder, strict=True).count() == 2


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_validates_only_staged_rows(spark, tmp_path, monkeypatch, pushed_keys):
    monkeypatch.setattr(keyed, "_MOST_PUSHED_KEYS", pushed_keys)
    folder = write_data_dir(tmp_path, INVALID_TABLES)
    txn = Warehouse(spark, folder).begin()
    loading.bootstrap_tables(txn, folder, *STORED_TABLE_NAMES)
    staged = {
        "subjects": [{"subject_id": "P"}, {"subject_id": "it's ${new}\\"}, {}],
        "sessions": [
            {"session_id": "B", "subject_id": "it's ${new}\\"},
            {"session_id": "C"},
        ],
        "neurons": [
            {"neuron_id": 1, "session_id": "A"},
            {"neuron_id": 9, "session_id": "b"},
        ],
        "trials": [{"trial_id": 1, "session_id": "B"}, {"trial_id": 1}],
    }
    txn.write(append={name: table(spark, name, rows) for name, rows in staged.items()})
    violations = integrity.find_staged_violations(
        loading.read_stored_tables(txn), {name: txn.staged(name) for name in staged}
    )
    expected = [
        ("subjects", "primary_key", '{"subject_id":"P"}', 2),
        ("subjects", "primary_key", '{"subject_id":null}', 1),
        ("neurons", "primary_key", '{"neuron_id":1}', 2),
        ("neurons", "foreign_key", '{"session_id":"b"}', 1),
        ("trials", "primary_key", '{"trial_id":1}', 2),
    ]
    assert_rows(integrity.list_violations(violations), expected)


@pytest.mark.parametrize("job", [ingest.create_tables, ingest_steps.check_integrity])
def test_strict_mode_enforces_key_constraints_on_full_tables(spark, tmp_path, job):
    with pytest.raises(
        KeyViolationError, match="neurons primary_key.*sessions foreign_key"
    ):
        job(spark, write_data_dir(tmp_path, INVALID_TABLES), strict=True)
