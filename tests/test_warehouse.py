"""Test warehouse commits, upserts, compaction and scratch storage locations."""

import math
from pathlib import Path
from unittest import mock

import pytest

from spikeyard import runtime
from spikeyard.plans import ingest, maintenance
from spikeyard.sources.tables import STORED_TABLE_NAMES, read_table
from spikeyard.sources.warehouse import Warehouse
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "with space"))


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    warehouse.publish(first=make_df(spark, "n", [(1,)]))
    snapshot_df = warehouse.read("first")
    txn = warehouse.begin()
    txn.write(
        append={"first": make_df(spark, "n", [(2,)])}, replace={"second": snapshot_df}
    )
    assert_rows(warehouse.read("first"), [(1,)])
    assert "second" not in warehouse.snapshot()

    txn.commit()
    assert_rows(warehouse.read("first"), [(1,), (2,)])
    assert_rows(snapshot_df, [(1,)])


def test_conflicting_concurrent_commit_fails(spark, warehouse):
    stale_txn = warehouse.begin()
    stale_txn.append("numbers", make_df(spark, "n", [(2,)]))
    warehouse.publish(numbers=make_df(spark, "n", [(1,)]))
    with pytest.raises(FileExistsError):
        stale_txn.commit()
    assert_rows(warehouse.read("numbers"), [(1,)])


def test_only_superseded_folders_are_listed_as_unused(spark, warehouse):
    numbers = make_df(spark, "n", [(1,)])
    [superseded_path] = warehouse.publish(numbers=numbers, kept=numbers).paths(
        "numbers"
    )
    warehouse.publish(numbers=numbers)
    warehouse.begin().append("in_progress", numbers)
    assert_rows(maintenance.unused_folders(spark, warehouse.root), [(superseded_path,)])


def test_latest_version_tracks_nonempty_commits(spark, warehouse):
    schema = spark.range(1).schema
    for version in range(1, 10):
        txn = warehouse.begin()
        txn.create(f"table{version}", schema)
        txn.commit()
        assert warehouse.latest_version() == version
    assert warehouse.begin().commit().version == 9


def test_upsert_keeps_latest_row_before_and_after_compaction(spark, warehouse):
    def upsert(rows):
        txn = warehouse.begin()
        txn.upsert("rates", make_df(spark, "key rate", rows), ["key"])
        txn.commit()

    upsert([("a", 1.0), (None, 2.0), ("b", 3.0)])
    upsert([("a", None), (None, math.nan)])
    assert_rows(warehouse.read("rates"), [("a", None), (None, math.nan), ("b", 3.0)])
    report = maintenance.compact_tables(spark, warehouse.root).drop(
        "files_before", "bytes_after"
    )
    assert_rows(report, [("rates", 3, 2, 2, 0, 1)])
    upsert([("b", 4.0)])
    assert_rows(warehouse.read("rates"), [("a", None), (None, math.nan), ("b", 4.0)])


def test_recreated_tables_match_source_without_deleting_files(
    spark, warehouse, odd_dir
):
    first_result = ingest.create_tables(spark, odd_dir, warehouse.root)
    files_before = set(Path(warehouse.root).rglob("*"))
    assert_rows(ingest.create_tables(spark, odd_dir, warehouse.root), first_result)
    assert files_before <= set(Path(warehouse.root).rglob("*"))
    for name in STORED_TABLE_NAMES:
        assert_rows(spark.table(name), read_table(spark, odd_dir, name), tolerance=0)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = runtime.materialize(spark.range(3))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in path for path in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.new_scratch_path(mock_spark, "stage")
