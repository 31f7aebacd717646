"""Check that sharding, bucketing and Bloom filters reduce warehouse scans, rewrites and shuffles."""

import re
from pathlib import Path

import duckdb
import pytest

from spikeyard.operators import admission
from spikeyard.plans import graph, ingest, ingest_steps, loading, reports
from spikeyard.schemas import SCHEMAS
from spikeyard.sources import compaction
from spikeyard.sources import warehouse as storage
from spikeyard.sources.tables import read_table
from spikeyard.sources.warehouse import Warehouse, empty_dataframe
from tests.building import write_data_dir, append_tables, make_df, recording
from tests.comparing import assert_rows
from tests.scanning import data_files, ruined, sum_scan_metric
from tests.test_binary_loads import make_upload

SESSION_IDS = [f"S{n}" for n in range(24)]
STORED_TABLES = {
    "subjects": [{"subject_id": "P"}],
    "sessions": [
        {"session_id": session_id, "subject_id": "P"} for session_id in SESSION_IDS
    ],
    "neurons": [
        {
            "neuron_id": 2 * n + unit,
            "session_id": session_id,
            "unit_index": unit,
            "brain_region": region,
        }
        for n, session_id in enumerate(SESSION_IDS)
        for unit, region in enumerate(["Hip", "Amy"])
    ],
    "trials": [
        {"trial_id": n, "session_id": session_id}
        for n, session_id in enumerate(SESSION_IDS)
    ],
}


def shard_folder(warehouse: Warehouse, key: str) -> str:
    [shard] = warehouse.snapshot().shards_of(
        make_df(warehouse.spark, "key", [(key,)]), "key"
    )
    return f"_shard={shard}"


def test_loading_one_new_file_reads_only_its_raw_table_shard(spark, tmp_path):
    # The first load rejects all other files, so they are still unloaded when the second one runs.
    invalid_uploads = (
        make_upload(f"{name}.nwb", name, **{"units/electrodes": [5, 5]})
        for name in SESSION_IDS[1:]
    )
    folder = write_data_dir(tmp_path, *invalid_uploads)
    ingest.decode_nwb_files(spark, folder, folder)
    ingest.incremental_ingest(spark, folder, folder)
    ingest.decode_nwb_files(
        spark, append_tables(folder, **make_upload("S0.nwb", "S0")), folder
    )
    target_shard = shard_folder(Warehouse(spark, folder), "S0.nwb")
    raw_files = data_files(folder, "raw_*/w*")
    other_shard_files = {file for file in raw_files if file.parent.name != target_shard}
    assert 4 <= len(raw_files - other_shard_files) < len(other_shard_files)
    with ruined(other_shard_files):
        loaded = ingest.incremental_ingest(spark, folder, folder).filter(
            "n_neurons > 0"
        )
    assert_rows(loaded.select("session_id", "n_neurons", "n_trials"), [("S0", 2, 1)])
    assert Warehouse(spark, folder).read(loading.QUARANTINE).count() == 23


@pytest.mark.parametrize(
    ("job", "rewritten"),
    [
        (graph.replace_session_graph, {"Neuron", "HAS_NEURON", "LOCATED_IN"}),
        (graph.merge_vertices, {"Neuron"}),
        (graph.merge_edges, set()),
        (
            graph.detach_delete_sessions,
            {"Session", "Neuron", "HAS_SESSION", "HAS_NEURON", "LOCATED_IN"},
        ),
    ],
)
def test_single_session_update_reads_and_rewrites_only_its_shard(
    spark, tmp_path, job, rewritten
):
    folder = write_data_dir(
        tmp_path,
        STORED_TABLES,
        recording("v2.nwb", "S3", [("Amy", [])], subject_id="P"),
    )
    warehouse = Warehouse(spark, folder)

    def get_partition_dirs() -> set[Path]:
        return {
            Path(p)
            for name in ("vertices", "edges")
            for p in warehouse.begin().paths(name)
        }

    graph.load_graph(spark, folder, folder)
    target_shard = shard_folder(warehouse, "S3")
    dirs_before = get_partition_dirs()
    shared_partitions = {"label=Subject", "label=BrainRegion"}
    with ruined(
        f
        for f in data_files(folder, "*/write=*")
        if not {target_shard, *shared_partitions} & set(f.parts)
    ):
        job(spark, folder, folder)
    removed = {
        (path.parent.name.partition("=")[2], path.name)
        for path in dirs_before - get_partition_dirs()
    }
    assert removed == {(kind, target_shard) for kind in rewritten}
    assert {path.name for path in get_partition_dirs() - dirs_before} == {target_shard}
    assert (
        set(map(Path, warehouse.snapshot().unused_paths()))
        == dirs_before - get_partition_dirs()
    )

    job(spark, folder, folder)
    assert warehouse.latest_version() == 2


def test_stored_region_report_scans_only_located_in_edges(spark, tmp_path):
    folder = write_data_dir(tmp_path, STORED_TABLES)
    graph.load_graph(spark, folder, folder)
    report = reports.brain_regions(spark, folder, stored=True)
    assert sum_scan_metric(report, "numFiles") == len(
        data_files(folder, "edges/*/type=LOCATED_IN")
    )
    assert_rows(report, [("Amy", 24), ("Hip", 24)])


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory) -> tuple[str, str]:
    """Create, load and compact a warehouse; return its path and that of an unbucketed Parquet copy."""
    folder = write_data_dir(
        tmp_path_factory.mktemp("buckets") / "it's here", STORED_TABLES
    )
    ingest.create_tables(spark, folder, folder)
    new_recording = recording(
        "new.nwb", "New", [("Hip", []), ("Ctx", [])], 2, subject_id="P"
    )
    ingest.incremental_ingest(
        spark, append_tables(folder, **new_recording), folder, strict=True
    )
    txn = Warehouse(spark, folder).begin()
    compaction.compact_small_files(txn, "neurons", 2**27)
    unbucketed_dir = tmp_path_factory.mktemp("plain")
    for name, df in loading.read_stored_tables(txn.commit())._asdict().items():
        df.write.parquet(f"{unbucketed_dir}/{name}.parquet")
    return folder, str(unbucketed_dir)


def find_shuffles(df, capsys) -> list[str]:
    df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    return [
        node
        for node in plan_nodes
        if ") Exchange" in node and "hashpartitioning" in node
    ]


@pytest.mark.parametrize(
    "name", ["session_summary", "neuron_clusters", "multi_region_sessions"]
)
def test_bucketed_session_neuron_join_avoids_shuffle(
    spark, bucketed, like_a_cluster, capsys, name
):
    report, unbucketed_report = (
        getattr(reports, name)(spark, folder) for folder in bucketed
    )
    assert "hashpartitioning(session_id" not in "".join(find_shuffles(report, capsys))
    assert "hashpartitioning(session_id" in "".join(
        find_shuffles(unbucketed_report, capsys)
    )
    assert_rows(report, unbucketed_report, ordered=True)


def test_full_hierarchy_report_does_not_shuffle_neurons(
    spark, bucketed, like_a_cluster, capsys
):
    report, unbucketed_report = (
        reports.experiment_flow_all(spark, folder) for folder in bucketed
    )
    assert not re.search("db_id|neuron_id", "".join(find_shuffles(report, capsys)))
    assert_rows(report, unbucketed_report)


def test_table_with_skewed_bucket_is_shuffled_so_spark_can_split_it(
    spark, bucketed, like_a_cluster, capsys, monkeypatch
):
    monkeypatch.setattr(storage, "_HOT_BUCKET_BYTES", 0)
    monkeypatch.setattr(storage, "_HOT_BUCKET_FACTOR", 1)
    report, unbucketed_report = (
        reports.neuron_clusters(spark, folder) for folder in bucketed
    )
    assert "db_id" in "".join(find_shuffles(report, capsys))
    assert_rows(report, unbucketed_report)


def test_session_lookup_skips_row_groups_using_bloom_filters(spark, tmp_path):
    # Assign session IDs round-robin so every row group's min/max range covers the lookup IDs.
    round_robin_df = spark.range(0, 4000, numPartitions=20).selectExpr(
        "id AS neuron_id",
        "string(10000 + id % 200 * 20 + id div 200) AS session_id",
        "0 AS unit_index",
    )
    neurons = empty_dataframe(spark, SCHEMAS["neurons"]).unionByName(
        round_robin_df, allowMissingColumns=True
    )
    lookup_ids = [*(str(11000 + 20 * n) for n in range(15)), "12001", "12500.5"]
    folder = write_data_dir(
        tmp_path, *(recording(f"{name}.nwb", name) for name in lookup_ids)
    )
    snapshot = Warehouse(spark, folder).publish(neurons=neurons, unfiltered=neurons)

    column_chunks = f"parquet_metadata('{snapshot.paths('neurons')[0]}/*.parquet')"
    bloom_filter_query = (
        f"SELECT path_in_schema FROM {column_chunks} WHERE bloom_filter_length < 10000"
    )
    assert duckdb.sql(bloom_filter_query).fetchall() == [("session_id",)] * 20

    files = ingest_steps.session_metadata(spark, folder)
    for name, n_read in (("neurons", 400), ("unfiltered", 4000)):
        assert (
            sum_scan_metric(
                admission.get_session_neurons(files, snapshot.read(name)),
                "numOutputRows",
            )
            == n_read
        )
    assert (
        sum_scan_metric(
            ingest_steps.existing_neuron_ids(spark, folder), "numOutputRows"
        )
        == 400
    )
    unloaded = admission.skip_loaded_sessions(
        files, read_table(spark, folder, "neurons")
    )
    assert_rows(unloaded.select("session_id"), [("12500.5",)])
