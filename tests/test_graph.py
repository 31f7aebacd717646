"""Tests for stored graph updates and for iterative algorithms on worst-case topologies."""

import random

import pytest

from spikeyard.operators import traversal
from spikeyard.plans import graph as jobs
from spikeyard.plans.graph_store import read_graph
from spikeyard.sources.warehouse import Warehouse
from tests.building import write_data_dir, make_df, recording, utc
from tests.comparing import assert_rows, rows_of


@pytest.mark.parametrize(
    "job",
    [
        jobs.load_graph,
        jobs.merge_vertices,
        jobs.merge_edges,
        jobs.detach_delete_sessions,
        jobs.replace_session_graph,
    ],
)
def test_update_preserves_graph_integrity_and_is_idempotent(
    spark, odd_dir, tmp_path, job
):
    warehouse = Warehouse(spark, str(tmp_path))
    job(spark, odd_dir, warehouse.root)
    vertices, edges = map(rows_of, read_graph(warehouse.snapshot()))
    vertex_ids = {vertex[0] for vertex in vertices}
    endpoints = {edge[:2] for edge in edges}
    assert (len(vertex_ids), len(endpoints)) == (len(vertices), len(edges))
    assert {endpoint for pair in endpoints for endpoint in pair} <= vertex_ids

    job(spark, odd_dir, warehouse.root)
    assert_rows(warehouse.read("vertices"), vertices)
    assert_rows(warehouse.read("edges"), edges)


def test_redelivered_session_updates_values_and_preserves_ids(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        recording("v2.nwb", "A", [("Ignored", [])]),
        recording(
            "v3.nwb",
            "A",
            [("New", [])],
            subject_id="Q",
            session_start_time=utc(2021, 2, 3),
        ),
        subjects=[{"subject_id": "P"}],
        sessions=[{"session_id": "A", "subject_id": "P", "nwb_asset_path": "v1.nwb"}],
        neurons=[
            {"neuron_id": 7, "session_id": "A", "unit_index": 0, "brain_region": "Old"},
            {"neuron_id": 8, "session_id": "A", "unit_index": 1, "brain_region": "Old"},
        ],
    )
    edges = jobs.replace_session_graph(spark, data_dir, data_dir)
    path = ["Subject:Q", "Session:A", "Neuron:7", "BrainRegion:New"]
    assert_rows(edges.drop("type"), list(zip(path, path[1:])))
    vertices = (
        Warehouse(spark, data_dir).read("vertices").select("id", "date", "brain_region")
    )
    without_props = ["Subject:P", "Subject:Q", "BrainRegion:Old", "BrainRegion:New"]
    with_props = [
        ("Session:A", "2021-02-03 00:00:00+00:00", None),
        ("Neuron:7", None, "New"),
    ]
    assert_rows(
        vertices, with_props + [(vertex_id, None, None) for vertex_id in without_props]
    )


def test_connected_components_of_long_chains_and_hub_across_small_batches(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    shuffled = random.Random(5).sample(range(100, 200), 100)
    components = [list(range(100)), shuffled, list(range(200, 300)), [300]]
    chain_edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges = make_df(
        spark, "src dst", chain_edges + [(250, leaf) for leaf in components[2]]
    )
    actual = traversal.connected_components(spark.range(301), edges, batches_at_once=1)
    assert_rows(
        actual, [(vertex, min(ids), len(ids)) for ids in components for vertex in ids]
    )


def test_shortest_paths_from_source_neuron(spark, tmp_path):
    neurons = [{"neuron_id": neuron_id, "brain_region": "R"} for neuron_id in (1, 2)]
    data_dir = write_data_dir(tmp_path, neurons=[*neurons, {"neuron_id": 3}])
    expected = [
        ("Neuron:2", 0, None),
        ("BrainRegion:R", 1, "Neuron:2"),
        ("Neuron:1", 2, "BrainRegion:R"),
    ]
    assert_rows(jobs.graph_shortest_paths(spark, data_dir, neuron_id=2), expected)
