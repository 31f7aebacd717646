"""Tests for physical plan properties that keep jobs efficient on large tables."""

import pytest

from spikeyard.catalog import JOBS, discover_jobs
from spikeyard.operators import graph, graph_reports, normalize
from spikeyard.plans import behavior, reports
from spikeyard.runtime import materialize
from spikeyard.sources.tables import read_tables


@pytest.fixture
def plan_of(spark, odd_dir, like_a_cluster, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_tree(plan: str) -> str:
    return plan.split("\n\n")[0]


@pytest.mark.parametrize("name", [*discover_jobs(reports), *discover_jobs(behavior)])
def test_reports_avoid_slow_operators_and_prune_unused_spike_times(plan_of, name):
    plan = plan_of(name)
    assert ("spike_times" in plan) == (name == "region_spike_distribution")
    for slow_operator in ("Python", "Arrow", "Cartesian", "NestedLoop"):
        assert slow_operator not in plan


def test_top_neurons_apply_partial_limit_before_shuffle(plan_of):
    assert "5, Partial" in plan_of("region_ranked_neurons")


def test_previews_avoid_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("experiment_flow")


def test_interval_statistics_sort_each_array_once_even_if_filtered(
    spark, odd_dir, capsys
):
    JOBS["interspike_intervals"](spark, odd_dir).filter("cv > 1").explain("formatted")
    assert capsys.readouterr().out.count("sort_array") == 2


@pytest.mark.parametrize("name", ["stimulus_spike_counts", "responsive_neurons"])
def test_spike_window_search_uses_single_arrow_udf_pass(plan_of, name):
    assert extract_plan_tree(plan_of(name)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["unit_measures", "region_spike_distribution"])
def test_spike_trains_are_aggregated_before_any_shuffle(plan_of, name):
    exchanges = [
        node for node in plan_of(name).split("\n\n")[1:] if ") Exchange" in node
    ]
    assert exchanges and not any("spike_times" in node for node in exchanges)


def test_neuron_level_tables_are_not_broadcast(spark, odd_dir, capsys):
    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    derived_graph = graph.build_graph(
        *read_tables(spark, odd_dir, "subjects", "sessions", "neurons")
    )
    stored_graph = graph.Graph(*map(materialize, derived_graph))
    unit_regions = normalize.unit_regions(
        *read_tables(spark, odd_dir, "raw_units", "raw_electrodes")
    )
    pruned_graph = graph.detach_delete(
        stored_graph, stored_graph.labelled(graph.NEURON).select("id")
    )
    for df in (
        unit_regions,
        graph_reports.get_graph_paths(stored_graph).located_neurons,
        *pruned_graph,
    ):
        assert "Broadcast" not in get_plan(df)
    assert "SortMergeJoin [id#" in get_plan(
        graph_reports.session_overview(stored_graph)
    )
