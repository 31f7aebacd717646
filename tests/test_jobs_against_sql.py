"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from spikeyard.catalog import JOBS
from tests.comparing import assert_matches_sql

JOBS_WITH_SORTED_OUTPUT = {
    "session_summary",
    "region_firing_summary",
    "region_ranked_neurons",
    "region_spike_distribution",
    "region_session_zscores",
    "graph_summary",
    "brain_regions",
    "experiment_flow",
    "neuron_clusters",
    "multi_region_sessions",
    "existing_neuron_ids",
}
# Jobs that iterate, branch on a count or must produce a report even for empty input.
SENSITIVE_TO_EMPTY_INPUT = [
    "create_tables",
    "incremental_ingest",
    "append_trials",
    "check_integrity",
    "cohort_rollup",
    "graph_components",
    "graph_shortest_paths",
    "related_stimuli_rank",
    "search_stimuli",
]


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if not importlib.util.find_spec(module):
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(
        result,
        get_reference_sql(name),
        data_dir,
        ordered=name in JOBS_WITH_SORTED_OUTPUT,
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    spark, configure, odd_dir, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
