"""Test that jobs return the same results as their reference SQL queries."""

import pytest

from spikeyard.llm import jobs, jobs_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.group_near_duplicates,
        jobs.remove_repeated_passages,
        jobs.find_benchmark_leaks,
    ],
)
def test_job_matches_sql_on_sample_corpus(spark, sample_dir, job):
    tables = ("documents", "benchmark")
    view_ddl = "".join(
        f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet';" for name in tables
    )
    query = getattr(jobs_sql, job.__name__.upper())
    assert_matches_sql(job(spark, sample_dir), view_ddl + query, sample_dir)
