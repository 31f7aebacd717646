"""Tests for the command-line interface."""

import pytest

from spikeyard import cli
from spikeyard.plans import reports
from tests.comparing import assert_rows


def test_job_runs_with_options_and_writes_result(spark, odd_dir, tmp_path):
    output = str(tmp_path / "fastest")
    cli.main(["region_ranked_neurons", odd_dir, "--top-n", "2", "--output", output])
    assert_rows(
        spark.read.parquet(output), reports.region_ranked_neurons(spark, odd_dir, 2)
    )


def test_result_is_printed_by_default(spark, odd_dir, capsys):
    cli.main(["scan_tables", odd_dir, "--sql", "SELECT max(subject_id) FROM subjects"])
    assert "p2" in capsys.readouterr().out


def test_streaming_job_requires_warehouse_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_ingest", "landing"])
    assert "--warehouse-dir" in capsys.readouterr().err
