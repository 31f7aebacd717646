"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from spikeyard.runtime import CHECKPOINT_DIR_KEY, build_session
from tests.building import write_data_dir
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            # Reduce JIT compilation and file creation, which dominate the runtime of small jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with all tables, large enough to evaluate the trained models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory with nulls, duplicates, non-finite numbers and boundary values."""
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory with empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and auto-broadcast to plan small inputs like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
