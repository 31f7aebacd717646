"""Spark session setup, shared scratch storage and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use the JVM's case mappings; loading the ICU tables takes many seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state never expires, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The jobs themselves run on any session."""
    builder = SparkSession.builder.appName("spikeyard").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Only local sessions fall back to a temporary directory, because remote executors could not
    read it and it would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _local_scratch_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="spikeyard-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a shared scratch table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and gives later joins accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "stage")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching a SQL condition in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(observation, expr(f"count_if({condition}) AS n_rows"))
    )
    return df, observation.get["n_rows"]


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores, optionally by `keys`.

    Without an explicit partition count, adaptive query execution would coalesce it based on size.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return rows.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
