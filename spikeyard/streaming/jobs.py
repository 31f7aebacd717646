"""Streaming job entry points.

Each job streams tables from `data_dir`, covering both landing files and committed loads, and reads
any static tables from `tables_dir`, which defaults to `data_dir`. It resumes from the previous
run's checkpoint in the same warehouse and returns the current result once it has caught up.
If `every_seconds` is set, it polls indefinitely.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spikeyard.operators.graph import HOME_COLUMN
from spikeyard.operators.reports import with_row_counts
from spikeyard.operators.vector_search import (
    MatchCriteria,
    candidates,
    select_valid_vectors,
)
from spikeyard.plans.inventory import RawInventory
from spikeyard.plans.loading import (
    QUARANTINE,
    Load,
    bootstrap_tables,
    find_pending,
    read_stored_tables,
)
from spikeyard.schemas import IMAGE_KEY
from spikeyard.sources.tables import (
    RAW_TABLE_NAMES,
    STORED_TABLE_NAMES,
    read_table,
    read_tables,
)
from spikeyard.sources.warehouse import Change, Warehouse
from spikeyard.streaming import arrivals, graph_sync, summaries
from spikeyard.streaming.sinks import WarehouseStream

ARRIVAL_ORDER = ("first_listed_at", "asset_path")


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    tables_dir: str | None = None,
    every_seconds: float | None = None,
    settle_seconds: float = 0,
) -> DataFrame:
    """Ingest recordings as they appear in the archive listing, and return all sessions.

    The raw tables are streamed too. A quarantined file is retried only when more of its rows
    arrive. If the raw tables arrive separately, set `settle_seconds` to delay each file until it
    has received no new data for that long, which avoids partial loads.
    """
    tables_dir = tables_dir or data_dir

    def load_batch(change: Change, due_df: DataFrame) -> None:
        bootstrap_tables(change, tables_dir, *STORED_TABLE_NAMES)
        quarantine_df = (
            change.read(QUARANTINE) if QUARANTINE in change else due_df.limit(0)
        )
        pending = find_pending(
            arrivals.select_files_to_load(due_df, quarantine_df), change
        )
        raw_scans = RawInventory(change, tables_dir).rows_of(pending)
        Load.from_scans(change, pending, raw_scans, ARRIVAL_ORDER).write()

    stream = WarehouseStream(
        Warehouse(spark, warehouse_dir),
        "ingest",
        ["assets", *RAW_TABLE_NAMES],
        load_batch,
        partial(arrivals.due_files, settle_seconds=settle_seconds),
        elsewhere=dict.fromkeys(RAW_TABLE_NAMES, tables_dir),
    )
    _, sessions, neurons, trials = read_stored_tables(
        stream.run(data_dir, every_seconds)
    )
    return with_row_counts(sessions.drop("session_date"), neurons, trials)


def stream_asset_arrivals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    every_seconds: float | None = None,
) -> DataFrame:
    """Count daily uploads, counting each file version once despite late or duplicate listings."""
    table = "daily_arrivals"

    def upsert_batch(change: Change, updates_df: DataFrame) -> None:
        # Versions are range-partitioned by day, so the filter skips files for unaffected days.
        # Collecting is safe because there is at most one row per calendar day.
        change.upsert(
            "asset_versions", updates_df.orderBy("upload_day"), summaries.VERSION_KEY
        )
        days = [
            row.upload_day
            for row in updates_df.select("upload_day").distinct().collect()
        ]
        affected_df = change.read("asset_versions").filter(col("upload_day").isin(days))
        change.upsert(table, summaries.daily_arrivals(affected_df), ["upload_day"])

    warehouse = Warehouse(spark, warehouse_dir)
    transform = summaries.asset_versions
    stream = WarehouseStream(
        warehouse, table, ["assets"], upsert_batch, transform, "update"
    )
    return stream.run(data_dir, every_seconds).read(table)


def stream_unit_regions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    every_seconds: float | None = None,
) -> DataFrame:
    """Join decoded units to their first electrodes as both arrive, in any order."""
    table = "matched_units"

    def append_batch(change: Change, matched_df: DataFrame) -> None:
        change.append(table, matched_df)

    warehouse = Warehouse(spark, warehouse_dir)
    inputs = ["raw_units", "raw_electrodes"]
    stream = WarehouseStream(
        warehouse, table, inputs, append_batch, summaries.matched_units
    )
    return stream.run(data_dir, every_seconds).read(table)


def stream_region_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    every_seconds: float | None = None,
) -> DataFrame:
    """Update each region's firing-rate summary and fastest-firing neuron as neurons arrive."""
    table = "live_region_summary"

    def upsert_batch(change: Change, updates_df: DataFrame) -> None:
        change.upsert(table, updates_df, ["brain_region"])

    warehouse = Warehouse(spark, warehouse_dir)
    transform = summaries.region_summary
    stream = WarehouseStream(
        warehouse, table, ["neurons"], upsert_batch, transform, "update"
    )
    return stream.run(data_dir, every_seconds).read(table)


def stream_session_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    tables_dir: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Incrementally update each session's neuron and trial counts from the two input streams."""
    table = "live_session_summary"

    def upsert_batch(change: Change, updates_df: DataFrame) -> None:
        sessions, subjects = read_tables(
            spark, tables_dir or data_dir, "sessions", "subjects"
        )
        enriched_df = (
            updates_df.join(sessions, "session_id", "left")
            .join(subjects, "subject_id", "left")
            .select("session_id", "subject_id", "institution", "n_neurons", "n_trials")
        )
        change.upsert(table, enriched_df, ["session_id"])

    warehouse = Warehouse(spark, warehouse_dir)
    transform = summaries.session_counts
    stream = WarehouseStream(
        warehouse, table, ["neurons", "trials"], upsert_batch, transform, "update"
    )
    return stream.run(data_dir, every_seconds).read(table)


def stream_graph_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    tables_dir: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Sync the graph with streams of new sessions and neurons, and return its edges."""

    def sync_batch(change: Change, batch_df: DataFrame) -> None:
        graph_sync.merge_batch(
            change, batch_df, read_table(spark, tables_dir or data_dir, "subjects")
        )

    warehouse = Warehouse(spark, warehouse_dir)
    inputs = ["sessions", "neurons"]
    stream = WarehouseStream(
        warehouse, "graph", inputs, sync_batch, graph_sync.tagged_rows
    )
    return stream.run(data_dir, every_seconds).read("edges").drop(HOME_COLUMN)


def stream_search_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    tables_dir: str | None = None,
    every_seconds: float | None = None,
    least_similarity: float = 0.85,
) -> DataFrame:
    """Record an alert whenever a new image meets the similarity threshold for a saved search."""
    table = "search_alerts"

    def append_alerts(change: Change, images: DataFrame) -> None:
        matches = candidates(
            select_valid_vectors(
                read_table(spark, tables_dir or data_dir, "searches"), "search_id"
            ),
            select_valid_vectors(images, IMAGE_KEY),
            MatchCriteria(least=least_similarity),
        )
        alerts = matches.toDF("search_id", IMAGE_KEY, "similarity").join(
            images, IMAGE_KEY
        )
        change.append(
            table, alerts.select("search_id", IMAGE_KEY, "label", "similarity")
        )

    def select_search_columns(stimuli: DataFrame) -> DataFrame:
        return stimuli.select(IMAGE_KEY, "label", "embedding")

    stream = WarehouseStream(
        Warehouse(spark, warehouse_dir),
        table,
        ["stimuli"],
        append_alerts,
        select_search_columns,
    )
    return stream.run(data_dir, every_seconds).read(table)
