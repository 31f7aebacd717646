"""End-to-end jobs that create the tables and load recordings into them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators import admission, assets, graph_reports, integrity, validation
from spikeyard.operators.keyed import build_key_filter, lookup
from spikeyard.operators.reports import (
    region_totals,
    with_content_counts,
    with_row_counts,
)
from spikeyard.plans import retries
from spikeyard.plans.graph_store import read_graph
from spikeyard.plans.inventory import RawInventory
from spikeyard.plans.loading import (
    OPENED_VERSIONS,
    Load,
    bootstrap_tables,
    commit_tables,
    create_empty_tables,
    find_pending,
    find_ungraphed,
    find_unopened_versions,
    rebuild_graph,
    read_stored_tables,
)
from spikeyard.plans.reports import build_standard_reports, build_graph_reports
from spikeyard.runtime import run_concurrently, materialize, materialize_with_count
from spikeyard.sources import archive, recordings
from spikeyard.sources.tables import (
    RAW_TABLE_NAMES,
    STORED_TABLE_NAMES,
    existing_paths,
    read_raw,
    read_stored,
    read_table,
)
from spikeyard.sources.uploads import decode_uploads
from spikeyard.sources.warehouse import Change, Warehouse

# Table of decoding results for the latest version of each file.
DECODED_FILES = "decoded_files"


def create_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Recreate the four tables as typed copies of those in `data_dir`, bucketed by session.

    With `strict`, key constraint violations fail the job. Returns a column profile of the written
    tables to expose any data loss. The tables are also registered as views for `spark.sql`.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    create_empty_tables(change)
    change.write(append=read_stored(spark, data_dir)._asdict())
    snapshot = commit_tables(change, strict)
    snapshot.register_views()
    return integrity.profile_columns(read_stored_tables(snapshot)._asdict())


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Bring the tables and the graph up to date with the archive listing.

    This is the routine load. It commits atomically, so it is safe to rerun after a failure. Invalid
    files are quarantined and retried once more of their rows have landed. With `strict`, invalid
    files and key constraint violations fail the job instead. Returns all sessions with their row
    counts.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, *STORED_TABLE_NAMES)
    _load_listed_files(change, data_dir, strict=strict)
    _, sessions, neurons, trials = read_stored_tables(commit_tables(change, strict))
    return with_row_counts(sessions, neurons, trials)


def ingest_nwb_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest new binary NWB recordings from the archive into the tables and the graph.

    A file is opened only if its path is not yet loaded and this version has not been opened before.
    Missing, corrupt or invalid files are quarantined in full. Every other file replaces its
    session's subgraph, even if the table load skips it. The commit is atomic and is rejected on any
    key constraint violation. Returns all sessions with their neurons, trials, spikes and regions.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, *STORED_TABLE_NAMES)
    pending = find_unopened_versions(_read_listing(spark, data_dir), change)

    tasks = [
        partial(archive.decode_files, pending, existing_paths(spark, data_dir, "blobs"))
    ]
    if "vertices" not in change:
        tasks.append(partial(rebuild_graph, change))
    files, *_ = run_concurrently(spark, tasks)
    load = Load(
        change,
        pending,
        recordings.flatten(files),
        broken=recordings.broken_files(files),
    )
    load.write(refresh_graph=True)

    opened_versions = pending.join(files.filter("fetched"), "asset_path", "left_semi")
    if not opened_versions.isEmpty():
        change.append(OPENED_VERSIONS, opened_versions)
    _, sessions, neurons, trials = read_stored_tables(
        commit_tables(change, enforce_keys=True)
    )
    return with_content_counts(sessions, neurons, trials)


def refresh_graph_and_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new files, apply corrected files to the graph, and write the graph reports.

    Stored rows are immutable, so only the graph reflects a redelivered session's new subject, date
    and regions. It does so even if an earlier load skipped the file. The five reports are written
    in the same commit. Returns the graph's sessions with their subject, neuron count and regions.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, *STORED_TABLE_NAMES)
    if not change.recall("graph"):
        rebuild_graph(change)
    _load_listed_files(change, data_dir, refresh_graph=True)
    if not change.recall("graph_reported"):
        reports = build_graph_reports(read_graph(change))
        change.write(replace=reports)
        change.note("graph_reported", True, ["vertices", "edges", *reports])
    return graph_reports.session_overview(read_graph(change.commit()))


def append_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all new decoded files, including unlisted ones, and return each file's load outcome.

    Use this for deliveries that bypass the archive.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, *STORED_TABLE_NAMES)
    pending = find_pending(
        validation.get_decoded_paths(read_raw(spark, data_dir)), change
    )
    load = Load.from_raw_tables(change, pending, data_dir)
    load.write()
    change.commit()
    return admission.load_outcomes(load.files)


def ingest_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run a load and report each listed recording's status and how many rows it would add.

    Files are checked against the warehouse's sessions and neurons, or those in `data_dir` before
    the first load. The data tables are not modified. The report is written to `ingest_report` and
    its totals to `ingest_totals`.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    sessions, neurons = (
        change.read(name) if name in change else read_table(spark, data_dir, name)
        for name in ("sessions", "neurons")
    )
    listing = _read_listing(spark, data_dir).select("asset_path")
    flagged_listing = materialize(assets.mark_pending(listing, sessions))
    pending = flagged_listing.filter("pending").select("asset_path")
    raw = read_raw(spark, data_dir, pending)
    statuses = admission.assign_load_status(
        materialize(validation.inspect_files(pending, raw)), neurons
    )
    outcomes = admission.load_report(flagged_listing.filter("NOT pending"), statuses)
    report = change.replace("ingest_report", outcomes)
    change.replace("ingest_totals", admission.report_totals(report))
    change.commit()
    return report


def rebuild_and_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the whole archive into empty tables and write the graph and the standard reports.

    Readers see the previous snapshot until the new tables and reports are committed. Returns totals
    per brain region as a sanity check.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    create_empty_tables(change)
    _load_listed_files(change, data_dir)
    change.write(replace=build_standard_reports(change))
    return region_totals(change.commit().read("neurons"))


def scan_recordings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded JSON documents into the four raw tables.

    Raw rows from other files are preserved. Malformed documents are recorded in `broken_files`
    without failing the job. Returns each file's status, header and record counts.
    """
    files = materialize(decode_uploads(read_table(spark, data_dir, "uploads")))
    change = Warehouse(spark, warehouse_dir).begin()
    _merge_decoded(change, files)
    change.replace("broken_files", recordings.broken_files(files))
    change.commit()
    return recordings.summarize_files(files).withColumnRenamed(
        "asset_path", "upload_path"
    )


def decode_nwb_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_manifest: bool = False,
) -> DataFrame:
    """Decode the latest version of each listed NWB file into the four raw tables.

    Files are read from the archive's `blobs` table, or directly by URL if it does not exist.
    Previously opened versions are skipped. With `from_manifest`, only the files that
    `discover_assets` marked as pending are considered. A file that cannot be opened or lacks a
    required dataset is recorded in `broken_files` with the error. Returns each file's status,
    header and record counts, including files decoded by earlier runs.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    listing = (
        change.read("manifest") if from_manifest else _read_listing(spark, data_dir)
    )
    unopened = listing = materialize(listing.select(*assets.VERSION_COLUMNS))
    if is_rerun := DECODED_FILES in change:
        existing = change.read(DECODED_FILES)
        unopened = materialize(
            lookup(
                listing, existing.filter("fetched"), assets.VERSION_COLUMNS, "left_anti"
            )
        )
    blob_paths = existing_paths(spark, data_dir, "blobs")
    files = archive.decode_files(unopened, blob_paths, archive.read_recordings)

    results = unopened.join(
        recordings.summarize_files(files, "error", "fetched"), "asset_path"
    )
    updates = (
        lookup(results, existing, results.columns, "left_anti") if is_rerun else results
    )
    updates, n_updates = materialize_with_count(updates)
    if n_updates or not is_rerun:
        _merge_decoded(change, files)
        change.upsert(DECODED_FILES, updates, ["asset_path"])
        outcomes = change.read(DECODED_FILES).select("asset_path", "status", "error")
        change.replace("broken_files", recordings.broken_files(outcomes))
    summaries = (
        change.commit().read(DECODED_FILES).join(listing, "asset_path", "left_semi")
    )
    return summaries.drop(*assets.VERSION_COLUMNS[1:], "error", "fetched")


def ingest_uploads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded JSON documents into the tables and the graph.

    A new warehouse starts with empty tables. Previously loaded uploads are not parsed again.
    Malformed and invalid files are quarantined. Returns all neurons, without their spike trains.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, change.warehouse.root, *STORED_TABLE_NAMES)
    uploads = read_table(spark, data_dir, "uploads")
    pending = find_pending(
        uploads.selectExpr("upload_path AS asset_path").distinct(), change
    )
    filter_pending = build_key_filter(
        pending.selectExpr("asset_path AS upload_path"), "upload_path"
    )
    files = materialize(decode_uploads(filter_pending(uploads)))
    Load(
        change,
        pending,
        recordings.flatten(files),
        broken=recordings.broken_files(files),
    ).write()
    neurons = change.commit().read("neurons")
    return neurons.select(
        "neuron_id",
        "session_id",
        "unit_index",
        "brain_region",
        "n_spikes",
        "mean_firing_rate",
    )


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.listed_recordings(read_table(spark, data_dir, "assets"))


def _load_listed_files(
    change: Change, data_dir: str, strict: bool = False, refresh_graph: bool = False
) -> None:
    """Stage a load from the raw tables for listed files that are new or have new rows."""
    listing = _read_listing(change.spark, data_dir)
    find_files = partial(
        find_ungraphed if refresh_graph else find_pending, listing, change
    )
    inventory, pending = run_concurrently(
        change.spark, [partial(RawInventory, change, data_dir), find_files]
    )
    pending = pending if strict else retries.exclude_stalled_files(pending, change)
    load = Load.from_scans(change, pending, inventory.rows_of(pending))
    if strict:
        validation.raise_on_validation_errors(load.faults)
    mark_stalled = partial(retries.stall, change, load.faults)
    run_concurrently(change.spark, [partial(load.write, refresh_graph), mark_stalled])


def _merge_decoded(change: Change, files: DataFrame) -> None:
    """Stage decoded files in the raw tables, replacing existing rows with the same asset path."""
    raw = recordings.flatten(files)
    paths = files.filter(files.status == recordings.OK).select("asset_path")
    shards = change.shards_of(paths, "asset_path")
    bootstrap_tables(change, change.warehouse.root, *RAW_TABLE_NAMES)

    def replace_rows(name: str, df: DataFrame) -> None:
        change.delete(name, paths, shards)
        change.append(name, df)

    if shards:
        run_concurrently(
            change.spark,
            [partial(replace_rows, *table) for table in raw.named("raw").items()],
        )
