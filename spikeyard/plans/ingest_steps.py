"""Individual load steps as standalone jobs, for inspecting or repairing a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spikeyard.operators import admission, assets, integrity, normalize, validation
from spikeyard.operators.keyed import count_by, union_with_new_flag
from spikeyard.plans.loading import bootstrap_tables, commit_tables
from spikeyard.sources.tables import (
    STORED_TABLE_NAMES,
    read_raw,
    read_stored,
    read_table,
    read_tables,
)
from spikeyard.sources.warehouse import Warehouse

_APPENDED_FILES = "appended_trial_files"


def discover_assets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive listings, keeping the latest version of each recording.

    Recordings that are still `pending` are written to `manifest`, the list of files to decode.
    """
    listings, sessions = read_tables(spark, data_dir, "assets", "sessions")
    recordings = assets.mark_pending(assets.listed_recordings(listings), sessions)
    Warehouse(spark, warehouse_dir).publish(
        manifest=recordings.filter("pending").drop("pending")
    )
    return recordings


def pending_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recordings not referenced by any stored session, without opening the files."""
    listings, sessions = read_tables(spark, data_dir, "assets", "sessions")
    return assets.pending_files(assets.listed_recordings(listings), sessions)


def validate_recordings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the decoded files and return one row per file and error type.

    Raw rows are split into `sound_*` (valid) and `quarantined_*` (invalid) tables, so the invalid
    rows can be reported to the sender. With `strict`, any validation error fails the job instead.
    """
    raw = read_raw(spark, data_dir)
    inspected = validation.inspect_files(validation.get_decoded_paths(raw), raw)
    change = Warehouse(spark, warehouse_dir).begin()
    errors = change.replace("faults", validation.list_validation_errors(inspected))
    if strict:
        validation.raise_on_validation_errors(errors)
    valid, invalid = validation.split_by_validity(raw, errors)
    change.write(replace=valid.named("sound") | invalid.named("quarantined"))
    change.commit()
    return errors


def session_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded file's session and subject metadata, using the stored column names."""
    return normalize.extract_file_headers(read_table(spark, data_dir, "raw_sessions"))


def unit_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incoming unit's brain region from its first listed electrode.

    `resolved` distinguishes a missing electrode from one with a blank location.
    """
    return normalize.unit_regions(
        *read_tables(spark, data_dir, "raw_units", "raw_electrodes")
    )


def spike_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming unit's full spike train, in file order, with its spike count."""
    return normalize.spike_trains(read_table(spark, data_dir, "raw_units"))


def unit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics that a load would store for each incoming unit.

    These are spike count, firing rate and sorting quality. Metrics that cannot be computed are null.
    """
    return normalize.unit_measures(read_table(spark, data_dir, "raw_units"))


def mean_firing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming unit's mean firing rate (Hz) between its first and last spike."""
    return normalize.unit_measures(
        read_table(spark, data_dir, "raw_units"), "mean_firing_rate"
    )


def unit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each incoming unit's sorting quality metrics, without reading its spike train."""
    units = read_table(spark, data_dir, "raw_units")
    return normalize.unit_measures(units, "orig_cluster_id", "isolation_dist", "snr")


def normalize_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the incoming trial columns to match the trials table schema."""
    return normalize.normalize_trials(read_table(spark, data_dir, "raw_trials"))


def skip_loaded_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of the decoded files whose session has no stored neurons yet."""
    raw_sessions, neurons = read_tables(spark, data_dir, "raw_sessions", "neurons")
    return admission.skip_loaded_sessions(
        normalize.extract_identified_headers(raw_sessions), neurons
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to units of unloaded sessions, after the highest stored neuron id."""
    units, electrodes, neurons = read_tables(
        spark, data_dir, "raw_units", "raw_electrodes", "neurons"
    )
    files = skip_loaded_sessions(spark, data_dir)
    max_id = normalize.greatest_id(neurons, "neuron_id")
    units_with_ids = normalize.assign_neuron_ids(files, units, electrodes, max_id)
    return units_with_ids.select(
        "neuron_id", "asset_path", "session_id", "unit_index", "brain_region"
    )


def append_trials(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append only the trials of sessions with no neurons yet, assigning the next available ids.

    Files are not validated here, but each is appended only once. With `strict`, a trial whose
    session is not stored fails the job, and nothing is committed. Returns the appended rows.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, *STORED_TABLE_NAMES)
    files = skip_loaded_sessions(spark, data_dir)
    if _APPENDED_FILES in change:
        files = files.join(change.read(_APPENDED_FILES), "asset_path", "left_anti")
    max_id = normalize.greatest_id(change.read("trials"), "trial_id")
    trials = normalize.build_trial_rows(
        files, read_table(spark, data_dir, "raw_trials"), max_id
    )
    appended = change.append("trials", trials)
    change.append(_APPENDED_FILES, files.select("asset_path"))
    commit_tables(change, strict)
    return appended


def insert_new_subjects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new subjects, using the first file for each one, and return all subjects."""
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, "subjects")
    existing = change.read("subjects")
    files = session_metadata(spark, data_dir)
    inserted = change.append("subjects", normalize.new_subjects(files, existing))
    change.commit()
    return union_with_new_flag(existing, inserted)


def insert_new_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new sessions, using the first file for each one, and return all sessions.

    `n_ignored` counts the files with the session's identifier that did not supply its row. With
    `strict`, a session whose subject is not stored fails the job, and nothing is committed.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    bootstrap_tables(change, data_dir, *STORED_TABLE_NAMES)
    existing = change.read("sessions")
    files = session_metadata(spark, data_dir)
    inserted = change.append("sessions", normalize.find_new_sessions(files, existing))
    commit_tables(change, strict)
    return (
        union_with_new_flag(existing, inserted)
        .join(count_by(files, ["session_id"], "n_files"), "session_id", "left")
        .withColumn("n_ignored", expr("coalesce(n_files, 0) - CAST(is_new AS INT)"))
        .drop("n_files")
    )


def existing_neuron_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the units of redelivered, already loaded sessions to their stored neuron ids.

    These ids are needed to annotate a redelivery, since a load assigns it no new ones.
    """
    neurons = read_table(spark, data_dir, "neurons")
    return admission.existing_neuron_ids(session_metadata(spark, data_dir), neurons)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file for an existing session against the stored data.

    Loads never update rows, so use this diff to detect corrected deliveries.
    """
    return admission.redelivery_diff(
        session_metadata(spark, data_dir),
        unit_regions(spark, data_dir),
        *read_tables(spark, data_dir, "sessions", "neurons"),
    )


def check_integrity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check the primary, foreign and natural key constraints of the stored and incoming tables.

    Parquet enforces none of them. Returns a violation count per rule and writes the violating keys
    to `violations`. With `strict`, a primary or foreign key violation in a stored table then fails
    the job. The jobs that write these tables accept the same option, and check before they commit.
    """
    stored = read_stored(spark, data_dir)
    raw = read_raw(spark, data_dir)
    violations_by_rule = integrity.find_violations(stored, raw)
    violations = integrity.list_violations(violations_by_rule)
    published = (
        Warehouse(spark, warehouse_dir)
        .publish(violations=violations)
        .read("violations")
    )
    if strict:
        is_enforced = published.table_name.isin(*STORED_TABLE_NAMES) & (
            published.rule != integrity.NATURAL_KEY
        )
        integrity.raise_on_violations(published.filter(is_enforced))
    tables = stored._asdict() | raw.named("raw")
    return integrity.count_violations(tables, list(violations_by_rule), published)
