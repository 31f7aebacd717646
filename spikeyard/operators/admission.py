"""Select the files to load and compare redelivered files with stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, size, struct, when

from spikeyard.operators.keyed import count_by, build_key_filter, lookup, union_by_name
from spikeyard.operators.normalize import PATH_ORDER

ALREADY_LOADED = "already_loaded"
REJECTED = "rejected"
SKIPPED = "skipped"
LOADED = "loaded"


def get_session_neurons(files: DataFrame, neurons: DataFrame) -> DataFrame:
    """Return the neurons of the files' sessions. Bloom filters prune unrelated row groups."""
    return build_key_filter(files, "session_id")(neurons)


def sessions_with_neurons(neurons: DataFrame) -> DataFrame:
    """Return the IDs of loaded sessions, defined as those with at least one stored neuron."""
    return neurons.select("session_id").dropna().distinct()


def skip_loaded_sessions(files: DataFrame, neurons: DataFrame) -> DataFrame:
    """Return the files whose session has no stored neurons."""
    loaded = sessions_with_neurons(get_session_neurons(files, neurons))
    return lookup(files, loaded, ["session_id"], "left_anti")


def assign_load_status(
    inspected: DataFrame, neurons: DataFrame, order_by: Sequence[str] = PATH_ORDER
) -> DataFrame:
    """Add the `status` each inspected file would get if the files were loaded sequentially.

    A session accepts valid files until it has neurons, so its first valid file with a unit is the
    cutoff. Valid files up to and including it are loaded and later ones skipped; no loop is needed.
    """
    sort_key = struct(*order_by)
    cutoff_candidates = union_by_name(
        [
            inspected.filter("size(faults) = 0 AND n_units > 0").select(
                "session_id", sort_key.alias("closed_at")
            ),
            get_session_neurons(inspected, neurons).selectExpr(
                "session_id", "true AS closed_before"
            ),
        ]
    )
    cutoffs = cutoff_candidates.groupBy("session_id").agg(
        F.min("closed_at").alias("closed_at"),
        F.max("closed_before").alias("closed_before"),
    )
    status = (
        when(size("faults") > 0, REJECTED)
        .when(col("closed_before") | (sort_key > col("closed_at")), SKIPPED)
        .otherwise(LOADED)
    )
    joined = lookup(inspected, cutoffs, ["session_id"], "left")
    return joined.select(*inspected.columns, status.alias("status"))


def load_outcomes(file_statuses: DataFrame) -> DataFrame:
    """Return each file's status, session ID (null if rejected) and counts of added rows."""
    return file_statuses.selectExpr(
        "asset_path",
        "status",
        f"IF(status = '{REJECTED}', NULL, session_id) AS session_id",
        f"IF(status = '{LOADED}', n_units, 0) AS n_neurons",
        f"IF(status = '{LOADED}', n_trials, 0) AS n_trials",
    )


def load_report(already_loaded: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Union `load_outcomes` with the already loaded files, which needed no inspection."""
    existing = already_loaded.select("asset_path", lit(ALREADY_LOADED).alias("status"))
    return union_by_name([load_outcomes(file_statuses), existing]).fillna(
        0, ["n_neurons", "n_trials"]
    )


def report_totals(report: DataFrame) -> DataFrame:
    """Aggregate the report into one row of counts: files found, files per status and rows added."""
    statuses = (ALREADY_LOADED, REJECTED, SKIPPED, LOADED)
    return report.selectExpr(
        "count(*) AS n_found",
        *(f"count_if(status = '{status}') AS n_{status}" for status in statuses),
        "coalesce(sum(n_neurons), 0) AS n_neurons",
        "coalesce(sum(n_trials), 0) AS n_trials",
    )


def stored_units(neurons: DataFrame, files: DataFrame) -> DataFrame:
    """Return the stored units of the files' sessions, keeping the highest ID among duplicates."""
    return (
        get_session_neurons(files, neurons)
        .filter("unit_index IS NOT NULL")
        .groupBy("session_id", "unit_index")
        .agg(
            F.max("neuron_id").alias("neuron_id"),
            count("*").alias("n_stored"),
            max_by("brain_region", "neuron_id").alias("stored_region"),
        )
    )


def existing_neuron_ids(files: DataFrame, neurons: DataFrame) -> DataFrame:
    """Return the stored neuron ID of each unit in the sessions that a load skips."""
    return (
        stored_units(neurons, files)
        .drop("stored_region")
        .orderBy("session_id", "unit_index")
    )


def redelivery_diff(
    files: DataFrame,
    units_with_regions: DataFrame,
    sessions: DataFrame,
    neurons: DataFrame,
) -> DataFrame:
    """Compare each redelivered file with its stored session.

    Missing units are computed as the stored count minus the matched count, which avoids
    replicating the stored units for each of a session's files.
    """
    stored = stored_units(neurons, files)
    stored_counts = count_by(stored, ["session_id"], "n_kept")
    stored_sessions = sessions.withColumnsRenamed(
        {"subject_id": "stored_subject", "session_date": "stored_date"}
    ).join(stored_counts, "session_id", "left")

    incoming = lookup(
        units_with_regions, files.select("asset_path", "session_id"), ["asset_path"]
    )
    region_changed = "neuron_id IS NOT NULL AND NOT brain_region <=> stored_region"
    changes = (
        lookup(incoming, stored, ["session_id", "unit_index"], "left")
        .groupBy("asset_path")
        .agg(
            expr("count(neuron_id) AS n_matched"),
            expr("count_if(neuron_id IS NULL) AS units_added"),
            expr(f"count_if({region_changed}) AS regions_changed"),
        )
    )
    joined = lookup(
        files.join(changes, "asset_path", "left"), stored_sessions, ["session_id"]
    )
    return joined.fillna(
        0, ["n_kept", "n_matched", "units_added", "regions_changed"]
    ).selectExpr(
        "asset_path",
        "session_id",
        "asset_path <=> nwb_asset_path AS same_path",
        "NOT subject_id <=> stored_subject AS subject_changed",
        "NOT session_date <=> stored_date AS date_changed",
        "units_added",
        "n_kept - n_matched AS units_missing",
        "regions_changed",
    )
