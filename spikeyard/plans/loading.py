"""Load decoded files into a warehouse. Shared by the batch, upload and streaming jobs."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from spikeyard.operators import (
    admission,
    assets,
    graph,
    graph_deliveries,
    integrity,
    normalize,
    validation,
)
from spikeyard.operators.keyed import lookup, union_by_name
from spikeyard.plans.graph_store import replace_sessions, store_graph, read_graph
from spikeyard.plans.retries import STALLED_FILES
from spikeyard.runtime import run_concurrently, materialize
from spikeyard.schemas import SCHEMAS
from spikeyard.sources.tables import (
    STORED_TABLE_NAMES,
    RawTables,
    StoredTables,
    read_raw,
    table_path,
)
from spikeyard.sources.warehouse import Change, Snapshot, Warehouse

# Logs of the files loaded or skipped for the tables, and of those applied to the current graph.
LOAD_LOG = "load_log"
GRAPH_LOG = "graph_log"
# The binary file versions that a load has opened, regardless of the outcome.
OPENED_VERSIONS = "opened_versions"
QUARANTINE = "quarantine"

_ACCEPTED_CONDITION = f"status != '{admission.REJECTED}'"
_LOADED_CONDITION = f"status = '{admission.LOADED}'"
_ID_COLUMNS = {"neurons": "neuron_id", "trials": "trial_id"}
# Metadata on these tables records the graph's state: `_DERIVED` from the source tables, or derived
# and then `_REFRESHED` from redelivered files. Changing any of the tables invalidates that state.
_GRAPH_AND_SOURCE_TABLES = ("subjects", "sessions", "neurons", *graph.Graph._fields)
_DERIVED, _REFRESHED = "derived", "refreshed"


def create_empty_tables(change: Change) -> None:
    """Recreate the four stored tables empty and drop the tables derived from their old contents.

    Sessions, neurons and trials share the same bucketing by session, which later loads preserve.
    """
    change.drop(LOAD_LOG, GRAPH_LOG, OPENED_VERSIONS, STALLED_FILES, QUARANTINE)
    change.drop(*graph.Graph._fields)
    for name in STORED_TABLE_NAMES:
        change.create(name, SCHEMAS[name], bucketed="session_id" in SCHEMAS[name].names)


def bootstrap_tables(change: Change, data_dir: str, *names: str) -> None:
    """Initialize missing warehouse tables from the data directory, without copying any data.

    Before the first load the data directory has no such tables either, so they start empty.
    """
    source = Warehouse(change.spark, data_dir).snapshot()
    for name in names:
        if name not in change:
            paths = (
                source.paths(name) if name in source else [table_path(data_dir, name)]
            )
            change.adopt(name, paths, SCHEMAS[name], source.released(name))


def read_stored_tables(snapshot: Snapshot) -> StoredTables:
    """Read the subjects, sessions, neurons and trials tables from a warehouse snapshot."""
    return StoredTables(*map(snapshot.read, STORED_TABLE_NAMES))


def commit_tables(change: Change, enforce_keys: bool) -> Snapshot:
    """Commit a change to the stored tables; with `enforce_keys`, validate its rows' keys first.

    A violation raises `integrity.KeyViolationError`, and none of the change is visible to readers.
    """
    if enforce_keys:
        appended_tables = [
            name
            for name in STORED_TABLE_NAMES
            if change.appended_since(name, change.version)
        ]
        tables = read_stored_tables(change)
        integrity.validate_keys(
            tables, {name: change.staged(name) for name in appended_tables}
        )
    return change.commit()


def derive_graph(snapshot: Snapshot) -> graph.Graph:
    """Build the graph from a snapshot's subjects, sessions and neurons tables."""
    return graph.build_graph(*map(snapshot.read, ("subjects", "sessions", "neurons")))


def rebuild_graph(change: Change) -> None:
    """Rebuild the stored graph from the tables, and record its state for later loads."""
    store_graph(change, derive_graph(change))
    _record_graph_state(change, _DERIVED)


def _record_graph_state(change: Change, state: str) -> None:
    if state == _DERIVED:
        change.drop(GRAPH_LOG)
    change.note("graph", state, _GRAPH_AND_SOURCE_TABLES)


def _exclude_processed_files(
    listing: DataFrame, snapshot: Snapshot, log_table: str, log_filter: str = "true"
) -> DataFrame:
    """Exclude files referenced by a stored session or by a log entry matching `log_filter`."""
    processed = snapshot.read("sessions").select("nwb_asset_path")
    if log_table in snapshot:
        processed = processed.union(
            snapshot.read(log_table).filter(log_filter).select("asset_path")
        )
    return assets.pending_files(listing, processed)


def find_pending(listing: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the listed files that appear in neither the sessions table nor the load log."""
    return materialize(_exclude_processed_files(listing, snapshot, LOAD_LOG))


def find_unopened_versions(listing: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the listed file versions that no load has opened, excluding already loaded files."""
    unloaded = _exclude_processed_files(
        listing.select(*assets.VERSION_COLUMNS), snapshot, LOAD_LOG, _LOADED_CONDITION
    )
    if OPENED_VERSIONS in snapshot:
        unloaded = lookup(
            unloaded,
            snapshot.read(OPENED_VERSIONS),
            assets.VERSION_COLUMNS,
            "left_anti",
        )
    return materialize(unloaded)


def find_ungraphed(listing: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return listed files not yet applied to the graph; `is_logged` flags those in the load log."""
    pending = _exclude_processed_files(listing, snapshot, GRAPH_LOG)
    if LOAD_LOG in snapshot:
        logged = (
            snapshot.read(LOAD_LOG)
            .selectExpr("asset_path", "true AS is_logged")
            .distinct()
        )
        pending = pending.join(logged, "asset_path", "left").fillna(
            {"is_logged": False}
        )
    return materialize(pending)


class Load:
    """A load staged in a change. The constructor assigns each file's status but writes no tables.

    `pending` has one row per `asset_path` and includes the `order` columns, which set precedence
    between conflicting files. Files flagged with the optional `is_logged` go to the graph only.
    `raw` holds the rows of the pending files only. `broken` lists the files that could not be
    decoded, each with a `status`.

    Loaded and skipped files go to the load log. The log is needed because a file that populates an
    existing session does not have its path recorded in `sessions`. Rejected files are quarantined
    and can be retried, since their rows may simply be arriving late.
    """

    def __init__(
        self,
        change: Change,
        pending: DataFrame,
        raw: RawTables,
        order: Sequence[str] = normalize.PATH_ORDER,
        broken: DataFrame | None = None,
    ):
        self._change = change
        self._raw = raw
        self._order = order
        self._stored = read_stored_tables(change)
        self._graph_state = change.recall("graph")

        is_logged = (
            "is_logged" if "is_logged" in pending.columns else "false AS is_logged"
        )
        pending = pending.selectExpr(*order, is_logged)
        if broken is not None:
            pending = pending.join(broken, "asset_path", "left_anti")
        last_id_tasks = [partial(self._last_id, name) for name in _ID_COLUMNS]
        _, *last_ids = run_concurrently(
            change.spark, [partial(self._decide, pending), *last_id_tasks]
        )
        self._last_ids = dict(zip(_ID_COLUMNS, last_ids))

        self.faults = validation.list_validation_errors(self.files)
        if broken is not None:
            decode_errors = broken.selectExpr(
                "asset_path", "status AS reason", "1L AS n_rows"
            )
            self.faults = self.faults.unionByName(decode_errors)

    @classmethod
    def from_raw_tables(
        cls,
        change: Change,
        pending: DataFrame,
        data_dir: str,
        order: Sequence[str] = normalize.PATH_ORDER,
    ) -> "Load":
        """Create a load from the raw table shards in `data_dir` that contain the pending files."""
        return cls.from_scans(
            change, pending, read_raw(change.spark, data_dir, pending), order
        )

    @classmethod
    def from_scans(
        cls,
        change: Change,
        pending: DataFrame,
        raw: RawTables,
        order: Sequence[str] = normalize.PATH_ORDER,
    ) -> "Load":
        """Create a load that scans the raw units and trials (nearly all of the data) only once."""
        materialize_tasks = [partial(materialize, df) for df in (raw.units, raw.trials)]
        units, trials = run_concurrently(change.spark, materialize_tasks)
        return cls(change, pending, raw._replace(units=units, trials=trials), order)

    def _decide(self, pending: DataFrame) -> None:
        inspected = materialize(validation.inspect_files(pending, self._raw))
        # Already logged files only update the graph, so they contribute no units and are not loaded.
        candidates = inspected.withColumn("n_units", expr("IF(is_logged, 0, n_units)"))
        status = expr(
            f"IF(is_logged AND {_ACCEPTED_CONDITION}, '{admission.SKIPPED}', status)"
        )
        files_with_status = admission.assign_load_status(
            candidates, self._stored.neurons, self._order
        )
        totals = Observation()
        self.files = materialize(
            files_with_status.withColumn("status", status).observe(
                totals,
                expr(f"count_if({_ACCEPTED_CONDITION}) AS accepted"),
                expr(f"count_if({_ACCEPTED_CONDITION} AND NOT is_logged) AS unlogged"),
                expr(f"count_if({_LOADED_CONDITION}) AS loaded"),
                expr(f"sum(IF({_LOADED_CONDITION}, n_units, 0)) AS neurons"),
                expr(f"sum(IF({_LOADED_CONDITION}, n_trials, 0)) AS trials"),
            )
        )
        self._counts = totals.get

    def _last_id(self, name: str) -> int:
        cached_id = self._change.recall(_ID_COLUMNS[name])
        if cached_id is not None:
            return cached_id
        return normalize.greatest_id(getattr(self._stored, name), _ID_COLUMNS[name])

    def write(self, refresh_graph: bool = False) -> None:
        """Stage writes to the four stored tables, the graph, the logs and the quarantine.

        The graph is synced with the resulting tables. With `refresh_graph`, every accepted file
        replaces its session's subgraph instead, even if the file is skipped for the tables.
        """
        change = self._change
        write_graph = self._refresh_graph if refresh_graph else self._extend_graph

        def write_neurons_and_graph() -> None:
            parent_writes = [
                partial(self.write_table, name) for name in ("subjects", "sessions")
            ]
            new_rows = run_concurrently(
                change.spark, [*parent_writes, lambda: self._numbered_units]
            )
            writes = [
                partial(self.write_table, "neurons"),
                partial(write_graph, new_rows),
            ]
            run_concurrently(change.spark, writes)

        tasks = [partial(write_graph, [])]
        if self._counts["loaded"]:
            tasks = [write_neurons_and_graph, partial(self.write_table, "trials")]
        if self._counts["unlogged"]:
            outcomes = admission.load_outcomes(
                self.files.filter(f"{_ACCEPTED_CONDITION} AND NOT is_logged")
            )
            tasks.append(partial(change.append, LOAD_LOG, outcomes))
        run_concurrently(change.spark, [*tasks, self._write_quarantine])
        if self._graph_state or not refresh_graph:
            _record_graph_state(change, _REFRESHED if refresh_graph else _DERIVED)

    def write_table(self, name: str) -> DataFrame:
        """Stage the new rows for one of the four stored tables and return them."""
        appended = self._change.append(name, self._new_rows(name))
        if name in _ID_COLUMNS:
            last_id = self._last_ids[name] + (self._counts[name] or 0)
            self._change.note(_ID_COLUMNS[name], last_id, [name])
        return appended

    def _new_rows(self, name: str) -> DataFrame:
        raw = self._raw
        stored = self._stored
        order = self._order
        files = self.files.filter(_LOADED_CONDITION)
        if name == "subjects":
            return normalize.new_subjects(files, stored.subjects, order)
        if name == "sessions":
            return normalize.find_new_sessions(files, stored.sessions, order)
        if name == "neurons":
            return normalize.build_neuron_rows(self._numbered_units, raw.units)
        return normalize.build_trial_rows(
            files, raw.trials, self._last_ids[name], order
        )

    @cached_property
    def _numbered_units(self) -> DataFrame:
        """The new neurons without their spike trains, which the graph does not need."""
        files = self.files.filter(_LOADED_CONDITION)
        raw = self._raw
        last_id = self._last_ids["neurons"]
        return normalize.assign_neuron_ids(
            files, raw.units, raw.electrodes, last_id, self._order
        )

    def _with_added(self, new_rows: Sequence[DataFrame]) -> list[DataFrame]:
        """Union the stored subjects, sessions and neurons with their new rows, if any."""
        return [
            union_by_name([df, *new_rows[i : i + 1]])
            for i, df in enumerate(self._stored[:3])
        ]

    def _extend_graph(self, new_rows: Sequence[DataFrame]) -> None:
        change = self._change
        if self._graph_state != _DERIVED:
            store_graph(change, graph.build_graph(*self._with_added(new_rows)))
        elif new_rows:
            change.write(
                append=graph.build_graph_increment(
                    read_graph(change), *new_rows
                )._asdict()
            )

    def _refresh_graph(self, new_rows: Sequence[DataFrame]) -> None:
        if not self._counts["accepted"]:
            return
        files = self.files.filter(_ACCEPTED_CONDITION)
        unit_regions = normalize.unit_regions(self._raw.units, self._raw.electrodes)
        units = materialize(graph_deliveries.get_delivered_units(files, unit_regions))
        neurons = admission.get_session_neurons(files, self._with_added(new_rows)[-1])
        subgraphs = graph_deliveries.build_latest_subgraphs(files, units, neurons)
        replace_sessions(self._change, files, subgraphs)
        self._change.append(GRAPH_LOG, files.select("asset_path"))

    def _write_quarantine(self) -> None:
        if QUARANTINE not in self._change:
            self._change.replace(QUARANTINE, self.faults)
            return
        existing = self._change.read(QUARANTINE)
        inspected_paths = union_by_name(
            df.select("asset_path") for df in (self.files, self.faults)
        )
        updated = existing.join(inspected_paths, "asset_path", "left_anti").unionByName(
            self.faults
        )
        symmetric_diff = (
            union_by_name([existing, updated])
            .groupBy(*updated.columns)
            .count()
            .filter("count = 1")
        )
        if not symmetric_diff.isEmpty():
            self._change.replace(QUARANTINE, updated)
