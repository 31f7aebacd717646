"""Build graph elements from incoming files, which may differ from the stored tables.

`files` is the output of `extract_identified_headers` and `units` is the output of `unit_regions`.
Files never create neurons: their units are joined to stored neurons on session and unit index.
"""

from pyspark.sql import DataFrame

from spikeyard.operators.admission import get_session_neurons, sessions_with_neurons
from spikeyard.operators.assets import pending_files
from spikeyard.operators.graph import Graph, build_candidate_edges, build_table_vertices
from spikeyard.operators.keyed import last_per_key, lookup, with_shuffle_hint
from spikeyard.operators.normalize import PATH_ORDER

_SESSION_UNIT_KEY = ["session_id", "unit_index"]


def find_redeliveries(
    files: DataFrame, sessions: DataFrame, neurons: DataFrame
) -> DataFrame:
    """Return the last file redelivered under a new path for each session with stored neurons."""
    pending = pending_files(files, sessions)
    latest_files = last_per_key(pending, ["session_id"], PATH_ORDER)
    return latest_files.join(
        sessions_with_neurons(get_session_neurons(pending, neurons)), "session_id"
    )


def get_delivered_units(files: DataFrame, units: DataFrame) -> DataFrame:
    """Return the units in the given files, each with its file's `session_id`."""
    unit_regions = units.select("asset_path", "unit_index", "brain_region")
    return lookup(
        unit_regions, files.select("asset_path", "session_id"), ["asset_path"]
    )


def build_delivered_vertices(
    files: DataFrame, delivered_units: DataFrame, neurons: DataFrame
) -> DataFrame:
    """Build vertices from files and `get_delivered_units` output, keeping the last path per key."""
    return build_table_vertices(
        subjects=files.select("subject_id").dropna().distinct(),
        sessions=last_per_key(files, ["session_id"], PATH_ORDER),
        neurons=_join_delivered_units(
            neurons, last_per_key(delivered_units, _SESSION_UNIT_KEY, PATH_ORDER)
        ),
        places=delivered_units,
    )


def build_delivered_edges(
    files: DataFrame, delivered_units: DataFrame, neurons: DataFrame
) -> DataFrame:
    """Build candidate edges from all files and their `get_delivered_units` output."""
    unit_regions = delivered_units.select(*_SESSION_UNIT_KEY, "brain_region").distinct()
    return build_candidate_edges(files, _join_delivered_units(neurons, unit_regions))


def build_latest_subgraphs(
    files: DataFrame, delivered_units: DataFrame, neurons: DataFrame
) -> Graph:
    """Build the graph that results from each file replacing its session's subgraph in path order.

    Each session reflects its last file. Subjects and regions from earlier files are retained.
    """
    latest_files = last_per_key(files, ["session_id"], PATH_ORDER)
    latest_neurons = _join_delivered_units(
        neurons, delivered_units.join(latest_files, "asset_path", "left_semi")
    )
    subjects = files.select("subject_id").dropna().distinct()
    return Graph(
        build_table_vertices(
            subjects, latest_files, latest_neurons, places=delivered_units
        ),
        build_candidate_edges(latest_files, latest_neurons),
    )


def _join_delivered_units(neurons: DataFrame, units: DataFrame) -> DataFrame:
    return lookup(
        neurons.select("neuron_id", *_SESSION_UNIT_KEY),
        with_shuffle_hint(units),
        _SESSION_UNIT_KEY,
    )
