"""Jobs that store, update and query the experiment graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from spikeyard.operators import (
    admission,
    graph,
    graph_deliveries,
    graph_reports,
    lookups,
    normalize,
    showings,
    traversal,
)
from spikeyard.operators.keyed import union_with_new_flag, upsert
from spikeyard.plans.graph_store import (
    SessionSubgraph,
    replace_sessions,
    store_graph,
    read_graph,
)
from spikeyard.plans.loading import bootstrap_tables, derive_graph, rebuild_graph
from spikeyard.runtime import materialize, materialize_with_count
from spikeyard.sources.tables import read_raw, read_table, read_tables
from spikeyard.sources.warehouse import Change, Warehouse


def load_graph(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive `vertices` and `edges` from the stored tables and write them.

    Returns each vertex with its in-degree and out-degree. A zero can indicate a missing edge.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    store_graph(change, _build_table_graph(spark, data_dir))
    vertices, edges = read_graph(change.commit())
    vertex_properties = vertices.select(
        "id", "label", "date", "unit_index", "brain_region"
    )
    return graph.with_degrees(vertex_properties, edges)


def merge_vertices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert vertices from incoming files, updating dates and regions, and return all vertices.

    Unlike in table loads, the last file takes precedence on conflict.
    """
    change = _begin_graph_change(spark, data_dir, warehouse_dir)
    files = _files(spark, data_dir)
    incoming = materialize(
        graph_deliveries.build_delivered_vertices(*_read_delivery(files, data_dir))
    )
    session_graph = SessionSubgraph(change, files, incoming)
    vertices, edges = session_graph.found
    session_graph.revise(graph.Graph(upsert(vertices, incoming, ["id"]), edges))
    return (
        change.commit().read("vertices").select("id", "label", "date", "brain_region")
    )


def merge_edges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert edges from incoming files between existing vertices and return all edges.

    The merge is insert-only, so a neuron whose region changed is linked to both regions.
    """
    change = _begin_graph_change(spark, data_dir, warehouse_dir)
    existing_edges = change.read("edges")
    files = _files(spark, data_dir)
    incoming = materialize(
        graph_deliveries.build_delivered_edges(*_read_delivery(files, data_dir))
    )
    session_graph = SessionSubgraph(
        change, files, incoming.selectExpr("explode(array(src, dst)) AS id")
    )
    new_edges = change.append(
        "edges", graph.find_missing_edges(session_graph.found, incoming)
    )
    change.commit()
    return union_with_new_flag(existing_edges, new_edges).drop(graph.HOME_COLUMN)


def detach_delete_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the incoming sessions, their neurons and incident edges before a reload.

    Returns the remaining vertices with counts of their remaining and deleted edges.
    """
    change = _begin_graph_change(spark, data_dir, warehouse_dir)
    original_graph = read_graph(change)
    files = _files(spark, data_dir)
    session_graph = SessionSubgraph(change, files)
    ids_to_delete = materialize(
        graph.get_session_vertex_ids(session_graph.found, files)
    )
    session_graph.revise(graph.detach_delete(session_graph.found, ids_to_delete))
    return graph.count_lost_edges(original_graph, read_graph(change.commit()))


def replace_session_graph(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the graph from corrected files redelivered under a new path.

    Each affected session's subgraph is rebuilt from its latest file, reusing the stored neuron
    ids. Only data files that contain stale rows are rewritten. Returns all edges.
    """
    change = _begin_graph_change(spark, data_dir, warehouse_dir)
    sessions, neurons = read_tables(spark, data_dir, "sessions", "neurons")
    files = materialize(
        graph_deliveries.find_redeliveries(_files(spark, data_dir), sessions, neurons)
    )
    delivery = _read_delivery(files, data_dir)
    incoming = graph.Graph(
        graph_deliveries.build_delivered_vertices(*delivery),
        graph_deliveries.build_delivered_edges(*delivery),
    )
    replace_sessions(change, files, incoming)
    return change.commit().read("edges").drop(graph.HOME_COLUMN)


def reconcile_graph(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored graph with the tables and return the repairs applied.

    Use this when a graph job's follow-up job never ran. Up-to-date data files are not rewritten.
    """
    change = _begin_graph_change(spark, data_dir, warehouse_dir)
    bootstrap_tables(change, data_dir, "subjects", "sessions", "neurons")
    drift = graph.diff_graphs(read_graph(change), derive_graph(change))
    repairs, n_repairs = materialize_with_count(drift)
    if n_repairs:
        rebuild_graph(change)
    change.commit()
    return repairs


def stimulus_graph(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Link neurons to the images presented during their recording, with spike counts.

    These edges far outnumber all others, so they are stored separately from the main graph, in
    `stimulus_vertices` and `stimulus_edges`. Returns the edge properties.
    """
    vertices, edges = showings.stimulus_graph(
        *read_tables(spark, data_dir, "neurons", "trials")
    )
    snapshot = Warehouse(spark, warehouse_dir).publish(
        stimulus_vertices=vertices, stimulus_edges=edges
    )
    return snapshot.read("stimulus_edges").drop("src", "dst", "type")


def neuron_neighborhood(
    spark: SparkSession, data_dir: str, neuron_id: int | None = None
) -> DataFrame:
    """Return a one-row neighborhood summary per neuron, optionally filtered to `neuron_id`."""
    *session_tables, stimuli = read_tables(
        spark, data_dir, "neurons", "sessions", "trials", "stimuli"
    )
    if neuron_id is None:
        return graph_reports.neuron_neighborhood(*session_tables, stimuli)
    in_session = col("session_id").eqNullSafe(
        lookups.get_session_id(session_tables[0], neuron_id)
    )
    filtered_tables = (df.filter(in_session) for df in session_tables)
    neighborhoods = graph_reports.neuron_neighborhood(*filtered_tables, stimuli)
    return neighborhoods.filter(col("neuron_id") == neuron_id)


def region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-recorded region pairs with their session, subject and neuron pair counts."""
    return graph_reports.region_pairs(
        *read_tables(spark, data_dir, "sessions", "neurons")
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its connected component.

    Small components usually indicate a missing edge or a nonstandard region name.
    """
    return traversal.connected_components(*_build_table_graph(spark, data_dir))


def graph_shortest_paths(
    spark: SparkSession, data_dir: str, neuron_id: int | None = None
) -> DataFrame:
    """Compute shortest paths from one neuron to every reachable vertex.

    `previous` is the predecessor on a shortest path. The source defaults to the neuron with the
    lowest id that has both a session and a region.
    """
    neurons = read_table(spark, data_dir, "neurons")
    if neuron_id is None:
        source = (
            neurons.dropna(subset=["session_id", "brain_region"])
            .orderBy("neuron_id")
            .limit(1)
        )
    else:
        source = neurons.filter(col("neuron_id") == neuron_id)
    edges = _build_table_graph(spark, data_dir).edges
    return traversal.shortest_paths(edges, graph.build_vertices(source, graph.NEURON))


def related_stimuli_rank(
    spark: SparkSession,
    data_dir: str,
    label: str = "cat",
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Rank images that excite the same neurons as the images with the given label.

    Runs personalized PageRank seeded with the labeled images. Each of the `steps` iterations
    propagates scores from images to the neurons that fired for them, then back to images.
    """
    neurons, trials, stimuli = read_tables(
        spark, data_dir, "neurons", "trials", "stimuli"
    )
    seeds = stimuli.filter(lower("label") == label.lower())
    return showings.related_stimuli_rank(neurons, trials, seeds, steps, damping)


def _build_table_graph(spark: SparkSession, data_dir: str) -> graph.Graph:
    return graph.build_graph(
        *read_tables(spark, data_dir, "subjects", "sessions", "neurons")
    )


def _begin_graph_change(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Change:
    """Begin a transaction, bootstrapping the graph from the `data_dir` tables if it is missing."""
    change = Warehouse(spark, warehouse_dir).begin()
    if "vertices" not in change:
        store_graph(change, _build_table_graph(spark, data_dir))
    return change


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_identified_headers(
        read_table(spark, data_dir, "raw_sessions")
    )


def _read_delivery(
    files: DataFrame, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the files, their units with brain regions, and their sessions' stored neurons."""
    spark = files.sparkSession
    raw = read_raw(spark, data_dir, files)
    unit_regions = normalize.unit_regions(raw.units, raw.electrodes)
    units = materialize(graph_deliveries.get_delivered_units(files, unit_regions))
    return (
        files,
        units,
        admission.get_session_neurons(files, read_table(spark, data_dir, "neurons")),
    )
