"""The experiment graph: Subject -> Session -> Neuron -> BrainRegion.

A vertex's `id` has the form `<label>:<key>`. Properties of other labels are null. Edges have `src`,
`dst` and `type`, are unique, and always reference existing vertices.

Sessions, neurons and edges also have a `home`: the owning session, with which they are added and
deleted. Subjects and regions are shared across sessions and have no `home`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from spikeyard.functions.times import utc_text
from spikeyard.operators.keyed import lookup, with_shuffle_hint, union_by_name, upsert

SUBJECT = "Subject"
SESSION = "Session"
NEURON = "Neuron"
BRAIN_REGION = "BrainRegion"
STIMULUS = "Stimulus"

HAS_SESSION = "HAS_SESSION"
HAS_NEURON = "HAS_NEURON"
LOCATED_IN = "LOCATED_IN"
PRESENTED_WITH = "PRESENTED_WITH"

# The key column for each vertex label, and the source and target labels for each edge type.
KEY_COLUMNS = {
    SUBJECT: "subject_id",
    SESSION: "session_id",
    NEURON: "neuron_id",
    BRAIN_REGION: "brain_region",
    STIMULUS: "external_image_file",
}
EDGE_ENDPOINT_LABELS = {
    HAS_SESSION: (SUBJECT, SESSION),
    HAS_NEURON: (SESSION, NEURON),
    LOCATED_IN: (NEURON, BRAIN_REGION),
    PRESENTED_WITH: (NEURON, STIMULUS),
}
EDGE_KEY = ["src", "dst"]
HOME_COLUMN = "home"
SHARED_LABELS = (SUBJECT, BRAIN_REGION)


class Graph(NamedTuple):
    """A property graph represented as vertex and edge DataFrames."""

    vertices: DataFrame
    edges: DataFrame

    def labelled(self, label: str) -> DataFrame:
        """Return the vertices with the given label."""
        return self.vertices.filter(col("label") == label)

    def typed(self, edge_type: str) -> DataFrame:
        """Return the edges of the given type."""
        return self.edges.filter(col("type") == edge_type)


def vertex_id(label: str) -> Column:
    """Build a vertex id from the label and its key column."""
    return expr(f"concat('{label}:', CAST({KEY_COLUMNS[label]} AS STRING))")


def vertex_key(id_col: str, label: str) -> Column:
    """Extract the key from a column of vertex ids with the given label."""
    return expr(f"substring({id_col}, {len(label) + 2})")


def _home_column() -> Column:
    return col("session_id").alias(HOME_COLUMN)


def build_vertices(df: DataFrame, label: str, *properties: Column | str) -> DataFrame:
    """Build one vertex per row."""
    return df.select(
        vertex_id(label).alias("id"), lit(label).alias("label"), *properties
    )


def build_edges(df: DataFrame, edge_type: str, *properties: Column | str) -> DataFrame:
    """Build one edge per row, skipping rows with a null endpoint key."""
    src_label, dst_label = EDGE_ENDPOINT_LABELS[edge_type]
    return df.dropna(subset=[KEY_COLUMNS[src_label], KEY_COLUMNS[dst_label]]).select(
        vertex_id(src_label).alias("src"),
        vertex_id(dst_label).alias("dst"),
        lit(edge_type).alias("type"),
        *properties,
    )


def build_table_vertices(
    subjects: DataFrame,
    sessions: DataFrame,
    neurons: DataFrame,
    places: DataFrame | None = None,
) -> DataFrame:
    """Build one vertex per table row and per distinct region in `places` (default: `neurons`)."""
    regions = (
        (neurons if places is None else places)
        .select("brain_region")
        .dropna()
        .distinct()
    )
    db_id = col("neuron_id").alias("db_id")
    date = utc_text("session_date").alias("date")
    return union_by_name(
        [
            build_vertices(subjects, SUBJECT, "subject_id"),
            build_vertices(sessions, SESSION, "session_id", date, _home_column()),
            build_vertices(
                neurons, NEURON, db_id, "unit_index", "brain_region", _home_column()
            ),
            build_vertices(regions, BRAIN_REGION, col("brain_region").alias("name")),
        ]
    )


def build_candidate_edges(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Build the edges implied by table rows, without checking that their endpoints exist."""
    return union_by_name(
        [
            build_edges(sessions, HAS_SESSION, _home_column()),
            build_edges(neurons, HAS_NEURON, _home_column()),
            build_edges(neurons, LOCATED_IN, _home_column()),
        ]
    )


def build_graph(subjects: DataFrame, sessions: DataFrame, neurons: DataFrame) -> Graph:
    """Build the graph from the stored tables. Null or unmatched foreign keys produce no edge."""
    edges = [
        build_edges(
            sessions.join(subjects, "subject_id", "left_semi"),
            HAS_SESSION,
            _home_column(),
        ),
        build_edges(
            neurons.join(sessions, "session_id", "left_semi"),
            HAS_NEURON,
            _home_column(),
        ),
        build_edges(neurons, LOCATED_IN, _home_column()),
    ]
    return Graph(
        build_table_vertices(subjects, sessions, neurons), union_by_name(edges)
    )


def build_graph_increment(
    graph: Graph, subjects: DataFrame, sessions: DataFrame, neurons: DataFrame
) -> Graph:
    """Build the vertices and edges to append for newly loaded table rows.

    `graph` must reflect the tables before the load, so that only regions can already exist in it.
    """
    vertices = build_table_vertices(subjects, sessions, neurons)
    return Graph(
        vertices.join(graph.labelled(BRAIN_REGION), "id", "left_anti"),
        build_candidate_edges(sessions, neurons),
    )


def diff_graphs(actual: Graph, wanted: Graph) -> DataFrame:
    """Return the changes from `actual` to `wanted` as `element`, `src`, `dst` and `action`.

    For a vertex, both `src` and `dst` hold its id. The action is 'add', 'remove', or 'update' if
    any property differs or the element is duplicated.
    """

    def to_elements(graph: Graph, is_wanted: bool) -> DataFrame:
        vertex_json, edge_json = (
            f"to_json(struct({', '.join(df.columns)})) AS content" for df in wanted
        )
        vertices = graph.vertices.selectExpr(
            "'vertex'", "id AS src", "id AS dst", vertex_json
        )
        edges = graph.edges.selectExpr("'edge' AS element", "src", "dst", edge_json)
        return edges.union(vertices).withColumn("is_wanted", lit(is_wanted))

    action = """CASE WHEN bool_and(is_wanted) THEN 'add' WHEN NOT bool_or(is_wanted) THEN 'remove'
        WHEN min(content) != max(content) OR count_if(NOT is_wanted) > 1 THEN 'update' END"""
    elements = to_elements(actual, False).union(to_elements(wanted, True))
    changes = elements.groupBy("element", *EDGE_KEY).agg(expr(action).alias("action"))
    return changes.filter("action IS NOT NULL")


def drop_dangling_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep only the edges whose endpoints both exist in `vertices`."""
    for endpoint in EDGE_KEY:
        edges = lookup(
            edges, vertices.selectExpr(f"id AS {endpoint}"), [endpoint], "left_semi"
        )
    return edges


def find_missing_edges(graph: Graph, candidate_edges: DataFrame) -> DataFrame:
    """Return the distinct candidate edges missing from the graph whose endpoints both exist."""
    valid_edges = drop_dangling_edges(candidate_edges.distinct(), graph.vertices)
    return valid_edges.join(graph.edges, EDGE_KEY, "left_anti")


def get_session_vertex_ids(graph: Graph, sessions: DataFrame) -> DataFrame:
    """Return the vertex `id`s of the sessions listed in `session_id` and of their neurons."""
    session_ids = sessions.select(vertex_id(SESSION).alias("src")).dropna().distinct()
    neuron_edges = lookup(graph.typed(HAS_NEURON), session_ids, ["src"], "left_semi")
    return session_ids.selectExpr("src AS id").unionByName(
        neuron_edges.selectExpr("dst AS id")
    )


def detach_delete(graph: Graph, vertex_ids: DataFrame) -> Graph:
    """Remove the vertices whose `id` is in `vertex_ids`, along with their incident edges."""
    edges = graph.edges
    for endpoint in EDGE_KEY:
        edges = lookup(
            edges,
            with_shuffle_hint(vertex_ids.selectExpr(f"id AS {endpoint}")),
            [endpoint],
            "left_anti",
        )
    return Graph(
        graph.vertices.join(with_shuffle_hint(vertex_ids), "id", "left_anti"), edges
    )


def replace_sessions(graph: Graph, sessions: DataFrame, subgraph: Graph) -> Graph:
    """Delete the given sessions and their neurons, then upsert `subgraph`.

    `subgraph` must contain both endpoints of its edges. Orphaned subjects and regions are retained.
    """
    remaining = detach_delete(graph, get_session_vertex_ids(graph, sessions))
    return Graph(
        upsert(remaining.vertices, subgraph.vertices, ["id"]),
        upsert(remaining.edges, subgraph.edges, EDGE_KEY),
    )


def with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `in_degree` and `out_degree` to the vertices."""
    endpoints = edges.selectExpr("stack(2, dst, true, src, false) AS (id, inward)")
    degrees = endpoints.groupBy("id").agg(
        expr("count_if(inward) AS in_degree"),
        expr("count_if(NOT inward) AS out_degree"),
    )
    return vertices.join(degrees, "id", "left").fillna(0, ["in_degree", "out_degree"])


def count_lost_edges(before: Graph, after: Graph) -> DataFrame:
    """Compute the `degree` and `edges_lost` of each vertex that remains after a deletion."""
    remaining = with_degrees(*after).selectExpr(
        "id", "label", "in_degree + out_degree AS degree"
    )
    return with_degrees(remaining, before.edges).selectExpr(
        "id", "label", "degree", "in_degree + out_degree - degree AS edges_lost"
    )
