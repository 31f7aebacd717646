"""Merge micro-batches of sessions and neurons into a stored graph, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from spikeyard.operators import graph
from spikeyard.operators.keyed import union_by_name
from spikeyard.sources.warehouse import Change

PENDING_EDGES = "waiting_edges"


def tagged_rows(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Union the graph columns of sessions and neurons, tagging each row with `is_session`."""
    return union_by_name(
        [
            sessions.selectExpr(
                "true AS is_session", "session_id", "subject_id", "session_date"
            ),
            neurons.selectExpr(
                "false AS is_session",
                "session_id",
                "neuron_id",
                "unit_index",
                "brain_region",
            ),
        ]
    )


def _prune_vertices(vertices: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return IDs of regions and vertices in the batch's key ranges, using Parquet data skipping."""
    key_mapping = {
        "subject_id": "subject_id",
        "session_id": "session_id",
        "db_id": "neuron_id",
    }
    ranges = batch_df.select(
        *(array(F.min(key), F.max(key)) for key in key_mapping.values())
    ).first()
    predicate = col("label") == graph.BRAIN_REGION
    for key, (lower, upper) in zip(key_mapping, ranges):
        predicate |= col(key).between(lower, upper)
    return vertices.filter(predicate).select("id")


def merge_batch(change: Change, batch_df: DataFrame, subjects: DataFrame) -> None:
    """Stage a batch of `tagged_rows` in a graph that initially contains only subjects.

    A row whose vertex already exists was merged earlier, so only new vertices add edges and the
    stored edges are never read. An edge whose source vertex is missing is buffered in
    `PENDING_EDGES` until that vertex arrives.
    """
    sessions = batch_df.filter("is_session")
    neurons = batch_df.filter("NOT is_session")
    if "vertices" in change:
        subjects = subjects.join(sessions, "subject_id", "left_semi")
    vertices = graph.build_table_vertices(subjects, sessions, neurons)
    edges = graph.build_candidate_edges(sessions, neurons)
    for name, df in {
        "vertices": vertices,
        "edges": edges,
        PENDING_EDGES: edges,
    }.items():
        if name not in change:
            change.create(name, df.schema)

    existing_ids = _prune_vertices(change.read("vertices"), batch_df)
    new_vertices = vertices.join(existing_ids, "id", "left_anti").dropDuplicates(["id"])
    new_ids = change.append("vertices", new_vertices).select("id")

    owner_vertex_id = expr(f"IF(type = '{graph.LOCATED_IN}', src, dst)")
    new_edges = edges.join(
        new_ids, owner_vertex_id == new_ids.id, "left_semi"
    ).distinct()
    candidate_edges = new_edges.unionByName(change.read(PENDING_EDGES))
    source_ids = existing_ids.union(new_ids).toDF("src")
    change.write(
        append={"edges": candidate_edges.join(source_ids, "src", "left_semi")},
        replace={PENDING_EDGES: candidate_edges.join(source_ids, "src", "left_anti")},
    )
