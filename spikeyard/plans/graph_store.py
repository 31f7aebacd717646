"""Read and incrementally update the warehouse graph, scanning only affected sessions' shards.

Vertices are partitioned by label and session shard, and edges by type and shard. An update reads
its sessions' shards, computes their target state, and stages only the diff: new rows are appended,
and only files that contain deleted rows are rewritten.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from spikeyard.operators import graph
from spikeyard.operators.graph import Graph
from spikeyard.operators.keyed import union_with_new_flag, build_key_filter
from spikeyard.runtime import run_concurrently, materialize
from spikeyard.sources.layouts import null_shard_id
from spikeyard.sources.warehouse import Change, Snapshot


def read_graph(snapshot: Snapshot) -> Graph:
    """Read the vertices and edges from a warehouse snapshot."""
    return Graph(*map(snapshot.read, Graph._fields))


def store_graph(change: Change, wanted: Graph) -> None:
    """Replace the entire stored graph with `wanted`, without rewriting unchanged files."""
    if all(name in change for name in Graph._fields):
        _stage_graph_diff(change, read_graph(change), wanted)
    else:
        change.write(replace=wanted._asdict())


class SessionSubgraph:
    """The stored subgraph that an update to the given sessions can affect, exposed as `found`.

    It contains the sessions listed in `session_id`, their neurons and all incident edges, plus
    any subjects and regions whose `id` appears in `referenced_ids`.
    """

    def __init__(
        self,
        change: Change,
        sessions: DataFrame,
        referenced_ids: DataFrame | None = None,
    ):
        session_keys = sessions.select(
            col("session_id").alias(graph.HOME_COLUMN)
        ).dropna()
        self._change = change
        self._shards = change.shards_of(session_keys, graph.HOME_COLUMN)
        filter_by_session = build_key_filter(session_keys, graph.HOME_COLUMN)
        vertices, edges = (
            filter_by_session(change.read(name, self._shards)) for name in Graph._fields
        )
        if referenced_ids is not None:
            prefixes = "|".join(graph.SHARED_LABELS)
            filter_by_id = build_key_filter(
                referenced_ids.filter(col("id").rlike(f"^({prefixes}):")), "id"
            )
            null_shard_vertices = change.read(
                "vertices", {null_shard_id(change.n_shards)}
            )
            shared_vertices = null_shard_vertices.filter(
                col("label").isin(*graph.SHARED_LABELS)
            )
            vertices = vertices.unionByName(filter_by_id(shared_vertices))
        self.found = Graph(vertices, edges)

    def revise(self, wanted: Graph) -> None:
        """Stage `wanted` to replace `found`. Subjects and regions are append-only."""
        _stage_graph_diff(self._change, self.found, wanted, self._shards)


def replace_sessions(change: Change, sessions: DataFrame, subgraph: Graph) -> None:
    """Stage `subgraph` to replace the given sessions and their neurons."""
    subgraph = Graph(
        *run_concurrently(change.spark, [partial(materialize, df) for df in subgraph])
    )
    session_graph = SessionSubgraph(change, sessions, subgraph.vertices)
    session_graph.revise(
        graph.replace_sessions(session_graph.found, sessions, subgraph)
    )


def _stage_graph_diff(
    change: Change, current: Graph, wanted: Graph, shards: Collection[int] | None = None
) -> None:
    def stage_table_diff(
        name: str, current_df: DataFrame, wanted_df: DataFrame
    ) -> None:
        metrics = Observation()
        diff = materialize(
            union_with_new_flag(current_df, wanted_df)
            .groupBy(*current_df.columns)
            .agg(
                expr("count_if(NOT is_new) AS n_old"),
                expr("bool_or(is_new) AS is_wanted"),
            )
            .filter("n_old != int(is_wanted)")
            .observe(
                metrics,
                F.sum("n_old").alias("gone"),
                count_if("is_wanted").alias("added"),
            )
        )
        if metrics.get["gone"]:
            change.delete(
                name, diff.filter("n_old > 0").select(*current_df.columns), shards
            )
        if metrics.get["added"]:
            change.append(name, diff.filter("is_wanted"))

    changed = (
        table
        for table in zip(Graph._fields, current, wanted)
        if table[1] is not table[2]
    )
    run_concurrently(
        change.spark, [partial(stage_table_diff, *table) for table in changed]
    )
