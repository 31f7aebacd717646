"""Iterative graph algorithms. Intermediate results are materialized to truncate lineage."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer, lit

from spikeyard.operators.blocks import pack_rows
from spikeyard.operators.keyed import colocate_by_key, lookup, union_by_name
from spikeyard.runtime import run_concurrently, materialize, materialize_with_count

# Maximum number of Arrow batches of edges that a task contracts at once.
MAX_BATCHES_PER_CHUNK = 100
_HOPS_PER_STAGE = 5
_STEPS_PER_STAGE = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, as `src` and `dst`."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(
    vertices: DataFrame, edges: DataFrame, batches_at_once: int = MAX_BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each vertex `id` with its `component` (the minimum member id) and `component_size`.

    In each iteration, every task contracts its edges in bounded chunks to one root per local
    component. A vertex assigned to several roots connects those roots in the next iteration.
    Roots are chosen by a reseeded hash, so the graph shrinks by a constant factor on average for
    any topology, as in randomised contraction (Bögeholz, Brand and Todor, 2020).
    """
    root_mappings = []
    for seed in count():
        local_roots, n_rows = materialize_with_count(
            _find_local_roots(edges, seed, batches_at_once)
        )
        if not n_rows:
            break
        root_mappings.append(
            local_roots.groupBy("id").agg(F.min("local_root").alias("root"))
        )
        root_pairs = lookup(local_roots, root_mappings[-1], ["id"]).filter(
            "local_root != root"
        )
        edges = root_pairs.selectExpr("local_root AS src", "root AS dst").distinct()

    # Later mappings are smaller, so composing them in reverse order is cheapest.
    roots = None
    for mapping in reversed([vertices.selectExpr("id", "id AS root"), *root_mappings]):
        roots = mapping if roots is None else _resolve_roots(mapping, roots)
    members = materialize(roots)
    components = members.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["root"]).drop("root")


def _find_local_roots(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    id_type = dict(edges.dtypes)["src"]
    find_roots = partial(_find_roots_per_chunk, batches_at_once=batches_at_once)
    return (
        colocate_by_key(symmetrize_edges(edges), ["src"])
        .selectExpr(
            "*",
            f"xxhash64({seed}, src) AS src_hash",
            f"xxhash64({seed}, dst) AS dst_hash",
        )
        .mapInArrow(find_roots, f"id {id_type}, local_root {id_type}")
    )


def _find_roots_per_chunk(
    batches: Iterator[pa.RecordBatch], batches_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vertex's `local_root` per chunk: the minimum-hash vertex of its component."""
    for chunk in batched(batches, batches_at_once):
        edges = pa.concat_batches(chunk)
        endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate([edges["src_hash"], edges["dst_hash"]])
        hash_order = hashes.argsort()
        edge_index = hash_order.argsort()[codes].reshape(2, -1)
        roots = np.arange(len(hashes))
        while (edge_index[0] != edge_index[1]).any():
            np.minimum.at(roots, edge_index.max(axis=0), edge_index.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edge_index = roots[edge_index]
        ids = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"id": ids, "local_root": ids.take(roots)})


def _resolve_roots(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    final_roots = next_mapping.selectExpr("id AS root", "root AS final")
    return lookup(mapping, final_roots, ["root"], "left").selectExpr(
        "id", "nvl(final, root) AS root"
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the `id`s in `sources`, treating edges as undirected.

    Returns each reachable `id` with its distance (`hops`) and predecessor (`previous`), the
    lowest-id neighbour one hop closer. An undirected edge never skips a level, so each stage needs
    only the last two levels of the previous stage.
    """
    # Self-loops carry visited vertices through the join, so each hop reads them only once and the
    # query plan of a stage stays linear.
    hop_edges = symmetrize_edges(edges).withColumn("moves", lit(True))
    vertices = union_by_name(
        [hop_edges.select("src"), sources.selectExpr("id AS src")]
    ).distinct()
    all_edges = materialize(
        hop_edges.union(vertices.selectExpr("src", "src AS dst", "false AS moves"))
    )

    stages = [sources.selectExpr("id", "0 AS hops", "nullif(id, id) AS previous")]
    for start_level in count(0, _HOPS_PER_STAGE):
        visited = stages[-1].filter(f"hops >= {start_level - 1}")
        for level in range(start_level, start_level + _HOPS_PER_STAGE):
            visited = _expand_frontier(visited, all_edges, level)
        stage, frontier_size = materialize_with_count(
            visited.filter(f"hops > {start_level}"),
            f"hops = {start_level + _HOPS_PER_STAGE}",
        )
        stages.append(stage)
        if not frontier_size:
            return union_by_name(stages)


def _expand_frontier(visited: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Return the visited vertices plus the unvisited neighbours of those at depth `level`."""
    edge_types_expr = (
        f"explode(IF(hops = {level}, array(false, true), array(false))) AS moves"
    )
    candidate_expr = (
        "struct(hops + int(moves) AS hops, IF(moves, src, previous) AS previous)"
    )
    return (
        visited.selectExpr("id AS src", "hops", "previous", edge_types_expr)
        .join(edges, ["src", "moves"])
        .groupBy(col("dst").alias("id"))
        .agg(expr(f"min({candidate_expr}) AS best"))
        .select("id", "best.*")
    )


def bipartite_rank(
    edges: DataFrame, seeds: DataFrame, n_steps: int, damping: float
) -> DataFrame:
    """Compute each item's personalized PageRank `score` from (`item`, `via`, `weight`) edges.

    The initial score is split evenly among the `seeds` that have edges; if none do, the result is
    empty. Each step propagates scores from `item` to `via` vertices and back, which equals two
    synchronous updates of all vertices at half the cost. Scores are joined to bounded adjacency
    lists, so a step shuffles one row per vertex rather than per edge.
    """
    edges = materialize(edges)
    items, n_seeds = materialize_with_count(
        edges.groupBy("item")
        .agg(F.sum("weight").alias("degree"))
        .join(seeds.selectExpr("item", "true AS is_seed"), "item", "left"),
        "is_seed",
    )
    scores = items.withColumn(
        "score", expr(f"try_divide(IF(is_seed, 1D, 0D), {n_seeds})")
    )
    restart_scores = scores.filter("is_seed").selectExpr(
        "item", f"(1 - {damping}D) * score AS score"
    )
    if not n_seeds:
        return restart_scores

    by_item, by_via = run_concurrently(
        edges.sparkSession,
        [
            partial(materialize, pack_rows(edges, [vertex_col], "links"))
            for vertex_col in ("item", "via")
        ],
    )
    for step in range(n_steps):
        if step and step % _STEPS_PER_STAGE == 0:
            scores = materialize(scores)
        via_scores = _aggregate_scores(
            _send_scores(scores, by_item, "item", damping), "via"
        )
        scores = _aggregate_scores(
            union_by_name(
                [_send_scores(via_scores, by_via, "via", damping), restart_scores]
            ),
            "item",
        )
    return scores.select("item", "score")


def _send_scores(
    scores: DataFrame, adjacency: DataFrame, vertex_col: str, damping: float
) -> DataFrame:
    """Return each edge's destination, `weight` and `score` contribution."""
    unit_scores = scores.selectExpr(vertex_col, f"{damping}D * score / degree AS score")
    messages = lookup(adjacency, unit_scores, [vertex_col]).select(
        "score", inline_outer("links")
    )
    return messages.withColumn("score", expr("score * weight"))


def _aggregate_scores(messages: DataFrame, vertex_col: str) -> DataFrame:
    return messages.groupBy(vertex_col).agg(
        expr("sum(score) AS score"), expr("sum(weight) AS degree")
    )
