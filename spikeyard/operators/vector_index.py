"""An approximate nearest-neighbour index: a hierarchical k-means tree stored as two tables.

Queries use beam search, keeping the nearest few cells at each level, and are compared only with
the members of the selected leaves. Tree depth grows with the number of items, which keeps the
branching factor and leaf size small.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr

from spikeyard.functions.vectors import EMBEDDING_SIZE, vector_sum
from spikeyard.operators.blocks import pack_rows
from spikeyard.operators.keyed import union_by_name
from spikeyard.operators.vector_search import (
    MatchCriteria,
    find_top_matches,
    candidates_in_cells,
    candidates_in_packs,
    rank_matches,
)
from spikeyard.runtime import materialize, materialize_with_count

MAX_CHILDREN = 1024
MAX_LEAF_SIZE = 2048
# Leaves are stored in at most this many shards, which bounds the size of the pushed-down filter.
_N_SHARDS = 1 << 16
_TRAINING_PASSES = 2
_INITIAL_PROBES = 8


class VectorIndex(NamedTuple):
    """The centroid and member tables of a k-means tree.

    `centres` holds the `id`, `vector`, `level` and parent `cell` of every non-root cell. `members`
    holds all items in bounded `items` arrays per leaf `cell`, sorted by shard (`shelf`).
    """

    centres: DataFrame
    members: DataFrame
    depth: int


def build_index(items: DataFrame, max_children: int = MAX_CHILDREN) -> VectorIndex:
    """Index all items; each centroid is the mean direction of all items in its cell.

    `members` is lazily evaluated. Persist it before searching.
    """
    vectors, n_items = materialize_with_count(items.select("id", "vector"))
    n_leaves = max(math.sqrt(n_items), n_items / MAX_LEAF_SIZE, 2)
    depth = math.ceil(math.log(n_leaves, max_children))
    n_children = math.ceil(n_leaves ** (1 / depth))

    members = vectors.withColumn("cell", expr("0L"))
    level_centroids = []
    for level in range(1, depth + 1):
        members = materialize(members) if level_centroids else members
        level_centroids.append(_split_cells(members, n_children, level))
        members = _assign_to_children(members, level_centroids[-1], level, 1)
    item_blocks = pack_rows(members.select("cell", "id", "vector"), ["cell"], "items")
    sharded_blocks = item_blocks.withColumn("shelf", col("cell") % _N_SHARDS).orderBy(
        "shelf"
    )
    return VectorIndex(union_by_name(level_centroids), sharded_blocks, depth)


def search_index(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> DataFrame:
    """Return each query's top `k` matches from its nearest leaves, with their `match_rank`.

    The number of probed leaves doubles until the nearer half accounts for at least the fraction
    `recall` of all queries' matches, indicating that more distant leaves would add little.
    """
    n_probes = _INITIAL_PROBES
    while True:
        candidates = probe_leaves(index, queries, k, n_probes)
        observation = Observation()
        recall_estimate = expr(f"avg(int(2 * leaf_rank <= {n_probes})) AS share")
        top_matches = materialize(
            rank_matches(candidates, k)
            .observe(observation, recall_estimate)
            .drop("leaf_rank")
        )
        if observation.get["share"] is None or observation.get["share"] >= min(
            recall, 1
        ):
            return top_matches
        n_probes *= 2


def probe_leaves(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int
) -> DataFrame:
    """Return candidates from each query's `n_probes` nearest leaves, reading only their shards."""
    for level in range(1, index.depth + 1):
        queries = _assign_to_children(
            queries, index.centres.filter(f"level = {level}"), level, n_probes
        )
    probes = materialize(
        queries.selectExpr("cell", "struct(id, match_rank) AS id", "vector")
    )
    shard_ids = probes.selectExpr(
        f"array_join(collect_set(cell % {_N_SHARDS}), ', ')"
    ).first()[0]
    item_blocks = index.members.filter(f"shelf IN ({shard_ids or 'NULL'})").drop(
        "shelf"
    )
    return candidates_in_packs(probes, item_blocks, MatchCriteria(k)).selectExpr(
        "query_id.id AS query_id",
        "item_id",
        "similarity",
        "query_id.match_rank AS leaf_rank",
    )


def _split_cells(members: DataFrame, n_children: int, level: int) -> DataFrame:
    """Fit each cell's child centroids with Lloyd's algorithm, seeded with hash-sampled members."""

    def compute_centroids(
        points: DataFrame, child_id_expr: str, centroid_agg: Column
    ) -> DataFrame:
        centroids = points.groupBy(expr(child_id_expr).alias("id")).agg(
            centroid_agg.alias("vector")
        )
        return centroids.selectExpr(
            "*", f"id div {n_children} AS cell", f"{level} AS level"
        )

    initial_child_expr = f"cell * {n_children} + pmod(hash(vector), {n_children})"
    centroids = compute_centroids(
        members, initial_child_expr, expr("min_by(vector, xxhash64(vector))")
    )
    inverse_norm = expr(
        "1 / sqrt(aggregate(vector, 0D, (total, v) -> total + double(v) * v))"
    )
    direction = vector_sum("vector", EMBEDDING_SIZE, "scale").cast("array<float>")
    for _ in range(_TRAINING_PASSES):
        assignments = _assign_to_children(members, centroids, level, 1).withColumn(
            "scale", inverse_norm
        )
        centroids = compute_centroids(assignments, "cell", direction)
    return materialize(centroids)


def _assign_to_children(
    points: DataFrame, children: DataFrame, level: int, beam_width: int
) -> DataFrame:
    """Assign points to the `beam_width` nearest children of their `cell`, with a `match_rank`."""
    if level == 1:
        return _assign_to_root_children(points, children, beam_width)
    nearest = rank_matches(
        candidates_in_cells(points, children, MatchCriteria(beam_width)), beam_width
    )
    vectors = points.filter("match_rank = 1").select("id", "vector")
    return nearest.selectExpr("query_id AS id", "item_id AS cell", "match_rank").join(
        vectors, "id"
    )


def _assign_to_root_children(
    points: DataFrame, children: DataFrame, beam_width: int
) -> DataFrame:
    """Assign points without a shuffle by broadcasting the root's children (<= `MAX_CHILDREN`)."""
    centroid_batches = (
        children.select("id", "vector").toArrow().combine_chunks().to_batches()
    )
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroid_batches)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for centroids in broadcast_centroids.value:
                for rows, cells, _ in find_top_matches(
                    batch, centroids, MatchCriteria(beam_width)
                ):
                    ranks = pa.array(
                        np.arange(1, len(rows) + 1) - rows.searchsorted(rows)
                    )
                    assignments = batch.take(rows).append_column("cell", cells)
                    yield assignments.append_column("match_rank", ranks)

    vectors = points.select("id", "vector")
    output_schema = vectors.selectExpr("*", "0L AS cell", "0L AS match_rank").schema
    return vectors.mapInArrow(assign_cells, output_schema)
