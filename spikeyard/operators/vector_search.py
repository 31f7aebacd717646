"""Exact cosine similarity search using matrix products over Arrow batches.

Queries and items are DataFrames with an `id` and a valid `vector`. Results have `query_id`,
`item_id` and `similarity`. Each task keeps only its top matches, so the full cross product is never
shuffled or materialized.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline

from spikeyard.functions.vectors import EMBEDDING_SIZE, is_valid_embedding
from spikeyard.operators.blocks import pack_rows
from spikeyard.operators.keyed import top_k

# Maximum number of query vectors to broadcast: about 5 MB at 32 dimensions.
MAX_BROADCAST_VECTORS = 32_768

_MAX_SCORES_PER_CHUNK = 1_000_000
_ROUNDING_TOLERANCE = 1e-9


class MatchCriteria(NamedTuple):
    """Per-query match criteria: a minimum similarity (`least`) and an optional top-`k` limit."""

    k: int | None = None
    least: float = -np.inf


def select_valid_vectors(
    df: DataFrame, key: str, *extra_cols: str, size: int | None = EMBEDDING_SIZE
) -> DataFrame:
    """Select `id`, `vector` and `extra_cols` from rows with a valid `embedding`."""
    valid_df = df.filter(is_valid_embedding("embedding", size))
    return valid_df.selectExpr(f"{key} AS id", "embedding AS vector", *extra_cols)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to L2-normalized matrix rows. Zero vectors stay zero."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def find_top_matches(
    queries: pa.RecordBatch, items: pa.RecordBatch, wanted: MatchCriteria
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield the query indices, item ids and similarities of matches that satisfy `wanted`.

    Matches are grouped by query and sorted by descending similarity, then by ascending item id.
    The matrix product only selects candidates, as its rounding depends on row position in the
    batch. Similarities are recomputed in a fixed order so that equal vectors score identically.
    """
    if not len(queries) or not len(items):
        return
    items = items.sort_by("id")
    query_matrix = to_normalized_matrix(queries["vector"])
    item_matrix = to_normalized_matrix(items["vector"])
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(items))
    for start in range(0, len(queries), chunk_size):
        query_chunk = query_matrix[start : start + chunk_size]
        scores = query_chunk @ item_matrix.T
        thresholds = np.full(len(query_chunk), wanted.least)
        if wanted.k and wanted.k < len(items):
            thresholds = np.maximum(
                thresholds, np.partition(scores, -wanted.k, axis=1)[:, -wanted.k]
            )
        rows, columns = np.nonzero(scores >= thresholds[:, None] - _ROUNDING_TOLERANCE)
        similarity = sum(
            a[rows] * b[columns] for a, b in zip(query_chunk.T, item_matrix.T)
        )
        order = np.lexsort((-similarity, rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        selected = order[
            (ranks < (wanted.k or len(items))) & (similarity[order] >= wanted.least)
        ]
        yield rows[selected] + start, items["id"].take(columns[selected]), similarity[
            selected
        ]


def _match_batches(
    queries: pa.RecordBatch, items: pa.RecordBatch, wanted: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    for rows, item_ids, similarity in find_top_matches(queries, items, wanted):
        yield pa.record_batch(
            {
                "query_id": queries["id"].take(rows),
                "item_id": item_ids,
                "similarity": similarity,
            }
        )


def _match_schema(queries: DataFrame, items: DataFrame) -> str:
    query_id_type, item_id_type = (dict(df.dtypes)["id"] for df in (queries, items))
    return f"query_id {query_id_type}, item_id {item_id_type}, similarity double"


def candidates(
    queries: DataFrame,
    items: DataFrame,
    wanted: MatchCriteria,
    broadcast_limit: int = MAX_BROADCAST_VECTORS,
) -> DataFrame:
    """Return a superset of each query's `wanted` matches across all items; see `rank_matches`.

    If the query count is within `broadcast_limit`, queries are broadcast and items are scanned
    without a shuffle. Otherwise, queries are hashed into buckets and items are replicated to each.
    """
    collected_queries = (
        queries.select("id", "vector").limit(broadcast_limit + 1).toArrow()
    )
    if len(collected_queries) > broadcast_limit:
        n_buckets = queries.count() // broadcast_limit + 1
        return candidates_in_cells(
            queries.selectExpr("*", f"pmod(xxhash64(id), {n_buckets}) AS cell"),
            items.selectExpr("*", f"explode(sequence(0L, {n_buckets - 1})) AS cell"),
            wanted,
        )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        collected_queries.combine_chunks().to_batches()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_batch in batches:
            for query_batch in broadcast_queries.value:
                yield from _match_batches(query_batch, item_batch, wanted)

    return items.select("id", "vector").mapInArrow(
        match_batches, _match_schema(queries, items)
    )


def candidates_in_cells(
    queries: DataFrame, items: DataFrame, wanted: MatchCriteria
) -> DataFrame:
    """Like `candidates`, but compare each query only with items in the same `cell`."""
    item_blocks = pack_rows(items.select("cell", "id", "vector"), ["cell"], "items")
    return candidates_in_packs(queries, item_blocks, wanted)


def candidates_in_packs(
    queries: DataFrame, item_blocks: DataFrame, wanted: MatchCriteria
) -> DataFrame:
    """Like `candidates_in_cells`, for items already packed into `items` arrays per `cell`."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["queries"], batch["items"]):
                query_batch, item_batch = (
                    pa.RecordBatch.from_struct_array(block.values) for block in pair
                )
                yield from _match_batches(query_batch, item_batch, wanted)

    block_pairs = pack_rows(
        queries.select("cell", "id", "vector"), ["cell"], "queries"
    ).join(item_blocks, "cell")
    return block_pairs.mapInArrow(
        match_blocks, _match_schema(queries, item_blocks.select(inline("items")))
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches with `match_rank`, breaking ties by lowest item id."""
    return top_k(
        matches, ["query_id"], [desc("similarity"), "item_id"], k, "match_rank"
    )
