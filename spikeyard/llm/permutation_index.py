"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation: its nearest pivots, ordered by distance. The inverted
file of each of those pivots holds a posting with the vector and the pivot's rank. A query reads the
inverted files of its own nearest pivots, ranks candidates by Spearman's footrule distance between
the permutations, and reranks the top candidates by exact distance.

The inverted files are partitioned by pivot. For n vectors, about sqrt(n) of the pivots define
Voronoi *cells*. Cells are concatenated in locality order and split into *segments* of bounded size,
so a skewed cell is spread across many tasks. A query is routed only to the segments that hold its
nearest cells, and reads only those cells' inverted files.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    percentile,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spikeyard.llm.batches import sizes_to_offsets, concat_ranges
from spikeyard.llm.frames import stage
from spikeyard.operators.keyed import top_k
from spikeyard.runtime import repartition_across_cores

N_RERANKED = 2048
# Pass as `n_probes` or `n_reranked` to probe every cell or rerank every candidate.
UNLIMITED = 1 << 50

# Maximum number of elements across all cell pivots, which caps their broadcast at 64 MiB.
_MAX_CELL_VALUES = 1 << 23
_MIN_PROBED_ROWS = 2048
_MIN_TUNED_RERANKS = 512
_QUERIES_PER_BLOCK = 4096
_QUERY_BATCH_SIZE = 64
_SEGMENT_SCHEMA = (
    "segment long, ids array<long>, vectors array<double>, cells array<long>, copies array<int>, "
    "file_keys array<long>, file_bounds array<long>, "
    "posted_rows array<int>, posted_places array<short>"
)
# One row per query and segment: the `cells` probed in that segment, their ranks in the query's
# probe order (`turns`), and the fraction of the query's probed vectors they hold (`share`).
_PROBE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "order": pa.list_(pa.int32()),
        "segment": pa.int64(),
        "cells": pa.list_(pa.int64()),
        "turns": pa.list_(pa.int64()),
        "share": pa.float64(),
    }
)
# One row per neighbour, with the minimum `n_reranked` and `n_probes` needed to find it.
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "n_reranked": pa.int64(),
        "n_probes": pa.int64(),
    }
)


class Cells(NamedTuple):
    """Row offsets (`bounds`) of the concatenated cells, split into segments of `segment_rows`."""

    bounds: np.ndarray
    segment_rows: int

    def visits(
        self, nearest_cells: np.ndarray, n_probes: int, min_rows: int
    ) -> Iterator[dict]:
        """Yield per-segment probes for the first `n_probes` cells, or more to reach `min_rows`."""
        low = self.bounds[nearest_cells]
        high = self.bounds[nearest_cells + 1]
        segment_rows = self.segment_rows
        n_probes = max(n_probes, np.cumsum(high - low).searchsorted(min_rows) + 1)
        ranks = np.flatnonzero((high > low)[:n_probes])
        first_segments = low[ranks] // segment_rows
        segment_counts = (high[ranks] - 1) // segment_rows - first_segments + 1
        segments = concat_ranges(first_segments, segment_counts)
        ranks = ranks.repeat(segment_counts)
        ends = np.minimum(high[ranks], (segments + 1) * segment_rows)
        n_rows = ends - np.maximum(low[ranks], segments * segment_rows)
        fractions = n_rows / n_rows.sum()
        sort_order = np.lexsort((nearest_cells[ranks], segments))
        for group in np.split(
            sort_order, np.flatnonzero(np.diff(segments[sort_order])) + 1
        ):
            yield {
                "segment": segments[group[0]],
                "cells": nearest_cells[ranks[group]],
                "turns": ranks[group] + 1,
                "share": fractions[group].sum(),
            }


class PermutationIndex(NamedTuple):
    """A table of segments and the broadcast pivot matrix, whose first rows define the `cells`."""

    segments: DataFrame
    n_segments: int
    pivots: Broadcast
    n_nearest: int
    cells: Cells


class SearchParams(NamedTuple):
    """The number of candidates to rerank by exact distance and of cells to probe, per query."""

    n_reranked: int
    n_probes: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # A null element makes `array_contains` return null, so the filter drops both nulls and NaNs.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    return (
        vectors.where(
            "vec_id IS NOT NULL AND NOT array_contains(embedding, float('nan'))"
        )
        .where(f"{max_abs} > 0 AND {max_abs} < double('inf')")
        .selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, dim)


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indexes of each vector's `n_nearest` pivots, nearest first."""
    centre = np.median(pivots, axis=0)
    pivots = pivots - centre
    permutations = []
    for chunk in np.array_split(vectors - centre, len(vectors) // 512 + 1):
        distance_scores = (pivots**2).sum(axis=1) - 2 * chunk @ pivots.T
        nearest = np.argpartition(distance_scores, n_nearest - 1)[:, :n_nearest]
        sort_order = np.take_along_axis(distance_scores, nearest, 1).argsort()
        permutations.append(np.take_along_axis(nearest, sort_order, 1))
    return np.concatenate(permutations)


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursive bisection along the axis between two distant points."""
    if len(points) < 3:
        return points
    farthest = points[np.linalg.norm(points - points[0], axis=1).argmax()]
    opposite = points[np.linalg.norm(points - farthest, axis=1).argmax()]
    sorted_points = points[(points @ (farthest - opposite)).argsort(kind="stable")]
    return np.concatenate(
        [_order_by_locality(half) for half in np.array_split(sorted_points, 2)]
    )


def _add_cells(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, n_cells: int
) -> Iterator:
    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        cells = nearest_pivots(vectors, pivots.value[:n_cells], 1).ravel()
        yield batch.append_column("cell", pa.array(cells))


def _iter_duplicate_ranks(ids: np.ndarray, vectors: np.ndarray) -> Iterator[int]:
    """Yield, for each row, the running count of distinct ids with an identical vector."""
    ids_by_vector = defaultdict(set)
    for vec_id, vector in zip(ids, map(np.ndarray.tobytes, vectors)):
        ids_by_vector[vector].add(vec_id)
        yield len(ids_by_vector[vector])


def _inverted_file_keys(cells: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (cells[:, None] << 32 | pivots).ravel()


def _build_segment(table: pa.Table, pivots: Broadcast, n_nearest: int) -> pa.Table:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    cells = table["cell"].to_numpy()
    vectors = _to_matrix(table["vector"], pivots.value.shape[1])
    posting_keys = _inverted_file_keys(
        cells, nearest_pivots(vectors, pivots.value, n_nearest)
    )
    rows, pivot_ranks = np.divmod(np.argsort(posting_keys), n_nearest)
    keys, sizes = np.unique(posting_keys, return_counts=True)
    columns = {
        "ids": ids,
        "vectors": vectors.ravel(),
        "cells": cells,
        "copies": np.fromiter(_iter_duplicate_ranks(ids, vectors), np.int32),
        "file_keys": keys,
        "file_bounds": sizes_to_offsets(sizes),
        "posted_rows": rows.astype(np.int32),
        "posted_places": pivot_ranks.astype(np.int16),
    }
    arrays = {
        name: pa.ListArray.from_arrays([0, len(col)], col)
        for name, col in columns.items()
    }
    return pa.table({"segment": table["segment"][:1], **arrays})


def build_index(
    vectors: DataFrame,
    n_pivots: int = 2048,
    n_nearest: int = 128,
    segment_rows: int = 8192,
) -> PermutationIndex:
    """Build an index over the valid `vec_id` and `embedding` rows; other columns are ignored.

    The pivots are a hash-based sample of distinct vectors: `n_pivots`, or one per cell if that is
    more. A row is skipped if its id is null, if its vector is null, all zeros or contains a null or
    non-finite value, or if its dimension is not the most common one. An empty table produces an
    empty index.
    """
    spark = vectors.sparkSession
    valid = _filter_valid_vectors(vectors)
    dim_counts = valid.groupBy(size("vector").alias("width")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "width").first() or (1, 0)
    valid = valid.where(size("vector") == dim)
    n_cells = max(1, min(math.isqrt(n_rows), _MAX_CELL_VALUES // dim))
    n_pivots = max(n_pivots, n_cells)

    # Oversample first, then deduplicate, to avoid shuffling all vectors.
    row_hash = xxhash64("vec_id", "vector")
    oversampled = valid.where(
        pmod(row_hash, lit(max(n_rows, 1))) < 4 * n_pivots
    ).select("vector")
    sample = (
        oversampled.distinct().orderBy(xxhash64("vector")).limit(n_pivots).toArrow()
    )
    cell_pivots, other_pivots = np.split(_to_matrix(sample["vector"], dim), [n_cells])
    pivots = spark.sparkContext.broadcast(
        np.concatenate([_order_by_locality(cell_pivots), other_pivots])
    )
    n_cells, n_nearest = len(cell_pivots), min(n_nearest, len(sample))

    add_cells = partial(_add_cells, pivots=pivots, n_cells=n_cells)
    with_cells = stage(
        valid.mapInArrow(add_cells, "vec_id long, vector array<double>, cell long")
    )
    counts = with_cells.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    n_segments = max(1, math.ceil(n_rows / segment_rows))
    cells = Cells(sizes_to_offsets(sizes), max(1, math.ceil(n_rows / n_segments)))

    cell_ranges = pa.table(
        {"cell": np.arange(n_cells), "start": cells.bounds[:-1], "size": sizes}
    )
    segment = expr(
        f"(start + pmod(xxhash64(vector, vec_id), size)) div {cells.segment_rows}"
    )
    assigned = with_cells.join(broadcast(spark.createDataFrame(cell_ranges)), "cell")
    assigned = repartition_across_cores(
        assigned.select(*with_cells.columns, segment.alias("segment")), "segment"
    )
    segments = assigned.groupBy("segment").applyInArrow(
        lambda table: _build_segment(table, pivots, n_nearest), _SEGMENT_SCHEMA
    )
    return PermutationIndex(stage(segments), n_segments, pivots, n_nearest, cells)


def footrule_distances(
    segment: dict[str, np.ndarray],
    permutation: np.ndarray,
    cells: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the footrule distance from a query's permutation to that of each vector in a segment.

    A pivot missing from a permutation is ranked just past its end. Only shared pivots reduce the
    distance from its maximum, so only the inverted files of the query's pivots are read. If `cells`
    is given, vectors in all other cells keep the maximum distance.
    """
    cells = np.unique(segment["cells"]) if cells is None else cells
    n = len(permutation)
    # `searchsorted` is much faster when the lookup keys are in ascending order.
    pivot_ranks = permutation.argsort()
    keys = _inverted_file_keys(cells, permutation[pivot_ranks])
    file_ids = segment["file_keys"].searchsorted(keys) % len(segment["file_keys"])
    starts = segment["file_bounds"][file_ids]
    sizes = (segment["file_bounds"][file_ids + 1] - starts) * (
        segment["file_keys"][file_ids] == keys
    )
    postings = concat_ranges(starts, sizes)
    query_ranks = np.tile(pivot_ranks, len(cells)).repeat(sizes)
    max_ranks = np.maximum(segment["posted_places"][postings], query_ranks)
    similarity = np.bincount(
        segment["posted_rows"][postings], n - max_ranks, len(segment["ids"])
    )
    return n * (n + 1) - 2 * similarity.astype(np.int64)


def _find_nearest_in_segment(
    segment: dict, probe: dict, k: int, n_reranked: int
) -> pa.RecordBatch:
    """Rerank this segment's quota of top footrule candidates and return the query's `k` nearest."""
    ids, cells = segment["ids"], segment["cells"]
    # Only the smallest ids of duplicate vectors can be returned; keep the rest out of the quota.
    is_eligible = (ids != probe["vec_id"]) & (segment["copies"] <= k + 1)
    rows = np.flatnonzero(is_eligible & np.isin(cells, probe["cells"]))
    footrule = footrule_distances(segment, probe["order"], probe["cells"])[rows]
    quota = max(k, math.ceil(n_reranked * probe["share"]))
    candidates = np.sort(footrule * len(ids) + rows)[:quota] % len(ids)

    diffs = segment["vectors"].reshape(len(ids), -1)[candidates]
    diffs -= probe["vector"]
    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    nearest = np.lexsort((ids[candidates], distances))
    nearest = nearest[
        np.sort(np.unique(ids[candidates[nearest]], return_index=True)[1])[:k]
    ]
    columns = [
        np.full(len(nearest), probe["vec_id"]),
        ids[candidates[nearest]],
        distances[nearest],
        np.ceil((nearest >= k) * (nearest + 1) / probe["share"]).astype(np.int64),
        probe["turns"][probe["cells"].searchsorted(cells[candidates[nearest]])],
    ]
    return pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _iter_rows(table: pa.Table) -> Iterator[dict]:
    """Yield each row as a dict, converting list columns to NumPy arrays."""
    for row in zip(*table.columns):
        values = (
            v.values.to_numpy() if pa.types.is_list(v.type) else v.as_py() for v in row
        )
        yield dict(zip(table.column_names, values))


def _search_segment(
    segment_table: pa.Table, probes: pa.Table, k: int, n_reranked: int
) -> pa.Table:
    results = [
        _find_nearest_in_segment(segment, probe, k, n_reranked)
        for segment in _iter_rows(segment_table)
        for probe in _iter_rows(probes)
    ]
    return pa.Table.from_batches(results, _RESULT_SCHEMA).combine_chunks()


def route_queries(
    index: PermutationIndex, queries: DataFrame, n_probes: int, k: int = 10
) -> DataFrame:
    """Return one row per valid query and segment overlapping the query's `n_probes` nearest cells.

    If those cells are nearly empty, the query probes further cells to get more than `k` candidates.
    """
    _, _, pivots, n_nearest, cells = index
    n_cells = len(cells.bounds) - 1
    min_rows = _MIN_PROBED_ROWS + k

    def iter_probes(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in batched(_iter_rows(pa.table(batch)), _QUERY_BATCH_SIZE):
            vectors = np.array([query["vector"] for query in chunk])
            permutations = nearest_pivots(vectors, pivots.value, n_nearest).astype(
                np.int32
            )
            cell_rankings = nearest_pivots(vectors, pivots.value[:n_cells], n_cells)
            for query, permutation, nearest_cells in zip(
                chunk, permutations, cell_rankings
            ):
                for probe in cells.visits(nearest_cells, n_probes, min_rows):
                    yield {**query, "order": permutation, **probe}

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(iter_probes(batch), _QUERIES_PER_BLOCK):
                yield pa.RecordBatch.from_pylist(list(chunk), _PROBE_SCHEMA)

    dim = pivots.value.shape[1] if n_nearest else None
    valid_queries = _filter_valid_vectors(queries).where(size("vector") == lit(dim))
    return valid_queries.mapInArrow(route_batches, from_arrow_schema(_PROBE_SCHEMA))


def _find_top_k(
    index: PermutationIndex, queries: DataFrame, k: int, params: SearchParams
) -> DataFrame:
    """Return the top `k` `_RESULT_SCHEMA` rows per query, with `rank`. Hot segments are salted."""
    probes = stage(route_queries(index, queries, params.n_probes, k))
    group_keys = ("segment", "block")
    n_blocks = expr(f"ceil(count(*) / {_QUERIES_PER_BLOCK}) AS n_blocks")
    block_counts = stage(probes.groupBy("segment").agg(n_blocks))

    def group_by_block(df: DataFrame, block_sql: str) -> GroupedData:
        salted = (
            df.join(block_counts, "segment")
            .withColumn("block", expr(block_sql))
            .drop("n_blocks")
        )
        return repartition_across_cores(salted, *group_keys).groupBy(*group_keys)

    segments = group_by_block(index.segments, "explode(sequence(0, n_blocks - 1))")
    blocks = group_by_block(probes, "pmod(xxhash64(vec_id, vector), n_blocks)")
    results = segments.cogroup(blocks).applyInArrow(
        lambda segment_table, block: _search_segment(
            segment_table, block, k, params.n_reranked
        ),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    min_aggs = (F.min(name).alias(name) for name in ("score", *SearchParams._fields))
    deduplicated = results.groupBy("query_id", "vec_id").agg(*min_aggs)
    return top_k(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    n_reranked: int = N_RERANKED,
    n_probes: int = UNLIMITED,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    A query ranks the vectors in its `n_probes` nearest cells and reranks `n_reranked` of them, at
    least `k` per segment, by Euclidean distance (`score`). `tune_search_params` picks both values;
    setting both to `UNLIMITED` makes the search exact. Ties are broken by the smaller id. A query
    never matches its own id, and duplicate ids are returned once, with their minimum distance.
    Queries that would be invalid for indexing return no rows, as do all queries on an empty index.
    """
    results = _find_top_k(index, queries, k, SearchParams(n_reranked, n_probes))
    return results.select("query_id", "rank", "vec_id", "score")


def tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.96,
    n_samples: int = 128,
) -> SearchParams:
    """Estimate the search parameters needed to reach `target_recall` on representative queries.

    Uses a hash-based sample of `n_samples` queries. Their exact neighbours determine `n_probes`,
    and the footrule ranks of the neighbours found in those cells determine `n_reranked`. Each step
    gets half of the allowed recall loss. Clustered data therefore needs few probes, and unclustered
    data many. With no vectors, the minimum parameters are returned.
    """
    sample = stage(
        _filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"), "vector")
        .limit(n_samples)
    )
    sample = sample.withColumnRenamed("vector", "embedding")

    def estimate_param(name: str, n_probes: int) -> int:
        results = _find_top_k(index, sample, k, SearchParams(UNLIMITED, n_probes))
        return math.ceil(
            results.agg(percentile(name, (1 + target_recall) / 2)).first()[0] or 1
        )

    n_probes = estimate_param("n_probes", UNLIMITED)
    return SearchParams(
        max(estimate_param("n_reranked", n_probes), _MIN_TUNED_RERANKS), n_probes
    )


def measure_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    n_reranked: int = N_RERANKED,
    n_probes: int = UNLIMITED,
) -> float:
    """Return the recall@k of `search`, or 1 if the queries have no true neighbours.

    The ground truth comes from a brute-force search over all indexed vectors, segment by segment.
    """
    join_keys = ["query_id", "vec_id"]
    approximate = search(index, queries, k, n_reranked, n_probes)
    exact = search(index, queries, k, UNLIMITED, UNLIMITED).select(*join_keys)
    recall_sql = "nvl(try_divide(count(score), count(*)), 1)"
    return exact.join(approximate, join_keys, "left").selectExpr(recall_sql).first()[0]
