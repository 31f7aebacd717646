"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spikeyard.llm import jobs, permutation_index
from tests.building import make_df
from tests.comparing import assert_rows, rows_of


def exact_neighbours(vectors: dict, query_ids: list[int], k: int = 10) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - np.array(vectors[query_id], float), axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ]
        rows += [
            (query_id, n, ids[i], float(distances[i]))
            for n, i in enumerate(nearest[:k], 1)
        ]
    return rows


def compute_recall(actual: list[tuple], exact: list[tuple]) -> float:
    assert len(actual) == len(exact)
    return len(
        {(q, v) for q, _, v, _ in actual} & {(q, v) for q, _, v, _ in exact}
    ) / len(exact)


def test_job_meets_recall_target_with_exact_distances(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    actual = rows_of(jobs.nearest_neighbours(spark, sample_dir))
    assert (
        compute_recall(
            actual, exact_neighbours(vectors, [n for n in vectors if n % 100 == 0])
        )
        >= 0.9
    )
    assert (
        actual
        == sorted(actual)
        == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    )
    assert all(
        math.isclose(d, math.dist(vectors[q], vectors[v])) for q, _, v, d in actual
    )


def test_meets_recall_target_on_unclustered_vectors_across_segments(spark, tmp_path):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(24_000, 64))))
    table = pa.table({"vec_id": list(vectors), "embedding": list(vectors.values())})
    pq.write_table(table, tmp_path / "vectors.parquet")
    df = spark.read.parquet(str(tmp_path))
    index = permutation_index.build_index(df)
    assert index.n_segments == 3
    assert index.segments.selectExpr("sum(size(ids))").first()[0] == len(vectors)
    actual = rows_of(permutation_index.search(index, df.filter("vec_id % 200 = 0")))
    assert (
        compute_recall(actual, exact_neighbours(vectors, list(range(0, 24_000, 200))))
        >= 0.9
    )


def test_measured_recall_matches_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(400, 16)).astype(np.float32))
    )
    df = make_df(
        spark,
        "vec_id embedding",
        [(vec_id, v.tolist()) for vec_id, v in vectors.items()],
    )
    coarse_index = permutation_index.build_index(df, n_pivots=16, n_nearest=4)
    queries = df.filter("vec_id % 10 = 0")
    actual = rows_of(permutation_index.search(coarse_index, queries, n_reranked=20))
    expected = compute_recall(
        actual, exact_neighbours(vectors, list(range(0, 400, 10)))
    )
    assert 0 < expected < 1
    assert math.isclose(
        permutation_index.measure_recall(coarse_index, queries, n_reranked=20), expected
    )
    assert permutation_index.measure_recall(coarse_index, queries.limit(0)) == 1


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    valid = {vec_id: [1.0, 1.0] for vec_id in range(20, 5, -1)} | {
        0: [3.0, 1.0],
        1: [3e38, -3e38],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid.items(),
        (7, [1.0, 1.0]),
        (None, [3.0, 1.0]),
        *enumerate(invalid, 100),
    ]
    vectors = make_df(
        spark, "vec_id embedding vector segment", [(*row, "x", "y") for row in rows]
    )
    index = permutation_index.build_index(vectors, segment_rows=8)
    assert_rows(
        permutation_index.search(index, vectors), exact_neighbours(valid, list(valid))
    )

    subset = vectors.filter("vec_id < 7")
    actual = permutation_index.search(
        permutation_index.build_index(subset), subset.filter("vec_id = 0")
    )
    assert_rows(actual.select("rank", "vec_id"), [(1, 6), (2, 1)])
    empty_index = permutation_index.build_index(vectors.limit(0))
    assert permutation_index.search(empty_index, vectors).isEmpty()


def test_inverted_index_footrule_distances_match_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 5))
    df = make_df(spark, "vec_id embedding", enumerate(vectors))
    index = permutation_index.build_index(df, n_pivots=20, n_nearest=6)
    segment = {
        name: np.array(value) for name, value in index.segments.first().asDict().items()
    }
    permutations = permutation_index.nearest_pivots(vectors, index.pivots.value, 6)
    distances = np.linalg.norm(vectors[:, None] - index.pivots.value, axis=2)
    ranks = np.minimum(distances.argsort().argsort(), 6)
    expected = np.abs(ranks - ranks[0]).sum(axis=1)
    assert (
        permutation_index.footrule_distances(segment, permutations[0]).tolist()
        == expected.tolist()
    )


def evaluate_tuned_search(spark, path, matrix: np.ndarray) -> tuple[float, float, int]:
    """Return a tuned search's recall, mean fraction of segments probed, and max segment size."""
    vectors = dict(enumerate(matrix))
    query_ids = list(range(0, len(matrix), 100))
    pq.write_table(pa.table({"vec_id": list(vectors), "embedding": list(matrix)}), path)
    df = spark.read.parquet(str(path))
    index = permutation_index.build_index(
        df, n_pivots=256, n_nearest=32, segment_rows=256
    )
    params = permutation_index.tune_search_params(index, df)
    queries = df.filter("vec_id % 100 = 0")
    actual = rows_of(permutation_index.search(index, queries, 10, *params))
    total_probes = permutation_index.route_queries(
        index, queries, params.n_probes
    ).count()
    n_rows, max_segment_size = index.segments.selectExpr(
        "sum(size(ids))", "max(size(ids))"
    ).first()
    assert n_rows == len(matrix)
    recall = compute_recall(actual, exact_neighbours(vectors, query_ids))
    return recall, total_probes / len(query_ids) / index.n_segments, max_segment_size


def test_fraction_of_segments_probed_decreases_with_table_size(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = 3 * rng.normal(size=(200, 16))
    matrix = centres[rng.integers(200, size=40_000)] + rng.normal(size=(40_000, 16))
    small_recall, small_fraction, _ = evaluate_tuned_search(
        spark, tmp_path / "small", matrix[:10_000]
    )
    large_recall, large_fraction, _ = evaluate_tuned_search(
        spark, tmp_path / "large", matrix
    )
    assert min(small_recall, large_recall) >= 0.9
    assert large_fraction < 0.6 * small_fraction < 0.3


def test_heavily_duplicated_vector_is_split_across_segments_and_recall_stays_high(
    spark, tmp_path
):
    matrix = np.random.default_rng(4).normal(size=(12_000, 16))
    matrix[::3] = 0.01
    recall, _, max_segment_size = evaluate_tuned_search(
        spark, tmp_path / "vectors", matrix
    )
    assert recall >= 0.9
    assert max_segment_size < 2 * 256
