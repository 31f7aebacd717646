"""Test product quantisation with distance-bound pruning against brute-force Lloyd's algorithm."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spikeyard.llm import code_bounds, jobs, vector_codes
from tests.building import read_rows
from tests.comparing import assert_rows


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_quantize(vectors, n_subspaces=4, n_centroids=256, n_iterations=4):
    """Return the codes, squared errors and codebooks. The vectors must be sorted by ID."""
    scaled = np.floor(np.array(vectors, float) * 1024).astype(int)
    codes, errors, codebooks = [], 0, []
    for points in np.split(scaled, n_subspaces, axis=1):
        codebook = points[:n_centroids].copy()
        for _ in range(n_iterations):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for code in set(nearest):
                codebook[code] = (
                    points[nearest == code].sum(axis=0) // (nearest == code).sum()
                )
        distances = squared_distances(points, codebook)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
        codebooks.append(codebook)
    return [bytes(code) for code in zip(*codes)], errors.tolist(), np.array(codebooks)


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", *(f"'x' AS `{n}`" for n in ("_row", "a.b", "components", "code"))
    )


def initial_bounds(n_points, n_groups):
    per_point = np.zeros((3, n_points), int)
    per_group = np.zeros((2, n_points, n_groups), int)
    return code_bounds.Bounds(*per_point, *per_group)


def test_sample_codes_match_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    codes, errors, codebooks = brute_force_quantize([row["embedding"] for row in rows])
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    codebook_digest = hashlib.sha256(
        ",".join(str(x) for x in codebooks.flat).encode()
    ).hexdigest()
    expected = [
        (
            row["vec_id"],
            code.hex(),
            error,
            error_by_label[row["label"]],
            codebook_digest,
        )
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_rows(jobs.compress_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize(("entries", "spread"), [(7, 1 / 1024), (256, 1e5)])
def test_handles_invalid_vectors_duplicates_and_ties(spark, entries, spread):
    vectors = (np.random.default_rng(1).integers(-2, 3, (120, 4)) * spread).tolist()
    valid = [*enumerate(vectors), (119, vectors[-1]), (None, [0.0, -1e-9, 0.0, 0.0])]
    invalid = [None, [], [1.0] * 3, [1.0] * 6]
    invalid += [[1.0, 1.0, 1.0, value] for value in (None, math.nan, -math.inf)]
    df = embeddings(spark, [(-1, vector) for vector in invalid] + valid[::-1])

    actual = vector_codes.compress(df, parts=2, entries=entries, rounds=2, group_size=3)
    codes, errors, codebooks = brute_force_quantize(
        [vector for _, vector in valid], 2, entries, 2
    )
    expected = [
        (vec_id, code, error, "x")
        for (vec_id, _), code, error in zip(valid, codes, errors)
    ]
    assert_rows(actual.rows.select("vec_id", "code", "error", "components"), expected)
    assert actual.codebooks.tolist() == codebooks.tolist()

    originals = dict(valid)
    for row in vector_codes.decompress(actual).collect():
        scaled = np.floor(
            1024 * np.array([row.embedding, originals[row.vec_id]])
        ).astype(int)
        assert ((scaled[0] - scaled[1]) ** 2).sum() == row.error


def test_returns_no_rows_without_valid_vectors(spark):
    actual = vector_codes.compress(embeddings(spark, [(1, None), (2, [])]))
    assert actual.codebooks.size == 0 and vector_codes.decompress(actual).isEmpty()
    assert vector_codes.compress(embeddings(spark, [])).rows.isEmpty()


def test_raises_when_squared_error_would_overflow_long(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        vector_codes.compress(embeddings(spark, [(1, [1e300, 0.0, 0.0, 0.0])]))


@given(st.integers(0, 2**32), st.integers(1, 9), st.sampled_from([2, 30, 1000]))
def test_bound_pruning_does_not_change_assignments(seed, group_size, extent):
    rng = np.random.default_rng(seed)
    points = rng.integers(-extent, extent, (60, 2))
    history = []
    codebook = points[:9]
    bounds = initial_bounds(60, -(-9 // group_size))
    for is_last in [False] * 7 + [True]:
        history.append(codebook := codebook + rng.integers(-1, 2, codebook.shape))
        code_bounds.reassign(
            points, bounds, np.stack(history), group_size, settle=is_last
        )
        assert (
            bounds.entry == squared_distances(points, codebook).argmin(axis=1)
        ).all()
    assert (bounds.squared == squared_distances(points, codebook).min(axis=1)).all()


def test_oscillating_centroid_does_not_trigger_rescan():
    # The second centroid's cumulative drift is 360, far more than the gap of 100 between centroids.
    history = np.array([[[0], [100 + 40 * (iteration % 2)]] for iteration in range(10)])
    points = np.array([[0]])
    bounds = initial_bounds(1, 2)
    rescans = [
        code_bounds.reassign(points, bounds, history[:n], 1, False)[0]
        for n in range(1, 11)
    ]
    assert rescans == [2] + [0] * 9
    assert not bounds.lower_round.any()
