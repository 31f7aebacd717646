"""K-means over all rows, initialized with k-means|| (Bahmani et al., 2012).

Sampling is based on a hash of each row's key, so the result does not depend on partitioning.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, count, lit

from spikeyard.functions.vectors import number_sql

_SEEDING_PASSES = 3
_DRAWS_PER_CENTRE = 24
_RESTARTS = 20
_CONVERGENCE_TOLERANCE = 0.01


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((x[:, None] - c) ** 2 for x, c in zip(points.T, centres.T))


def _with_nearest_centre(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the nearest centre's index (`place`) and squared `distance`. Suited to many centres."""

    @arrow_udf("place long, distance double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        distances = _squared_distances(matrix, centres)
        arrays = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(arrays, ["place", "distance"])

    return points.withColumn("nearest", find_nearest(array(*features))).select(
        "*", "nearest.*"
    )


def _build_coreset(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> np.ndarray:
    """Summarize the points as a few hundred small clusters, one `[size, *mean]` row each.

    Candidate centres are sampled in proportion to their squared distance from earlier candidates,
    so even a few outliers get their own clusters.
    """
    candidates = np.empty((0, len(features)))
    weighted = points.withColumn("distance", lit(1.0))
    for step in range(_SEEDING_PASSES):
        uniform = (
            f"(shiftrightunsigned(xxhash64({key}, {step}), 12) + 0.5D) / {2.0**52}D"
        )
        ranked = weighted.filter("distance > 0").orderBy(
            F.expr(f"-ln({uniform}) / distance"), key
        )
        candidates = np.vstack(
            [
                candidates,
                *ranked.limit(_DRAWS_PER_CENTRE * k).select(*features).collect(),
            ]
        )
        if not len(candidates):
            return candidates
        weighted = _with_nearest_centre(points, features, candidates)
    clusters = weighted.groupBy("place").agg(count("*"), *map(avg, features))
    return np.array(sorted(clusters.collect()), dtype=float)[:, 1:]


def _fit_weighted_centres(
    sizes: np.ndarray, means: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit up to `k` centres to the coreset using k-means++ and Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centres, weights = means[:0], sizes
    while len(centres) < k and weights.sum() > 0:
        centres = np.vstack(
            [centres, means[rng.choice(len(means), p=weights / weights.sum())]]
        )
        weights = sizes * _squared_distances(means, centres).min(axis=1)
    inertia = np.inf
    while (distances := _squared_distances(means, centres)).min(
        axis=1
    ) @ sizes < inertia:
        inertia = distances.min(axis=1) @ sizes
        labels = distances.argmin(axis=1)
        member_weights = sizes * (labels == np.unique(labels)[:, None])
        centres = member_weights @ means / member_weights.sum(axis=1, keepdims=True)
    return centres


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 0-based index of the centre nearest to a row's features."""
    distances = [
        " + ".join(
            f"pow({name} - {number_sql(value)}, 2)"
            for name, value in zip(features, centre)
        )
        for centre in centres
    ]
    structs = [
        f"struct({expr} AS distance, {i} AS place)" for i, expr in enumerate(distances)
    ]
    return F.expr(f"array_min(array({', '.join(structs)})).place")


def fit_centres(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> np.ndarray:
    """Fit `k` centres to standardized features and return them in ascending order.

    Returns fewer centres if there are fewer than `k` distinct points. Iterates until convergence,
    scanning the full table and collecting at most `k` rows each time.
    """
    coreset = _build_coreset(points, key, features, k)
    if not len(coreset):
        return np.zeros((1, len(features)))
    sizes, means = coreset[:, 0], coreset[:, 1:]
    centres = min(
        (_fit_weighted_centres(sizes, means, k, seed) for seed in range(_RESTARTS)),
        key=lambda candidate: _squared_distances(means, candidate).min(axis=1) @ sizes,
    )
    while True:
        previous_centres = centres.copy()
        cluster_means = points.groupBy(nearest_centre(features, centres)).avg(*features)
        for index, *mean in cluster_means.collect():
            centres[index] = mean
        if np.abs(centres - previous_centres).max() < _CONVERGENCE_TOLERANCE:
            return np.unique(centres, axis=0)
