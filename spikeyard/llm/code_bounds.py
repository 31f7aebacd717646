"""Nearest codebook entry search with norm-of-sum bounds (Newling and Fleuret, 2016).

Each point stores the distance to its assigned entry and, per group of entries, a lower bound on the
distance to the others. Each value is stored with the iteration in which it was exact and is never
loosened in place. On later use, it is relaxed by the entries' net displacement since that
iteration. By the triangle inequality, this is at most the sum of the per-iteration drifts, and much
less if an entry has reversed direction. Only groups that the bounds cannot prune are rescanned.

All values are integers and square roots are rounded outwards, so the result matches a full scan.
"""

from typing import NamedTuple

import numpy as np

# Sentinel greater than any squared distance, used when a group has no other entry.
INFINITE_DISTANCE = 1 << 62
_MAX_EXACT_DOUBLE_INT = 1 << 53


class Bounds(NamedTuple):
    """Assignment state: arrays with one row per point; the last two have one column per group."""

    entry: np.ndarray
    squared: np.ndarray
    squared_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    root = np.sqrt(squares).astype(np.int64)
    return root - (root * root > squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    root = _floor_sqrt(squares)
    return root + (root * root < squares)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def net_displacements(history: np.ndarray) -> np.ndarray:
    """Return each entry's displacement from every iteration to the latest codebook, rounded up."""
    return _ceil_sqrt(_squared_norms(history - history[-1]))


def _two_nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each point's nearest entry (first on ties) and two smallest squared distances."""
    dot_products = (points @ entries.T.astype(points.dtype)).astype(np.int64)
    partial_sq_dist = _squared_norms(entries) - 2 * dot_products
    rows = np.arange(len(points))
    nearest = partial_sq_dist.argmin(axis=1)
    sq_norms = _squared_norms(points).astype(np.int64)
    min_sq_dist = partial_sq_dist[rows, nearest] + sq_norms
    partial_sq_dist[rows, nearest] = INFINITE_DISTANCE - sq_norms
    return nearest, min_sq_dist, partial_sq_dist.min(axis=1) + sq_norms


def reassign(
    points: np.ndarray,
    bounds: Bounds,
    history: np.ndarray,
    group_size: int,
    settle: bool,
) -> np.ndarray:
    """Update `bounds` in place for the latest codebook in `history`; ties go to the lower index.

    If `settle` is true, recompute every point's exact distance to its assigned entry. Use all-zero
    bounds for points that have never been assigned. Returns the groups rescanned count per point.
    """
    iteration = len(history) - 1
    codebook = history[-1]
    group_starts = np.arange(0, len(codebook), group_size)
    displacements = net_displacements(history)
    group_displacements = np.maximum.reduceat(displacements, group_starts, axis=1)
    lower = (
        bounds.lower
        - group_displacements[bounds.lower_round, np.arange(len(group_starts))]
    )

    def find_candidate_groups() -> np.ndarray:
        upper = (
            _ceil_sqrt(bounds.squared)
            + displacements[bounds.squared_round, bounds.entry]
        )
        return lower <= upper[:, None]

    is_stale = find_candidate_groups().any(axis=1) | settle
    bounds.squared[is_stale] = _squared_norms(
        points[is_stale] - codebook[bounds.entry[is_stale]]
    )
    bounds.squared_round[is_stale] = iteration

    rescan_mask = find_candidate_groups()
    rescan_rows = np.flatnonzero(rescan_mask.any(axis=1))
    # If a point is reassigned, the lower bound of its previous group must cover its previous entry.
    rescan_mask[rescan_rows, bounds.entry[rescan_rows] // group_size] = True

    max_abs_value = int(max(np.abs(points).max(initial=0), np.abs(codebook).max()))
    if points.shape[1] * max_abs_value**2 < _MAX_EXACT_DOUBLE_INT:
        points = points.astype(np.float64)
    nearest, min_sq_dist, second_sq_dist = np.full(
        (3, *rescan_mask.shape), INFINITE_DISTANCE
    )
    for group, start in enumerate(group_starts):
        rows = np.flatnonzero(rescan_mask[:, group])
        scan_result = _two_nearest(points[rows], codebook[start : start + group_size])
        nearest[rows, group], min_sq_dist[rows, group], second_sq_dist[rows, group] = (
            scan_result
        )

    best_index = rescan_rows, min_sq_dist[rescan_rows].argmin(axis=1)
    bounds.entry[rescan_rows] = group_starts[best_index[1]] + nearest[best_index]
    bounds.squared[rescan_rows] = min_sq_dist[best_index]
    min_sq_dist[best_index] = second_sq_dist[best_index]
    bounds.lower[rescan_mask] = _floor_sqrt(min_sq_dist[rescan_mask])
    bounds.lower_round[rescan_mask] = iteration
    return rescan_mask.sum(axis=1)
