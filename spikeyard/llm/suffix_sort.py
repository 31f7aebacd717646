"""NumPy routines that run within a single task of suffix-array deduplication.

A *window* is a substring of `length` bytes. Its *anchor* (minimizer) is the position whose next few
bytes, the *anchor prefix*, have the lowest hash. This depends only on the window's content, so equal
windows have their anchors at the same offset, and only suffixes that start at anchors need sorting.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spikeyard.llm.batches import sliding_uint64, concat_ranges

_WINDOWS_PER_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
# Fibonacci hashing: an odd constant, 2^64 over the golden ratio, that mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are relative to each text."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    lead_hash: np.ndarray
    # Whether the run repeats the previous run, as all runs inside a periodic region do.
    is_echo: np.ndarray


def anchor_prefix_bytes(length: int) -> int:
    """Return the anchor prefix size: a power of two near a third of a window, and at least 8."""
    return max(8, 1 << (length // 3).bit_length() - 1)


def _hash_anchor_prefixes(data: np.ndarray, prefix_size: int) -> np.ndarray:
    hashes = sliding_uint64(data) * _HASH_MULTIPLIER
    n_hashed = 8
    while n_hashed < prefix_size:
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-n_hashed] * _HASH_MULTIPLIER + hashes[n_hashed:]
        ) * _HASH_MULTIPLIER
        n_hashed *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_repeated_runs(
    data: np.ndarray,
    run_starts: np.ndarray,
    n_windows: np.ndarray,
    candidates: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask over the runs, marking `candidates` that exactly repeat the preceding bytes."""
    is_repeated = np.zeros(len(run_starts), bool)
    periods = np.diff(run_starts, prepend=0)
    for period in np.unique(periods[candidates]):
        n_mismatches = np.concatenate([[0], np.cumsum(data[period:] != data[:-period])])
        run_idx = candidates[periods[candidates] == period]
        start = run_starts[run_idx] - period
        is_repeated[run_idx] = (
            n_mismatches[start] == n_mismatches[start + n_windows[run_idx] + length - 1]
        )
    return is_repeated


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[Runs]:
    """Yield runs covering every window, in chunks whose size is independent of text length."""
    prefix_size = anchor_prefix_bytes(length)
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        hashes = _hash_anchor_prefixes(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1],
            prefix_size,
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, length - prefix_size + 1)

        is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        row_idx = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        max_windows = offsets[row_idx + 1] - length + 1 - (chunk_start + run_starts)
        n_windows = np.minimum(np.diff(run_starts, append=len(minimizers)), max_windows)
        anchor = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        shift = chunk_start - offsets[row_idx]
        prefix_hashes = hashes[anchor].view(np.int64)
        same_prefix = (np.diff(prefix_hashes) == 0) & (np.diff(row_idx) == 0)
        candidates = 1 + np.flatnonzero(same_prefix & (n_windows[1:] > 0))
        is_repeated = _find_repeated_runs(
            data[chunk_start : chunk_start + len(minimizers) + length],
            run_starts,
            n_windows,
            candidates,
            length,
        )
        runs = (
            row_idx,
            run_starts + shift,
            n_windows,
            anchor + shift,
            prefix_hashes,
            is_repeated,
        )
        yield Runs(*(column[n_windows > 0] for column in runs))


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys` (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a random pivot's digit, and only the equal partition
    advances to the next digit. Each iteration is vectorised across all partitions.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        digits = keys[rows, depths[partition_ids]]
        subpartition_ids = 3 * partition_ids + (digits >= pivots) + (digits > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]
        counts = np.bincount(subpartition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """Sorted byte strings of at most `width` bytes, with their longest common prefix (LCP) array."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
    ):
        width = width // 8 * 8 + 8
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        strings = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        strings *= np.arange(width) < sizes[:, None]
        order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
        mismatches = strings[order[1:]] != strings[order[:-1]]
        mismatches[:, -1] = True
        self._shared = np.concatenate([[width], mismatches.argmax(axis=1)])
        self._rank = np.argsort(order)

    def classes(self, n_bytes: int) -> np.ndarray:
        """Return each string's zero-based dense rank by its first `n_bytes` bytes."""
        return np.cumsum(self._shared < n_bytes)[self._rank]


def find_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    anchor_ranks: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the duplicate windows in one bucket of runs.

    `data` and `offsets` hold the runs' bytes, `anchors` are relative to each run's start, and
    `anchor_ranks` give the anchors' order in the corpus. Two windows are equal if their suffixes
    match up to the window end and the bytes before their anchors match back to the window start.

    Returns two masks indexed by run and window: the windows that occur earlier within the bucket,
    and the remaining windows whose anchor prefix is on the boundary and may occur in another bucket.
    """
    max_anchor_offset = length - anchor_prefix_bytes(length)
    sizes = np.diff(offsets)
    anchor_positions = offsets[:-1] + anchors
    suffixes = SortedStrings(data, anchor_positions, sizes - anchors, length)
    preceding = SortedStrings(
        data[::-1], len(data) - anchor_positions, anchors, max_anchor_offset
    )

    is_repeated = np.zeros((len(anchors), max_anchor_offset + 1), bool)
    for n_before in range(max_anchor_offset + 1):
        run_idx = np.flatnonzero(
            (n_before <= anchors) & (anchors - n_before + length <= sizes)
        )
        window_keys = suffixes.classes(length - n_before) * len(
            anchors
        ) + preceding.classes(n_before)
        group_ids = (
            pa.array(window_keys[run_idx]).dictionary_encode().indices.to_numpy()
        )
        min_ranks = np.full(len(run_idx), anchor_ranks.max())
        np.minimum.at(min_ranks, group_ids, anchor_ranks[run_idx])
        is_repeated[run_idx, anchors[run_idx] - n_before] = (
            anchor_ranks[run_idx] > min_ranks[group_ids]
        )

    prefix_ranks = suffixes.classes(anchor_prefix_bytes(length))
    on_boundary = (prefix_ranks == 0) | (prefix_ranks == prefix_ranks.max())
    in_bounds = np.arange(max_anchor_offset + 1) <= (sizes - length)[:, None]
    return is_repeated, in_bounds & ~is_repeated & on_boundary[:, None]
