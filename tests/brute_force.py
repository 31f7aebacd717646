"""NumPy reference implementations of computations shared by several jobs."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tests.building import read_rows


def finite(value: float | None) -> bool:
    """Return whether a value is a finite number."""
    return value is not None and math.isfinite(value)


def spikes_of(neuron: dict) -> np.ndarray:
    """Return a neuron's finite spike times in ascending order."""
    return np.sort([time for time in neuron["spike_times"] or [] if finite(time)])


def group_by(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    """Group rows by the `key` column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def is_memory_test(trial: dict) -> bool:
    """Return whether a trial is a recognition trial labelled old or new."""
    return trial["stim_phase"] == "recognition" and trial["new_old_labels_recog"] in (
        "old",
        "new",
    )


def has_category(trial: dict) -> bool:
    """Return whether a trial's image has a category."""
    return trial["category_name"] is not None


def old_flags(trials: list[dict]) -> np.ndarray:
    """Return a boolean mask of the trials that show a previously seen image."""
    return np.array([trial["new_old_labels_recog"] == "old" for trial in trials])


def session_responses(
    data_dir: str, wanted: Callable[[dict], bool] = bool
) -> Iterator[tuple[list[dict], list[dict], np.ndarray]]:
    """Yield each session's neurons, timed trials matching `wanted`, and spike count matrix."""
    valid_trials = [
        t
        for t in read_rows(data_dir, "trials")
        if finite(t["stim_on_time"]) and wanted(t)
    ]
    trials = group_by(valid_trials, "session_id")
    for session_id, neurons in group_by(
        read_rows(data_dir, "neurons"), "session_id"
    ).items():
        if session_id is not None and trials[session_id]:
            onsets = np.array([[trial["stim_on_time"]] for trial in trials[session_id]])
            window_masks = [
                (s >= onsets) & (s < onsets + 1) for s in map(spikes_of, neurons)
            ]
            yield neurons, trials[session_id], np.column_stack(
                [mask.sum(axis=1) for mask in window_masks]
            )


def area_under_curve(scores: np.ndarray, is_old: np.ndarray) -> float | None:
    """Return ROC AUC: the fraction of old/new pairs where old scores higher, ties counting half."""
    signs = np.sign(scores[is_old][:, None] - scores[~is_old])
    return float(signs.mean() + 1) / 2 if signs.size else None
