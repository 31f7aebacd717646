"""Spike counts after stimulus onset, used as input to the tuning and memory analyses.

A neuron's response to a trial in its session is its spike count in the one-second window after
stimulus onset.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from spikeyard.functions.numbers import is_finite
from spikeyard.operators.blocks import list_offsets
from spikeyard.operators.windows import count_between, explode_windows, with_windows

RESPONSE_SECONDS = 1.0


def filter_timed_trials(trials: DataFrame) -> DataFrame:
    """Keep trials with a session and a finite onset, which are required to compute a response."""
    return trials.filter(isnotnull("session_id") & is_finite("stim_on_time"))


def filter_categorized_trials(trials: DataFrame) -> DataFrame:
    """Keep timed trials with a non-null image category."""
    return filter_timed_trials(trials).filter("category_name IS NOT NULL")


def filter_recognition_trials(trials: DataFrame) -> DataFrame:
    """Keep labeled recognition trials and add `is_old`, true if the image was shown before."""
    labeled = trials.filter(
        "stim_phase = 'recognition' AND new_old_labels_recog IN ('old', 'new')"
    )
    return labeled.withColumn("is_old", expr("new_old_labels_recog = 'old'"))


def _compute_packed_responses(
    neurons: DataFrame,
    trials: DataFrame,
    extra_cols: Sequence[str],
    apart: Sequence[str] = (),
) -> DataFrame:
    window_bounds = [
        "stim_on_time",
        f"stim_on_time + {RESPONSE_SECONDS}D AS response_end",
    ]
    windows = trials.selectExpr("session_id", *apart, *window_bounds, *extra_cols)
    response = count_between("stim_on_time", "response_end")
    packed = with_windows(neurons, windows, *apart)
    return packed.withColumn("response", response).drop("spike_times")


def responses(neurons: DataFrame, trials: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one `response` row per neuron and timed trial in its session, including zeros."""
    return explode_windows(
        _compute_packed_responses(neurons, trials, extra_cols), "response"
    )


def build_response_arrays(
    neurons: DataFrame, trials: DataFrame, *extra_cols: str, apart: Sequence[str] = ()
) -> DataFrame:
    """Return `responses` packed into arrays for compact storage and shuffling.

    Each row holds one neuron and a bounded number of its trials, as parallel arrays of `response`
    and each trial column in `extra_cols`. Trials with different `apart` values never share a row.
    """
    packed = _compute_packed_responses(neurons, trials, extra_cols, apart)
    return packed.select("*", *(f"windows.{name}" for name in extra_cols)).drop(
        "windows"
    )


def to_trial_matrix(table: pa.Table, value_col: str) -> tuple[pa.Table, np.ndarray]:
    """Pivot `build_response_arrays` rows into neurons sorted by id and a neuron-by-trial matrix."""
    _, first_idx, row_idx = np.unique(
        table["neuron_id"], return_index=True, return_inverse=True
    )
    trial_ids, col_idx = np.unique(
        pc.list_flatten(table["trial_id"]), return_inverse=True
    )
    matrix = np.zeros((len(first_idx), len(trial_ids)))
    lengths = np.diff(list_offsets(table[value_col]))
    matrix[row_idx.repeat(lengths), col_idx] = pc.list_flatten(table[value_col])
    return table.drop_columns(["trial_id", value_col]).take(first_idx), matrix


def condition_totals(responses_df: DataFrame, *condition_cols: str) -> DataFrame:
    """Aggregate `responses` to `n_trials`, `total` and `total_squares` per neuron and condition."""
    return responses_df.groupBy("neuron_id", *condition_cols).agg(
        expr("count(*) AS n_trials"),
        expr("sum(response) AS total"),
        expr("sum(response * response) AS total_squares"),
    )


def squared_deviations(n: str, total: str, total_squares: str) -> str:
    """Build SQL for the sum of squared deviations of integers; exactly 0 if they are all equal."""
    decimal_n, decimal_total = (
        f"CAST({name} AS DECIMAL(18, 0))" for name in (n, total)
    )
    return f"(CAST({decimal_n} * {total_squares} - {decimal_total} * {total} AS DOUBLE) / {n})"
