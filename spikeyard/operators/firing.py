"""Firing statistics for individual neurons and whole sessions. Per-spike rows are never shuffled."""

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    size,
    sort_array,
)

from spikeyard.functions import trains
from spikeyard.functions.numbers import finite_or_null, is_finite
from spikeyard.operators.keyed import colocate_by_key, count_by, lookup, union_by_name
from spikeyard.operators.ordered import with_preceding_aggregates
from spikeyard.operators.windows import spikes_per_window
from spikeyard.runtime import materialize

REFRACTORY_SECONDS = 0.003
PRESENCE_BLOCK_SECONDS = 10
# Checks a neuron must pass to be usable. Failures are reported in this order.
QUALITY_CHECKS = {
    "snr": "snr >= 2 AND NOT isnan(snr)",
    "isolation": "isolation_dist >= 15 AND NOT isnan(isolation_dist)",
    "refractory": "violation_share < 0.01",
    "presence": "presence >= 0.8",
}

_SPIKE_ORDER_WINDOW = "OVER (PARTITION BY neuron_id ORDER BY position)"
_SMOOTHING_BLOCK_SECONDS = 65536
# The reciprocal of the quantile sketch's rank error.
_QUANTILE_ACCURACY = 1000


def explode_spikes(neurons: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per finite spike: `session_id`, `neuron_id`, `extra_cols` and `spike_time`."""
    spike_time = explode("spike_times").alias("spike_time")
    spikes = neurons.select("session_id", "neuron_id", *extra_cols, spike_time)
    return spikes.filter(is_finite("spike_time"))


def _explode_sorted_spikes(neurons: DataFrame) -> DataFrame:
    """Return one row per finite spike with its `time` and `position` in the sorted `spikes` array.

    Whole-stage codegen passes the array by reference, so looking up an adjacent spike is nearly
    free, whereas a higher-order function over the array would be interpreted.
    """
    sorted_spikes = trains.ordered_spikes("spike_times").alias("spikes")
    return (
        neurons.select("session_id", "neuron_id", sorted_spikes)
        .selectExpr("*", "posexplode_outer(spikes) AS (position, time)")
        .filter("time IS NOT NULL")
    )


def with_intervals(neurons: DataFrame) -> DataFrame:
    """Add each neuron's sorted finite `spikes`, their `gaps`, `mean_interval` and `cv`."""
    # The explode stops predicate pushdown from inlining the sort into the per-spike lambdas.
    return (
        neurons.withColumn(
            "spikes", explode(array(trains.ordered_spikes("spike_times")))
        )
        .withColumn("gaps", trains.intervals("spikes"))
        .withColumn("mean_interval", trains.mean_interval("spikes"))
        .withColumn("cv", trains.coefficient_of_variation("gaps", "mean_interval"))
    )


def interspike_intervals(neurons: DataFrame) -> DataFrame:
    """Compute the count, mean, median, maximum and CV of each neuron's interspike intervals."""
    return (
        with_intervals(neurons)
        .withColumn("ranked_gaps", sort_array("gaps"))
        .select(
            "neuron_id",
            size("gaps").cast("long").alias("n_intervals"),
            "mean_interval",
            trains.sorted_median("ranked_gaps").alias("median_interval"),
            array_max("gaps").alias("max_interval"),
            "cv",
        )
    )


def unit_quality_screen(neurons: DataFrame) -> DataFrame:
    """Compute each neuron's refractory violation and presence ratios and failed `QUALITY_CHECKS`."""
    blocks = (
        f"array_distinct(transform(spikes, t -> floor(t / {PRESENCE_BLOCK_SECONDS})))"
    )
    metrics = materialize(
        with_intervals(neurons).select(
            "neuron_id",
            "session_id",
            "snr",
            "isolation_dist",
            trains.fraction_below("gaps", REFRACTORY_SECONDS).alias("violation_share"),
            expr(blocks).alias("blocks"),
        )
    )
    active_blocks = metrics.select("session_id", explode("blocks")).dropna().distinct()
    failures = ", ".join(
        f"IF({check}, NULL, '{name}')" for name, check in QUALITY_CHECKS.items()
    )
    return (
        lookup(
            metrics,
            count_by(active_blocks, ["session_id"], "n_blocks"),
            ["session_id"],
            "left",
        )
        .withColumn("presence", expr("size(blocks) / n_blocks"))
        .withColumn("failed", expr(f"array_compact(array({failures}))"))
        .selectExpr(
            "neuron_id",
            "violation_share",
            "presence",
            "failed",
            "size(failed) = 0 AS usable",
        )
    )


def spike_bursts(neurons: DataFrame, max_gap: float, min_spikes: int) -> DataFrame:
    """Find runs of at least `min_spikes` spikes with consecutive spikes at most `max_gap` apart."""

    def within_gap(offset: int) -> str:
        gap = f"get(spikes, position + {offset + 1}) - get(spikes, position + {offset})"
        return f"nvl({gap} <= {max_gap}D, false)"

    is_start = " AND ".join(
        [f"NOT {within_gap(-1)}", *map(within_gap, range(min_spikes - 1))]
    )
    is_end = " AND ".join(
        [f"NOT {within_gap(0)}", *map(within_gap, range(1 - min_spikes, 0))]
    )
    # Only the first and last spike of each burst are shuffled.
    return (
        _explode_sorted_spikes(neurons)
        .selectExpr(
            "neuron_id",
            "position",
            "time",
            f"{is_start} AS opens",
            f"{is_end} AS closes",
        )
        .filter("opens OR closes")
        .selectExpr(
            "neuron_id",
            "opens",
            f"int(count_if(opens) {_SPIKE_ORDER_WINDOW}) AS burst_index",
            "time AS start_time",
            f"IF(closes, time, lead(time) {_SPIKE_ORDER_WINDOW}) AS end_time",
            f"IF(closes, 1, lead(position) {_SPIKE_ORDER_WINDOW} - position + 1) AS n_spikes",
        )
        .filter("opens")
        .drop("opens")
    )


def spike_time_quantiles(neurons: DataFrame, percentiles: tuple[int, ...]) -> DataFrame:
    """Compute approximate spike time percentiles per region, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    # Colocate spike trains by region first: a task with many regions would sort all its spikes.
    return (
        explode_spikes(colocate_by_key(neurons, ["brain_region"]), "brain_region")
        .groupBy("brain_region")
        .agg(
            lit(list(percentiles)).alias("percentile"),
            count("*").alias("n_spikes"),
            percentile_approx("spike_time", fractions, _QUANTILE_ACCURACY).alias(
                "spike_time"
            ),
        )
        .select(
            "brain_region", "n_spikes", inline(arrays_zip("percentile", "spike_time"))
        )
        .select("brain_region", "percentile", "n_spikes", "spike_time")
    )


def population_rate(neurons: DataFrame, half_window: int) -> DataFrame:
    """Compute each session's per-second rate and its moving average over +/- `half_window` seconds.

    The window is partitioned into time blocks that overlap by `half_window`, not whole sessions.
    """
    session_neurons = neurons.filter("session_id IS NOT NULL")
    bin_counts = (
        _explode_sorted_spikes(session_neurons)
        .groupBy("session_id", floor("time").alias("time_bin"))
        .agg(
            expr("count(*) AS n_spikes"),
            expr(
                "count_if(NOT floor(time) <=> floor(get(spikes, position - 1))) AS n_active"
            ),
        )
    )

    def block_expr(offset: int) -> str:
        return f"floor((time_bin + {offset}D) / {_SMOOTHING_BLOCK_SECONDS})"

    smoothing_window = (
        Window.partitionBy("session_id", "block")
        .orderBy(col("time_bin").cast("double"))
        .rangeBetween(-half_window, half_window)
    )
    return (
        lookup(
            bin_counts,
            count_by(session_neurons, ["session_id"], "n_neurons"),
            ["session_id"],
        )
        .selectExpr(
            "*",
            f"explode(sequence({block_expr(-half_window)}, {block_expr(half_window)})) AS block",
        )
        .withColumn("n_nearby", F.sum("n_spikes").over(smoothing_window))
        .filter(f"block = {block_expr(0)}")
        .selectExpr(
            *bin_counts.columns,
            "n_spikes / n_neurons AS rate_hz",
            f"n_nearby / n_neurons / {2 * half_window + 1} AS smoothed_hz",
        )
    )


def spike_events(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Return one row per finite spike with its trial, if any, and `offset` from the trial start.

    Each trial is truncated when the next one starts. This splits a session's whole timeline into
    non-overlapping trials and inter-trial intervals, reducing the as-of join to a range lookup.
    """
    valid_trials = trials.filter(
        isnotnull("session_id") & is_finite("start_time")
    ).select(
        "session_id",
        "trial_id",
        "start_time",
        finite_or_null("stop_time").alias("stop_time"),
    )
    min_start_time = lit(-sys.float_info.max).alias("start_time")
    sentinel_rows = neurons.select("session_id", min_start_time).distinct()
    # When trials share a start time, all but the one with the lowest id get an empty window.
    with_next_start = with_preceding_aggregates(
        union_by_name([valid_trials, sentinel_rows]),
        ["session_id"],
        [desc("start_time"), asc_nulls_last("trial_id")],
        next_start=("min", "start_time"),
    )
    trial_end = "least(greatest(start_time, stop_time), next_start)"
    trial_window = f"trial_id, start_time, {trial_end}"
    gap_window = f"NULL, {trial_end}, nvl(next_start, double('infinity'))"
    windows = with_next_start.selectExpr(
        "session_id",
        f"stack(2, {trial_window}, {gap_window}) AS (trial_id, opens, closes)",
    ).filter("opens < closes")
    # Spike trains fan out heavily here, so shuffle by session even if small enough to broadcast.
    return (
        spikes_per_window(neurons.hint("merge"), windows, "opens", "closes")
        .filter("n_spikes > 0")
        .selectExpr("*", "explode_outer(spikes) AS spike_time")
        .selectExpr(
            "session_id",
            "neuron_id",
            "brain_region",
            "spike_time",
            "trial_id",
            "IF(trial_id IS NULL, NULL, spike_time - opens) AS offset",
        )
    )


def summarize_events(events: DataFrame) -> DataFrame:
    """Aggregate `spike_events` by session and trial: spikes, distinct neurons and mean offset."""
    return events.groupBy("session_id", "trial_id").agg(
        count("*").alias("n_spikes"),
        count_distinct("neuron_id").alias("n_neurons"),
        avg("offset").alias("mean_offset"),
    )
