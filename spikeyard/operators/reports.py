"""Standard reports on the stored tables. Nulls sort as the largest value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    expr,
    lower,
    posexplode,
)

from spikeyard.functions.numbers import is_finite, round4
from spikeyard.operators.keyed import count_by, lookup, top_k
from spikeyard.operators.ordered import percentile, rank_values


def with_row_counts(
    sessions: DataFrame, neurons: DataFrame, trials: DataFrame
) -> DataFrame:
    """Add `n_neurons` and `n_trials` to sessions, aggregating first to avoid join fan-out."""
    return (
        sessions.join(
            count_by(neurons, ["session_id"], "n_neurons"), "session_id", "left"
        )
        .join(count_by(trials, ["session_id"], "n_trials"), "session_id", "left")
        .fillna(0, ["n_neurons", "n_trials"])
    )


def with_content_counts(
    sessions: DataFrame, neurons: DataFrame, trials: DataFrame
) -> DataFrame:
    """Extend `with_row_counts` with `n_spikes` (summed array sizes) and distinct `n_regions`."""
    neuron_stats = neurons.groupBy("session_id").agg(
        expr("sum(array_size(spike_times)) AS n_spikes"),
        expr("count(DISTINCT brain_region) AS n_regions"),
    )
    row_counts = with_row_counts(sessions, neurons, trials)
    return row_counts.join(neuron_stats, "session_id", "left").fillna(
        0, ["n_spikes", "n_regions"]
    )


def session_summary(
    subjects: DataFrame, sessions: DataFrame, neurons: DataFrame, trials: DataFrame
) -> DataFrame:
    """Return each session with its subject details and neuron and trial counts, sorted by date."""
    return (
        with_row_counts(sessions, neurons, trials)
        .join(subjects, "subject_id", "left")
        .select(
            "session_id",
            "subject_id",
            "age",
            "sex",
            "institution",
            "session_date",
            "n_neurons",
            "n_trials",
        )
        .orderBy(asc_nulls_last("session_date"), "session_id")
    )


def region_firing_summary(neurons: DataFrame) -> DataFrame:
    """Return neuron and session counts and firing rate stats per region, highest mean first."""
    sort_cols = ("avg_firing_rate", "max_firing_rate", "min_firing_rate")
    return (
        neurons.groupBy("brain_region")
        .agg(
            count("*").alias("n_neurons"),
            count_distinct("session_id").alias("n_sessions"),
            round4(avg("mean_firing_rate")).alias("avg_firing_rate"),
            round4(F.min("mean_firing_rate")).alias("min_firing_rate"),
            round4(F.max("mean_firing_rate")).alias("max_firing_rate"),
        )
        .orderBy(*map(desc_nulls_first, sort_cols), asc_nulls_last("brain_region"))
    )


def region_totals(neurons: DataFrame) -> DataFrame:
    """Return neuron, session and stored spike counts and the mean firing rate per region."""
    return neurons.groupBy("brain_region").agg(
        count("*").alias("n_neurons"),
        count_distinct("session_id").alias("n_sessions"),
        F.sum("n_spikes").alias("total_spikes"),
        round4(avg("mean_firing_rate")).alias("avg_firing_rate"),
    )


def region_ranked_neurons(neurons: DataFrame, top_n: int) -> DataFrame:
    """Return each region's `top_n` neurons by firing rate. Nulls rank first; lower ids win ties."""
    order = [desc_nulls_first("mean_firing_rate"), "neuron_id"]
    rates = neurons.select(
        "brain_region", "session_id", "neuron_id", "mean_firing_rate"
    )
    return (
        top_k(rates, ["brain_region"], order, top_n, "region_rank")
        .withColumns(
            {
                "mean_firing_rate": round4("mean_firing_rate"),
                "region_rank": col("region_rank").cast("long"),
            }
        )
        .orderBy(asc_nulls_last("brain_region"), "region_rank")
    )


def region_spike_distribution(neurons: DataFrame) -> DataFrame:
    """Return spike and spiking-neuron counts and the mean, first and last spike time per region."""
    spikes = neurons.select(
        "brain_region", posexplode("spike_times").alias("position", "time")
    )
    return (
        spikes.groupBy("brain_region")
        .agg(
            count("*").alias("total_spikes"),
            expr("count_if(position = 0) AS n_neurons"),
            round4(avg("time")).alias("avg_spike_time"),
            round4(F.min("time")).alias("first_spike_time"),
            round4(F.max("time")).alias("last_spike_time"),
        )
        .orderBy(asc_nulls_last("brain_region"))
    )


def region_session_zscores(neurons: DataFrame) -> DataFrame:
    """Compute the z-score of each session's mean firing rate within each region.

    Region statistics are aggregated and joined back to avoid skew: a window function would put
    all sessions of the most common region into one task.
    """
    session_rates = neurons.groupBy("brain_region", "session_id").agg(
        avg("mean_firing_rate").alias("rate")
    )
    # Merging partial variances of equal values can leave rounding error, so also check max = min.
    region_stats = session_rates.groupBy("brain_region").agg(
        expr("avg(rate) AS mean"),
        expr("IF(max(rate) - min(rate) = 0, 0D, stddev_pop(rate)) AS deviation"),
    )
    z_score = expr("IF(deviation = 0, 0D, try_divide(rate - mean, deviation))")
    return (
        lookup(session_rates, region_stats, ["brain_region"])
        .select(
            "brain_region",
            "session_id",
            round4("rate").alias("session_avg_rate"),
            round4("mean").alias("region_mean"),
            round4(z_score).alias("z_score_within_region"),
        )
        .orderBy(
            asc_nulls_last("brain_region"),
            desc_nulls_first("z_score_within_region"),
            asc_nulls_last("session_id"),
        )
    )


def filtered_firing_stats(
    neurons: DataFrame, region_substring: str, min_snr: float
) -> DataFrame:
    """Return per-session firing rate stats for neurons filtered by region and minimum SNR."""
    filtered = neurons.filter(
        lower("brain_region").contains(region_substring.lower())
        & is_finite("snr")
        & (col("snr") >= min_snr)
        & is_finite("mean_firing_rate")
    ).selectExpr("session_id", "mean_firing_rate AS rate", "n_spikes")
    ranked = rank_values(
        filtered, ["session_id"], "rate", F.sum("n_spikes").alias("n_spikes")
    )
    return ranked.groupBy("session_id").agg(
        expr("sum(n_equal) AS n_neurons"),
        expr("coalesce(sum(n_spikes), 0) AS total_spikes"),
        expr("sum(rate * n_equal) / sum(n_equal) AS mean_rate"),
        percentile("rate", 0.5).alias("median_rate"),
        expr("min(rate) AS min_rate"),
        expr("max(rate) AS max_rate"),
    )
