"""Streaming transformations. Each also works on a static DataFrame, with the same final result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_if, expr

from spikeyard.functions.numbers import finite_or_null
from spikeyard.functions.times import utc_date
from spikeyard.operators.assets import is_recording
from spikeyard.operators.keyed import union_by_name
from spikeyard.operators.normalize import ELECTRODE_KEY, UNIT_KEY, first_electrode

VERSION_KEY = ["upload_day", "asset_path", "modified_at"]
LATENESS_THRESHOLD_HOURS = 24


def asset_versions(sightings: DataFrame) -> DataFrame:
    """Return the maximum size and earliest listing time of each file version."""
    return (
        sightings.withColumn("upload_day", utc_date("modified_at"))
        .groupBy(*VERSION_KEY)
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.min("listed_at").alias("listed_at"),
        )
    )


def daily_arrivals(versions_df: DataFrame) -> DataFrame:
    """Aggregate `asset_versions` into daily version, recording, byte and late-arrival totals."""
    delay_micros = "unix_micros(listed_at) - unix_micros(modified_at)"
    return versions_df.groupBy("upload_day").agg(
        expr("count(*) AS n_versions"),
        count_if(is_recording()).alias("n_recordings"),
        expr("sum(nvl(size_bytes, 0)) AS total_bytes"),
        expr(
            f"count_if({delay_micros} > {LATENESS_THRESHOLD_HOURS * 3600 * 10**6}) AS n_late"
        ),
    )


def matched_units(units: DataFrame, electrodes: DataFrame) -> DataFrame:
    """Deduplicate units and join each to its first electrode, keeping spike trains out of state."""
    return (
        units.select(
            *UNIT_KEY, first_electrode(), array_size("spike_times").alias("n_spikes")
        )
        .dropDuplicates(UNIT_KEY)
        .join(electrodes.dropDuplicates(ELECTRODE_KEY), ELECTRODE_KEY)
        .selectExpr(*UNIT_KEY, "location AS brain_region", "n_spikes")
    )


def region_summary(neurons: DataFrame) -> DataFrame:
    """Return each region's neuron and session counts, finite firing-rate stats and top neuron.

    Streaming does not support distinct counts, so (region, session) pairs are deduplicated first.
    """
    rates = neurons.select(
        "brain_region", "neuron_id", finite_or_null("mean_firing_rate").alias("rate")
    )
    region_sessions = neurons.select("brain_region", "session_id").dropDuplicates()
    top_neuron_expr = "min(IF(rate IS NULL, NULL, struct(-rate, neuron_id))).neuron_id"
    return (
        union_by_name([rates, region_sessions])
        .groupBy("brain_region")
        .agg(
            expr("count(neuron_id) AS n_neurons"),
            expr("count(session_id) AS n_sessions"),
            expr("avg(rate) AS avg_firing_rate"),
            expr("min(rate) AS min_firing_rate"),
            expr("max(rate) AS max_firing_rate"),
            expr(f"{top_neuron_expr} AS top_neuron_id"),
        )
    )


def session_counts(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Count the neurons and trials of each session present in either input."""
    combined_df = union_by_name(
        [
            neurons.select("session_id", "neuron_id"),
            trials.select("session_id", "trial_id"),
        ]
    )
    return (
        combined_df.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(count("neuron_id").alias("n_neurons"), count("trial_id").alias("n_trials"))
    )
