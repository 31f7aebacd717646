"""Jobs that compute spike train statistics for neurons, sessions and neuron pairs."""

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators import firing, resampling, synchrony
from spikeyard.sources.tables import read_table, read_tables
from spikeyard.sources.warehouse import Warehouse


def export_spike_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write `spike_events`, one row per spike with its trial, for tools without array support.

    Returns per-trial totals from the written rows. Spikes outside any trial have a null `trial_id`.
    """
    events = firing.spike_events(*read_tables(spark, data_dir, "neurons", "trials"))
    snapshot = Warehouse(spark, warehouse_dir).publish(spike_events=events)
    return firing.summarize_events(snapshot.read("spike_events"))


def population_rate(spark: SparkSession, data_dir: str, reach: int = 2) -> DataFrame:
    """Compute each session's population firing rate per second, to reveal drift and artefacts.

    The smoothed rate is a moving average over `reach` seconds on either side.
    """
    return firing.population_rate(read_table(spark, data_dir, "neurons"), reach)


def interspike_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interspike interval statistics for each neuron.

    A coefficient of variation (`cv`) near 0 indicates regular firing, 1 random and above 1 bursty.
    """
    return firing.interspike_intervals(read_table(spark, data_dir, "neurons"))


def unit_quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag well-isolated, stable single units and list the failed quality checks for the rest."""
    return firing.unit_quality_screen(read_table(spark, data_dir, "neurons"))


def spike_bursts(
    spark: SparkSession, data_dir: str, greatest_gap: float = 0.01, least_size: int = 3
) -> DataFrame:
    """List each neuron's bursts: `least_size` or more spikes, at most `greatest_gap` apart."""
    return firing.spike_bursts(
        read_table(spark, data_dir, "neurons"), greatest_gap, least_size
    )


def spike_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of within-session spike time for each brain region."""
    return firing.spike_time_quantiles(
        read_table(spark, data_dir, "neurons"), (5, 25, 50, 75, 95)
    )


def region_rate_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap confidence interval for each region's mean firing rate.

    Resamples sessions rather than neurons, because neurons within a session are not independent.
    """
    neurons = read_table(spark, data_dir, "neurons")
    return resampling.region_rate_bootstrap(neurons, resamples, confidence)


def cross_correlograms(
    spark: SparkSession, data_dir: str, bin_seconds: float = 0.005, side_bins: int = 10
) -> DataFrame:
    """Compute a histogram of short spike time lags for each neuron pair in the same session.

    A peak at zero lag suggests shared input; an offset peak suggests one neuron excites the other.
    """
    neurons = read_table(spark, data_dir, "neurons")
    return synchrony.cross_correlograms(neurons, bin_seconds, side_bins)


def duplicate_units(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.0005,
    least_spikes: int = 20,
    least_share: float = 0.5,
) -> DataFrame:
    """Flag likely duplicate units: neurons whose spikes mostly coincide with another neuron's."""
    neurons = read_table(spark, data_dir, "neurons")
    return synchrony.find_duplicate_units(neurons, tolerance, least_spikes, least_share)


def neuron_assemblies(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.003,
    least_coincidences: int = 10,
    times_chance: float = 5.0,
) -> DataFrame:
    """Find assemblies: connected components of neurons linked by above-chance coincident spikes."""
    neurons = read_table(spark, data_dir, "neurons")
    return synchrony.find_neuron_assemblies(
        neurons, tolerance, least_coincidences, times_chance
    )
