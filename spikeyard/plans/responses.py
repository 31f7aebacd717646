"""Jobs that relate neuron firing to image stimuli and recognition memory."""

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators import correlations, memory, showings, tuning
from spikeyard.sources.tables import read_tables


def stimulus_spike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spike count and first-spike latency per neuron and stimulus presentation."""
    return showings.stimulus_spike_counts(*_read_neurons_and_trials(spark, data_dir))


def stimulus_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data coverage for each image category, by year and overall.

    Counts the responses and the distinct neurons and subjects that produced them.
    """
    return showings.stimulus_reach(
        *read_tables(spark, data_dir, "neurons", "trials", "sessions")
    )


def peri_stimulus_histogram(
    spark: SparkSession,
    data_dir: str,
    bin_seconds: float = 0.25,
    bins_before: int = 4,
    bins_after: int = 8,
) -> DataFrame:
    """Compute an onset-aligned peri-stimulus time histogram (PSTH) per region and category."""
    neurons, trials = _read_neurons_and_trials(spark, data_dir)
    return tuning.peri_stimulus_histogram(
        neurons, trials, bin_seconds, bins_before, bins_after
    )


def responsive_neurons(
    spark: SparkSession, data_dir: str, least_t: float = 2.576
) -> DataFrame:
    """Flag stimulus-responsive neurons with a paired t-test of pre- and post-onset spike counts.

    The default `least_t` is the critical value for a two-sided 1% significance level.
    """
    return tuning.responsive_neurons(
        *_read_neurons_and_trials(spark, data_dir), least_t
    )


def category_selective_neurons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neuron's category selectivity (one-way ANOVA) and preferred category."""
    return tuning.category_selective_neurons(*_read_neurons_and_trials(spark, data_dir))


def category_similarity(
    spark: SparkSession, data_dir: str, least_neurons: int = 3
) -> DataFrame:
    """Compute pairwise response similarity between image categories in each brain region."""
    return tuning.category_similarity(
        *_read_neurons_and_trials(spark, data_dir), least_neurons
    )


def noise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the responses of each neuron pair after subtracting their category means.

    Correlated noise limits the information a population can encode.
    """
    return correlations.noise_correlations(*_read_neurons_and_trials(spark, data_dir))


def memory_selective_neurons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify familiarity and novelty neurons, whose responses distinguish old from new images."""
    return memory.memory_selective_neurons(*_read_neurons_and_trials(spark, data_dir))


def memory_permutation_test(
    spark: SparkSession, data_dir: str, shuffles: int = 1000
) -> DataFrame:
    """Compute a permutation-test p-value for each neuron's old vs. new response difference."""
    return memory.memory_permutation_test(
        *_read_neurons_and_trials(spark, data_dir), shuffles
    )


def subsequent_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neuron's learning-phase responses to images later remembered vs. forgotten."""
    return memory.subsequent_memory(*_read_neurons_and_trials(spark, data_dir))


def _read_neurons_and_trials(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "neurons", "trials")
