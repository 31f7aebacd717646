"""Lookups for one word, neuron or session. Filters use literals and are pushed down to the scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, concat, expr, lit, lower

from spikeyard.functions.numbers import is_finite
from spikeyard.functions.text import words
from spikeyard.operators.keyed import restrict
from spikeyard.operators.ordered import percentile, rank_values
from spikeyard.operators.showings import compute_exposure, get_presentations
from spikeyard.runtime import materialize
from spikeyard.schemas import IMAGE_KEY

_DETAIL_COLUMNS = ["neuron_id", "brain_region", "session_id", "mean_firing_rate"]


def get_session_id(neurons: DataFrame, neuron_id: int) -> str | None:
    """Return a neuron's session id, or None if the neuron is unknown or has no session."""
    row = neurons.filter(col("neuron_id") == neuron_id).select("session_id").first()
    return row and row.session_id


def with_activity(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Return every neuron with its `n_showings` and `n_spikes` in `trials`, defaulting to 0."""
    counts = compute_exposure(neurons, get_presentations(trials)).drop("shown_seconds")
    return (
        neurons.select(*_DETAIL_COLUMNS)
        .join(counts, "neuron_id", "left")
        .fillna(0, counts.columns[1:])
    )


def find_neurons_by_word(
    neurons: DataFrame, trials: DataFrame, stimuli: DataFrame, word: str
) -> DataFrame:
    """Find neurons that fired for images with `word` in the label or description, ignoring case."""
    tokens = concat(words("label"), words("description"))
    images = stimuli.filter(array_contains(tokens, lower(lit(word))))
    presentations = materialize(
        get_presentations(trials, IMAGE_KEY).join(images, IMAGE_KEY, "left_semi")
    )
    return with_activity(
        restrict(neurons, presentations, "session_id"), presentations
    ).filter("n_spikes > 0")


def summarize_presented_images(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Count presentations and the spikes during them for each neuron and presented image."""
    return compute_exposure(
        neurons, get_presentations(trials, IMAGE_KEY).dropna(), IMAGE_KEY
    )


def rate_statistics(neurons: DataFrame) -> DataFrame:
    """Return one row with the count, mean, median, min and max of one session's finite rates."""
    valid_neurons = neurons.filter(is_finite("mean_firing_rate"))
    rates = valid_neurons.selectExpr("session_id", "mean_firing_rate AS rate")
    return rank_values(rates, ["session_id"], "rate").agg(
        expr("nvl(sum(n_equal), 0) AS n_rates"),
        expr("sum(rate * n_equal) / sum(n_equal) AS mean_rate"),
        percentile("rate", 0.5).alias("median_rate"),
        expr("min(rate) AS min_rate"),
        expr("max(rate) AS max_rate"),
    )
