"""Neuron activity during stimulus presentations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
)

from spikeyard.functions.numbers import is_finite
from spikeyard.functions.times import utc_date
from spikeyard.operators.graph import (
    PRESENTED_WITH,
    STIMULUS,
    Graph,
    build_edges,
    build_vertices,
)
from spikeyard.operators.keyed import count_by, lookup
from spikeyard.operators.traversal import bipartite_rank
from spikeyard.operators.windows import counts_per_window, spikes_per_window
from spikeyard.runtime import materialize
from spikeyard.schemas import IMAGE_KEY

_PRESENTATION_TIME_COLUMNS = ("stim_on_time", "stim_off_time")


def get_presentations(trials: DataFrame, *extra_cols: str) -> DataFrame:
    """Return trials with a session and a valid presentation interval, including `extra_cols`."""
    return (
        trials.filter(is_finite("stim_on_time") & is_finite("stim_off_time"))
        .filter("session_id IS NOT NULL AND stim_on_time < stim_off_time")
        .select("session_id", *_PRESENTATION_TIME_COLUMNS, *extra_cols)
    )


def compute_exposure(
    neurons: DataFrame, presentations: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate the presentation count, total duration and spike count per neuron and `keys`."""
    return (
        counts_per_window(neurons, presentations, n_spikes=_PRESENTATION_TIME_COLUMNS)
        .groupBy("neuron_id", *keys)
        .agg(
            expr("count(*) AS n_showings"),
            expr("sum(stim_off_time - stim_on_time) AS shown_seconds"),
            expr("sum(n_spikes) AS n_spikes"),
        )
    )


def stimulus_spike_counts(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Return spike count, rate and first-spike latency per neuron and presentation with spikes."""
    presentations = get_presentations(trials, "trial_id", IMAGE_KEY)
    return (
        spikes_per_window(neurons, presentations, *_PRESENTATION_TIME_COLUMNS)
        .filter("n_spikes > 0")
        .selectExpr(
            "neuron_id",
            "trial_id",
            "session_id",
            IMAGE_KEY,
            "n_spikes",
            "n_spikes / (stim_off_time - stim_on_time) AS rate_hz",
            "spikes[0] - stim_on_time AS latency",
        )
    )


def stimulus_graph(neurons: DataFrame, trials: DataFrame) -> Graph:
    """Build a vertex per presented image and an edge to it from each neuron recorded with it."""
    presentations = get_presentations(trials, IMAGE_KEY).dropna()
    exposure = compute_exposure(neurons, presentations, IMAGE_KEY)
    return Graph(
        build_vertices(
            presentations.select(IMAGE_KEY).distinct(),
            STIMULUS,
            col(IMAGE_KEY).alias("name"),
        ),
        build_edges(exposure, PRESENTED_WITH, *exposure.columns),
    )


def find_neurons_for_matches(
    matches: DataFrame, neurons: DataFrame, trials: DataFrame, sessions: DataFrame
) -> DataFrame:
    """For each `search_id` in `matches`, find neurons that fired while a matching image was shown.

    Spikes are counted once per image, however many searches match it. Presentations are
    materialized first so that, if small, Spark broadcasts them instead of shuffling spike trains.
    """
    presentations = materialize(
        get_presentations(trials, IMAGE_KEY).join(matches, IMAGE_KEY, "left_semi")
    )
    keys = ["search_id", "neuron_id", "brain_region", "session_id"]
    return (
        compute_exposure(
            neurons, presentations, "brain_region", "session_id", IMAGE_KEY
        )
        .join(matches, IMAGE_KEY)
        .groupBy(*keys)
        .agg(
            expr("sum(n_showings) AS n_showings"),
            expr("sum(n_spikes) AS n_spikes"),
            expr("sum(n_spikes) / sum(shown_seconds) AS rate_hz"),
        )
        .filter("n_spikes > 0")
        .join(sessions, "session_id", "left")
        .select(*keys, "subject_id", "n_showings", "n_spikes", "rate_hz")
    )


def related_stimuli_rank(
    neurons: DataFrame,
    trials: DataFrame,
    seeds: DataFrame,
    n_iterations: int,
    damping: float,
) -> DataFrame:
    """Score images by proximity to the seed images in the spike-weighted image-neuron graph."""
    presentations = get_presentations(trials, "trial_id", IMAGE_KEY).dropna()
    # Use each image's lowest trial id as a numeric surrogate key to make repeated joins cheaper.
    images = materialize(
        presentations.groupBy(IMAGE_KEY)
        .agg(F.min("trial_id").alias("item"))
        .join(seeds.selectExpr(IMAGE_KEY, "true AS is_seed"), IMAGE_KEY, "left")
        .fillna(False)
    )
    item_windows = lookup(presentations, images, [IMAGE_KEY]).select(
        "session_id", *_PRESENTATION_TIME_COLUMNS, "item"
    )
    edges = (
        counts_per_window(neurons, item_windows, n_spikes=_PRESENTATION_TIME_COLUMNS)
        .filter("n_spikes > 0")
        .groupBy("item", col("neuron_id").alias("via"))
        .agg(F.sum("n_spikes").alias("weight"))
    )
    scores = bipartite_rank(edges, images.filter("is_seed"), n_iterations, damping)
    return images.join(scores, "item").drop("item")


def stimulus_reach(
    neurons: DataFrame, trials: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count responses, neurons and subjects per image category, by UTC year and overall.

    The distinct counts are exact but as cheap as approximate ones: each neuron belongs to one
    session, so neuron counts are additive, and subjects are deduplicated over session-level rows.
    """
    presentations = get_presentations(trials, "category_name").dropna()
    responses = counts_per_window(
        neurons, presentations, n_spikes=_PRESENTATION_TIME_COLUMNS
    ).filter("n_spikes > 0")
    session_counts = (
        count_by(responses, ["session_id", "category_name", "neuron_id"], "n_responses")
        .groupBy("session_id", "category_name")
        .agg(F.sum("n_responses").alias("n_responses"), count("*").alias("n_neurons"))
    )
    year = coalesce(F.year(utc_date("session_date")).cast("string"), lit("unknown"))
    return (
        session_counts.join(sessions, "session_id", "left")
        .withColumn("period", explode(array(year, lit("all"))))
        .groupBy("category_name", "period")
        .agg(
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_neurons").alias("n_neurons"),
            count_distinct("subject_id").alias("n_subjects"),
        )
    )
