"""Standard reports on the experiment graph."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, expr, sort_array

from spikeyard.functions.times import utc_text
from spikeyard.operators.graph import (
    BRAIN_REGION,
    HAS_NEURON,
    HAS_SESSION,
    LOCATED_IN,
    NEURON,
    SESSION,
    SUBJECT,
    Graph,
    vertex_key,
)
from spikeyard.operators.keyed import count_by, lookup, with_shuffle_hint

_PATH_COLUMNS = [
    "session_id",
    "date",
    "db_id",
    "unit_index",
    "brain_region",
    "region_name",
]


def graph_summary(vertices: DataFrame) -> DataFrame:
    """Count vertices per label, sorted by descending count."""
    counts = vertices.groupBy("label").count().orderBy(desc("count"), "label")
    return counts.select(array("label").alias("labels"), "count")


def brain_regions(edges: DataFrame) -> DataFrame:
    """Count neurons per brain region, sorted by descending count."""
    return (
        count_by(edges.filter(col("type") == LOCATED_IN), ["dst"], "n_neurons")
        .select(vertex_key("dst", BRAIN_REGION).alias("brain_region"), "n_neurons")
        .orderBy(desc("n_neurons"), "brain_region")
    )


class Paths(NamedTuple):
    """Session -> neuron -> region paths, held as two DataFrames that join on `session_id`."""

    sessions: DataFrame
    located_neurons: DataFrame


def get_graph_paths(graph: Graph) -> Paths:
    """Extract the paths and their vertex properties from a stored graph."""
    neuron_edges = graph.typed(HAS_NEURON).select(
        vertex_key("src", SESSION).alias("session_id"), col("dst").alias("id")
    )
    region_edges = graph.typed(LOCATED_IN).select(
        col("src").alias("id"), vertex_key("dst", BRAIN_REGION).alias("region_name")
    )
    neurons = graph.labelled(NEURON).select("id", "db_id", "unit_index", "brain_region")
    return Paths(
        graph.labelled(SESSION).select("session_id", "date"),
        neuron_edges.join(with_shuffle_hint(neurons), "id").join(
            with_shuffle_hint(region_edges), "id"
        ),
    )


def get_graph_session_subjects(graph: Graph) -> DataFrame:
    """Return the `subject_id` and `session_id` of every HAS_SESSION edge."""
    return graph.typed(HAS_SESSION).select(
        vertex_key("src", SUBJECT).alias("subject_id"),
        vertex_key("dst", SESSION).alias("session_id"),
    )


def get_table_paths(sessions: DataFrame, neurons: DataFrame) -> Paths:
    """Build the equivalent of `get_graph_paths` directly from the tables.

    No join is needed because each neuron row already has its session and region.
    """
    return Paths(
        sessions.select("session_id", utc_text("session_date").alias("date")),
        neurons.filter("brain_region IS NOT NULL").selectExpr(
            "*", "neuron_id AS db_id", "brain_region AS region_name"
        ),
    )


def get_table_session_subjects(subjects: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the equivalent of `get_graph_session_subjects` directly from the tables."""
    return sessions.join(subjects, "subject_id", "left_semi").select(
        "subject_id", "session_id"
    )


def experiment_flow(
    paths: Paths, session_subjects: DataFrame, limit: int | None
) -> DataFrame:
    """Return subject -> session -> neuron -> region paths, optionally the first `limit` by key."""
    sessions = lookup(paths.sessions, session_subjects, ["session_id"])
    flow = paths.located_neurons.join(sessions, "session_id").select(
        "subject_id", *_PATH_COLUMNS
    )
    return (
        flow
        if limit is None
        else flow.orderBy("subject_id", "session_id", "db_id").limit(limit)
    )


def neuron_clusters(paths: Paths, limit: int) -> DataFrame:
    """Return the first `limit` session -> neuron -> region paths, ordered by key."""
    joined = paths.located_neurons.join(paths.sessions, "session_id")
    return joined.select(*_PATH_COLUMNS).orderBy("session_id", "db_id").limit(limit)


def multi_region_sessions(paths: Paths) -> DataFrame:
    """Return sessions with neurons in multiple regions, sorted by descending neuron count."""
    return (
        count_by(paths.located_neurons, ["session_id", "region_name"], "n_neurons")
        .groupBy("session_id")
        .agg(
            sort_array(collect_list("region_name")).alias("regions"),
            F.sum("n_neurons").alias("unit_count"),
        )
        .filter("size(regions) > 1")
        .join(paths.sessions, "session_id", "left_semi")
        .orderBy(desc("unit_count"), "session_id")
    )


def session_overview(graph: Graph) -> DataFrame:
    """Return the subject, neuron count and distinct brain regions of each Session vertex."""
    neuron_edges = graph.typed(HAS_NEURON).select(
        vertex_key("src", SESSION).alias("session_id"), col("dst").alias("id")
    )
    neurons = neuron_edges.join(
        with_shuffle_hint(graph.labelled(NEURON).select("id", "brain_region")), "id"
    )
    session_stats = (
        count_by(neurons, ["session_id", "brain_region"], "n")
        .groupBy("session_id")
        .agg(
            expr("sum(n) AS n"),
            expr("sort_array(collect_list(brain_region)) AS regions"),
        )
    )
    return (
        graph.labelled(SESSION)
        .select("session_id")
        .join(get_graph_session_subjects(graph), "session_id", "left")
        .join(session_stats, "session_id", "left")
        .selectExpr(
            "session_id",
            "subject_id",
            "nvl(n, 0) AS n_neurons",
            "nvl(regions, array()) AS regions",
        )
    )


def region_pairs(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Compute co-occurrence statistics for pairs of regions recorded in the same session.

    Neurons are pre-aggregated per session and region, so the self-join only pairs regions.
    The number of neuron pairs is the product of the two regions' counts.
    """
    located_neurons = neurons.dropna(subset=["session_id", "brain_region"])
    region_counts = count_by(
        located_neurons, ["session_id", "brain_region"], "n_neurons"
    )
    sides = {
        side: region_counts.selectExpr(
            "session_id",
            f"brain_region AS region_{side}",
            f"n_neurons AS neurons_{side}",
        )
        for side in "ab"
    }
    pairs = (
        sides["a"]
        .join(sessions.select("session_id", "subject_id"), "session_id", "left")
        .transform(lookup, sides["b"], ["session_id"])
        .filter("region_a < region_b")
        .groupBy("region_a", "region_b")
        .agg(
            expr("count(*) AS n_sessions"),
            expr("count(DISTINCT subject_id) AS n_subjects"),
            expr("sum(neurons_a * neurons_b) AS n_neuron_pairs"),
        )
    )
    for side, side_df in sides.items():
        join_keys = [f"region_{side}"]
        pairs = lookup(
            pairs, count_by(side_df, join_keys, f"sessions_{side}"), join_keys
        )
    jaccard = expr("n_sessions / (sessions_a + sessions_b - n_sessions)")
    return pairs.withColumn("jaccard", jaccard).drop("sessions_a", "sessions_b")


def neuron_neighborhood(
    neurons: DataFrame, sessions: DataFrame, trials: DataFrame, stimuli: DataFrame
) -> DataFrame:
    """Return each neuron's region, session, subject, peer count and presented image summary.

    Images are aggregated once per session rather than once per neuron.
    """
    presented_images = (
        trials.select("session_id", "external_image_file").dropna().distinct()
    )
    labelled_images = presented_images.join(stimuli, "external_image_file", "left")
    image_stats = (
        count_by(labelled_images, ["session_id", "label"], "n_images")
        .groupBy("session_id")
        .agg(
            F.sum("n_images").alias("n_images"),
            sort_array(collect_list("label")).alias("labels"),
        )
    )
    session_info = sessions.select("session_id", "subject_id").join(
        image_stats, "session_id", "full"
    )
    site_keys = ["session_id", "brain_region"]
    site_counts = count_by(neurons.dropna(subset=site_keys), site_keys, "n_at_site")
    return (
        lookup(neurons, site_counts, site_keys, "left")
        .transform(lookup, session_info, ["session_id"], "left")
        .selectExpr(
            "neuron_id",
            "brain_region",
            "session_id",
            "subject_id",
            "coalesce(n_at_site - 1, 0) AS n_peers",
            "coalesce(n_images, 0) AS n_images",
            "coalesce(labels, array()) AS labels",
        )
    )
