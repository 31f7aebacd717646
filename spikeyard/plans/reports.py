"""The ten standard reports, and other summaries of the stored tables.

By default, graph reports derive the graph from the tables. With `stored`, they read the vertices
and edges persisted in the data directory, which reflect merges, deletions and replaced sessions.
"""

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators import cohorts, graph, graph_reports, reports
from spikeyard.plans.graph_store import read_graph
from spikeyard.plans.loading import read_stored_tables
from spikeyard.sources.tables import (
    STORED_TABLE_NAMES,
    read_stored,
    read_table,
    read_tables,
)
from spikeyard.sources.warehouse import Snapshot, Warehouse

TOP_NEURONS = 5
PREVIEW_PATHS = 100

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in STORED_TABLE_NAMES
)


def build_graph_reports(stored: graph.Graph) -> dict[str, DataFrame]:
    """Build the five graph reports from vertices and edges only, keyed by report name."""
    paths = graph_reports.get_graph_paths(stored)
    session_subjects = graph_reports.get_graph_session_subjects(stored)
    return {
        "graph_summary": graph_reports.graph_summary(stored.vertices),
        "brain_regions": graph_reports.brain_regions(stored.edges),
        "experiment_flow": graph_reports.experiment_flow(
            paths, session_subjects, PREVIEW_PATHS
        ),
        "neuron_clusters": graph_reports.neuron_clusters(paths, PREVIEW_PATHS),
        "multi_region_sessions": graph_reports.multi_region_sessions(paths),
    }


def build_standard_reports(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Build the five table reports and five graph reports for a snapshot, keyed by report name."""
    tables = read_stored_tables(snapshot)
    return {
        "session_summary": reports.session_summary(*tables),
        "region_firing_summary": reports.region_firing_summary(tables.neurons),
        "region_ranked_neurons": reports.region_ranked_neurons(
            tables.neurons, TOP_NEURONS
        ),
        "region_spike_distribution": reports.region_spike_distribution(tables.neurons),
        "region_session_zscores": reports.region_session_zscores(tables.neurons),
        **build_graph_reports(read_graph(snapshot)),
    }


def scan_tables(
    spark: SparkSession, data_dir: str, sql: str = _TABLE_SIZES
) -> DataFrame:
    """Run ad hoc SQL over the stored tables. The default query returns each table's row count.

    If the data directory is a warehouse, all tables written by jobs can be queried too.
    """
    Warehouse(spark, data_dir).snapshot().register_views()
    for name, df in read_stored(spark, data_dir)._asdict().items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session with its subject details and neuron and trial counts."""
    return reports.session_summary(*read_stored(spark, data_dir))


def region_firing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate firing rates by brain region, weighting each neuron equally."""
    return reports.region_firing_summary(read_table(spark, data_dir, "neurons"))


def region_ranked_neurons(
    spark: SparkSession, data_dir: str, top_n: int = TOP_NEURONS
) -> DataFrame:
    """Return the `top_n` neurons by firing rate in each brain region."""
    return reports.region_ranked_neurons(read_table(spark, data_dir, "neurons"), top_n)


def region_spike_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spike counts and spike times by brain region, weighting each spike equally."""
    return reports.region_spike_distribution(read_table(spark, data_dir, "neurons"))


def region_session_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firing rate z-scores within each brain region to identify outlier sessions.

    The score is in standard deviations of the region's session means.
    """
    return reports.region_session_zscores(read_table(spark, data_dir, "neurons"))


def graph_summary(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Count the graph's vertices by label: subject, session, neuron and brain region."""
    if stored:
        return graph_reports.graph_summary(_stored(spark, data_dir).vertices)
    tables = read_tables(spark, data_dir, "subjects", "sessions", "neurons")
    return graph_reports.graph_summary(graph.build_table_vertices(*tables))


def brain_regions(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Count the neurons linked to each brain region, as a measure of sampling coverage."""
    if stored:
        return graph_reports.brain_regions(_stored(spark, data_dir).edges)
    neurons = read_table(spark, data_dir, "neurons")
    return graph_reports.brain_regions(graph.build_edges(neurons, graph.LOCATED_IN))


def experiment_flow(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = PREVIEW_PATHS,
    stored: bool = False,
) -> DataFrame:
    """Return the first `limit` paths of the subject -> session -> neuron -> region hierarchy."""
    paths = _read_paths(spark, data_dir, stored)
    session_subjects = _read_session_subjects(spark, data_dir, stored)
    return graph_reports.experiment_flow(paths, session_subjects, limit)


def experiment_flow_all(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Flatten the full subject -> session -> neuron -> region hierarchy to one row per path."""
    return experiment_flow(spark, data_dir, None, stored)


def neuron_clusters(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_PATHS, stored: bool = False
) -> DataFrame:
    """Return the first `limit` neurons ordered by session, showing regions recorded together."""
    return graph_reports.neuron_clusters(_read_paths(spark, data_dir, stored), limit)


def multi_region_sessions(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Return sessions that recorded more than one brain region, for cross-region analysis."""
    return graph_reports.multi_region_sessions(_read_paths(spark, data_dir, stored))


def filtered_firing_stats(
    spark: SparkSession,
    data_dir: str,
    region_word: str = "hippocampus",
    least_snr: float = 2.0,
    session_id: str | None = None,
) -> DataFrame:
    """Compute per-session firing rate statistics, filtered by region, SNR and optionally session.

    `region_word` matches case-insensitively, covering both hemispheres and spelling variants.
    """
    neurons = read_table(spark, data_dir, "neurons")
    if session_id is not None:
        neurons = neurons.filter(neurons.session_id == session_id)
    return reports.filtered_firing_stats(neurons, region_word, least_snr)


def subject_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each subject's visits chronologically and report what each one added.

    Hours since the previous visit, the cumulative neuron count and the number of newly recorded
    regions indicate whether repeat visits are worthwhile.
    """
    return cohorts.subject_history(*read_tables(spark, data_dir, "sessions", "neurons"))


def cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cohort counts by institution, sex and age decade to reveal coverage gaps."""
    return cohorts.cohort_rollup(
        *read_tables(spark, data_dir, "subjects", "sessions", "neurons")
    )


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group manually entered region names that differ only in case or whitespace.

    Reports count these variants as separate regions. Each variant is mapped to the most frequent
    spelling in its group as a suggested correction.
    """
    return cohorts.region_name_variants(
        *read_tables(spark, data_dir, "neurons", "raw_electrodes")
    )


def _stored(spark: SparkSession, data_dir: str) -> graph.Graph:
    return read_graph(Warehouse(spark, data_dir).snapshot())


def _read_paths(
    spark: SparkSession, data_dir: str, stored: bool
) -> graph_reports.Paths:
    if stored:
        return graph_reports.get_graph_paths(_stored(spark, data_dir))
    return graph_reports.get_table_paths(
        *read_tables(spark, data_dir, "sessions", "neurons")
    )


def _read_session_subjects(
    spark: SparkSession, data_dir: str, stored: bool
) -> DataFrame:
    if stored:
        return graph_reports.get_graph_session_subjects(_stored(spark, data_dir))
    return graph_reports.get_table_session_subjects(
        *read_tables(spark, data_dir, "subjects", "sessions")
    )
