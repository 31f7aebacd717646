"""Jobs that train models on the recordings and the image library."""

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators import (
    classification,
    components,
    decoding,
    neuron_models,
    states,
    tuning,
)
from spikeyard.sources.tables import read_table, read_tables
from spikeyard.sources.warehouse import Warehouse


def cluster_neuron_types(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_types: int = 4,
) -> DataFrame:
    """Cluster neurons into putative cell types by firing rate, regularity and burstiness.

    The recordings have no cell type labels. Writes `type_centres` and `feature_scaling` so that
    new neurons can be assigned to a cluster later.
    """
    clustering = neuron_models.cluster_neuron_types(
        read_table(spark, data_dir, "neurons"), n_types
    )
    return (
        Warehouse(spark, warehouse_dir)
        .publish(**clustering._asdict())
        .read("neuron_types")
    )


def predict_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute isolation distances that the spike sorter did not report.

    Neurons with a measured value get a held-out prediction, for evaluating imputation accuracy.
    """
    return neuron_models.predict_isolation(read_table(spark, data_dir, "neurons"))


def decode_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode the presented image's category from each session's neural activity.

    Returns held-out predictions per trial, and writes `category_accuracy` per session.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    decoded = decoding.decode_category(
        *read_tables(spark, data_dir, "neurons", "trials")
    )
    predictions = change.replace("category_predictions", decoded)
    change.replace("category_accuracy", decoding.accuracy_by_session(predictions))
    change.commit()
    return predictions


def decode_old_new(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode from each session's neural activity whether an image had been presented before.

    Returns held-out probabilities per trial, and writes `old_new_auc` per session.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    decoded = decoding.decode_old_new(
        *read_tables(spark, data_dir, "neurons", "trials")
    )
    predictions = change.replace("old_new_predictions", decoded)
    change.replace("old_new_auc", decoding.auc_by_session(predictions))
    change.commit()
    return predictions


def neuron_encoding_models(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Model each neuron's response as a baseline plus category and familiarity effects."""
    return tuning.fit_encoding_models(
        *read_tables(spark, data_dir, "neurons", "trials"), penalty
    )


def population_components(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_components: int = 3,
) -> DataFrame:
    """Run PCA to assess the dimensionality of each session's responses.

    Returns the variance of the leading principal components, and writes `component_loadings`.
    """
    neurons, trials = read_tables(spark, data_dir, "neurons", "trials")
    loadings = components.component_loadings(neurons, trials, n_components)
    snapshot = Warehouse(spark, warehouse_dir).publish(component_loadings=loadings)
    return snapshot.read("component_loadings").drop("neuron_id", "loading").distinct()


def population_states(
    spark: SparkSession, data_dir: str, n_states: int = 3, bin_seconds: float = 0.5
) -> DataFrame:
    """Segment each recording into episodes of low and high population activity.

    The states are learned per session by a hidden Markov model.
    """
    return states.population_states(
        read_table(spark, data_dir, "neurons"), n_states, bin_seconds
    )


def classify_stimuli(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict a category for every image from its embedding alone.

    This imputes missing categories. Predictions that disagree with the existing label are written
    to `disputed_categories` for manual review.
    """
    change = Warehouse(spark, warehouse_dir).begin()
    classified = classification.classify_stimuli(read_table(spark, data_dir, "stimuli"))
    predictions = change.replace("stimulus_categories", classified)
    change.replace(
        "disputed_categories", predictions.filter("category_name != predicted_category")
    )
    change.commit()
    return predictions
