"""Analyses relating neuron firing to old/new image recognition and subsequent memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from spikeyard.functions.histograms import collect_histogram, mann_whitney_u
from spikeyard.operators.ordered import with_preceding_aggregates
from spikeyard.operators.resampling import permutation_p_value
from spikeyard.operators.responses import (
    filter_recognition_trials,
    responses,
    filter_timed_trials,
)
from spikeyard.runtime import repartition_across_cores


def _build_response_histograms(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute trial counts, mean responses and a `histogram` per neuron with old and new trials.

    The histogram has one entry per distinct response, so the neuron's spike train bounds its size.
    """
    return (
        responses(
            neurons, filter_recognition_trials(filter_timed_trials(trials)), "is_old"
        )
        .groupBy("neuron_id", col("response").alias("level"))
        .agg(expr("count_if(is_old) AS n_old"), expr("count_if(NOT is_old) AS n_new"))
        .groupBy("neuron_id")
        .agg(
            expr("sum(n_old) AS n_old"),
            expr("sum(n_new) AS n_new"),
            expr("try_divide(sum(level * n_old), sum(n_old)) AS mean_old"),
            expr("try_divide(sum(level * n_new), sum(n_new)) AS mean_new"),
            collect_histogram().alias("histogram"),
        )
        .filter("n_old > 0 AND n_new > 0")
    )


def memory_selective_neurons(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute each neuron's ROC AUC for discriminating old from new images by its response."""
    return (
        _build_response_histograms(neurons, trials)
        .withColumn(
            "auc", mann_whitney_u("histogram") / expr("CAST(n_old AS DOUBLE) * n_new")
        )
        .withColumn(
            "prefers",
            expr(
                "CASE WHEN auc > 0.5 THEN 'old' WHEN auc < 0.5 THEN 'new' ELSE 'none' END"
            ),
        )
        .drop("histogram")
    )


def memory_permutation_test(
    neurons: DataFrame, trials: DataFrame, n_permutations: int
) -> DataFrame:
    """Compute each neuron's old-minus-new mean response difference and its two-sided p-value."""
    return repartition_across_cores(_build_response_histograms(neurons, trials)).select(
        "neuron_id",
        expr("n_old + n_new AS n_trials"),
        expr("mean_old - mean_new AS difference"),
        permutation_p_value("neuron_id", "histogram", n_permutations).alias("p_value"),
    )


def subsequent_memory(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute each neuron's mean learning response to later remembered and forgotten images.

    Each learning trial is matched to the next recognition trial for its image. In descending time
    order, that is the running minimum over recognition trials, which avoids a self-join.
    """
    image_keys = ["session_id", "external_image_file"]
    candidates = (
        filter_timed_trials(trials)
        .filter(
            "stim_phase IN ('learn', 'recognition') AND external_image_file IS NOT NULL"
        )
        .withColumn("is_test", expr("stim_phase = 'recognition'"))
        .select(*image_keys, "trial_id", "stim_on_time", "response_value", "is_test")
    )
    # Sort learning trials first on ties, so they only match strictly later recognition trials.
    with_next_test = with_preceding_aggregates(
        candidates,
        image_keys,
        [desc("stim_on_time"), "is_test", "trial_id"],
        test=(
            "min",
            "IF(is_test, struct(stim_on_time, trial_id, response_value), NULL)",
        ),
    )
    learning_trials = with_next_test.filter(
        "NOT is_test AND test.response_value IN (1, 2, 3, 4, 5, 6)"
    ).selectExpr(
        "trial_id",
        "session_id",
        "stim_on_time",
        "test.response_value >= 4 AS remembered",
    )
    return (
        responses(neurons, learning_trials, "remembered")
        .groupBy("neuron_id")
        .agg(
            expr("count_if(remembered) AS n_remembered"),
            expr("count_if(NOT remembered) AS n_forgotten"),
            expr("avg(IF(remembered, response, NULL)) AS mean_remembered"),
            expr("avg(IF(remembered, NULL, response)) AS mean_forgotten"),
        )
    )
