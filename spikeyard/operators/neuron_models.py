"""Models fitted across all neurons: cell type clustering and isolation distance regression."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, ln, log1p, size, when

from spikeyard.functions.numbers import finite_or_null, is_finite
from spikeyard.functions.trains import fraction_below
from spikeyard.functions.vectors import number_sql, weighted_sum_sql
from spikeyard.operators.firing import REFRACTORY_SECONDS, with_intervals
from spikeyard.operators.folds import N_FOLDS, assign_fold
from spikeyard.operators.kmeans import fit_centres, nearest_centre
from spikeyard.runtime import materialize

FIRING_FEATURES = ("log_interval", "cv", "burst_share")
MIN_SPIKES = 20
BURST_INTERVAL_SECONDS = 0.012

_RIDGE_PENALTY = 1e-3
# Weights are rounded because further digits depend on task completion order.
_WEIGHT_DECIMALS = 8
# Log predictions are clipped to +/- this limit, so predictions stay finite and positive.
_LOG_LIMIT = 700


class CellTypes(NamedTuple):
    """Clustering output: neuron assignments, standardized centres and feature scaling."""

    neuron_types: DataFrame
    type_centres: DataFrame
    feature_scaling: DataFrame


def cluster_neuron_types(neurons: DataFrame, n_types: int) -> CellTypes:
    """Run k-means on standardized firing features of neurons with at least `MIN_SPIKES` spikes."""
    raw_features = with_intervals(neurons).select(
        "neuron_id",
        size("spikes").alias("n_spikes"),
        ln("mean_interval").alias("log_interval"),
        "cv",
        fraction_below("gaps", BURST_INTERVAL_SECONDS).alias("burst_share"),
    )
    features = materialize(raw_features).filter(
        (col("n_spikes") >= MIN_SPIKES) & is_finite("log_interval") & is_finite("cv")
    )
    scaling = (
        features.unpivot([], list(FIRING_FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            expr("avg(value) AS mean"),
            expr("IF(min(value) = max(value), 0D, stddev_pop(value)) AS deviation"),
        )
    )
    feature_stats = {name: (mean, stddev) for name, mean, stddev in scaling.collect()}

    def z_score_sql(name: str) -> str:
        mean, stddev = map(number_sql, feature_stats.get(name, (0, 0)))
        return f"nvl(try_divide({name} - {mean}, {stddev}), 0D) AS z_{name}"

    points = features.selectExpr("*", *map(z_score_sql, FIRING_FEATURES))
    scaled_cols = [f"z_{name}" for name in FIRING_FEATURES]
    centres = fit_centres(points, "neuron_id", scaled_cols, n_types)
    clustered = points.withColumn("cell_type", nearest_centre(scaled_cols, centres))
    means = [avg(name).alias(name) for name in scaled_cols]
    return CellTypes(
        clustered.select("neuron_id", *FIRING_FEATURES, "cell_type"),
        clustered.groupBy("cell_type").agg(count("*").alias("n_neurons"), *means),
        scaling,
    )


def predict_isolation(neurons: DataFrame) -> DataFrame:
    """Predict each neuron's isolation distance from its other metrics.

    The model is a ridge regression on the log distance. A single pass accumulates the normal
    equations for every fold, and each fold is predicted by a model fitted on the other folds.
    """
    features = materialize(
        with_intervals(neurons).select(
            "neuron_id",
            assign_fold("neuron_id"),
            when(col("isolation_dist") > 0, finite_or_null("isolation_dist")).alias(
                "measured"
            ),
            ln(finite_or_null("snr")).alias("log_snr"),
            fraction_below("gaps", REFRACTORY_SECONDS).alias("violations"),
            log1p("n_spikes").alias("log_count"),
            ln(finite_or_null("mean_firing_rate")).alias("log_rate"),
        )
    )
    # Fill nulls with 0 and add a missing-value indicator, so the model learns the imputation.
    terms = ["1D"]
    for name in ("log_snr", "violations", "log_count", "log_rate"):
        terms += [f"nvl({name}, 0D)", f"double({name} IS NULL)"]
    fold_weights = _fit_by_fold(
        features.filter("measured IS NOT NULL"), terms, "ln(measured)"
    )

    estimates = ", ".join(
        "double(NULL)" if weights is None else weighted_sum_sql(terms, weights)
        for weights in fold_weights
    )
    return features.selectExpr("*", f"array({estimates})[fold] AS estimate").selectExpr(
        "neuron_id",
        "fold",
        "measured",
        f"exp(signum(estimate) * least(abs(estimate), {_LOG_LIMIT})) AS predicted",
    )


def _fit_by_fold(
    df: DataFrame, terms: list[str], target: str
) -> list[np.ndarray | None]:
    """Fit ridge weights for each fold on the other folds. The first term is the intercept."""
    exprs = [*terms, target]
    pairs = list(combinations_with_replacement(range(len(exprs)), 2))
    products = ", ".join(f"{exprs[i]} * {exprs[j]}" for i, j in pairs)
    entries = df.selectExpr(
        "fold", f"posexplode(array({products})) AS (position, product)"
    )
    sums = entries.groupBy("fold", "position").sum("product")
    fold_grams = np.zeros((N_FOLDS, len(exprs), len(exprs)))
    for fold, position, total in sums.collect():
        i, j = pairs[position]
        fold_grams[fold, i, j] = fold_grams[fold, j, i] = total

    penalty = np.diag([0] + [_RIDGE_PENALTY] * (len(terms) - 1))
    training_grams = (
        np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(N_FOLDS)
    )
    return [
        (
            np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1]).round(
                _WEIGHT_DECIMALS
            )
            if gram[0, 0]
            else None
        )
        for gram in training_grams
    ]
