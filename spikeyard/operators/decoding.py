"""Decode trial labels from the responses of each session's neurons.

The model is Poisson naive Bayes. Training is an aggregation and scoring is a join, so all sessions
and folds are fitted at once and no session has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    inline_outer,
    try_divide,
)

from spikeyard.operators.folds import N_FOLDS, assign_fold
from spikeyard.operators.keyed import colocate_by_key, lookup
from spikeyard.operators.ordered import rank_values
from spikeyard.operators.responses import (
    filter_categorized_trials,
    filter_recognition_trials,
    build_response_arrays,
    filter_timed_trials,
)
from spikeyard.runtime import materialize

# Sessions are short and most neurons untuned, so each label's rate is shrunk toward the neuron's
# overall rate: first by pseudo-trials, then by a factor that is 0.5 at two standard errors.
_PRIOR_TRIALS = 2
_HALF_SHRINKAGE_Z_SQUARED = 4
_LABEL_PRIOR_TRIALS = 20
# Log odds are summed as fixed-point integers in this unit, so the sum is order-independent.
_SCORE_UNIT = 1e-9
_NEURON_WINDOW = "OVER (PARTITION BY neuron_id)"


def _train(arrays: DataFrame) -> DataFrame:
    """Fit each neuron's `model`: parameters per `candidate` label and held-out fold.

    The parameters are `n`, the label's training trial count; `lift`, its rate minus the neuron's
    overall rate; and `weight`, the log ratio of these two rates.
    """
    sum_exprs = []
    overall_rate_exprs = []
    lift_exprs = []
    param_exprs = []
    for fold in range(N_FOLDS):
        n, total, overall, lift = (
            f"{name}_{fold}" for name in ("n", "total", "overall", "lift")
        )
        excess = f"({total} - {n} * {overall})"
        scaled_variance = f"{_HALF_SHRINKAGE_Z_SQUARED} * {n} * {overall}"
        shrinkage_factor = (
            f"try_divide(pow({excess}, 2), pow({excess}, 2) + {scaled_variance})"
        )
        sum_exprs.append(f"count_if(fold != {fold}) AS {n}")
        sum_exprs.append(f"sum(IF(fold != {fold}, response, 0)) AS {total}")
        overall_rate_exprs.append(
            f"try_divide(sum({total}) {_NEURON_WINDOW} + 0.5D, sum({n}) {_NEURON_WINDOW}) AS {overall}"
        )
        lift_exprs.append(
            f"{shrinkage_factor} * {excess} / ({n} + {_PRIOR_TRIALS}) AS {lift}"
        )
        param_exprs.append(
            f"struct({n} AS n, bigint({lift} / {_SCORE_UNIT}) AS lift, "
            f"bigint(log1p({lift} / {overall}) / {_SCORE_UNIT}) AS weight)"
        )
    return (
        arrays.select("neuron_id", inline(arrays_zip("label", "fold", "response")))
        .groupBy("neuron_id", col("label").alias("candidate"))
        .agg(*map(expr, sum_exprs))
        .selectExpr("*", *overall_rate_exprs)
        .selectExpr("*", *lift_exprs)
        .selectExpr(
            "neuron_id", "candidate", f"array({', '.join(param_exprs)}) AS lessons"
        )
        .groupBy("neuron_id")
        .agg(expr("collect_list(struct(candidate, lessons)) AS model"))
    )


def _score_labels(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute a log probability `score` per trial and `candidate` label in its training folds."""
    arrays = materialize(
        build_response_arrays(neurons, trials, "trial_id", "label", "fold")
    )
    log_prior = f"ln(max(lesson.n) + {_LABEL_PRIOR_TRIALS})"
    log_likelihood = f"sum(response * lesson.weight - lesson.lift) * {_SCORE_UNIT}"
    # Colocate each session's neurons so their scores are partially aggregated before the shuffle.
    return (
        colocate_by_key(arrays.join(_train(arrays), "neuron_id"), ["session_id"])
        .select("model", inline(arrays_zip("trial_id", "fold", "response")))
        .select("*", inline_outer("model"))
        .selectExpr("*", "lessons[fold] AS lesson")
        .filter("lesson.n > 0")
        .groupBy("trial_id", "candidate")
        .agg(expr(f"{log_prior} + {log_likelihood} AS score"))
    )


def _decode(
    neurons: DataFrame, trials: DataFrame, label_col: str, agg_expr: str
) -> DataFrame:
    """Aggregate each trial's scores into `verdict`, excluding sessions without neurons."""
    labelled = trials.select(
        "trial_id",
        "session_id",
        assign_fold("trial_id"),
        col(label_col).alias("label"),
        "stim_on_time",
    )
    scores = _score_labels(neurons, labelled)
    predictions = scores.groupBy("trial_id").agg(expr(agg_expr).alias("verdict"))
    return (
        lookup(
            labelled,
            neurons.select("session_id").distinct(),
            ["session_id"],
            "left_semi",
        )
        .join(predictions, "trial_id", "left")
        .withColumnRenamed("label", label_col)
        .drop("stim_on_time")
    )


def decode_category(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Predict each trial's category with a model trained on its session's other folds."""
    best_label = "min_by(candidate, struct(-score, candidate))"
    decoded = _decode(
        neurons, filter_categorized_trials(trials), "category_name", best_label
    )
    return decoded.withColumnRenamed("verdict", "predicted_category")


def accuracy_by_session(predictions: DataFrame) -> DataFrame:
    """Compute the per-session accuracy of `decode_category` predictions."""
    return predictions.groupBy("session_id").agg(
        expr("count(*) AS n_trials"),
        expr("count_if(category_name = predicted_category) / count(*) AS accuracy"),
    )


def decode_old_new(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Predict the out-of-fold probability that each recognition trial shows an old image."""
    log_odds = "max(IF(candidate, score, NULL)) - max(IF(candidate, NULL, score))"
    decoded = _decode(
        neurons,
        filter_recognition_trials(filter_timed_trials(trials)),
        "is_old",
        log_odds,
    )
    return decoded.withColumn("p_old", expr("1 / (1 + exp(-nvl(verdict, 0)))")).drop(
        "verdict"
    )


def auc_by_session(predictions: DataFrame) -> DataFrame:
    """Compute the per-session ROC AUC of `decode_old_new`; null if a session has only one label."""
    ranked = rank_values(
        predictions, ["session_id"], "p_old", count_if("is_old").alias("n_old")
    )
    rank_sum = "sum(n_old * (n_below + (n_equal + 1) / 2))"
    n_old = "double(sum(n_old))"
    return ranked.groupBy("session_id").agg(
        expr("sum(n_equal) AS n_trials"),
        try_divide(
            expr(f"{rank_sum} - {n_old} * ({n_old} + 1) / 2"),
            expr(f"{n_old} * (sum(n_equal) - {n_old})"),
        ).alias("auc"),
    )
