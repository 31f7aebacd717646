"""Behavioral response metrics and data quality checks for trials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, forall, lit

from spikeyard.functions.histograms import (
    collect_histogram,
    histogram_sum,
    mann_whitney_u,
)
from spikeyard.functions.numbers import is_finite, normal_quantile
from spikeyard.operators.keyed import count_by, lookup, union_by_name
from spikeyard.operators.ordered import (
    percentile,
    with_preceding_aggregates,
    rank_values,
)
from spikeyard.operators.responses import filter_recognition_trials
from spikeyard.schemas import IMAGE_KEY

# Responses range from 1 (definitely new) to 6 (definitely old); 4 and above mean "seen before".
LEVELS = (1, 2, 3, 4, 5, 6)
MIN_SEEN_LEVEL = 4


def answers(trials: DataFrame) -> DataFrame:
    """Return the recognition trials with a valid response, adding `level` and `says_old`."""
    valid = filter_recognition_trials(trials).filter(f"response_value IN {LEVELS}")
    return valid.selectExpr(
        "*",
        "try_cast(response_value AS INT) AS level",
        f"response_value >= {MIN_SEEN_LEVEL} AS says_old",
    )


def _count_outcomes(responses: DataFrame, *keys: str) -> DataFrame:
    return responses.groupBy(*keys).agg(
        expr("count_if(is_old) AS n_old"),
        expr("count_if(NOT is_old) AS n_new"),
        expr("count_if(is_old AND says_old) AS hits"),
        expr("count_if(NOT is_old AND says_old) AS false_alarms"),
    )


def recognition_performance(trials: DataFrame) -> DataFrame:
    """Compute hits, false alarms, sensitivity (d-prime) and bias (criterion) per session.

    A log-linear correction adds 0.5 to each outcome count so that perfect scores stay finite.
    """
    counts = _count_outcomes(
        answers(trials).filter("session_id IS NOT NULL"), "session_id"
    )
    has_both_classes = "n_old > 0 AND n_new > 0"
    return (
        counts.selectExpr(
            "*",
            f"IF({has_both_classes}, (hits + 0.5D) / (n_old + 1), NULL) AS hit_rate",
            "(false_alarms + 0.5D) / (n_new + 1) AS alarm_rate",
        )
        .withColumns(
            {"h": normal_quantile("hit_rate"), "f": normal_quantile("alarm_rate")}
        )
        .selectExpr(*counts.columns, "h - f AS d_prime", "0 - (h + f) / 2 AS criterion")
    )


def confidence_roc(trials: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each subject's ROC curve (hit and false alarm rates per threshold) and its AUC."""
    subject_responses = answers(trials).join(
        sessions.filter("subject_id IS NOT NULL"), "session_id"
    )

    def rate_at_threshold(count_col: str) -> Column:
        n_at_or_above = histogram_sum(
            "histogram", f"IF(bar.level >= threshold, bar.{count_col}, 0)"
        )
        return n_at_or_above / col(f"all_{count_col}")

    return (
        _count_outcomes(subject_responses, "subject_id", "level")
        .groupBy("subject_id")
        .agg(
            collect_histogram().alias("histogram"),
            expr("double(sum(n_old)) AS all_n_old"),
            expr("double(sum(n_new)) AS all_n_new"),
        )
        .filter("all_n_old > 0 AND all_n_new > 0")
        .withColumn("threshold", explode(lit(list(LEVELS))))
        .select(
            "subject_id",
            "threshold",
            rate_at_threshold("n_old").alias("hit_rate"),
            rate_at_threshold("n_new").alias("false_alarm_rate"),
            (mann_whitney_u("histogram") / expr("all_n_old * all_n_new")).alias("auc"),
        )
    )


def reaction_times(trials: DataFrame) -> DataFrame:
    """Compute mean, exact median and p90 reaction times by category, correctness and confidence."""
    group_keys = ["category_name", "correct", "confidence"]
    latencies = answers(trials).selectExpr(
        "category_name",
        "is_old = says_old AS correct",
        f"IF(says_old, level - {MIN_SEEN_LEVEL - 1}, {MIN_SEEN_LEVEL} - level) AS confidence",
        "response_time - stim_on_time AS seconds",
    )
    valid_latencies = latencies.filter(is_finite("seconds") & (col("seconds") > 0))
    return (
        rank_values(valid_latencies, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            expr("sum(n_equal) AS n_answers"),
            expr("sum(seconds * n_equal) / sum(n_equal) AS mean_seconds"),
            percentile("seconds", 0.5).alias("median_seconds"),
            percentile("seconds", 0.9).alias("p90_seconds"),
        )
    )


def stimulus_memorability(trials: DataFrame, stimuli: DataFrame) -> DataFrame:
    """Compute each image's hit and false alarm rates and rank it by hit rate within its category.

    Ranks are computed over distinct hit rates and joined back to avoid sorting a whole category.
    """
    image_rates = (
        stimuli.join(_count_outcomes(answers(trials), IMAGE_KEY), IMAGE_KEY, "left")
        .fillna(0, ["n_old", "n_new"])
        .selectExpr(
            IMAGE_KEY,
            "category_name",
            "n_old",
            "n_new",
            "try_divide(hits, n_old) AS hit_rate",
            "try_divide(false_alarms, n_new) AS false_alarm_rate",
        )
    )
    keys = ["category_name", "hit_rate"]
    rate_counts = count_by(image_rates.filter("hit_rate IS NOT NULL"), keys, "n_images")
    ranks = with_preceding_aggregates(
        rate_counts, ["category_name"], [desc("hit_rate")], better=("sum", "n_images")
    )
    return lookup(
        image_rates,
        ranks.selectExpr(*keys, "better + 1 AS category_rank"),
        keys,
        "left",
    )


def trial_audit(trials: DataFrame, stimuli: DataFrame) -> DataFrame:
    """Return one row per trial and issue: invalid timing, overlap, wrong label or unknown image."""
    time_cols = ("start_time", "stim_on_time", "stim_off_time", "stop_time")
    flagged = trials.withColumn(
        "timed", forall(array(*time_cols), is_finite).eqNullSafe(True)
    )
    in_order = "start_time <= stim_on_time AND stim_on_time < stim_off_time AND stim_off_time <= stop_time"
    row_issues = _find_issues(
        flagged.join(
            stimuli.selectExpr(IMAGE_KEY, "true AS in_library"), IMAGE_KEY, "left"
        ),
        missing_time="NOT timed",
        bad_order=f"timed AND NOT ({in_order})",
        unknown_image="in_library IS NULL",
    )

    timed_trials = flagged.filter("timed AND session_id IS NOT NULL")
    with_prior_stop = with_preceding_aggregates(
        timed_trials.select("trial_id", "session_id", "start_time", "stop_time"),
        ["session_id"],
        ["start_time", "trial_id"],
        busy_until=("max", "stop_time"),
    )
    overlap_issues = _find_issues(with_prior_stop, overlap="start_time < busy_until")

    presentations = timed_trials.dropna(subset=[IMAGE_KEY])
    first_presentations = presentations.groupBy("session_id", IMAGE_KEY).agg(
        expr("min(struct(start_time, trial_id)).trial_id AS debut")
    )
    label_issues = _find_issues(
        lookup(presentations, first_presentations, ["session_id", IMAGE_KEY]),
        old_never_shown="new_old_labels_recog = 'old' AND trial_id = debut",
        new_shown_before="new_old_labels_recog = 'new' AND trial_id != debut",
    )
    return union_by_name([row_issues, overlap_issues, label_issues])


def _find_issues(trials: DataFrame, **checks: str) -> DataFrame:
    issue_exprs = ", ".join(
        f"IF({check}, '{issue}', NULL)" for issue, check in checks.items()
    )
    issues = trials.selectExpr(
        "trial_id", f"explode(array({issue_exprs})) AS issue", "session_id"
    )
    return issues.filter("issue IS NOT NULL")
