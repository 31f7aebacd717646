"""Neuronal tuning to image stimuli. All statistics are computed in closed form from sums."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from spikeyard.operators.responses import (
    RESPONSE_SECONDS,
    filter_categorized_trials,
    condition_totals,
    responses,
    squared_deviations,
    filter_timed_trials,
)
from spikeyard.operators.windows import (
    compute_totals,
    counts_per_window,
    spikes_per_window,
)

# Values closer than this differ by floating-point noise only.
_EPSILON = 1e-9


def peri_stimulus_histogram(
    neurons: DataFrame,
    trials: DataFrame,
    bin_seconds: float,
    bins_before: int,
    bins_after: int,
) -> DataFrame:
    """Compute the mean firing rate in bins around image onset, per region and category."""
    bins = range(-bins_before, bins_after)
    group_cols = ["brain_region", "category_name"]
    # Pad the window on both sides so that bin membership depends only on `time - stim_on_time`.
    windows = _build_onset_windows(
        trials,
        (bins_before + 0.1) * bin_seconds,
        (bins_after + 0.1) * bin_seconds,
        "category_name",
    )
    return (
        spikes_per_window(neurons, windows, "earliest", "latest")
        .selectExpr(
            *group_cols, "stim_on_time", "posexplode_outer(spikes) AS (position, time)"
        )
        .selectExpr("*", f"floor((time - stim_on_time) / {bin_seconds}D) AS bin")
        .groupBy(*group_cols)
        .agg(
            expr("count_if(nvl(position, 0) = 0) AS n_pairs"),
            expr(
                f"map({', '.join(f'{i}, count_if(bin = {i})' for i in bins)}) AS counts"
            ),
        )
        .transform(compute_totals)
        .selectExpr(*group_cols, "n_pairs", "explode(counts) AS (bin, n_spikes)")
        .selectExpr(
            *group_cols,
            f"bin * {bin_seconds}D AS bin_start",
            "n_pairs",
            "n_spikes",
            f"n_spikes / ({bin_seconds}D * n_pairs) AS rate_hz",
        )
    )


def _build_onset_windows(
    trials: DataFrame, seconds_before: float, seconds_after: float, *extra_cols: str
) -> DataFrame:
    return filter_timed_trials(trials).selectExpr(
        "session_id",
        "stim_on_time",
        f"stim_on_time - {seconds_before}D AS earliest",
        f"stim_on_time + {seconds_after}D AS latest",
        *extra_cols,
    )


def responsive_neurons(
    neurons: DataFrame, trials: DataFrame, t_threshold: float
) -> DataFrame:
    """Run a paired t-test per neuron, comparing the second after onset with the second before."""
    counts = counts_per_window(
        neurons,
        _build_onset_windows(trials, RESPONSE_SECONDS, RESPONSE_SECONDS),
        baseline=("earliest", "stim_on_time"),
        response=("stim_on_time", "latest"),
    )
    sum_of_squares = squared_deviations(
        "count(*)", "sum(change)", "sum(change * change)"
    )
    variance = f"try_divide({sum_of_squares}, count(*) - 1)"
    return (
        counts.selectExpr("*", "response - baseline AS change")
        .groupBy("neuron_id")
        .agg(
            expr("count(*) AS n_trials"),
            expr("avg(baseline) AS mean_baseline"),
            expr("avg(response) AS mean_response"),
            expr(f"try_divide(sum(change), sqrt({variance} * count(*))) AS t_value"),
        )
        .withColumn(
            "responsive", expr(f"coalesce(abs(t_value) >= {t_threshold}D, false)")
        )
    )


def _category_totals(neurons: DataFrame, trials: DataFrame, *keys: str) -> DataFrame:
    trial_responses = responses(
        neurons, filter_categorized_trials(trials), "category_name"
    )
    return condition_totals(trial_responses, *keys, "category_name")


def category_selective_neurons(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute each neuron's preferred category and one-way ANOVA F-statistic."""
    preferred = "min_by(category_name, struct(-total / n_trials, category_name))"
    ss_within = squared_deviations("n_trials", "total", "total_squares")
    ss_between = "greatest(sum(pow(total, 2) / n_trials) - pow(sum(total), 2) / sum(n_trials), 0)"
    return (
        _category_totals(neurons, trials)
        .groupBy("neuron_id")
        .agg(
            expr("sum(n_trials) AS n_trials"),
            expr("count(*) AS n_categories"),
            expr(f"{preferred} AS preferred_category"),
            expr("max(total / n_trials) AS preferred_mean"),
            try_divide(
                expr(f"{ss_between} * (sum(n_trials) - count(*))"),
                expr(f"sum({ss_within}) * (count(*) - 1)"),
            ).alias("f_value"),
        )
    )


def category_similarity(
    neurons: DataFrame, trials: DataFrame, min_neurons: int
) -> DataFrame:
    """Compute the similarity of neurons' centred mean responses per region and category pair.

    Category pairs are generated within each neuron's row and pre-aggregated before the shuffle.
    """
    profiles = (
        _category_totals(
            neurons.dropna(subset=["brain_region"]), trials, "brain_region"
        )
        .groupBy("neuron_id", "brain_region")
        .agg(
            expr(
                "collect_list(struct(category_name, total / n_trials AS mean)) AS means"
            ),
            expr("sum(total) / sum(n_trials) AS overall"),
        )
    )
    has_variance = f"max(a) - min(a) > {_EPSILON} AND max(b) - min(b) > {_EPSILON}"
    correlation = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        profiles.selectExpr("*", "inline(means) AS (category_a, mean_a)")
        .selectExpr("*", "inline(means) AS (category_b, mean_b)")
        .filter("category_a < category_b")
        .selectExpr("*", "mean_a - overall AS a", "mean_b - overall AS b")
        .groupBy("brain_region", "category_a", "category_b")
        .agg(
            expr("count(*) AS n_neurons"),
            expr("sqrt(avg(pow(a - b, 2))) AS distance"),
            expr(f"IF({has_variance}, {correlation}, NULL) AS correlation"),
        )
        .filter(col("n_neurons") >= min_neurons)
    )


def fit_encoding_models(
    neurons: DataFrame, trials: DataFrame, penalty: float
) -> DataFrame:
    """Fit a per-neuron ridge regression of response on an intercept, familiarity and category.

    Categories are mutually exclusive, so each category's weight follows from the other two weights.
    Substituting it leaves two equations per neuron, regardless of the number of categories.
    """
    labelled_trials = filter_categorized_trials(trials).withColumn(
        "old", expr("new_old_labels_recog <=> 'old'")
    )
    category_stats = (
        responses(neurons, labelled_trials, "category_name", "old")
        .groupBy("neuron_id", "category_name")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(old) AS n_old"),
            expr("sum(response) AS y"),
            expr("sum(IF(old, response, 0)) AS y_old"),
            expr(f"count(*) + {penalty}D AS stiffness"),
        )
    )
    # The reduced normal equations: [a11 a12; a12 a22] [intercept; old] = [b1; b2].
    terms = {
        "n_trials": "n",
        "a11": f"{penalty}D * n / stiffness",
        "a12": f"{penalty}D * n_old / stiffness",
        "a22": "n_old - n_old / stiffness * n_old",
        "b1": f"{penalty}D * y / stiffness",
        "b2": "y_old - n_old / stiffness * y",
    }
    neuron_window = Window.partitionBy("neuron_id")
    sums = {name: F.sum(expr(term)).over(neuron_window) for name, term in terms.items()}
    solved = (
        category_stats.withColumns(sums)
        .withColumn(
            "is_first",
            col("category_name") == F.min("category_name").over(neuron_window),
        )
        .withColumn("a22", col("a22") + penalty)
        .selectExpr(
            "*",
            "(b1 * a22 - b2 * a12) / (a11 * a22 - a12 * a12) AS intercept",
            "(b2 * a11 - b1 * a12) / (a11 * a22 - a12 * a12) AS old",
        )
    )
    weights = """stack(3,
        concat('category:', category_name), (y - n * intercept - n_old * old) / stiffness,
        IF(is_first, 'intercept', NULL), intercept,
        IF(is_first, 'old', NULL), old) AS (term, weight)"""
    return solved.selectExpr("neuron_id", weights, "n_trials").filter(
        "term IS NOT NULL"
    )
