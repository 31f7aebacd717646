"""Subject histories, cohort rollups and brain region name variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor

from spikeyard.functions.text import age_in_years, fold_spelling
from spikeyard.operators.keyed import count_by, first_per_key, lookup, union_by_name
from spikeyard.operators.ordered import with_preceding_aggregates

_VISIT_ORDER = ["undated", "micros", "session_id"]
_MICROS_PER_HOUR = 3_600_000_000


def subject_history(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Number each subject's sessions as visits, ordered by date with nulls last.

    A region counts as new in the first visit that records it. That visit is found with a min
    aggregation, so no running set of regions is needed.
    """
    visits = sessions.filter("subject_id IS NOT NULL").selectExpr(
        "session_id",
        "subject_id",
        "session_date IS NULL AS undated",
        "unix_micros(session_date) AS micros",
    )
    session_regions = neurons.select("session_id", "brain_region").dropna().distinct()
    first_region_visits = first_per_key(
        session_regions.join(visits, "session_id"),
        ["subject_id", "brain_region"],
        _VISIT_ORDER,
    )
    visits_with_counts = (
        visits.join(
            count_by(neurons, ["session_id"], "n_neurons"), "session_id", "left"
        )
        .join(
            count_by(first_region_visits, ["session_id"], "new_regions"),
            "session_id",
            "left",
        )
        .fillna(0, ["n_neurons", "new_regions"])
    )
    history = with_preceding_aggregates(
        visits_with_counts,
        ["subject_id"],
        _VISIT_ORDER,
        visits_before=("sum", "1"),
        neurons_before=("sum", "n_neurons"),
        previous_micros=("max", "micros"),
    )
    return history.selectExpr(
        "session_id",
        "subject_id",
        "visits_before + 1 AS visit",
        f"(micros - previous_micros) / {_MICROS_PER_HOUR} AS hours_since_previous",
        "n_neurons",
        "neurons_before + n_neurons AS neurons_so_far",
        "new_regions",
    )


def cohort_rollup(
    subjects: DataFrame, sessions: DataFrame, neurons: DataFrame
) -> DataFrame:
    """Roll up counts by institution, sex and age decade. `depth` counts the grouped dimensions."""
    dimensions = ["institution", "sex", "age_decade"]
    subject_totals = (
        sessions.join(
            count_by(neurons, ["session_id"], "n_neurons"), "session_id", "left"
        )
        .groupBy("subject_id")
        .agg(expr("count(*) AS n_sessions"), expr("sum(n_neurons) AS n_neurons"))
    )
    # Spark's rollup omits the grand total on empty input, so add a row that affects no counts.
    placeholder_row = subjects.sparkSession.range(1).select()
    return (
        union_by_name(
            [subjects.join(subject_totals, "subject_id", "left"), placeholder_row]
        )
        .withColumn("age_decade", (floor(age_in_years("age") / 10) * 10).cast("int"))
        .rollup(*dimensions)
        .agg(
            expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
            expr("count(subject_id) AS n_subjects"),
            expr("coalesce(sum(n_sessions), 0) AS n_sessions"),
            expr("coalesce(sum(n_neurons), 0) AS n_neurons"),
        )
        .filter("n_subjects > 0 OR depth = 0")
        .select("depth", *dimensions, "n_subjects", "n_sessions", "n_neurons")
    )


def region_name_variants(neurons: DataFrame, electrodes: DataFrame) -> DataFrame:
    """Map each region spelling to the most frequent one that differs only in case or whitespace."""
    occurrences = union_by_name(
        [
            neurons.selectExpr("brain_region AS spelling", "true AS of_neuron"),
            electrodes.distinct().selectExpr(
                "location AS spelling", "false AS of_neuron"
            ),
        ]
    )
    spellings = (
        occurrences.dropna()
        .groupBy("spelling")
        .agg(
            expr("count_if(of_neuron) AS n_neurons"),
            expr("count_if(NOT of_neuron) AS n_electrodes"),
        )
        .withColumn("folded", fold_spelling("spelling"))
    )
    canonical_spellings = spellings.groupBy("folded").agg(
        expr(
            "min_by(spelling, struct(-(n_neurons + n_electrodes), spelling)) AS standard"
        ),
        expr("count(*) AS n_variants"),
    )
    return lookup(spellings, canonical_spellings, ["folded"]).select(
        "spelling", "folded", "standard", "n_variants", "n_neurons", "n_electrodes"
    )
