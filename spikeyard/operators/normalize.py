"""Normalize rows from decoded files into the stored table schemas.

Rows are deduplicated only after spike trains have been reduced to the required values, so the
trains are shuffled just once, in `build_neuron_rows`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, get, isnotnull

from spikeyard.functions.numbers import to_int32
from spikeyard.functions.trains import firing_rate
from spikeyard.operators.keyed import first_per_key, lookup, with_shuffle_hint
from spikeyard.operators.ordered import number_rows
from spikeyard.schemas import SCHEMAS

UNIT_KEY = ["asset_path", "unit_index"]
ELECTRODE_KEY = ["asset_path", "electrode_index"]
PATH_ORDER = ("asset_path",)


def extract_file_headers(raw_sessions: DataFrame) -> DataFrame:
    """Return one row of session and subject metadata per file, using the stored column names."""
    column_mapping = {"identifier": "session_id", "session_start_time": "session_date"}
    return raw_sessions.distinct().withColumnsRenamed(column_mapping)


def extract_identified_headers(raw_sessions: DataFrame) -> DataFrame:
    """Return the file headers that have a non-null `session_id`."""
    return extract_file_headers(raw_sessions).filter("session_id IS NOT NULL")


def first_electrode() -> Column:
    """Return a unit's first listed electrode, which determines its brain region."""
    return get("electrodes", 0).alias("electrode_index")


def locate(units: DataFrame, electrodes: DataFrame) -> DataFrame:
    """Add `resolved` and `brain_region` to units that already have the `first_electrode` column."""
    regions = electrodes.selectExpr(
        *ELECTRODE_KEY, "true AS resolved", "location AS brain_region"
    )
    located_units = lookup(
        units, with_shuffle_hint(regions.distinct()), ELECTRODE_KEY, "left"
    )
    return located_units.fillna({"resolved": False})


def unit_regions(units: DataFrame, electrodes: DataFrame) -> DataFrame:
    """Return each unit's first electrode and that electrode's raw location string."""
    return locate(units.select(*UNIT_KEY, first_electrode()), electrodes).distinct()


def _unit_metric_columns() -> list[Column]:
    return [
        array_size("spike_times").alias("n_spikes"),
        firing_rate("spike_times").alias("mean_firing_rate"),
        to_int32("origclusterid").alias("orig_cluster_id"),
        expr("nanvl(isolationdist, NULL) AS isolation_dist"),
        expr("nanvl(snr, NULL) AS snr"),
    ]


def unit_measures(units: DataFrame, *names: str) -> DataFrame:
    """Return each unit's spike count, firing rate and sorting quality, or only `names` if given."""
    metrics = units.select(*UNIT_KEY, *_unit_metric_columns())
    return (metrics.select(*UNIT_KEY, *names) if names else metrics).distinct()


def spike_trains(units: DataFrame) -> DataFrame:
    """Return each unit's full spike train in file order, with its spike count."""
    trains = units.select(*UNIT_KEY, "spike_times").dropDuplicates(UNIT_KEY)
    return trains.withColumn("n_spikes", array_size("spike_times"))


def normalize_trials(raw_trials: DataFrame) -> DataFrame:
    """Deduplicate trials, rename `id` to `trial_index` and derive an integer `stim_category`."""
    return (
        raw_trials.distinct()
        .withColumn("stimcategory", to_int32("stimcategory"))
        .withColumnsRenamed({"id": "trial_index", "stimcategory": "stim_category"})
    )


def new_subjects(
    headers: DataFrame, subjects: DataFrame, order: Sequence[str] = PATH_ORDER
) -> DataFrame:
    """Return subjects not yet stored, using each subject's first file header by `order`."""
    return _get_first_per_new_key(headers, subjects, "subject_id", order)


def find_new_sessions(
    headers: DataFrame, sessions: DataFrame, order: Sequence[str] = PATH_ORDER
) -> DataFrame:
    """Return sessions not yet stored, using each session's first file header by `order`."""
    headers = headers.withColumn("nwb_asset_path", col("asset_path"))
    return _get_first_per_new_key(headers, sessions, "session_id", order)


def _get_first_per_new_key(
    headers: DataFrame, stored: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    candidates = headers.select(*stored.columns, *order).filter(isnotnull(key))
    deduplicated = first_per_key(candidates, [key], order)
    return deduplicated.join(stored, key, "left_anti").select(*stored.columns)


def greatest_id(stored: DataFrame, key: str) -> int:
    """Return the maximum value of `key`, or 0 if the table is empty."""
    return stored.agg(F.max(key)).first()[0] or 0


def assign_neuron_ids(
    headers: DataFrame,
    units: DataFrame,
    electrodes: DataFrame,
    after: int,
    order: Sequence[str] = PATH_ORDER,
) -> DataFrame:
    """Return the files' units with session, region and sequential `neuron_id` from `after + 1`."""
    unit_keys = units.select(*UNIT_KEY, first_electrode())
    matched_units = lookup(
        unit_keys, headers.select("session_id", *order), ["asset_path"]
    )
    located_units = locate(matched_units, electrodes).distinct()
    return number_rows(located_units, [*order, "unit_index"], "neuron_id", after)


def build_neuron_rows(neuron_ids: DataFrame, units: DataFrame) -> DataFrame:
    """Build `neurons` rows by joining spike trains and metrics to `assign_neuron_ids` output."""
    metrics = units.select(*UNIT_KEY, "spike_times", *_unit_metric_columns())
    neurons = metrics.dropDuplicates(UNIT_KEY).join(
        with_shuffle_hint(neuron_ids), UNIT_KEY
    )
    return neurons.select(*SCHEMAS["neurons"].names)


def build_trial_rows(
    headers: DataFrame,
    raw_trials: DataFrame,
    after: int,
    order: Sequence[str] = PATH_ORDER,
) -> DataFrame:
    """Build `trials` rows for the given files, with a sequential `trial_id` from `after + 1`."""
    matched_trials = lookup(
        raw_trials, headers.select("session_id", *order), ["asset_path"]
    )
    trials = number_rows(
        normalize_trials(matched_trials), [*order, "trial_index"], "trial_id", after
    )
    return trials.select(*SCHEMAS["trials"].names)
