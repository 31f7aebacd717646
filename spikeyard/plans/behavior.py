"""Jobs that analyze subjects' behavioral responses and trial data quality."""

from pyspark.sql import DataFrame, SparkSession

from spikeyard.operators import behavior
from spikeyard.sources.tables import read_table, read_tables


def recognition_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recognition sensitivity and bias toward responding 'old' for each session."""
    return behavior.recognition_performance(read_table(spark, data_dir, "trials"))


def confidence_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's hit and false alarm rates per confidence level, and the ROC AUC."""
    return behavior.confidence_roc(*read_tables(spark, data_dir, "trials", "sessions"))


def reaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reaction times by image category and response quality."""
    return behavior.reaction_times(read_table(spark, data_dir, "trials"))


def stimulus_memorability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score image memorability, for building stimulus sets of equal difficulty."""
    return behavior.stimulus_memorability(
        *read_tables(spark, data_dir, "trials", "stimuli")
    )


def trial_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trials that fail data quality checks, with each failure reason.

    Checks cover missing or out-of-order timestamps, overlapping trials, old/new labels that are
    inconsistent with the session history, and images missing from the stimulus library.
    """
    return behavior.trial_audit(*read_tables(spark, data_dir, "trials", "stimuli"))
