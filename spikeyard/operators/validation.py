"""Validation checks that a decoded file must pass before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, inline, isnull, lit

from spikeyard.functions.numbers import to_int32
from spikeyard.functions.trains import has_zero_span
from spikeyard.operators.keyed import lookup, union_by_name
from spikeyard.operators.normalize import (
    UNIT_KEY,
    extract_file_headers,
    first_electrode,
    locate,
)
from spikeyard.sources.tables import RawTables

ROW_REASONS = (
    "unresolved_electrode",
    "null_train",
    "zero_span",
    "bad_cluster_id",
    "bad_category",
)
REASONS = ("no_header", "no_identifier", *ROW_REASONS)


class InvalidRecordingError(ValueError):
    """Raised when a file fails validation in strict mode."""


def get_decoded_paths(raw: RawTables) -> DataFrame:
    """Return the distinct asset paths across all raw tables."""
    return union_by_name(df.select("asset_path") for df in raw).distinct()


def _filter_by_paths(
    raw: RawTables, paths: DataFrame, how: str = "left_semi"
) -> RawTables:
    return RawTables(*(lookup(df, paths, ["asset_path"], how) for df in raw))


def inspect_files(files: DataFrame, raw: RawTables) -> DataFrame:
    """Add the header, `n_units`, `n_trials` and validation errors (`faults`) per `asset_path`."""
    headers = extract_file_headers(raw.sessions).withColumn("has_header", lit(True))
    error_structs = ", ".join(
        f"named_struct('reason', '{name}', 'n_rows', {name})" for name in REASONS
    )
    return (
        files.join(headers, "asset_path", "left")
        .join(_compute_validation_counts(raw), "asset_path", "left")
        .fillna(0, ["n_units", "n_trials"])
        .selectExpr(
            "*",
            "IF(has_header, 0L, 1L) AS no_header",
            "IF(has_header AND session_id IS NULL, 1L, 0L) AS no_identifier",
        )
        .withColumn(
            "faults", expr(f"filter(array({error_structs}), fault -> fault.n_rows > 0)")
        )
        .drop("has_header", *REASONS)
    )


def _compute_validation_counts(raw: RawTables) -> DataFrame:
    """Count the distinct units and trials per path, and how many of them fail each check."""
    units = raw.units.select(
        *UNIT_KEY,
        first_electrode(),
        isnull("spike_times").alias("null_train"),
        has_zero_span("spike_times").alias("zero_span"),
        isnull(to_int32("origclusterid")).alias("bad_cluster_id"),
    )
    trials = raw.trials.select(
        "asset_path", "id", isnull(to_int32("stimcategory")).alias("bad_category")
    )
    return (
        union_by_name(
            [
                locate(units, raw.electrodes).drop("electrode_index", "brain_region"),
                trials,
            ]
        )
        .distinct()
        .withColumn("unresolved_electrode", ~col("resolved"))
        .groupBy("asset_path")
        .agg(
            count("unit_index").alias("n_units"),
            count("bad_category").alias("n_trials"),
            *(count_if(reason).alias(reason) for reason in ROW_REASONS),
        )
    )


def list_validation_errors(inspected_files: DataFrame) -> DataFrame:
    """Return one row per file and failure reason, with the number of invalid rows."""
    return inspected_files.select("asset_path", inline("faults"))


def split_by_validity(raw: RawTables, errors: DataFrame) -> tuple[RawTables, RawTables]:
    """Split the raw tables into rows from valid files and rows from files listed in `errors`."""
    invalid_paths = errors.select("asset_path")
    return _filter_by_paths(raw, invalid_paths, "left_anti"), _filter_by_paths(
        raw, invalid_paths
    )


def raise_on_validation_errors(errors: DataFrame) -> None:
    """Raise InvalidRecordingError for the first invalid file in path order, if any."""
    error = errors.orderBy("asset_path", "reason").first()
    if error:
        raise InvalidRecordingError(
            f"{error.asset_path}: {error.reason} in {error.n_rows} row(s)"
        )
