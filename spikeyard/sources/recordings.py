"""Validation of nested recordings and flattening into the raw tables.

Decoders return rows of `asset_path`, `status` and `recording`. The recording follows
`schemas.RECORDING_SCHEMA` and is null unless the status is 'ok'. A valid file may span several
chunks, each with the full header; `electrodes_before` and `units_before` are a chunk's row offsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from spikeyard.functions.times import parse_instant
from spikeyard.sources.tables import RawTables

OK = "ok"
INCOMPLETE = "incomplete"
UNREADABLE = "unreadable"
REQUIRED_FIELDS = ("identifier", "subject", "electrodes", "units")


def with_status(decoded_df: DataFrame) -> DataFrame:
    """Add `status` and null out incomplete recordings. A null input `recording` is unreadable."""
    is_incomplete = expr(
        " OR ".join(f"recording.{field} IS NULL" for field in REQUIRED_FIELDS)
    )
    status = (
        when(isnull("recording"), UNREADABLE)
        .when(is_incomplete, INCOMPLETE)
        .otherwise(OK)
    )
    return decoded_df.withColumns(
        {"status": status, "recording": when(~is_incomplete, col("recording"))}
    )


def broken_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose status is not 'ok', with any diagnostic columns from the decoder."""
    return files_df.filter(col("status") != OK).drop(
        "recording", "electrodes_before", "units_before"
    )


def flatten(files_df: DataFrame) -> RawTables:
    """Flatten valid files into raw tables, indexing electrodes and units by zero-based position."""
    valid_df = files_df.filter(col("status") == OK)

    def explode_with_index(field: str, index_column: str) -> DataFrame:
        exploded_df = valid_df.selectExpr(
            "*", f"posexplode(recording.{field}) AS (position, item)"
        )
        return exploded_df.selectExpr(
            "asset_path", f"{field}_before + position AS {index_column}", "item.*"
        )

    return RawTables(
        sessions=valid_df.select(
            "asset_path",
            "recording.identifier",
            _parse_start_time(),
            "recording.subject.*",
            "recording.institution",
        ).distinct(),
        electrodes=explode_with_index("electrodes", "electrode_index"),
        units=explode_with_index("units", "unit_index"),
        trials=valid_df.select("asset_path", inline("recording.trials")),
    )


def summarize_files(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file with its status, `extra_columns` and, if 'ok', header and counts."""
    add_spike_count = (
        "(total, unit) -> total + coalesce(array_size(unit.spike_times), 0)"
    )
    n_trials = coalesce(array_size("recording.trials"), lit(0))
    header_columns = [
        "recording.identifier",
        "recording.subject.subject_id",
        _parse_start_time(),
    ]
    return files_df.groupBy(
        "asset_path", "status", *extra_columns, *header_columns
    ).agg(
        expr("int(sum(array_size(recording.electrodes))) AS n_electrodes"),
        expr("int(sum(array_size(recording.units))) AS n_units"),
        F.sum(when(col("status") == OK, n_trials)).cast("int").alias("n_trials"),
        expr(f"sum(aggregate(recording.units, 0L, {add_spike_count})) AS n_spikes"),
    )


def _parse_start_time() -> Column:
    return parse_instant("recording.session_start_time").alias("session_start_time")
