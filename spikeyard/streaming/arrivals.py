"""Decide when a recording is due for loading, using per-file state and processing-time timeouts.

A file's listing and its decoded rows arrive on five streams, in any order. The file becomes due,
after a debounce interval, when it is first listed and whenever more of its rows arrive. Duplicate
listings do not trigger a load. State expires after `MEMORY_SECONDS` of inactivity, so it covers
only recent files; the warehouse tables are the source of truth for older ones.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spikeyard.operators.assets import is_recording
from spikeyard.operators.keyed import union_by_name

MEMORY_SECONDS = 30 * 24 * 3600

# Sentinel for the listing time of an unlisted file and the due time of a file with nothing pending.
_NEVER = 2**63 - 1


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch["asset_path"].unique()], names=["asset_path"])


def track_file(
    settle_ms: int, key: tuple, events: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a file's state on new events or a timeout, and emit the file if it is due."""
    now = state.getCurrentProcessingTimeMs()
    first_listed, has_new_rows, due_at = state.getOption or (_NEVER, False, _NEVER)
    for times in (pdf["listed"] for pdf in events if len(pdf)):
        rows_arrived = bool(times.max() == _NEVER)
        if rows_arrived or first_listed == _NEVER:
            due_at = now + settle_ms
        first_listed = min(first_listed, int(times.min()))
        has_new_rows = has_new_rows | rows_arrived

    if state.hasTimedOut and due_at == _NEVER:
        state.remove()
        return
    if due_at <= now:
        yield pd.DataFrame(
            dict(asset_path=key, listed=first_listed, has_new_rows=has_new_rows)
        )
        has_new_rows, due_at = False, _NEVER
    state.update((first_listed, has_new_rows, due_at))
    state.setTimeoutDuration(min(due_at - now, 1000 * MEMORY_SECONDS))


def due_files(
    sightings: DataFrame, *raw: DataFrame, settle_seconds: float = 0
) -> DataFrame:
    """Return a stream of `asset_path`, `first_listed_at` and `has_new_rows` for each due file.

    `first_listed_at` is null if no listing is known for the file. Only paths are read from the raw
    streams, and they are deduplicated within each Arrow batch before the shuffle.
    """
    listings_df = sightings.selectExpr(
        "asset_path", "nvl(unix_micros(listed_at), 0) AS listed"
    )
    raw_df = union_by_name(df.select("asset_path") for df in raw)
    raw_df = raw_df.mapInArrow(_distinct_paths, raw_df.schema).withColumn(
        "listed", lit(_NEVER)
    )
    # Timeouts fire only during a micro-batch, so emit a heartbeat row to force one on every run.
    heartbeat_df = sightings.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    update_state = partial(track_file, round(1000 * settle_seconds))
    return (
        union_by_name(
            [
                listings_df,
                raw_df,
                heartbeat_df.selectExpr("string(value) AS asset_path"),
            ]
        )
        .where(is_recording())
        .groupBy("asset_path")
        .applyInPandasWithState(
            lambda key, events, state: update_state(key, events, state),
            "asset_path string, listed long, has_new_rows boolean",
            "first_listed long, has_new_rows boolean, due_at long",
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        .withColumn(
            "first_listed_at", expr(f"timestamp_micros(nullif(listed, {_NEVER}))")
        )
        .drop("listed")
    )


def select_files_to_load(due_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Select due files that are newly listed or, if quarantined, have new rows."""
    rejected_df = quarantine_df.selectExpr(
        "asset_path", "true AS was_rejected"
    ).distinct()
    flagged_df = due_df.join(rejected_df, "asset_path", "left")
    eligible_df = flagged_df.where(
        "IF(was_rejected, has_new_rows, first_listed_at IS NOT NULL)"
    )
    return eligible_df.selectExpr(
        "asset_path", "nvl(first_listed_at, timestamp(0)) AS first_listed_at"
    )
