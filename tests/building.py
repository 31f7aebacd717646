"""Helpers for building small test tables. Columns omitted from a row default to null."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spikeyard.schemas import SCHEMAS
from spikeyard.sources.tables import table_path

Tables = dict[str, list[dict]]


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time fields."""
    return datetime(*fields, tzinfo=UTC)


def _to_arrow(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's declared schema."""
    return spark.createDataFrame(_to_arrow(name, rows))


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    names = columns.split()
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows])
    )


def append_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def write_data_dir(
    data_dir: Path | str, *datasets: Tables, **tables: list[dict]
) -> str:
    """Write every table to a data directory, combining rows from `datasets` and `tables`."""
    merged = {
        name: [row for dataset in (*datasets, tables) for row in dataset.get(name, [])]
        for name in SCHEMAS
    }
    return append_tables(data_dir, **merged)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table from a data directory."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def recording(
    path: str,
    identifier: str | None,
    units: Iterable[tuple[str | None, list | None]] = (),
    n_trials: int = 0,
    listed_at: datetime = utc(2024, 1, 1),
    **session_fields,
) -> Tables:
    """Build asset and raw rows for one file, with one electrode per (region, spike train) unit."""
    key = {"asset_path": path}
    return {
        "assets": [{**key, "modified_at": listed_at, "listed_at": listed_at}],
        "raw_sessions": [{**key, "identifier": identifier, **session_fields}],
        "raw_electrodes": [
            {**key, "electrode_index": i, "location": region}
            for i, (region, _) in enumerate(units)
        ],
        "raw_units": [
            {
                **key,
                "unit_index": i,
                "electrodes": [i],
                "spike_times": spike_times,
                "origclusterid": 1.5,
            }
            for i, (_, spike_times) in enumerate(units)
        ],
        "raw_trials": [
            {**key, "id": 10 * i, "stimcategory": 1.0} for i in range(n_trials)
        ],
    }
