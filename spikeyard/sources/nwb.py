"""Decoder for binary recordings that use the NWB standard's dataset paths.

The container is HDF5 or a ZIP archive of NumPy arrays. Only the datasets listed here are read. Raw
signals, waveforms and images make up most of a file and are never fetched or decompressed.
"""

import zlib
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from typing import BinaryIO
from zipfile import BadZipFile

import numpy as np
import pyarrow as pa
from numpy.lib.npyio import NpzFile
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from spikeyard.schemas import INT, RECORDING_SCHEMA, STRING, record
from spikeyard.sources.recordings import INCOMPLETE, OK, UNREADABLE

# NWB group path for each nested field of a recording.
GROUPS = {
    "subject": "general/subject",
    "electrodes": "general/extracellular_ephys/electrodes",
    "units": "units",
    "trials": "intervals/trials",
}
# Maps schema field names to NWB dataset names where they differ.
DATASETS = {
    "institution": "general/institution",
    "origclusterid": "origClusterID",
    "isolationdist": "IsolationDist",
    "snr": "SNR",
    "stimcategory": "stimCategory",
}
# For each table, the dataset whose length gives the row count.
ROW_COUNT_DATASETS = {
    "electrodes": "location",
    "units": "spike_times_index",
    "trials": "id",
}
REQUIRED_DATASETS = (
    "identifier",
    "general/extracellular_ephys/electrodes/location",
    "units/spike_times",
    "units/spike_times_index",
    "units/electrodes",
    "units/electrodes_index",
    "units/origClusterID",
    "units/IsolationDist",
    "units/SNR",
)
# `error` is set when the status is not 'ok'. If `fetched` is false, a retry may succeed.
CHUNK_SCHEMA = record(
    asset_path=STRING,
    status=STRING,
    recording=RECORDING_SCHEMA,
    electrodes_before=INT,
    units_before=INT,
    error=STRING,
    fetched=BooleanType(),
)

_HDF5_SIGNATURE = b"\x89HDF"
_CORRUPT_FILE_ERRORS = (
    EOFError,
    ValueError,
    LookupError,
    BadZipFile,
    zlib.error,
    pa.ArrowException,
)
_CHUNK_ARROW_SCHEMA = to_arrow_schema(CHUNK_SCHEMA)


def decode(
    path: str,
    open_file: Callable[[], BinaryIO],
    chunk_index: int = 0,
    n_chunks: int = 1,
) -> pa.RecordBatch:
    """Decode one chunk of a file into a `CHUNK_SCHEMA` row: the header and a slice of each table."""
    try:
        with open_file() as file, open_datasets(file) as datasets:
            return _read_chunk(path, datasets, chunk_index, n_chunks)
    except OSError as exc:
        return _error_batch(path, UNREADABLE, repr(exc), fetched=False)
    except _CORRUPT_FILE_ERRORS as exc:
        # The ZIP reader reports a failed transfer as a bad archive.
        return _error_batch(
            path, UNREADABLE, repr(exc), not isinstance(exc.__context__, OSError)
        )


def open_datasets(file: BinaryIO) -> AbstractContextManager[Mapping]:
    """Open a file as a mapping of dataset paths to lazily loaded arrays. HDF5 requires `h5py`."""
    is_hdf5 = file.read(len(_HDF5_SIGNATURE)) == _HDF5_SIGNATURE
    file.seek(0)
    if not is_hdf5:
        return NpzFile(file)
    import h5py

    return h5py.File(file, "r")


def _error_batch(
    path: str, status: str, error: str, fetched: bool = True
) -> pa.RecordBatch:
    row = {"asset_path": path, "status": status, "error": error, "fetched": fetched}
    return pa.RecordBatch.from_pylist([row], _CHUNK_ARROW_SCHEMA)


def _read_chunk(
    path: str, datasets: Mapping, chunk_index: int, n_chunks: int
) -> pa.RecordBatch:
    if missing := [name for name in REQUIRED_DATASETS if name not in datasets]:
        return _error_batch(path, INCOMPLETE, f"Lacks {', '.join(missing)}")
    row_ranges = {}
    for table, count_dataset in ROW_COUNT_DATASETS.items():
        if f"{GROUPS[table]}/{count_dataset}" in datasets:
            n_rows = len(datasets[f"{GROUPS[table]}/{count_dataset}"])
            row_ranges[table] = range(
                n_rows * chunk_index // n_chunks, n_rows * (chunk_index + 1) // n_chunks
            )
    fields = list(_CHUNK_ARROW_SCHEMA.field("recording").type)
    arrays = [
        _read_field(datasets, field, row_ranges.get(field.name)) for field in fields
    ]
    offsets = [[row_ranges[table].start] for table in ("electrodes", "units")]
    recording = pa.StructArray.from_arrays(arrays, fields=fields)
    return pa.record_batch(
        [[path], [OK], recording, *offsets, [None], [True]], schema=_CHUNK_ARROW_SCHEMA
    )


def _read_field(
    datasets: Mapping, field: pa.Field, row_range: range | None
) -> pa.Array:
    """Read a `RECORDING_SCHEMA` field (scalar, subject or table slice) as an array of length 1."""
    if field.name not in GROUPS:
        return _read_column(datasets, "", field, range(1))
    group = GROUPS[field.name]
    if row_range is not None:
        table = _read_rows(datasets, group, field.type.value_type, row_range)
        return pa.ListArray.from_arrays([0, len(row_range)], table, field.type)
    if field.name == "subject":
        return _read_rows(datasets, group, field.type, range(1))
    return pa.nulls(1, field.type)


def _read_rows(
    datasets: Mapping, group: str, struct_type: pa.StructType, row_range: range
) -> pa.Array:
    columns = [_read_column(datasets, group, field, row_range) for field in struct_type]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def _read_column(
    datasets: Mapping, group: str, field: pa.Field, row_range: range
) -> pa.Array:
    """Read a slice of a column. Ragged columns are stored flat, with an index of row end offsets."""
    path = f"{group}/{DATASETS.get(field.name, field.name)}".lstrip("/")
    if not row_range or path not in datasets:
        return pa.nulls(len(row_range), field.type)
    dataset = datasets[path]
    offsets = np.arange(row_range.start, row_range.stop + 1)
    if f"{path}_index" in datasets:
        offsets = np.append(
            0, datasets[f"{path}_index"][: row_range.stop].astype(np.int64)
        )[offsets]
    raw_values = (
        dataset[offsets[0] : offsets[-1]]
        if dataset.shape
        else np.atleast_1d(dataset[()])
    )
    values = pa.array(raw_values)
    if pa.types.is_list(field.type):
        values = pa.ListArray.from_arrays(offsets - offsets[0], values)
    return values.cast(field.type)
