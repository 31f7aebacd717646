"""Product quantisation in exact integer arithmetic, compressing each subvector (part) to one byte.

The codebooks are trained on all vectors with Lloyd's algorithm. Each iteration is a map-side
assignment pass, pruned by the bounds from `code_bounds`, followed by a sum per centroid (entry).
Vectors are never shuffled. After each iteration, every vector is staged to a shared table with its
bounds as one packed record, so losing an executor reruns only that executor's tasks. The codebooks
from all iterations so far are shipped in the task closure.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr, size
from pyspark.sql.types import StructType

from spikeyard.llm.batches import binary_array, flatten_to_bytes
from spikeyard.llm.code_bounds import INFINITE_DISTANCE, Bounds, reassign
from spikeyard.llm.frames import ROW, stage, unwrap, wrap

_VECTOR_BATCH_SIZE = 2048
# Larger components are clamped to this before conversion to long, and later rejected as too large.
_MAX_MAGNITUDE = 2.0**40


class CompressedVectors(NamedTuple):
    """Encoded `rows`, and `codebooks` indexed by part, entry and component, in 1 / `scale` units."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int


def _quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Keep the rows with a finite embedding, and replace it with integer `components`."""
    is_finite_sql = "forall(embedding, x -> nvl(abs(x) < double('infinity'), false))"
    quantize_sql = f"floor(greatest(least({scale} * double(x), {_MAX_MAGNITUDE}D), -{_MAX_MAGNITUDE}D))"
    components = expr(f"transform(embedding, x -> {quantize_sql}) AS components")
    wrapped = wrap(vectors.filter(is_finite_sql), components)
    return wrapped.withColumn(ROW, col(ROW).dropFields("embedding"))


def _infer_dimension_and_magnitude(quantized: DataFrame, parts: int) -> tuple[int, int]:
    """Return the most common dimension divisible by `parts` and its maximum magnitude, or zeros."""
    max_magnitude_sql = (
        "max(greatest(array_max(components), -array_min(components))) AS reach"
    )
    by_dimension = quantized.groupBy(size("components").alias("length"))
    stats = by_dimension.agg(count("*").alias("n"), expr(max_magnitude_sql))
    stats = stats.filter(f"length > 0 AND length % {parts} = 0")
    return stats.orderBy(desc("n"), "length").select("length", "reach").first() or (
        0,
        0,
    )


def _record_type(
    codebooks: np.ndarray, group_size: int, max_magnitude: int
) -> np.dtype:
    """Return the structured dtype that holds a vector and the `Bounds` of its subvectors."""
    parts, entries, subvector_dim = codebooks.shape
    bounds_shape = parts, -(-entries // group_size)
    return np.dtype(
        [
            ("points", np.min_scalar_type(-max_magnitude - 1), (parts, subvector_dim)),
            ("entry", np.uint8, (parts,)),
            ("squared", np.int64, (parts,)),
            ("squared_round", np.uint8, (parts,)),
            ("lower", np.uint32, bounds_shape),
            ("lower_round", np.uint8, bounds_shape),
            ("n_rescans", np.int64),
        ]
    )


def _pack(array: np.ndarray) -> pa.Array:
    """Serialise each row of an array as one binary value."""
    data = np.frombuffer(array.tobytes(), np.uint8)
    return binary_array(data, np.arange(len(array) + 1) * array[0].nbytes)


def _load_or_init_records(batch: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    """Load a batch's stored records, or initialise them from `components` on the first iteration."""
    if "record" in batch.schema.names:
        return flatten_to_bytes(batch["record"])[0].view(record).copy()
    records = np.zeros(len(batch), record)
    records["points"].flat = batch["components"].flatten().to_numpy()
    return records


def _assign_batches(
    record: np.dtype,
    history: np.ndarray,
    group_size: int,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(chunk_start, _VECTOR_BATCH_SIZE)
            records = _load_or_init_records(chunk, record)
            for part in range(history.shape[1]):
                points, *state = (
                    records[name][:, part].astype(np.int64)
                    for name in ("points", *Bounds._fields)
                )
                rescans = reassign(
                    points, Bounds(*state), history[:, part], group_size, is_last
                )
                records["n_rescans"] += rescans
                for name, column in zip(Bounds._fields, state):
                    records[name][:, part] = column
            if is_last:
                error = records["squared"].sum(axis=1)
                n_rescans = records["n_rescans"].copy()
                results = {
                    "code": _pack(records["entry"]),
                    "error": error,
                    "n_rescans": n_rescans,
                }
            else:
                results = {"record": _pack(records)}
            yield pa.record_batch({ROW: chunk[ROW], **results})


def _sum_batches(
    record: np.dtype, entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one task's non-zero partial aggregates: component sums, then a count, per centroid."""
    parts, subvector_dim = record["points"].shape
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    for records in (_load_or_init_records(batch, record) for batch in batches):
        points_with_count = np.pad(
            records["points"], [(0, 0), (0, 0), (0, 1)], constant_values=1
        )
        for part, dim in np.ndindex(parts, subvector_dim + 1):
            sums = np.bincount(
                records["entry"][:, part], points_with_count[:, part, dim], entries
            )
            totals[part, :, dim] += sums.astype(np.int64)
    flat_idx = np.flatnonzero(totals)
    yield pa.record_batch({"place": flat_idx, "total": totals.flat[flat_idx]})


def _update_centroids(
    state: DataFrame, record: np.dtype, codebooks: np.ndarray
) -> np.ndarray:
    """Return codebooks with each non-empty centroid set to the floored mean of its subvectors."""
    parts, entries, subvector_dim = codebooks.shape
    sum_fn = partial(_sum_batches, record, entries)
    partial_sums = state.select("record").mapInArrow(sum_fn, "place long, total long")
    flat_idx, sums = (
        c.to_numpy()
        for c in partial_sums.groupBy("place").sum("total").toArrow().columns
    )
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    totals.flat[flat_idx] = sums
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)


def _build_output_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema[ROW], *StructType.fromDDL(columns_ddl)]).toNullable()


def compress(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    group_size: int = 16,
) -> CompressedVectors:
    """Train a codebook per subvector on rows of `vec_id` and `embedding`, and encode every vector.

    A component x becomes floor(`scale` * x). Codebooks are seeded from the `entries` vectors with
    the smallest ids, or from all vectors if there are fewer; null ids sort last, and equal ids are
    ordered by vector. Ties go to the lower centroid index, and empty clusters keep their centroid.

    Each row's `embedding` is replaced by its `code`, one byte per subvector; its squared `error` in
    quantised units; and `n_rescans`, the number of groups of `group_size` centroids that its bounds
    could not prune. Other columns and duplicate rows are preserved. A vector is dropped if it is
    null, has a null or non-finite component, or does not have the most common dimension divisible
    by `parts`. If no vectors remain, as with empty input, the rows and codebooks are empty. Raises
    OverflowError if components are so large that an error could overflow a long.
    """
    if not 1 <= entries <= 256 or not 0 <= rounds <= 255:
        raise ValueError(
            "entries must be 1 to 256 and rounds 0 to 255, as each is kept in a byte"
        )
    quantized = stage(_quantize(vectors, scale))
    dimension, max_magnitude = _infer_dimension_and_magnitude(quantized, parts)
    if dimension * (2 * max_magnitude) ** 2 >= INFINITE_DISTANCE:
        raise OverflowError(
            "Squared distances would not fit a long; choose a smaller scale"
        )
    encoded_schema = _build_output_schema(
        quantized, "code binary, error long, n_rescans long"
    )
    if not dimension:
        empty_df = unwrap(
            vectors.sparkSession.createDataFrame([], encoded_schema),
            *encoded_schema.names[1:],
        )
        return CompressedVectors(empty_df, np.zeros((parts, 0, 0), np.int64), scale)

    state = quantized.filter(size("components") == dimension)
    seeds = state.select(f"{ROW}.vec_id", "components")
    seeds = seeds.orderBy(asc_nulls_last("vec_id"), "components").take(entries)
    initial_centroids = np.array([seed.components for seed in seeds]).reshape(
        len(seeds), parts, -1
    )
    history = [initial_centroids.swapaxes(0, 1)]
    record = _record_type(history[0], group_size, max_magnitude)

    def assign_centroids(df: DataFrame, is_last: bool) -> DataFrame:
        assign_fn = partial(
            _assign_batches, record, np.stack(history), group_size, is_last
        )
        schema = (
            encoded_schema if is_last else _build_output_schema(df, "record binary")
        )
        return stage(df.mapInArrow(assign_fn, schema))

    for _ in range(rounds):
        state = assign_centroids(state, is_last=False)
        history.append(_update_centroids(state, record, history[-1]))
    return CompressedVectors(
        unwrap(assign_centroids(state, is_last=True), *encoded_schema.names[1:]),
        history[-1],
        scale,
    )


def _decode_batches(
    values: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, _, subvector_dim = values.shape
    for batch in batches:
        codes = flatten_to_bytes(batch["code"])[0].reshape(-1, parts)
        offsets = np.arange(len(batch) + 1) * parts * subvector_dim
        vectors = pa.ListArray.from_arrays(
            offsets, values[np.arange(parts), codes].ravel()
        )
        yield pa.record_batch([batch[ROW], vectors], names=[ROW, "embedding"])


def decompress(compressed: CompressedVectors) -> DataFrame:
    """Reconstruct each row's `embedding` from its centroids, using quantisation bin midpoints."""
    df, codebooks, scale = compressed
    encoded = wrap(df, "code")
    decode_fn = partial(_decode_batches, (codebooks + 0.5) / scale)
    decoded = encoded.mapInArrow(
        decode_fn, _build_output_schema(encoded, "embedding array<double>")
    )
    return unwrap(decoded, "embedding")
