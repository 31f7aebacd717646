"""Exact substring deduplication using a sparse suffix array built in range-partitioned buckets.

1. Suffixes start at the anchors from `suffix_sort`, about one byte in 35. Those with a unique anchor
   prefix cannot begin a repeat and are dropped. So are those inside a periodic region, where every
   byte can be an anchor: such a region is known to repeat, and becomes a single span.
2. Sampled boundaries range-partition the suffixes by their leading bytes. Ties are broken by
   position to avoid skew: a passage that fills a third of the corpus gets a third of the buckets.
3. Each bucket sorts its suffixes with multikey quicksort and finds repeats from common prefixes.
4. Where an anchor prefix straddles a boundary, the buckets compare their first occurrences of its
   windows. A bucket emits each window once, which bounds that comparison by the number of buckets.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    rank,
    struct,
    xxhash64,
)

from spikeyard.llm.batches import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    chunk_text_batches,
)
from spikeyard.llm.expressions import or_empty
from spikeyard.llm.frames import stage
from spikeyard.llm.suffix_sort import Runs, anchored_runs, find_repeats
from spikeyard.operators.keyed import union_by_name

SUFFIXES_PER_BUCKET = 100_000
_MAX_INT64 = 2**63 - 1
# Documents use a composite key of id and hash, since hashes alone collide in a large corpus.
_DOCUMENT_KEY = ["turn", "doc_key"]


def _list_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in anchored_runs(*flatten_to_bytes(batch["text"]), length):
            runs = Runs(*(column[~runs.is_echo] for column in runs))
            key_columns = {name: batch[name].take(runs.row) for name in _DOCUMENT_KEY}
            yield pa.record_batch(
                {"lead_hash": runs.lead_hash, **key_columns, "anchor": runs.anchor}
            )


def _find_unique_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Collect each document's anchors whose prefix is unique among all anchors, as `lone`."""
    schema = "lead_hash long, turn long, doc_key long, anchor long"
    return (
        texts.mapInArrow(partial(_list_anchors, length=length), schema)
        .groupBy("lead_hash")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "anchor")),
        )
        .filter("n = 1")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(col("anchor").cast("int")).alias("lone"))
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix up to the end of its windows, with the bytes they cover `before` it.

    A periodic region is emitted as one row, with its `end` offset instead of any bytes.
    """
    for chunk in chunk_text_batches(batches):
        data, offsets = flatten_to_bytes(chunk["text"])
        is_shared = np.ones(len(data), bool)
        n_unique = chunk["lone"].value_lengths().fill_null(0).to_numpy()
        is_shared[
            np.repeat(offsets[:-1], n_unique) + chunk["lone"].flatten().to_numpy()
        ] = False
        for runs in anchored_runs(data, offsets, length):
            is_candidate = is_shared[offsets[runs.row] + runs.anchor] & ~runs.is_echo
            row_idx, start, n_windows, anchor, *_ = (
                column[is_candidate] for column in runs
            )
            n_before, n_after = anchor - start, start + n_windows - 1 + length - anchor
            before, suffix = (
                binary_array(
                    data[concat_ranges(offsets[row_idx] + starts, sizes)],
                    sizes_to_offsets(sizes),
                )
                for starts, sizes in ((start, n_before), (anchor, n_after))
            )
            yield _build_suffix_batch(
                chunk,
                row_idx,
                start,
                pa.nulls(len(row_idx), pa.int64()),
                before,
                suffix,
            )

            region_bounds = np.flatnonzero(
                np.diff(runs.is_echo, prepend=False, append=False)
            )
            first_run = region_bounds[::2]
            last_run = region_bounds[1::2] - 1
            end = runs.start[last_run] + runs.n_windows[last_run] - 1 + length
            nulls = pa.nulls(len(end), pa.binary())
            yield _build_suffix_batch(
                chunk, runs.row[first_run], runs.start[first_run], end, nulls, nulls
            )


def _build_suffix_batch(
    chunk: pa.RecordBatch, row_idx: np.ndarray, *columns
) -> pa.RecordBatch:
    names = [*_DOCUMENT_KEY, "start", "end", "before", "suffix"]
    return pa.record_batch(
        [*(chunk[name].take(row_idx) for name in _DOCUMENT_KEY), *columns], names=names
    )


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    is_new_key = np.any(
        [column[order[1:]] != column[order[:-1]] for column in columns], axis=0
    )
    return sizes_to_offsets(is_new_key)[np.argsort(order)]


def _search_bucket(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans, and windows to check across buckets with their `content`."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    doc_order, doc_key, start = (
        bucket[name].to_numpy() for name in ("turn", "doc_key", "start")
    )
    anchors = pc.binary_length(bucket["before"]).to_numpy()
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(bucket["before"], bucket["suffix"], b"")
    )
    anchor_ranks = _dense_ranks(doc_order, doc_key, start + anchors)
    is_repeated, is_unresolved = find_repeats(
        data, offsets, anchors, anchor_ranks, length
    )

    def build_span_batch(
        run_idx: np.ndarray,
        first_window: np.ndarray,
        last_window: np.ndarray,
        content: pa.Array,
    ):
        bounds = {
            "start": start[run_idx] + first_window,
            "end": start[run_idx] + last_window + length,
        }
        key_columns = {"turn": doc_order[run_idx], "doc_key": doc_key[run_idx]}
        return pa.record_batch({**key_columns, **bounds, "content": content})

    # A run has fewer than `length` windows, so its repeated windows overlap and form one span.
    run_idx = np.flatnonzero(is_repeated.any(axis=1))
    last_window = is_repeated.shape[1] - 1 - is_repeated[run_idx, ::-1].argmax(axis=1)
    yield build_span_batch(
        run_idx,
        is_repeated[run_idx].argmax(axis=1),
        last_window,
        pa.nulls(len(run_idx), pa.binary()),
    )

    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for window_idx in np.flatnonzero(is_unresolved.any(axis=0)):
        run_idx = np.flatnonzero(is_unresolved[:, window_idx])
        content = windows[offsets[run_idx] + window_idx].ravel()
        yield build_span_batch(
            run_idx,
            window_idx,
            window_idx,
            binary_array(content, length * np.arange(len(run_idx) + 1)),
        )


def _find_repeated_spans(
    texts: DataFrame, length: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return the `starts` and `ends` of the spans to remove from each document; they may overlap."""
    segments = stage(
        texts.join(
            stage(_find_unique_anchors(texts, length)), _DOCUMENT_KEY, "left"
        ).mapInArrow(
            partial(_extract_suffixes, length=length),
            "turn long, doc_key long, start long, end long, before binary, suffix binary",
        )
    )
    suffixes = segments.filter("end IS NULL").drop("end")
    n_buckets = max(1, math.ceil(suffixes.count() / suffixes_per_bucket))
    bucket_spans = stage(
        suffixes.repartitionByRange(
            n_buckets, "suffix", "turn", "doc_key", "start"
        ).mapInArrow(
            partial(_search_bucket, length=length),
            "turn long, doc_key long, start long, end long, content binary",
        )
    )
    occurrence_rank = rank().over(
        Window.partitionBy("content").orderBy("turn", "doc_key", "start")
    )
    cross_bucket_spans = (
        bucket_spans.filter("content IS NOT NULL")
        .withColumn("copy", occurrence_rank)
        .filter("copy > 1")
    )
    span_dfs = (
        bucket_spans.filter("content IS NULL"),
        cross_bucket_spans,
        segments.filter("end IS NOT NULL"),
    )
    return (
        union_by_name(df.select(*_DOCUMENT_KEY, "start", "end") for df in span_dfs)
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .selectExpr(*_DOCUMENT_KEY, "spans.start AS starts", "spans.end AS ends")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        data, offsets = flatten_to_bytes(chunk["text"])
        row_idx = np.repeat(
            np.arange(len(chunk)),
            chunk["starts"].value_lengths().fill_null(0).to_numpy(),
        )
        # Sorting starts and ends independently still preserves the gaps between merged spans.
        starts, ends = (
            np.sort(offsets[row_idx] + chunk[name].flatten().to_numpy())
            for name in ("starts", "ends")
        )
        is_span_start = np.ones(len(row_idx), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        row_idx, starts, ends = (
            row_idx[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

        span_offsets = sizes_to_offsets(np.bincount(row_idx, minlength=len(chunk)))
        kept_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
        kept_ranges = zip([0, *ends], [*starts, len(data)])
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": binary_array(
                    np.concatenate([data[start:end] for start, end in kept_ranges]),
                    kept_offsets,
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, length: int = 100, suffixes_per_bucket: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one. For
    each input row, returns `doc_id`, `n_bytes`, the maximal `removed` spans of its UTF-8 bytes, and
    the `kept` bytes, which may end mid-character.

    Null text is treated as empty. Null ids sort last. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash. Other
    columns are ignored. Very long texts are searched in full, in bounded chunks. Empty input
    returns no rows.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    doc_id = col("doc_id").cast("long")
    text = or_empty("text")
    texts = docs.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(_MAX_INT64)).alias("turn"),
        xxhash64(doc_id, text).alias("doc_key"),
        text.alias("text"),
    )
    spans = stage(
        _find_repeated_spans(texts.drop("doc_id"), length, suffixes_per_bucket)
    )
    return texts.join(spans, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
