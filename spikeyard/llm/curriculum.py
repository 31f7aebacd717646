"""Curriculum data mixing with source weights that change over the course of training.

A *schedule* lists a source's weight at evenly spaced time points from the start of training (0) to
its end (1), with linear interpolation. Its integral determines how many tokens the source supplies.

Training is split into *phases* with equal token counts, and the weights at each time point are
normalized into token shares. A source's quota for a phase is the integral of its shares over that
phase. The cumulative integral gives the expected token count at each time point, and its inverse
gives each document's position. Sorting by position interleaves the sources into the training order.
"""

import math
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    rint,
    sequence,
    shiftright,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from spikeyard.llm.expressions import bind, running_sums
from spikeyard.llm.frames import ROW, add_storage_order_index, stage, unwrap, wrap
from spikeyard.operators.keyed import lookup, with_shuffle_hint
from spikeyard.operators.ordered import number_rows, with_preceding_aggregates

# Hash each source into 2^16 buckets so that no task sums more than a small part of it.
_BUCKET_BITS = 16
# Decimal sums are order-independent, which makes reruns bit-for-bit reproducible.
_TOKEN_COUNT_TYPE = "decimal(28, 9)"
# Quantize shares so sums are exact and the cumulative integral stays flat where the weight is zero.
_SHARE_UNITS = 1 << 30
_MAX_SCALING_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-6
_IMBALANCE_TOLERANCE = 1e-3


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return number_rows(sources, ["unnamed", "source"], "place", after=-1).select(
        "source",
        get(choices, (col("place") % len(schedules)).cast("int")).alias("schedule"),
    )


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add `areas`, the schedule's cumulative integral at each segment end, and its mean `weight`."""
    sanitized = (
        "transform(schedule, w -> IF(w > 0 AND w < double('inf'), double(w), 0D))"
    )
    padded = (
        "IF(size(schedule) > 1, schedule, array_repeat(nvl(get(schedule, 0), 0D), 2))"
    )
    trapezoids = "transform(slice(schedule, 2, size(schedule)), (w, at) -> (schedule[at] + w) / 2)"
    return (
        sources.withColumn("schedule", expr(sanitized))
        .withColumn("schedule", expr(padded))
        .withColumn("areas", running_sums(expr(trapezoids)))
        .withColumn("weight", expr("element_at(areas, -1) / size(areas)"))
    )


def _with_targets(sources: DataFrame, budget: float, most_epochs: int) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's cap.

    This is water-filling: sources saturate in order of cap / weight. Assuming that exactly those
    before a given source are saturated gives a lower bound on tokens per unit of weight, and the
    largest such bound is exact.
    """
    sources = sources.withColumn("cap", expr(f"double(source_size) * {most_epochs}"))
    cumulative = with_preceding_aggregates(
        sources.filter("weight > 0").selectExpr(
            "*", "cap / weight AS full_at", "0 AS mix"
        ),
        ["mix"],
        ["full_at", "source"],
        cap_before=("sum", "cap"),
        weight_before=("sum", "weight"),
    )
    total_size, total_weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()
    remaining_weight = greatest(total_weight - col("weight_before"), "weight")
    level = cumulative.agg(
        F.max((budget * total_size - col("cap_before")) / remaining_weight)
    ).first()[0]
    return sources.withColumn("target", least("cap", col("weight") * (level or 0.0)))


def _resample_schedule(n_segments: int) -> Column:
    """Resample `schedule` at the boundaries of `n_segments` equal segments, scaled to peak at 1."""
    weights = col("schedule")

    def interpolate(boundary: Column) -> Column:
        index = boundary.cast("double") * (F.size(weights) - 1) / n_segments
        left, right = (
            get(weights, round_fn(index).cast("int")) for round_fn in (floor, ceil)
        )
        return left + (right - left) * (index % 1)

    boundaries = sequence(lit(0), lit(n_segments))
    return bind(
        array_max(weights),
        lambda peak: transform(boundaries, lambda b: interpolate(b) / peak),
    )


def _normalized_rate(factors: np.ndarray) -> Column:
    """Multiply `weights` by a factor per time point and normalize to an integral of 1."""

    def to_unit_area(weights: Column) -> Column:
        endpoint_mean = (weights[0] + element_at(weights, -1)) / 2
        area = aggregate(weights, -endpoint_mean, lambda acc, w: acc + w) / (
            len(factors) - 1
        )
        return bind(
            area, lambda total_area: transform(weights, lambda w: w / total_area)
        )

    return bind(
        zip_with("weights", lit(factors.tolist()), lambda w, f: w * f), to_unit_area
    )


def _fit_normalizers(curves: DataFrame, n_segments: int) -> np.ndarray:
    """Fit a weight scaling factor per time point so that all time points get equal token counts.

    Normalizing each time point by its total moves the sources off their targets, and rescaling the
    sources changes the totals. Iterative proportional fitting alternates the two until convergence.
    """
    factors, prev_loads = np.ones(n_segments + 1), 0.0
    for _ in range(_MAX_SCALING_ITERATIONS):
        rates = curves.select(
            "tokens", posexplode(_normalized_rate(factors)).alias("moment", "pace")
        )
        total = expr(
            f"double(sum(CAST(tokens * pace AS {_TOKEN_COUNT_TYPE}))) AS total"
        )
        totals = rates.groupBy("moment").agg(total).filter("total > 0").collect()
        if not totals:
            return factors
        time_points, tokens = map(np.array, zip(*sorted(totals)))
        loads = np.ones_like(factors)
        loads[time_points] = tokens / tokens.mean()
        if np.abs(loads - prev_loads).max() < _CONVERGENCE_TOLERANCE:
            break
        factors = np.clip(factors / loads, 1e-100, 1e100)
        prev_loads = loads
    if np.abs(loads - 1).max() > _IMBALANCE_TOLERANCE:
        warnings.warn(
            "The targets were not spread evenly over these schedules: moments hold "
            f"{loads.min():.3f} to {loads.max():.3f} times their share of the tokens"
        )
    return factors


def _with_shares(rows: DataFrame, sources: DataFrame, n_phases: int) -> DataFrame:
    """Replace each row's `schedule` with normalized shares and `areas` with cumulative quotas.

    Sources with the same schedule differ only by a constant factor, so they are fitted together.
    """
    tokens = expr(f"double(sum(CAST(target AS {_TOKEN_COUNT_TYPE}))) AS tokens")
    curves = sources.filter("target > 0").groupBy("schedule").agg(tokens)
    # Subdivide the phases when a schedule has more segments, so resampling does not miss its peaks.
    max_segments = sources.agg(F.max(F.size("areas"))).first()[0] or 1
    n_segments = n_phases * math.ceil(max_segments / n_phases)
    curves = stage(curves.withColumn("weights", _resample_schedule(n_segments)))

    rate = _normalized_rate(_fit_normalizers(curves, n_segments))
    quantized = transform(rate, lambda share: rint(share * _SHARE_UNITS))
    shares = _integrate_schedules(
        curves.select(col("schedule").alias("given"), quantized.alias("schedule"))
    )
    rows = rows.withColumnRenamed("schedule", "given").drop("areas")
    return lookup(rows, stage(shares.drop("weight")), ["given"], "left")


def _inverse_cdf(fraction: Column) -> Column:
    """Return the time a source reaches `fraction` of its target, solving one segment's quadratic."""
    weights, areas = col("schedule"), col("areas")
    target_area = fraction * element_at(areas, -1)

    def solve(segment: Column) -> Column:
        residual = target_area - nvl(get(areas, segment - 1), lit(0.0))
        start_weight = get(weights, segment)
        slope = get(weights, segment + 1) - start_weight
        solved_weight = sqrt(
            greatest(start_weight * start_weight + 2 * slope * residual, lit(0.0))
        )
        return (segment + 2 * residual / (start_weight + solved_weight)) / F.size(areas)

    return bind(F.size(F.filter(areas, lambda area: area < target_area)), solve)


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float,
    most_epochs: int,
    seed: int = 0,
    n_phases: int | None = None,
) -> DataFrame:
    """Add `source_size`, `target`, `taken` (tokens sampled) and `positions` (one per sample).

    `docs` has `doc_id`, `source` and a token count `size`; `schedules` has one `schedule` per
    `source`. The mix contains `budget` times the total token count and samples each row at most
    `most_epochs` times. Each source is cycled through in an order determined by `seed`. A row is
    sampled if its midpoint falls before the target, so a source misses its target by at most half
    a document.

    With `n_phases`, weights are normalized at the phase boundaries, and a position is the fraction
    of the mix's tokens that precede the sample. Time points with zero total weight stay empty. If a
    target does not fit into the time its schedule allows, the target takes priority and a warning
    reports the phase imbalance. Without `n_phases`, weights are unnormalized rates: time points
    with a higher total weight get more tokens.

    All rows are returned, and duplicates count separately. Null sources and ids are treated as
    ordinary values. Rows with a null or non-positive size and sources without a schedule are never
    sampled. Weights that are not positive and finite are treated as 0. Ties on id and size are
    broken by row content. Output columns overwrite input columns of the same name. Empty input
    produces empty output.
    """
    size = greatest(col("size").cast("long"), lit(0))
    doc_hash = xxhash64(lit(seed), "doc_id", size)
    # A single non-null bucket key lets the join and the window share one shuffle.
    bucket = concat_ws(":", shiftright(doc_hash, 64 - _BUCKET_BITS), "source")
    rows = wrap(
        docs, "source", size.alias("size"), doc_hash.alias("draw"), bucket.alias("lot")
    )

    buckets = stage(rows.groupBy("source", "lot").agg(F.sum("size").alias("size")))
    source_sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    scheduled = lookup(
        source_sizes, schedules.select("source", "schedule"), ["source"], "left"
    )
    sources = _with_targets(stage(_integrate_schedules(scheduled)), budget, most_epochs)

    offsets = with_preceding_aggregates(
        buckets, ["source"], ["lot"], lot_start=("sum", "size")
    ).drop("size")
    running_frame = Window.rowsBetween(Window.unboundedPreceding, 0)
    bucket_window = running_frame.partitionBy("lot").orderBy(
        "draw", xxhash64(col(ROW).cast("string"))
    )
    midpoint = col("lot_start") + F.sum("size").over(bucket_window) - col("size") / 2

    sample_offsets = F.filter(
        expr(
            f"transform(sequence(0, {most_epochs - 1}), lap -> middle + lap * source_size)"
        ),
        lambda offset: (offset < col("target")) & (col("size") > 0),
    )
    positioned = rows.join(lookup(offsets, sources, ["source"]).drop("source"), "lot")
    positioned = positioned.withColumn("middle", midpoint)
    if n_phases:
        positioned = _with_shares(positioned, sources, n_phases)
    positions = transform(
        sample_offsets, lambda offset: _inverse_cdf(offset / col("target"))
    )
    positioned = positioned.withColumn("positions", positions)
    positioned = positioned.withColumn("taken", expr("size * size(positions)"))
    return unwrap(positioned, "source_size", "target", "taken", "positions")


def build_training_order(positioned: DataFrame) -> DataFrame:
    """Return one row per document sample, range-sorted by `position`, `doc_id` and `source`."""
    samples = wrap(
        stage(positioned.filter("taken > 0")), explode("positions").alias("position")
    )
    return (
        unwrap(samples, "position")
        .drop("positions")
        .orderBy("position", "doc_id", "source")
    )


def attach_sequence_numbers(positioned: DataFrame) -> DataFrame:
    """Add training-order sequence numbers to the output of `assign_positions`.

    All rows are returned. `sequences` holds the zero-based, gapless indices of a row's samples in
    the output of `build_training_order`. `taken` and `positions` are recomputed from it as well.
    """
    columns = ["doc_id", "source", "size", "taken", "positions"]
    rows = stage(
        wrap(positioned, *columns, monotonically_increasing_id().alias("row_id"))
    )
    mix = add_storage_order_index(
        stage(build_training_order(rows.drop(ROW))), "sequence"
    )
    samples = mix.groupBy("row_id").agg(
        expr("sum(bigint(size)) AS taken"),
        expr("sort_array(collect_list(position)) AS positions"),
        expr("sort_array(collect_list(sequence)) AS sequences"),
    )
    array_cols = {name: nvl(name, array()) for name in ("positions", "sequences")}
    joined = rows.select(ROW, "row_id").join(
        with_shuffle_hint(samples), "row_id", "left"
    )
    return unwrap(
        joined.fillna({"taken": 0}).withColumns(array_cols), "taken", *array_cols
    )
