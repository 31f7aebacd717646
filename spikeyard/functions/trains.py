"""Expressions over spike trains (arrays of a single neuron's spike times).

These functions deliberately take column names. Most reference the array several times, some once
per element, so it must be a precomputed column rather than an expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, size, sort_array, try_divide

from spikeyard.functions.numbers import is_finite


def _first(train: str) -> str:
    return f"try_element_at({train}, 1)"


def _last(train: str) -> str:
    return f"try_element_at({train}, -1)"


def firing_rate(train: str) -> Column:
    """Return spikes per second from first to last element, or the count if fewer than two."""
    count = f"array_size({train})"
    return expr(
        f"try_divide({count}, IF({count} > 1, {_last(train)} - {_first(train)}, 1D))"
    )


def has_zero_span(train: str) -> Column:
    """Check if a multi-spike train starts and ends at the same time, leaving its rate undefined."""
    first, last = _first(train), _last(train)
    return expr(f"array_size({train}) > 1 AND {first} = {last} AND NOT isnan({first})")


def ordered_spikes(train: str) -> Column:
    """Return the finite spike times in ascending order; empty for a null train."""
    return sort_array(F.filter(coalesce(train, array()), is_finite))


def intervals(spikes: str) -> Column:
    """Return the inter-spike intervals of sorted spike times."""
    return expr(
        f"transform(slice({spikes}, 2, size({spikes})), (t, i) -> t - {spikes}[i])"
    )


def mean_interval(spikes: str) -> Column:
    """Return the mean inter-spike interval of sorted spikes; null for fewer than two."""
    return expr(f"try_divide({_last(spikes)} - {_first(spikes)}, size({spikes}) - 1)")


def coefficient_of_variation(values: str, mean: str) -> Column:
    """Divide an array's population standard deviation by its mean; null if the mean is 0."""
    sum_of_squares = (
        f"aggregate({values}, 0D, (total, v) -> total + pow(v - {mean}, 2))"
    )
    return expr(
        f"try_divide(sqrt(try_divide({sum_of_squares}, size({values}))), {mean})"
    )


def sorted_median(values: str) -> Column:
    """Return a sorted array's median, averaging the middle two for even sizes; null if empty."""
    lower = f"get({values}, shiftright(size({values}) - 1, 1))"
    upper = f"get({values}, shiftright(size({values}), 1))"
    return expr(f"({lower} + {upper}) / 2")


def fraction_below(values: str, threshold: float) -> Column:
    """Return the fraction of array elements below `threshold`; null for an empty array."""
    return try_divide(
        size(F.filter(values, lambda value: value < threshold)), size(values)
    )
