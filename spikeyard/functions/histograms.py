"""Expressions over histograms that compare old and new images.

A histogram is an array of structs `(level, n_old, n_new)` in ascending order of `level`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def collect_histogram() -> Column:
    """Aggregate rows of `level`, `n_old` and `n_new` into a histogram."""
    return expr("sort_array(collect_list(struct(level, n_old, n_new)))")


def histogram_sum(histogram: str, term_sql: str) -> Column:
    """Sum an integer SQL expression over the histogram's bins, each referenced as `bar`."""
    return expr(f"aggregate({histogram}, 0L, (total, bar) -> total + {term_sql})")


def mann_whitney_u(histogram: str) -> Column:
    """Count the (old, new) pairs where the old item has the higher level; ties count as 0.5."""
    merge_sql = (
        "(state, bar) -> named_struct("
        "'wins', state.wins + bar.n_old * (state.lower + bar.n_new / 2), "
        "'lower', state.lower + bar.n_new)"
    )
    return expr(
        f"aggregate({histogram}, named_struct('wins', 0D, 'lower', 0L), {merge_sql}).wins"
    )
