"""Numeric expressions that stay well defined for null, NaN and infinite input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, when

# Coefficients of Acklam's rational approximation to the normal quantile, highest power first.
_CENTRE_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRE_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinity, null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def to_int32(name: str) -> Column:
    """Cast to a signed 32-bit integer, truncating toward zero; null if invalid or out of range."""
    return col(name).try_cast("int")


def round4(value: Column | str) -> Column:
    """Round to 15 significant digits, then to four decimal places, half away from zero.

    The first step removes floating-point error, so 0.12344999999999999 is reported as 0.1235.
    """
    formatted = format_string("%.14e", value)
    rounded = F.round(formatted.try_cast("decimal(38,20)"), 4).cast("double")
    return coalesce(rounded, formatted.try_cast("double"))


def normal_quantile(share: str) -> Column:
    """Compute the standard normal quantile of a column in (0, 1), to a relative error of 1.2e-9."""
    offset = f"({share} - 0.5D)"
    tail_prob = f"least({share}, 1 - {share})"
    centre = _rational_function_sql(
        _CENTRE_NUMERATOR, _CENTRE_DENOMINATOR, f"pow({offset}, 2)"
    )
    tail = _rational_function_sql(
        _TAIL_NUMERATOR, _TAIL_DENOMINATOR, f"sqrt(-2 * ln({tail_prob}))"
    )
    return expr(
        f"IF({tail_prob} < {_TAIL_PROBABILITY}D, -signum({offset}) * {tail}, {offset} * {centre})"
    )


def _rational_function_sql(
    numerator: tuple[float, ...], denominator: tuple[float, ...], argument: str
) -> str:
    def polynomial_sql(coefficients: tuple[float, ...]) -> str:
        sql = f"{coefficients[0]}D"
        for coefficient in coefficients[1:]:
            sql = f"({sql} * {argument} + {coefficient}D)"
        return sql

    return f"{polynomial_sql(numerator)} / {polynomial_sql(denominator)}"
