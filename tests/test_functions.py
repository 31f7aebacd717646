"""Tests for column expressions on edge cases where engines and conventions differ."""

import math
from decimal import ROUND_HALF_UP, Decimal
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikeyard.functions import numbers, text, times, trains
from tests.building import make_df, utc
from tests.comparing import assert_rows

NAN, INF = math.nan, math.inf


def assert_expression_results(
    spark, expression, cases: list[tuple], tolerance: float = 0
) -> None:
    inputs = make_df(spark, "x", [(value,) for value, _ in cases])
    expected = [(result,) for _, result in cases]
    assert_rows(
        inputs.select(expression("x")), expected, ordered=True, tolerance=tolerance
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_rounding_corrects_float_error_and_preserves_special_values(
    spark, either_ansi_mode
):
    unchanged = [(value, value) for value in (None, NAN, INF, -INF, 1e300)]
    ties = [(0.00015, 0.0002), (-0.00015, -0.0002), (0.12344999999999999, 0.1235)]
    assert_expression_results(spark, numbers.round4, ties + unchanged)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**9), 10**9), min_size=50, max_size=200))
def test_rounding_matches_decimal_arithmetic(spark, multipliers):
    values = [multiplier * 0.00005 for multiplier in multipliers]
    rounded = [
        Decimal(f"{value:.15g}").quantize(Decimal("1e-4"), ROUND_HALF_UP)
        for value in values
    ]
    assert_expression_results(
        spark, numbers.round4, list(zip(values, map(float, rounded)))
    )


def test_to_int32_truncates_toward_zero_and_returns_null_out_of_range(
    spark, either_ansi_mode
):
    in_range = [(-3.75, -3), (2**31 - 0.5, 2**31 - 1), (-(2**31) - 0.5, -(2**31))]
    out_of_range = [
        (value, None) for value in (2.0**31, -(2.0**31) - 1, NAN, INF, None)
    ]
    assert_expression_results(spark, numbers.to_int32, in_range + out_of_range)


def test_normal_quantile(spark):
    probabilities = [1e-12, 1e-4, 0.02424, 0.02426, 0.3, 0.5, 0.9, 0.98, 1 - 1e-9]
    cases = [(p, NormalDist().inv_cdf(p)) for p in probabilities]
    assert_expression_results(
        spark, numbers.normal_quantile, [*cases, (None, None)], tolerance=2e-9
    )


def test_firing_rate_uses_first_and_last_array_elements(spark, either_ansi_mode):
    cases = [
        ([1.0, 2.0, 3.0], 1.5),
        ([3.0, 1.0], -1.0),
        ([7.0], 1.0),
        ([], 0.0),
        ([2.0, 9.0, 2.0], None),
        ([1.0, None], None),
        ([NAN, NAN], NAN),
        (None, None),
    ]
    assert_expression_results(spark, trains.firing_rate, cases)


def test_ordered_spikes_keeps_duplicates_and_drops_non_finite_values(spark):
    cases = [([3.0, None, NAN, -INF, 1.0, INF, 3.0], [1.0, 3.0, 3.0]), (None, [])]
    assert_expression_results(spark, trains.ordered_spikes, cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_formatting_and_parsing_ignore_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    format_cases = [
        (utc(2020, 3, 8, 2, 30), "2020-03-08 02:30:00+00:00"),
        (utc(2020, 11, 1, 6, 30, 0, 120000), "2020-11-01 06:30:00.120000+00:00"),
        (utc(1969, 12, 31, 23, 59, 59, 7), "1969-12-31 23:59:59.000007+00:00"),
        (None, None),
    ]
    assert_expression_results(spark, times.utc_text, format_cases)
    parse_cases = [
        ("2020-05-06T08:42:01.5+05:30", utc(2020, 5, 6, 3, 12, 1, 500000)),
        ("2020-05-06T08:42-01:00", utc(2020, 5, 6, 9, 42)),
        ("2020-05-06T08:42:01", utc(2020, 5, 6, 8, 42, 1)),
        *(
            (invalid, None)
            for invalid in ("2020-02-30T00:00:00Z", "2020", "T10:00:00", "", None)
        ),
    ]
    assert_expression_results(spark, times.parse_instant, parse_cases)


def test_text_expressions(spark):
    assert_expression_results(
        spark,
        text.words,
        [("One CAFÉ,\tdog's 2", ["one", "café", "dog", "s", "2"]), (None, [])],
    )
    assert_expression_results(
        spark, text.fold_spelling, [(" Left \t CA1\n", "left ca1"), (" ", "")]
    )
    ages = [("P34Y", 34), ("007", 7), ("34 years", 34)]
    assert_expression_results(
        spark,
        text.age_in_years,
        ages + [(invalid, None) for invalid in ("P34", "1000", "34\n", "")],
    )
