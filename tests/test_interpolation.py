"""Tests for spline interpolation: agreement with a dense reference solver, and edge cases."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.tables import collect_by_year
from yearloom.functions.curves import METHODS, fit_curve
from yearloom.operators.interpolate import interpolate_yearly

POINT_SCHEMA = "name int, year int, value double"


def solve_reference_spline(
    points: dict[int, float], method: str, years: range
) -> np.ndarray:
    """Solve the spline's defining equations as one dense linear system and evaluate it at the given years."""
    x, y = np.array(sorted(points.items())).T
    if len(x) < 3 or (len(x) == 3 and method == "not_a_knot"):
        return np.polyval(np.polyfit(x - x[0], y, len(x) - 1), np.array(years) - x[0])
    num_segments = len(x) - 1

    def derivative_row(segment: int, year: float, order: int) -> np.ndarray:
        row = np.zeros((num_segments, 4))
        row[segment] = [
            np.polynomial.Polynomial.basis(power).deriv(order)(year - x[segment])
            for power in range(4)
        ]
        return row.ravel()

    def continuity_row(knot: int, order: int) -> np.ndarray:
        return derivative_row(knot - 1, x[knot], order) - derivative_row(
            knot, x[knot], order
        )

    conditions = [
        (derivative_row(i, x[i + end], 0), y[i + end])
        for i in range(num_segments)
        for end in (0, 1)
    ]
    conditions += [
        (continuity_row(knot, order), 0)
        for knot in range(1, num_segments)
        for order in (1, 2)
    ]
    if method == "natural":
        conditions += [
            (derivative_row(0, x[0], 2), 0),
            (derivative_row(num_segments - 1, x[-1], 2), 0),
        ]
    else:
        conditions += [
            (continuity_row(1, 3), 0),
            (continuity_row(num_segments - 1, 3), 0),
        ]
    coefficients = np.linalg.solve(*map(np.array, zip(*conditions))).reshape(
        num_segments, 4
    )
    segment = np.clip(np.searchsorted(x, years, side="right") - 1, 0, num_segments - 1)
    return (
        coefficients[segment] * (np.array(years) - x[segment])[:, None] ** np.arange(4)
    ).sum(axis=1)


def interpolate(spark, points, column="value", **options) -> dict:
    pairs = points.items() if isinstance(points, dict) else points
    rows = [(1, year, None if value is None else float(value)) for year, value in pairs]
    return collect_by_year(
        interpolate_yearly(
            spark.createDataFrame(rows, POINT_SCHEMA), ["name"], **options
        ),
        column,
    )


@pytest.mark.parametrize("method", ["natural", "not_a_knot"])
def test_splines_match_dense_reference_solution(spark, method):
    rng = np.random.default_rng(7)
    all_points = [
        dict(
            zip(
                rng.choice(range(1990, 2101), size, replace=False).tolist(),
                rng.normal(0, 50, size).tolist(),
            )
        )
        for size in [1, 2, 3, 4, 5, 6, 12, 25] * 6 + [111]
    ]
    rows = [
        (series_id, *point)
        for series_id, points in enumerate(all_points)
        for point in [*points.items(), (max(points) + 4, None)]
    ]
    yearly = interpolate_yearly(
        spark.createDataFrame(rows, POINT_SCHEMA), ["name"], method=method
    ).toPandas()
    for series_id, points in enumerate(all_points):
        values = (
            yearly[yearly["name"] == series_id].set_index("year")["value"].sort_index()
        )
        years = range(min(points), max(points) + 5)
        assert list(values.index) == list(years)
        np.testing.assert_allclose(
            values, solve_reference_spline(points, method, years), rtol=1e-7, atol=1e-6
        )
        assert values[list(points)].to_dict() == points


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    years=st.sets(st.integers(1800, 2300), min_size=4, max_size=12),
    coefficients=st.lists(st.integers(-9, 9), min_size=4, max_size=4),
)
def test_not_a_knot_reproduces_any_cubic_on_any_years(spark, years, coefficients):
    def cubic(year):
        return np.polyval(coefficients, (year - 2050) / 100)

    expected = {year: cubic(year) for year in range(min(years), max(years) + 1)}
    actual = interpolate(
        spark, {year: cubic(year) for year in years}, method="not_a_knot"
    )
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("method", METHODS)
def test_collinear_points_interpolate_linearly(spark, method):
    assert interpolate(
        spark, {2000: 0, 2010: 10, 2015: 15, 2030: 30}, method=method
    ) == {year: year - 2000 for year in range(2000, 2031)}


def test_monotone_method_avoids_natural_spline_overshoot(spark):
    points = {2000: 0, 2010: 0, 2015: 0.1, 2020: 50, 2040: 51, 2045: 3}

    def overshoots(method):
        values = interpolate(spark, points, method=method)
        segments = [
            [values[year] for year in range(first, last + 1)]
            for first, last in pairwise(points)
        ]
        return any(
            segment not in (sorted(segment), sorted(segment, reverse=True))
            for segment in segments
        )

    assert overshoots("natural") and not overshoots("monotone")


def test_duplicate_years_use_max_value(spark):
    points = [(2000, 1), (2000, 3), (2000, None), (2002, -5), (2002, -1)]
    assert interpolate(spark, points) == {2000: 3, 2001: 1, 2002: -1}


def test_flat_zeros_apply_only_between_two_zero_points(spark):
    points = {2000: 5, 2010: 0, 2020: 0, 2030: 4}
    baseline = interpolate(spark, points)
    flat = interpolate(spark, points, flat_zeros=True)
    assert baseline[2015] < 0
    assert flat == {
        year: 0 if 2010 <= year <= 2020 else value for year, value in baseline.items()
    }


@pytest.mark.parametrize(
    ("floor", "last", "dips"),
    [
        ("never", 10, True),
        ("always", -1, False),
        ("unless_negative", 10, False),
        ("unless_negative", -1, True),
    ],
)
def test_floor_option_controls_clipping_at_zero(spark, floor, last, dips):
    assert (
        interpolate(spark, {2000: 10, 2010: 0.1, 2020: 0.1, 2030: last}, floor=floor)[
            2013
        ]
        < 0
    ) == dips


def test_leading_nulls_are_zero_padded_and_trailing_nulls_extrapolated(spark):
    points = {2000: None, 2002: 2, 2004: 4, 2006: None}
    assert interpolate(spark, points) == {
        2000: 0,
        2001: 0,
        2002: 2,
        2003: 3,
        2004: 4,
        2005: 5,
        2006: 6,
    }
    kinds = [
        "padded",
        "padded",
        "reported",
        "interpolated",
        "reported",
        "extrapolated",
        "extrapolated",
    ]
    assert interpolate(spark, points, "kind") == dict(enumerate(kinds, start=2000))


@pytest.mark.parametrize(
    ("axis", "expected"),
    [((1990, 1991), [0, 0]), ((2001, 2002), [1, 2]), ((2010, 2011), [10, 11])],
)
def test_axis_can_be_before_within_or_after_data_range(spark, axis, expected):
    assert interpolate(spark, {2000: 0, 2002: 2, 2004: 4}, axis=axis) == dict(
        zip(axis, expected)
    )


def test_series_without_knots_returns_no_rows(spark):
    assert interpolate(spark, {2000: None, 2010: None}) == {}
    assert interpolate(spark, {2005: 1, 2015: 2}, knot_step=10) == {}


def test_non_knot_years_only_extend_year_range(spark):
    actual = interpolate(
        spark, {2008: 99, 2010: 10, 2015: -99, 2020: 20, 2021: 99}, knot_step=10
    )
    assert actual == {year: year - 2000 for year in range(2008, 2022)}


def test_multiple_value_columns_share_knots(spark):
    df = spark.createDataFrame(
        [(1, 2000, 0.0, 4.0), (1, 2001, 9.0, None), (1, 2002, 2.0, 0.0)],
        f"{POINT_SCHEMA}, other double",
    )
    yearly = interpolate_yearly(df, ["name"], ["value", "other"])
    assert sorted(yearly.select("year", "value", "other").collect()) == [
        (2000, 0, 4),
        (2001, 1, 2),
        (2002, 2, 0),
    ]


def test_unknown_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="unknown method"):
        fit_curve("knots", "quintic")
    with pytest.raises(ValueError, match="unknown floor"):
        interpolate(spark, {2000: 1}, floor="sometimes")
