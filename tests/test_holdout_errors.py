"""Tests for holdout errors computed from shared knot weights, compared with per-series curve fits."""

import numpy as np
import pytest

from tests.plans import get_query_plan
from tests.tables import create_df, make_series
from tests.test_interpolation import solve_reference_spline
from yearloom.interpolation.accuracy import COMPARED_METHODS, compute_holdout_errors


def test_holdout_errors_match_reference_without_fitting_each_series(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for series_id, num_knots in enumerate([4, 4, 5, 8, 12, 12]):
        years = sorted(
            rng.choice(range(1990, 2101, 10), num_knots, replace=False).tolist()
        )
        knots = dict(zip(years, rng.normal(0, 50, num_knots).tolist()))
        holdout = {
            year: rng.normal(0, 50)
            for year in range(years[0] + 1, years[-1], series_id + 2)
            if year % 10
        }
        rows += make_series(
            knots | holdout | {years[0] - 5: 1, years[-1] + 5: 1},
            variable=str(series_id),
        )
        predicted = {
            method: solve_reference_spline(knots, method, list(holdout))
            for method in ("natural", "not_a_knot")
        }
        predicted["linear"] = np.interp(list(holdout), years, list(knots.values()))
        for method in COMPARED_METHODS:
            errors = abs(predicted[method] - list(holdout.values())) / max(
                map(abs, knots.values())
            )
            expected[str(series_id), method] = pytest.approx(
                (len(holdout), errors.mean(), errors.max()), rel=1e-9
            )
    rows += make_series(
        {2000: 0, 2005: 1, 2010: 0, 2020: 0, 2030: 0}, variable="all knots zero"
    )
    rows += make_series({2000: 1, 2005: 1, 2010: 2, 2020: 3}, variable="three knots")

    result = compute_holdout_errors(create_df(spark, "observations", rows))
    assert "zip_with(" not in get_query_plan(result)
    assert {row[:2]: row[2:] for row in result.collect()} == expected
