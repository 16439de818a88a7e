"""Test the business rules of the data products against hand-calculated results."""

import math

import pytest

from tests.tables import REGIONS, collect_by_year, create_df, make_series
from yearloom.products.emissions import yearly_emissions, interpolate_scopes
from yearloom.products.supply import yearly_supply
from yearloom.vocabulary import (
    CAPACITY_VARIABLES,
    GDP,
    POPULATION,
    SCOPES,
    SUPPLY_VARIABLES,
)


def create_observations_df(spark, *all_series):
    return create_df(
        spark, "observations", [row for rows in all_series for row in rows]
    )


def test_corrections_overwrite_overlapping_years_and_are_not_transitive(spark):
    observations_df = create_observations_df(
        spark,
        make_series({2000: 1, 2004: 1}, scenario="a"),
        make_series({2001: 2, 2002: 2}, scenario="b"),
        make_series({1990: 3, 2010: 3}, scenario="c"),
        make_series({2050: 4}, scenario="d"),
    )
    corrections = [
        ("m", "a", "b"),
        ("m", "b", "c"),
        ("m", "d", "c"),
        ("m", "absent", "c"),
        ("other", "c", "a"),
    ]
    supply = (
        yearly_supply(observations_df, create_df(spark, "run_corrections", corrections))
        .toPandas()
        .sort_values("year")
    )
    values = supply.groupby("scenario")["value"].agg(list).to_dict()
    assert values == {"a": [1, 2, 2, 1, 1], "b": [3, 3], "c": [3] * 21, "d": [4]}


@pytest.mark.parametrize(
    ("scope", "points", "held"),
    [
        ("dac", {2010: 0.02, 2025: 0.05, 2030: 7}, True),
        ("dac", {2010: 0.02, 2025: 0.051, 2030: 7}, False),
        ("dac", {2010: 0.02, 2024: 0.01}, False),
        ("trp", {2010: 0.02, 2025: 0.05, 2030: 7}, False),
    ],
)
def test_first_value_is_forward_filled_before_carbon_capture_starts(
    spark, scope, points, held
):
    values = collect_by_year(
        interpolate_scopes(
            create_observations_df(spark, make_series(points, variable=SCOPES[scope]))
        )
    )
    assert all(values[year] == 0.02 for year in range(2010, 2025)) == held
    assert {year: values[year] for year in points} == points


def collect_scope_emissions(spark, scope, emitted, supplied=(), vehicles=()):
    scopes_df = interpolate_scopes(
        create_observations_df(
            spark, make_series(dict(enumerate(emitted, 2000)), variable=SCOPES[scope])
        )
    )
    stock_rows = [
        ("m", "s", REGIONS[0], year, count, None)
        for year, count in enumerate(vehicles, 2000)
    ]
    supply_df = create_observations_df(
        spark, make_series(dict(enumerate(supplied, 2000)))
    )
    rows = (
        yearly_emissions(
            scopes_df, supply_df, create_df(spark, "vehicle_stock", stock_rows * 2)
        )
        .orderBy("year")
        .collect()
    )
    return {
        name: [row.value for row in rows if row.scope == name]
        for name in {row.scope for row in rows}
    }


def test_intensity_is_constant_from_earliest_peak(spark):
    values = collect_scope_emissions(
        spark, "ele", emitted=[4, 10, 3, 20, 1], supplied=[1, 2, 3, 4]
    )
    assert values.pop("ele_bau") == pytest.approx([4, 2 * 5.1, 3 * 5.1, 4 * 5.1])
    null_scopes = dict.fromkeys(["total", "trp"], [None] * 5)
    assert values == dict.fromkeys(SCOPES, [0] * 5) | null_scopes | {
        "ele": [4, 10, 3, 20, 1]
    }


def test_infinite_intensity_from_zero_activity_counts_as_peak_but_nan_does_not(spark):
    assert collect_scope_emissions(spark, "ele", [1, 2, 1], [1, 0, 1])[
        "ele_bau"
    ] == pytest.approx([1, math.nan, math.inf], nan_ok=True)
    assert collect_scope_emissions(spark, "ele", [1, 0, 2], [1, 0, 1])[
        "ele_bau"
    ] == pytest.approx([1, math.nan, 2.1], nan_ok=True)


def test_transport_intensity_is_per_ten_million_vehicles(spark):
    assert collect_scope_emissions(spark, "trp", [3, 9, 2], vehicles=[1e7, None, 2e7])[
        "trp_bau"
    ] == pytest.approx([3.1, 6.2])
