"""Tests that run lists and product summaries are each computed in a single scan."""

import math

import pytest

from tests.plans import get_query_plan
from tests.tables import REGIONS, create_df, make_series
from yearloom.quality.run_lists import derive_run_list_entries
from yearloom.sources.scratch import stage
from yearloom.vocabulary import CAPACITY_VARIABLES, GDP, POPULATION


def test_all_run_lists_are_derived_in_one_scan(spark):
    east, north, _ = REGIONS
    rows = make_series(
        {2020: 1, 2050: 1}, scenario="partial", variable=CAPACITY_VARIABLES["wind"]
    )
    for name, year, region in [
        ("together", 2020, east),
        ("other year", 2084, east),
        ("other region", 2020, north),
    ]:
        rows += make_series({2020: 1}, scenario=name, variable=GDP) + make_series(
            {2020: 1}, scenario=name, region=north
        )
        rows += make_series(
            {year: 1}, scenario=name, region=region, variable=POPULATION
        )
    entries = derive_run_list_entries(
        stage(create_df(spark, "observations", rows)), [east, north]
    )
    assert get_query_plan(entries).count("FileScan") == 1
    assert sorted((row.list_name, row.scenario) for row in entries.collect()) == [
        ("exclude", "partial"),
        ("fill", "other region"),
        ("fill", "other year"),
        ("fill", "partial"),
        ("wind", "partial"),
    ]
