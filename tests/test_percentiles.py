"""Test that percentiles are exact and require sorting only a small subset of the values."""

import math

import numpy as np
import pytest

from tests.plans import get_query_plan, record_staged_plans
from tests.tables import create_df, make_series
from yearloom.analysis.ensemble import compute_category_percentiles
from yearloom.operators.percentiles import (
    _MAX_SORT_ROWS,
    _ranks,
    _find_target_bins,
    exact_percentiles,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def test_category_percentiles_avoid_sort_based_aggregates_and_joins(spark, monkeypatch):
    session = spark.newSession()
    staged_plans = record_staged_plans(monkeypatch)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        row
        for run in range(5)
        for row in make_series({2020: 100 + run}, scenario=str(run))
    ]
    rows += (
        rows
        + make_series({2020: 1}, scenario="0")
        + make_series({2020: None, None: 5}, scenario="1")
    )
    rows += make_series({2020: 7}, scenario="2", region=None) + make_series(
        {2020: 7}, scenario=None
    )
    categories_df = create_df(
        session, "run_categories", [("m", str(run), "C3") for run in range(5)]
    )
    result_df = compute_category_percentiles(
        create_df(session, "observations", rows), categories_df
    )
    assert staged_plans and "ObjectHashAggregate" not in "".join(
        [*staged_plans, get_query_plan(result_df)]
    )
    assert "SortMergeJoin" not in get_query_plan(result_df)
    assert [row[4:] for row in result_df.collect()] == [
        (2020, 5, 100.2, 101, 102, 103, 103.8)
    ]


def test_orders_special_float_values_and_ignores_nulls(spark):
    groups = {
        "ends": [
            -math.inf,
            -1e308,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1e308,
            math.inf,
            math.nan,
        ],
        "negative": [-100.0, -101.0, -100.5, 100.0, -100.25, None],
        "nan": [1.0, 1.0, 2.0, math.nan, math.nan],
        "zero": [-0.0],
        "nothing": [None],
        None: [1.0, 2.0],
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    df = spark.createDataFrame(rows, "name string, value double")
    assert {
        name: str(stats)
        for name, *stats in exact_percentiles(df, ["name"], QUARTILES).collect()
    } == {
        "ends": "[9, -5e-324, 0.0, 1e+308]",
        "negative": "[5, -100.5, -100.25, -100.0]",
        "nan": "[5, 1.0, 2.0, nan]",
        "zero": "[1, 0.0, 0.0, 0.0]",
    }
    assert exact_percentiles(df.filter("false"), ["name"], QUARTILES).collect() == []


@pytest.mark.parametrize(
    "value",
    ["IF(id = 0, 1001D, 1000D + id * 1e-10)", "IF(id % 9 = 0, 1000D + sin(id), 1000D)"],
    ids=["close", "tied"],
)
def test_oversized_bin_is_split_until_within_sort_limit_or_constant(spark, value):
    df = spark.range(2 * _MAX_SORT_ROWS + 1).selectExpr(
        "'hot' AS name", f"{value} AS value"
    )
    (target_bin,) = _find_target_bins(df, ["name"], _ranks(0.5)).collect()
    assert target_bin["count"] <= _MAX_SORT_ROWS or target_bin.low == target_bin.high
    sorted_values = np.sort(df.toArrow()["value"].to_numpy())
    expected = [
        sorted_values[int(p * (len(sorted_values) - 1))] for p in QUARTILES.values()
    ]
    assert exact_percentiles(df, ["name"], QUARTILES).collect() == [
        ("hot", len(sorted_values), *expected)
    ]
