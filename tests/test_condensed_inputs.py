"""Tests that a product and its reports reuse a single aggregation of the observations."""

from tests.tables import create_df, make_series
from yearloom.operators.series import collect_series, find_conflicting_keys
from yearloom.products.product import Build
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import REGIONAL_SERIES_KEY


def test_build_aggregates_points_once_and_reports_all_conflicts(
    spark, empty_dir, output_dir
):
    rows = make_series({year: 5 for year in range(2020, 2101, 5)}) * 2 + make_series(
        {2030: 4, 2031: 1, 2105: None}
    )
    rows += make_series({2015: 1, 2040: 6}, unit="PJ/yr") + make_series(
        {2010: 2, 2050: 5}, unit=None
    )
    points = create_df(spark, "observations", rows)
    workspace = Workspace(spark, empty_dir, output_dir)
    input_counts = []

    def compute(input_df):
        input_counts.append(input_df.count())
        return collect_series(input_df, REGIONAL_SERIES_KEY)

    with Build(workspace, "product") as build:
        ((*series_fields, unit),) = build.in_common_unit(points, compute).collect()
    assert input_counts == [5] and unit == "PJ/yr"
    assert [tuple(series_fields)] == collect_series(
        points, REGIONAL_SERIES_KEY
    ).collect()
    conflicts = sorted(
        workspace.dataset("reports/product/conflicting_keys").read().collect()
    )
    assert conflicts == sorted(
        find_conflicting_keys(points, REGIONAL_SERIES_KEY).collect()
    )
    assert [row[4:] for row in conflicts] == [(2030, 4, 5), (2040, 5, 6)]
    assert dict(workspace.dataset("reports/product/mixed_units").read().collect()) == {
        "EJ/yr": 37,
        "PJ/yr": 2,
        None: 2,
    }
