"""Test upscaling and downscaling between the ten R10 regions and the coarser scales."""

from collections import defaultdict

import pandas as pd
import pytest

from tests.tables import REGIONS, load, make_series, write_tables
from yearloom.learning.coarse_totals import select_disjoint_areas
from yearloom.learning.downscaling import downscale_coarse_runs
from yearloom.learning.upscaling import upscale_regional_runs
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import POPULATION, REST_OF_WORLD

EAST, NORTH, WEST = REGIONS


def make_run(
    scenario: str, scale: str, points_by_region: dict[str, dict], **fields: str | None
) -> list[dict]:
    fields |= {"scenario": scenario, "scale": scale}
    return [
        row
        for region, values in points_by_region.items()
        for row in make_series(values, region=region, **fields)
    ]


# This run implies the region mapping: R5A = east + north (ratio 1:3), R5B = west, R5C = rest of world.
MULTI_SCALE_OBSERVATIONS = [
    *make_run(
        "both",
        "r10",
        {
            EAST: {2020: 1},
            NORTH: {2020: 3},
            WEST: {2020: 8},
            REST_OF_WORLD: {2020: 0.5},
        },
    ),
    *make_run("both", "r5", {"R5A": {2020: 4}, "R5B": {2020: 8}, "R5C": {2020: 0.5}}),
]


def test_downscaling_preserves_coarse_totals_and_keeps_series_with_unmatched_rows(
    spark, tmp_path, output_dir
):
    rows = MULTI_SCALE_OBSERVATIONS + make_run(
        "five", "r5", {"R5A": {2020: 100, 2030: 40}, "R5B": {2020: 1}, "R5C": {2020: 2}}
    )
    rows += make_run("partly", "r5", {"R5B": {2020: 2}}) + make_run(
        "partly", "world", {"World": {2020: 10, 2030: 12}}
    )
    rows += make_run("mixed", "r5", {"R5B": {2020: 5}, "R5X": {2020: 8}})
    rows += make_run("unknown", "r6", {"R6X": {2020: 10, 2030: 7}, "R6Y": {2020: 14}})
    rows += make_run("unknown", "r6", {"R6Z": {2020: 1}}, variable="Price|Carbon")
    rows += make_run("unknown", "r10", {EAST: {2020: 1}}, variable="Price|Carbon")
    rows += make_run(
        "unknown", "r6", {"R6Z": {2040: 12}}, variable=POPULATION
    ) + make_run("five", "r5", {"R5X": {2020: 9}})
    workspace = Workspace(spark, write_tables(tmp_path, observations=rows), output_dir)

    estimates = defaultdict(dict)
    for row in downscale_coarse_runs(spark, workspace.data_dir, output_dir).collect():
        estimates[row.scenario, row.year, row.source_region][row.region] = (
            pytest.approx(row.value)
        )
    assert estimates == {
        ("five", 2020, "R5A"): {EAST: 25, NORTH: 75},
        ("five", 2020, "R5B"): {WEST: 1},
        ("five", 2020, "R5C"): {REST_OF_WORLD: 2},
        ("five", 2030, "R5A"): {EAST: 10, NORTH: 30},
        ("partly", 2020, "R5B"): {WEST: 2},
        ("partly", 2020, "World"): {EAST: 2, NORTH: 6},
        ("partly", 2030, "World"): {EAST: 1, NORTH: 3, WEST: 8},
        ("mixed", 2020, "R5B"): {WEST: 5},
        ("mixed", 2020, None): {EAST: 2, NORTH: 6},
        ("unknown", 2020, None): {EAST: 2, NORTH: 6, WEST: 16},
        ("unknown", 2040, None): {EAST: 1, NORTH: 3, WEST: 8},
    }
    excluded_df = workspace.dataset("reports/downscale_coarse_runs/left_out").read()
    assert sorted(
        excluded_df.select("scenario", "year", "total", "reason").collect()
    ) == [
        ("five", 2020, 9, "no_region_left"),
        ("unknown", 2030, 7, "lacks_regions"),
    ]


def test_disjoint_areas_exclude_regions_that_fit_poorly_or_overlap_a_better_fit(spark):
    members = [
        ("r5", "A", "x", 0.0),
        ("r5", "B", "x", 0.1),
        ("r5", "B", "y", 0.1),
        ("r5", "C", "z", 0.5),
    ]
    membership_df = spark.createDataFrame(
        [*members, ("r6", "B", "x", 0.1)], ["scale", "region", "member", "mean_error"]
    )
    assert select_disjoint_areas(membership_df) == {
        ("r5", "A"): ["x"],
        ("r6", "B"): ["x"],
    }


def test_upscaling_requires_single_unit_and_all_members_except_rest_of_world(
    spark, tmp_path, output_dir
):
    rows = MULTI_SCALE_OBSERVATIONS + 2 * make_run(
        "ten", "r10", {EAST: {2020: 2, 2030: 2, 2040: 2}, NORTH: {2020: 5}}
    )
    rows += make_run("ten", "r10", {EAST: {2020: 1}, NORTH: {2030: 5}}, unit="PJ/yr")
    rows += make_run("ten", "r10", {WEST: {2020: 7}}, unit=None) + make_run(
        "ten", "r10", {WEST: {2020: 1}}, variable="Price|Oil"
    )
    workspace = Workspace(spark, write_tables(tmp_path, observations=rows), output_dir)
    upscaled_df = upscale_regional_runs(spark, workspace.data_dir, output_dir)
    assert sorted(upscaled_df.drop("model", "variable").collect()) == [
        ("r5", "ten", "R5A", "EJ/yr", 2020, 7, 2),
        ("r5", "ten", "R5B", None, 2020, 7, 1),
        ("world", "both", "World", "EJ/yr", 2020, 12.5, 4),
        ("world", "ten", "World", "EJ/yr", 2020, 14, 3),
    ]
    mixed_units_df = workspace.dataset(
        "reports/upscale_regional_runs/mixed_units"
    ).read()
    assert mixed_units_df.select("region", "year", "unit", "other_unit").collect() == [
        ("R5A", 2030, "EJ/yr", "PJ/yr")
    ]
    assert [
        len(pd.read_parquet(path))
        for path in workspace.dataset("upscaled_observations").folders()
    ] == [2, 2]


def test_upscaling_matches_brute_force_on_edge_case_tables(
    spark, awkward_dir, output_dir
):
    actual = upscale_regional_runs(spark, awkward_dir, output_dir).collect()
    members_by_region = defaultdict(
        set, {("world", "World"): {*REGIONS, REST_OF_WORLD}}
    )
    for row in (
        Workspace(spark, awkward_dir, output_dir)
        .dataset("region_membership")
        .read()
        .collect()
    ):
        members_by_region[row.scale, row.region].add(row.member)

    groups = defaultdict(lambda: defaultdict(list))
    for row in load(awkward_dir, "observations").itertuples():
        if not row.variable.startswith("Price|"):
            unit = [] if pd.isna(row.unit) else [row.unit]
            groups[row.model, row.scenario, row.variable, row.year][
                row.scale, row.region
            ].append((row.value, unit))
    expected = {}
    for (model, scenario, variable, year), by_region in groups.items():
        for (scale, region), members in members_by_region.items():
            reported = {
                member: max(by_region["r10", member])
                for member in members
                if ("r10", member) in by_region
            }
            units = {name for _, unit in reported.values() for name in unit}
            if (
                reported
                and (scale, region) not in by_region
                and members - set(reported) <= {REST_OF_WORLD}
                and len(units) < 2
            ):
                total = pytest.approx(
                    sum(value for value, _ in reported.values()), abs=1e-9
                )
                expected[
                    scale,
                    model,
                    scenario,
                    region,
                    variable,
                    min(units, default=None),
                    year,
                ] = (total, len(reported))
    assert (
        len(actual) == len(expected) > 0
        and {row[:-2]: row[-2:] for row in actual} == expected
    )
