"""Run jobs on small input tables and compare their output with hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests.tables import REGIONS, START_TIME, make_series, make_submission, write_tables
from yearloom.catalog import JOBS
from yearloom.vocabulary import (
    CAPACITY_VARIABLES,
    CO2,
    ELECTRICITY,
    FINAL_ENERGY,
    GDP,
    POPULATION,
    SCOPES,
    SUPPLY_VARIABLES,
    TRANSPORT_VARIABLES,
)

EAST, NORTH, WEST = REGIONS
RUN_REGION_KEY = ("m", "s", EAST)
WORLD = {"scale": "world", "region": "World"}
EXAMPLES = {}


def register_example(job: str, expected: list[tuple], **tables: list) -> None:
    EXAMPLES[job] = expected, tables


def make_variable_series(
    points: dict[str, dict], **overrides: str | None
) -> list[dict]:
    return [
        row
        for variable, values in points.items()
        for row in make_series(values, variable=variable, **overrides)
    ]


def make_scenario_series(
    points: dict[str, dict], **overrides: str | None
) -> list[dict]:
    return [
        row
        for scenario, values in points.items()
        for row in make_series(values, scenario=scenario, **overrides)
    ]


def make_demand_row(
    scenario: str | None,
    subdim: str = "ev",
    year: int = 2020,
    value: float = 1,
    model: str = "m",
) -> tuple:
    return "demand", subdim, model, scenario, EAST, "Cu", year, value


def timestamp_at_hour(hours: float):
    return START_TIME + timedelta(hours=hours)


# Power emission intensity is 10, 4 and 1 Mt per EJ, so business as usual is 10.1 times the supply: 101, 151.5 and
# 202 Mt, giving savings of 1, 91.5 and 182 Mt. Transport emits 8, 7 and 6 Mt with a vehicle stock of 10 million,
# 20 million and null. PV accounts for a quarter of the growth since 2020 and onshore wind for the rest.
ABATEMENT_TABLES = {
    "observations": make_variable_series(
        {
            ELECTRICITY: {2020: 10, 2022: 20},
            SUPPLY_VARIABLES["solar"]: {2020: 1, 2022: 3},
            SUPPLY_VARIABLES["wind"]: {2020: 1, 2022: 7},
            SCOPES["ele"]: {2020: 100, 2022: 20},
            SCOPES["trp"]: {2020: 8, 2022: 6},
        }
    ),
    "vehicle_stock": [
        (*RUN_REGION_KEY, 2020, 1e7, None),
        (*RUN_REGION_KEY, 2021, 2e7, None),
        (*RUN_REGION_KEY, 2022, None, None),
    ],
}
register_example(
    "avoided_emissions",
    [
        (*RUN_REGION_KEY, "ele", 3, 180, 454.5, 274.5, 2020),
        (*RUN_REGION_KEY, "trp", 2, 15, 24.3, 9.3, 2020),
    ],
    **ABATEMENT_TABLES,
)
register_example(
    "abatement_by_technology",
    [
        (*RUN_REGION_KEY, technology, 3, abated)
        for technology, abated in {
            "pv": 68.375,
            "csp": 0,
            "onshore": 205.125,
            "offshore": 0,
        }.items()
    ],
    **ABATEMENT_TABLES,
)
register_example(
    "counterfactual_gaps", [(*RUN_REGION_KEY, "trp", 3, 1, 0)], **ABATEMENT_TABLES
)
register_example(
    "renewable_share_milestones",
    [(*RUN_REGION_KEY, 2021, 2022, 2022, 0.5)],
    **ABATEMENT_TABLES,
)
register_example(
    "metal_per_avoided_co2",
    [
        (*RUN_REGION_KEY, "ev", "Cu", 2, 18.6, 9.3, 2),
        (*RUN_REGION_KEY, "pv", "Cu", 1, 5, 0, None),
        (*RUN_REGION_KEY, "wind", "Cu", 1, 273, 136.5, 2),
    ],
    element_demand=[
        *(
            make_demand_row("s", "ev", year, value)
            for year, value in [(2019, 7.8), (2019, 1), (2030, 18.8)]
        ),
        make_demand_row("s", "pv", 2020, 5),
        make_demand_row("s", "wind", 2022, 273),
        make_demand_row("s", "total"),
    ],
    **ABATEMENT_TABLES,
)
# 10 GW are added in 2000 and 2 GW in 2001. When the 10 GW retire in 2025, 6 GW are required and 2 GW remain, so 4 GW
# are added. The 2 GW retire and are replaced in 2026.
CAPACITY_CHANGE_YEARS = {
    2000: (10, 10, 0),
    2001: (12, 2, 0),
    2025: (6, 4, 10),
    2026: (6, 2, 2),
}
register_example(
    "gross_capacity_additions",
    [
        (
            *RUN_REGION_KEY,
            CAPACITY_VARIABLES["pv"],
            year,
            *CAPACITY_CHANGE_YEARS.get(year, (6, 0, 0)),
        )
        for year in range(2000, 2028)
    ],
    observations=make_variable_series(
        {CAPACITY_VARIABLES["pv"]: {2000: 10, 2001: 12, 2002: 6, 2027: 6}}
    ),
)
register_example(
    "complete_variable_tree",
    [
        ("r10", *RUN_REGION_KEY, "Capacity|A", 2020, 3, 2),
        ("r10", *RUN_REGION_KEY, "Capacity", 2020, 13, 2),
    ],
    observations=make_variable_series(
        {
            f"Capacity|{suffix}": {2020: value}
            for suffix, value in {"A|x": 1, "A|y": 2, "B": 10, "B|z": 99}.items()
        }
        | {"Other|x": {2020: 5}}
    ),
)
register_example(
    "net_zero_and_budget",
    # The pathway averages 10 Mt from 2020 to 2060 and -15 Mt from 2060 to 2100.
    [
        ("r10", *RUN_REGION_KEY, 2010, 40, 2050, -0.2),
        ("r10", "m", "t", EAST, 2030, 5, None, None),
    ],
    observations=make_scenario_series(
        {"s": {2010: 40, 2060: -10, 2100: -20}, "t": {2030: 5, 2100: 5}}, variable=CO2
    ),
)
register_example(
    "emission_drivers",
    [("r10", *RUN_REGION_KEY, 2030, 2, 3, 0.5, 0.5, 1.5)],
    observations=make_variable_series(
        {
            POPULATION: {2020: 10, 2030: 20},
            GDP: {2020: 100, 2030: 600},
            FINAL_ENERGY: {2020: 4, 2030: 12},
        }
        | {CO2: {2020: 8, 2030: 12, 2040: 1}}
    ),
)
register_example(
    "implied_capacity_factor",
    [("m", EAST, "Wind", 2, 0.25, 0.2, 0.4)],
    observations=make_variable_series(
        {
            CAPACITY_VARIABLES["wind"]: {2020: 1000, 2030: 3000, 2040: 0},
            SUPPLY_VARIABLES["wind"]: {2020: 12.6144, 2030: 18.9216, 2040: 1},
        }
    ),
)
register_example(
    "electricity_per_vehicle",
    [("C1", *RUN_REGION_KEY, 2020, 1e8, 10_000, 20_000, 500)],
    observations=make_variable_series(
        {
            TRANSPORT_VARIABLES["electricity"]: {2020: 4, 2030: 4},
            GDP: {2020: 4000},
            POPULATION: {2020: 200},
        }
    ),
    vehicle_stock=[
        (*RUN_REGION_KEY, 2020, 1e8, None),
        (*RUN_REGION_KEY, 2020, 1e8, None),
        (*RUN_REGION_KEY, 2030, 0, None),
    ],
)
register_example(
    "electricity_income_elasticity",
    [("m", EAST, 5, 0.5, math.log(3), 1)],
    observations=[
        row
        for i in range(1, 6)
        for row in make_variable_series(
            {
                GDP: {2020 + i: 2 * i * i},
                POPULATION: {2020 + i: 2},
                ELECTRICITY: {2020 + i: 6 * i},
            }
        )
    ],
)
register_example(
    "element_demand_by_category",
    [("C2", EAST, "Cu", 2020, 2, 6, 7, "m", "a")],
    element_demand=[
        make_demand_row("a", "ev", value=4),
        make_demand_row("a", "ev"),
        make_demand_row("a", "pv", value=3),
        make_demand_row("b", value=5),
    ]
    + [make_demand_row("b", "total", value=50), make_demand_row("unrated", value=50)],
    run_categories=[("m", "a", "C2"), ("m", "b", "C2")],
)
register_example(
    "model_balanced_mean",
    [("C5", ELECTRICITY, "EJ/yr", 2020, 3, 2, 4, 5, 2, 8)],
    observations=make_scenario_series({"a": {2020: 1}, "b": {2020: 3}}, **WORLD)
    + make_series({2020: 8}, model="n", **WORLD),
    run_categories=[("m", "a", "C5"), ("m", "b", "C5"), ("n", "s", "C5")],
)

register_example(
    "base_year_vetting",
    [
        ("r10", "m", scenario, EAST, ELECTRICITY, value, 100, value / 100 - 1, 6)
        for scenario, value in [("a", 70), ("f", 1000)]
    ],
    observations=make_scenario_series(
        {
            scenario: {2020: value}
            for scenario, value in zip("abcdef", [70, 75, 98, 102, 125, 1000])
        }
    ),
)
register_example(
    "harmonize_to_base_year",
    [
        ("r10", *RUN_REGION_KEY, *point)
        for point in [(2020, 10, 13), (2040, 10, 11), (2060, 4, 4)]
    ]
    + [("r10", "m", "t", EAST, 2020, 16, 13)],
    observations=make_scenario_series(
        {"s": {2010: 1, 2020: 10, 2040: 10, 2060: 4}, "t": {2020: 16}, "u": {2030: 5}},
        variable=CO2,
    ),
)
register_example(
    "ccs_value_sample",
    [
        (year - 1989, None, *RUN_REGION_KEY, SCOPES["ccs_ele"], "EJ/yr", year, -1)
        for year in range(1990, 2090)
    ],
    observations=make_series(
        dict.fromkeys(range(2100, 1989, -1), -1),
        variable=SCOPES["ccs_ele"],
        category=None,
    ),
)
register_example(
    "supply_correction_impact",
    [("m", "s", "fix", 3, 2, 5), ("m", "t", "absent", 0, 1, None)],
    observations=make_scenario_series(
        {"s": {2020: 1, 2024: 1}, "fix": {2022: 4, 2026: 8}, "t": {2020: 1}}
    ),
    run_corrections=[("m", "s", "fix"), ("m", "t", "absent")],
)
register_example(
    "technology_split_audit",
    [("m", "s", "solar", 1, 1, 0, 3)],
    observations=make_variable_series(
        {
            SUPPLY_VARIABLES["solar"]: {2020: 10},
            SUPPLY_VARIABLES["csp"]: {2020: 3},
            SUPPLY_VARIABLES["wind"]: {2020: 5},
        }
    ),
)
register_example(
    "wind_relabel_audit",
    [("m", "s", False, 2, 1)],
    observations=make_variable_series(
        {
            CAPACITY_VARIABLES["wind"]: {2020: 1, 2030: 2},
            CAPACITY_VARIABLES["onshore"]: {2030: 1, 2040: 1},
        }
    ),
    run_lists=[("wind", "m", None), ("wind", "n", "s")],
)
register_example(
    "duplicate_key_report",
    [
        ("r10", *RUN_REGION_KEY, ELECTRICITY, 2020, 4, 3, 1, 3, True),
        ("r10", *RUN_REGION_KEY, ELECTRICITY, 2030, 2, 1, 5, 5, False),
    ],
    observations=make_series({2020: 1, 2030: 5}) * 2
    + make_series({2020: 2, 2040: 1})
    + make_series({2020: 3}),
)
MIXED_UNIT_SERIES = make_series({2020: 1, 2030: 2}) + make_series(
    {2040: 3000}, unit="PJ/yr"
)
MIXED_UNIT_SERIES += make_series({2050: 4}, variable=f"{ELECTRICITY.lower()} ")
register_example(
    "unit_conflicts",
    [
        (ELECTRICITY, "EJ/yr", 2, 1, 2 / 3, True),
        (ELECTRICITY, "PJ/yr", 1, 1, 1 / 3, False),
    ],
    observations=MIXED_UNIT_SERIES,
)
register_example(
    "variable_name_variants",
    [("m", "secondary energy|electricity ", ELECTRICITY, 1, 1)],
    observations=MIXED_UNIT_SERIES,
)
register_example(
    "standardize_observations",
    [
        ("r10", "C1", *RUN_REGION_KEY, ELECTRICITY, "EJ/yr", 2010 + 10 * value, value)
        for value in (1, 2, 3, 4)
    ],
    observations=MIXED_UNIT_SERIES,
)
register_example(
    "variable_hierarchy_check",
    [("m", "A", 3, 1, 1)],
    observations=make_variable_series(
        {
            "A": dict.fromkeys([2020, 2030, 2040, 2050], 100),
            "A|x": {2020: 60, 2030: 60, 2040: 60},
        }
        | {"A|y": {2020: 41, 2030: 42}, "A|z|deep": {2040: 40, 2050: 100}}
    ),
)
register_example(
    "regions_against_world",
    [("m", "s", ELECTRICITY, 2, 1, 0.75, 1)],
    observations=[
        row
        for region in REGIONS
        for row in make_series({2020: 10, 2030: 10}, region=region)
    ]
    + make_series({2020: 10, 2040: 1}, region="R10ROWO")
    + make_series({2020: 40, 2030: 40, 2040: 40}, **WORLD),
)
register_example(
    "spline_overshoot_audit",
    # The natural spline through (0, 0), (2, 0) and (4, 16) has a second derivative of 6 at the middle knot,
    # so it undershoots to -1.5.
    [(*RUN_REGION_KEY, ELECTRICITY, 3, 1, 2021, 1.5)],
    observations=make_series({2020: 0, 2022: 0, 2024: 16}),
)
register_example(
    "spline_holdout_error",
    # The points lie on a parabola. The held-out value is 2.25; linear interpolation gives 2.5 and the natural spline 2.2.
    [
        (ELECTRICITY, method, 1, error / 9, error / 9)
        for method, error in [("linear", 0.25), ("natural", 0.05), ("not_a_knot", 0)]
    ],
    observations=make_series({2020: 0, 2030: 1, 2035: 2.25, 2040: 4, 2050: 9, 2055: 1}),
)
register_example(
    "family_fill_error",
    [("SSP2", EAST, GDP, 3, (1.5 + 0 + 0.5) / 3, 1.5)],
    observations=make_scenario_series(
        {"a": {2020: 10, 2030: 1}, "b": {2020: 20}, "c": {2020: 30}, "d": {2020: 99}},
        variable=GDP,
    ),
    run_families=[("m", scenario, "SSP2") for scenario in "aabc"],
)
register_example(
    "infer_region_membership",
    [
        ("r5", "A", EAST, 2, 0),
        ("r5", "A", "R10ROWO", 2, 0),
        ("r6", "B", NORTH, 1, 1 / 21),
    ],
    observations=make_series({2020: 1, 2030: 1}, region=EAST)
    + [
        row
        for region in (NORTH, WEST)
        for row in make_series({2020: 10, 2030: 10}, region=region)
    ]
    + make_series({2020: 100, 2040: 1}, region="R10ROWO")
    + make_series({2020: 101, 2030: 1, 2040: 5}, scale="r5", region="A")
    + make_series({2020: 100 / 11}, scale="r6", region="B"),
)

SPARSE_SERIES = make_series({2020: 1, 2025: 1, 2030: 1, 2050: 1}, variable="A|x")
SPARSE_SERIES += make_series({2010: 1}, variable="A", category=None) * 2
register_example(
    "time_step_profile",
    [("m", 0, 0, 1), ("m", 5, 2, 1), ("m", 20, 1, 1)],
    observations=SPARSE_SERIES,
)
register_example(
    "reporting_coverage_rollup",
    [
        (3, "r10", "A", "C1", 4, 1, 1, 1, 2020, 2050),
        (3, "r10", "A", None, 2, 1, 1, 1, 2010, 2010),
    ]
    + [
        (*group, None, 6, 1, 1, 2, 2010, 2050)
        for group in [(2, "r10", "A"), (1, "r10", None), (0, None, None)]
    ],
    observations=SPARSE_SERIES,
)
COVERAGE_TABLES = {
    "observations": make_scenario_series(
        dict.fromkeys(["s", "t", "excluded"], {2020: 10}),
        variable=TRANSPORT_VARIABLES["electricity"],
    )
    + make_variable_series(
        dict.fromkeys(
            [
                TRANSPORT_VARIABLES["road_passenger"],
                ELECTRICITY,
                CO2,
                CAPACITY_VARIABLES["pv"],
            ],
            {2020: 0},
        )
    )
    + make_series(
        {2020: 2, 2030: 3}, variable=TRANSPORT_VARIABLES["road_freight_electric"]
    )
    + make_variable_series(
        dict.fromkeys(
            [TRANSPORT_VARIABLES["road_stock"], SCOPES["ccs_ele"], ELECTRICITY],
            {2020: 1},
        ),
        scenario="warm",
        category="C8",
    ),
    "run_lists": [("exclude", "m", "excluded")],
    "element_demand": [
        make_demand_row(scenario, subdim)
        for scenario in ("s", "warm", "excluded", None)
        for subdim in ("ev", "total")
    ],
}
register_example(
    "transport_coverage_audit",
    [
        (TRANSPORT_VARIABLES[name], 1, 1, 1, 1)
        for name in ("road_passenger", "road_freight_electric")
    ]
    + [(TRANSPORT_VARIABLES["road_stock"], 1, 1, 0, 2)]
    + [
        (TRANSPORT_VARIABLES[name], 0, 0, 0, 2)
        for name in (
            "road_freight",
            "freight_electricity",
            "passenger_electricity",
            "rail",
            "road_service",
        )
    ],
    **COVERAGE_TABLES,
)
register_example(
    "transport_runs_without_road_passenger", [("m", "t")], **COVERAGE_TABLES
)
register_example(
    "demand_runs_without_transport",
    [("m", "warm"), ("m", "excluded"), ("m", None)],
    **COVERAGE_TABLES,
)
register_example("supply_demand_overlap", [("m", "s")], **COVERAGE_TABLES)
register_example("emissions_demand_coverage", [(3, 1, 1)], **COVERAGE_TABLES)
register_example(
    "emission_scope_coverage",
    [("total", 1, 1, 2), *((scope, 0, 0, 3) for scope in list(SCOPES)[1:])],
    **COVERAGE_TABLES,
)
register_example(
    "capacity_region_gaps",
    [
        (*RUN_REGION_KEY, True, 1, 1),
        ("m", "s", NORTH, False, 1, 0),
        ("m", "s", WEST, False, 1, 0),
    ],
    **COVERAGE_TABLES,
)
register_example(
    "road_freight_side_by_side",
    [
        ("C1", *RUN_REGION_KEY, "EJ/yr", 2020, 2, 9, None, None),
        ("C1", *RUN_REGION_KEY, "EJ/yr", 2030, 3, None, None, None),
    ],
    **COVERAGE_TABLES,
)

# Submission 3 arrives late, submission 2 is delivered twice, and submission 4 arrives in March.
SUBMISSION_TABLES = {
    "observations": make_series({2020: 10, 2030: 20, 2060: 1}),
    "run_categories": [("m", "s", "C2")],
    "submissions": [
        make_submission(1, 5, {2020: 12, 2030: 20}),
        *[make_submission(2, 30, {2020: 12, 2040: 7}, unit=None)] * 2,
        make_submission(3, 1, {2020: 10.5}),
        make_submission(4, 1500, {2040: 8}),
    ],
}
SERIES_KEY = ("r10", *RUN_REGION_KEY, ELECTRICITY)
register_example(
    "stream_clean_submissions",
    [
        (
            submission_id,
            timestamp_at_hour(hours),
            "r10",
            "C2",
            *RUN_REGION_KEY,
            ELECTRICITY,
            None if submission_id == 2 else "EJ/yr",
            year,
            value,
        )
        for submission_id, hours, year, value in [
            (1, 5, 2020, 12),
            (1, 5, 2030, 20),
            (2, 30, 2020, 12),
            (2, 30, 2040, 7),
        ]
        + [(3, 1, 2020, 10.5), (4, 1500, 2040, 8)]
    ],
    **SUBMISSION_TABLES,
)
register_example(
    "stream_latest_values",
    [
        (*SERIES_KEY, 2020, 12, None, 2, timestamp_at_hour(30), 3),
        (*SERIES_KEY, 2030, 20, "EJ/yr", 1, timestamp_at_hour(5), 1),
        (*SERIES_KEY, 2040, 8, "EJ/yr", 4, timestamp_at_hour(1500), 2),
    ],
    **SUBMISSION_TABLES,
)
register_example(
    "stream_supply_refresh",
    [(*RUN_REGION_KEY, ELECTRICITY, 2040, 8, 4)],
    **SUBMISSION_TABLES,
)
register_example(
    "stream_run_readiness", [(*RUN_REGION_KEY, 1, None)], **SUBMISSION_TABLES
)
register_example(
    "stream_revision_alerts",
    [(1, *SERIES_KEY, 2, 1, 2020, 2), (2, *SERIES_KEY, 1, 1, 2020, 2)],
    **SUBMISSION_TABLES,
)
register_example(
    "stream_daily_intake",
    [
        (timestamp_at_hour(0).date(), "m", 2, 3, 0),
        (timestamp_at_hour(30).date(), "m", 1, 2, 0),
        (timestamp_at_hour(1500).date(), "m", 1, 1, 0),
    ],
    **SUBMISSION_TABLES,
)
# In 2020 the family means are 40 Mt and 2 EJ, each over three runs. Only run "a" has supply in 2021; none does in 2022.
register_example(
    "infill_power_counterfactual",
    [
        ("m", "a", EAST, 2020, 20, 2, "none", None, 20.2),
        ("m", "a", EAST, 2021, 10, 5, "none", None, 50.5),
        ("m", "b", EAST, 2020, 40, 4, "none", None, 40.4),
        ("m", "emits", EAST, 2020, 60, 2, "supply", 3, 60.2),
        ("m", "emits", EAST, 2021, 30, 5, "supply", 1, 150.5),
        ("m", "supplies", EAST, 2020, 40, 0, "co2", 3, math.nan),
    ],
    observations=make_scenario_series(
        {
            "a": {2020: 20, 2021: 10},
            "b": {2020: 40},
            "emits": {2020: 60, 2022: 0},
            "orphan": {2020: 1},
        },
        variable=SCOPES["ele"],
    )
    + make_scenario_series(
        {"a": {2020: 2, 2021: 5}, "b": {2019: 1, 2020: 4}, "supplies": {2020: 0}}
    ),
    run_families=[
        ("m", scenario, "SSP1") for scenario in ("a", "a", "b", "emits", "supplies")
    ]
    + [("m", "orphan", None)],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since query planning dominates the runtime on tables this small."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), **EXAMPLES[job][1])
        for job in jobs
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(lambda name: JOBS[name](spark, data_dirs[name]).collect(), job)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


def sort_rows(rows: list[tuple]) -> list[tuple]:
    def to_sort_key(value: object) -> str:
        return f"{value + 0.0:.6f}" if isinstance(value, int | float) else str(value)

    return sorted(map(tuple, rows), key=lambda row: [*map(to_sort_key, row)])


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(results, job):
    expected = [
        tuple(
            (
                pytest.approx(value, abs=1e-9, nan_ok=True)
                if isinstance(value, int | float)
                else value
            )
            for value in row
        )
        for row in sort_rows(EXAMPLES[job][0])
    ]
    assert sort_rows(results[job].result()) == expected
