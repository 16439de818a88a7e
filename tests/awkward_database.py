"""A small synthetic database covering the edge cases that the table schemas allow.

Names require quoting and sort differently by code point and by UTF-16 code unit. Years are irregular. Duplicate
keys have conflicting values, units and categories. Lists contain nulls, corrections form cycles, and CSV lines
are deliberately malformed in many ways.
"""

import random

from tests.tables import REGIONS, make_series, make_submission
from yearloom import vocabulary as names
from yearloom.sources.schemas import SUBMISSION_YEAR_COLUMNS

MODELS = ['Mo"del, 1', " #lead\\ ", "Ａé", "\U0001d400é"]
SCENARIOS = ["base", "Base", "base ", "", 'a ""b"" \\"', "x" * 300]
RUNS = [(model, scenario) for model in MODELS for scenario in SCENARIOS]
CATEGORIES = ["C1", "C2", "C3", "C4", "C1", "C3", "C7", "c1", "unrated", None]
SCALE_REGION_PAIRS = [
    *[("r10", region) for region in (*REGIONS, "R10ROWO")],
    ("r5", "R5A"),
    ("r6", "World"),
    ("world", "World"),
    ("world", "world"),
]
COMMON_VARIABLES = [
    names.GDP,
    names.POPULATION,
    names.FINAL_ENERGY,
    *names.SUPPLY_VARIABLES.values(),
    *names.CAPACITY_VARIABLES.values(),
    *names.SCOPES.values(),
    *names.TRANSPORT_VARIABLES.values(),
]
RARE_VARIABLES = [
    "Price|Carbon",
    "population",
    " Population ",
    "Population ",
    "Ä|x",
    "ä|X",
    "Capacity",
    "Capacity|",
    "Capacity||Deep|er|and|deeper",
    "Capacity|Electricity",
    "Capacityless|Wind",
    "Secondary Energy|Electricity ",
    "|",
    "",
]
UNITS = [None, "", "PJ/yr", "EJ/a", " odd, unit"]
HEADER = "Model,Scenario,Region,Variable,Unit"


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    categories = {run: rng.choice(CATEGORIES) for run in RUNS}
    observations = _generate_observations(rng, categories)
    return {
        "observations": observations + _generate_complete_supply(rng),
        "submissions": _generate_submissions(rng, observations),
        "upload_lines": _generate_upload_lines(rng),
        "run_categories": [
            (*run, category if rng.random() < 0.7 else rng.choice(CATEGORIES))
            for run, category in [*categories.items(), (("m", "s"), "C2")][2:]
        ],
        "run_families": _generate_run_families(rng),
        "run_lists": _generate_run_lists(rng),
        "run_corrections": [
            (model, target, rng.choice([*SCENARIOS, "absent"]))
            for model in MODELS
            for target in rng.sample(SCENARIOS, 4)
        ],
        "region_ratios": [
            (REGIONS[0], 2100, 0.8),
            (REGIONS[1], 2050, 0.0),
            ("R10NONE", 2100, 0.5),
        ],
        "vehicle_stock": _generate_vehicle_stock(rng),
        "element_demand": _generate_element_demand(rng),
    }


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8 + 1)
    rng.shuffle(rows)
    return rows


def _generate_points(rng: random.Random, years: list[int]) -> dict[int, float]:
    magnitude = 10 ** rng.uniform(-2, 3)
    sample_value = rng.choices(
        [
            lambda: rng.uniform(0.5, 1.5),
            lambda: rng.uniform(-1, 1),
            lambda: rng.choice([0, 0, rng.random()]),
            lambda: 1,
            lambda: 0,
        ],
        weights=[12, 2, 3, 1, 1],
    )[0]
    return {year: float(f"{magnitude * sample_value():.6g}") for year in years}


def _generate_years(rng: random.Random) -> list[int]:
    if rng.random() < 0.7:
        return sorted({*names.PATHWAY_YEARS, *rng.sample(range(1990, 2101, 5), 3)})
    return rng.sample(
        range(1990, 2101, rng.choice([1, 5])), rng.choice([1, 2, 3, 4, 5, 20])
    )


def _generate_observations(rng: random.Random, categories: dict) -> list[dict]:
    shared_series = [
        _generate_points(rng, list(names.PATHWAY_YEARS)) for _ in range(14)
    ]
    rows = []
    for (model, scenario), category in categories.items():
        variables = [*rng.sample(COMMON_VARIABLES, 25), *rng.sample(RARE_VARIABLES, 4)]
        for scale, region in [
            pair for pair in SCALE_REGION_PAIRS if rng.random() < 0.85
        ]:
            for variable in variables:
                is_assumption = scale == "world" and variable in (
                    names.GDP,
                    names.POPULATION,
                    names.CO2,
                )
                points = (
                    rng.choice(shared_series)
                    if is_assumption
                    else _generate_points(rng, _generate_years(rng))
                )
                if variable == names.ELECTRICITY:
                    points = {year: value * 1e4 for year, value in points.items()}
                default_unit = (
                    names.CO2_UNIT if variable in names.SCOPES.values() else "EJ/yr"
                )
                unit = default_unit if rng.random() < 0.9 else rng.choice(UNITS)
                key = {
                    "scale": scale,
                    "model": model,
                    "scenario": scenario,
                    "region": region,
                    "variable": variable,
                }
                rows += make_series(points, category=category, unit=unit, **key)
    for row in rng.sample(rows, len(rows) // 50):
        for _ in range(rng.randint(1, 4)):
            value = row["value"] * rng.choice([1, 1, 0.5, 1.5, -1])
            rows.append(
                {
                    **row,
                    "value": value,
                    "unit": rng.choice(UNITS),
                    "category": rng.choice(CATEGORIES),
                }
            )
    return _add_duplicates(rng, rows)


def _generate_complete_supply(rng: random.Random) -> list[dict]:
    """Generate a run with solar, wind and total supply in every region, with no wind in 2040 and no other supply in 2050."""
    base_values = {
        "solar": {2020: 1e-6, 2033: 2, 2040: 1, 2050: 9},
        "wind": {2020: 3, 2033: 2, 2040: 0, 2050: 9},
        "ele": {2020: 9, 2033: 900, 2040: 9, 2050: 1},
    }
    rows = []
    for scale, region in SCALE_REGION_PAIRS:
        for name, points in base_values.items():
            jittered = {
                year: value * rng.uniform(0.8, 1.2) for year, value in points.items()
            }
            rows += make_series(
                jittered,
                scale=scale,
                scenario="complete",
                region=region,
                variable=names.SUPPLY_VARIABLES[name],
            )
    return _add_duplicates(rng, rows)


def _generate_submissions(rng: random.Random, observations: list[dict]) -> list[dict]:
    years = list(SUBMISSION_YEAR_COLUMNS.values())
    key_columns = ("scale", "model", "scenario", "region", "variable")
    existing_rows = rng.sample(
        [row for row in observations if row["year"] in years], 120
    )
    new_rows = [
        row
        for region in REGIONS
        for variable in (*names.SUPPLY_VARIABLES.values(), names.SCOPES["ele"])
        for row in make_series({2020: 1.0}, region=region, variable=variable)
    ]
    rows = []
    for submission_id, row in enumerate(
        rng.choices(existing_rows + new_rows, k=450), start=-5
    ):
        points = _generate_points(rng, rng.sample(years, rng.choice([0, 1, 2, 3, 12])))
        if rng.random() < 0.5:
            points[row["year"]] = row["value"] * rng.choice([1, 1, 1.05, 2])
        key = {column: row[column] for column in key_columns}
        hour = rng.choice([0, 0, 0.5, 23.9999, 24, 700, 700.25])
        rows.append(
            make_submission(submission_id, hour, points, unit=rng.choice(UNITS), **key)
        )
    return _add_duplicates(rng, rows)


def _generate_upload_lines(rng: random.Random) -> list[tuple]:
    headers = [
        f"{HEADER},2020,2030",
        f"{HEADER},2100,0999",
        '"Model",Scenario,Region,Variable,Unit,"2020",1800',
        f"{HEADER},2020,2020",
        f'{HEADER},2020,"2020"',
        f"{HEADER},2020,20300",
        f"{HEADER},2020,٢٠٣٠",
        f"{HEADER},2020,2030 ",
        f"{HEADER},2020,",
        f'{HEADER},2020,"2030',
        f"{HEADER.lower()},2020,2030",
        HEADER,
        "Model",
        "",
        None,
    ]
    cells = [
        "",
        '""',
        "12",
        "-.5",
        "+5.",
        '"1.250E+01"',
        "1e-999",
        "-0",
        "n/a",
        "NaN",
        "inf",
        "7d",
        "0x1p3",
    ]
    cells += [
        "1e999",
        "12.5 ",
        " 1",
        ".",
        "1e",
        "--1",
        '"1,5"',
        "١",
        "1_000",
        "1\u0085",
    ]
    prefixes = [
        "m,s,r,v,u",
        "m,s,r,v,",
        '"m","s",r,"v, ""w""",""',
        "m, ,r,v,u",
        ",s,r,v,u",
        'm,s,r,"",u',
        '"""",s,r,v,u',
    ]
    prefixes += [
        'm"x,s,r,v,u',
        '"m"x,s,r,v,u',
        '"m,s,r,v,u',
        ' "m",s,r,v,u',
        "m,s,r,v",
        "m,s,r,v,u,1",
        "m\\,s,r,v,u",
    ]
    prefixes.append('"' + 'long "" ' * 5000 + '",s,r,v,u')
    lines = [f"{prefix},1,2" for prefix in prefixes] + [
        f"m,s,r,v,u,3,{cell}" for cell in cells
    ]
    lines += [
        "",
        None,
        " ",
        ",,,,,,",
        "m,s,r,v,u,,",
        ",s,r,v,u,x,1",
        "m,s,r,v,u,1,2",
        headers[0],
    ]
    rows = []
    for upload_id, header in enumerate(headers):
        scale = rng.choice(names.SCALES)
        rows += [
            (upload_id, line_no, scale, line)
            for line_no, line in enumerate([header, *lines, header], start=1)
        ]
    return _add_duplicates(
        rng, [*rows, (99, 2, "r10", headers[0]), (99, 3, "r10", lines[0])]
    )


def _generate_run_families(rng: random.Random) -> list[tuple]:
    rows = _add_duplicates(
        rng, [(*run, rng.choice(["SSP1", "SSP2", "SSP2", None])) for run in RUNS[1:]]
    )
    return [
        *rows,
        ("unseen", "base", "SSP2"),
        ("unseen", "", "SSP1"),
        ("unseen", "alone", "SSP5"),
    ]


def _generate_run_lists(rng: random.Random) -> list[tuple]:
    rows = [
        (name, *run)
        for name in ("exclude", "fill", "wind", "Wind")
        for run in rng.sample(RUNS, 3)
    ]
    rows += [
        (name, *entry)
        for name in ("exclude", "fill", "wind")
        for entry in [(None, "base"), (MODELS[1], None)]
    ]
    rows += [
        ("fill", "unseen", scenario)
        for scenario in ("base", "", "alone", "without family")
    ]
    return _add_duplicates(rng, [*rows, ("fill", *rows[0][1:])])


def _generate_vehicle_stock(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *run,
            region,
            year,
            rng.choices([rng.uniform(1e5, 1e8), 0.0, None], [100, 1, 5])[0],
            "vehicle",
        )
        for run in rng.sample(RUNS, 16)
        for region in REGIONS[:2]
        for year in range(2010, rng.choice([2051, 2101]))
    ]
    return _add_duplicates(rng, rows)


def _generate_element_demand(rng: random.Random) -> list[tuple]:
    runs = [*rng.sample(RUNS, 18), ("historical", "base"), ("unseen", "base")]
    rows = [
        (
            rng.choice(["demand", "demand", "stock"]),
            rng.choice(["ev", "pv", "wind"] * 12 + ["total"]),
            *rng.choice(runs),
            rng.choice(REGIONS[:2]),
            "copper",
            rng.choice([2030, 2050]),
            rng.choice([0.1, 0.2, 0.3, -1.0, 0.1234567]),
        )
        for _ in range(700)
    ]
    return _add_duplicates(
        rng,
        [tuple(None if rng.random() < 0.03 else cell for cell in row) for row in rows],
    )
