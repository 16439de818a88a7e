"""Tests for approximate and iterative algorithms, compared with exact results computed in pandas."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.tables import load
from yearloom.analysis.ensemble import approx_ensemble_quantiles
from yearloom.coverage.inventory import approx_coverage_counts, approx_variable_overlap
from yearloom.interpolation.totals import balance_supply_to_world
from yearloom.vocabulary import PRODUCT_CATEGORIES, RUN_KEY, SUPPLY_VARIABLES


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    keys = ["scale", "region", "variable", "year"]
    groups = load(data_dir, "observations").groupby(keys)["value"].agg(sorted).to_dict()
    for row in approx_ensemble_quantiles(spark, data_dir).collect():
        values = groups.pop(row[:4])
        assert row.row_count == len(values) and row.p05 <= row.p50 <= row.p95
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            min_rank = int((quantile - 0.01) * len(values))
            max_rank = int(np.ceil((quantile + 0.01) * len(values)))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
    assert not groups


def test_coverage_estimates_are_close_within_and_across_scales(spark, data_dir):
    df = load(data_dir, "observations")
    df = df.assign(
        run=df.groupby(RUN_KEY).ngroup(),
        series=df.groupby(["scale", *RUN_KEY, "region"]).ngroup(),
    )
    exact = (
        pd.concat([df, df.assign(scale="all")])
        .groupby(["variable", "scale"])
        .agg(
            row_count=("run", "size"),
            runs=("run", "nunique"),
            series=("series", "nunique"),
        )
    )
    estimates = approx_coverage_counts(spark, data_dir).toPandas().fillna("all")
    estimates = estimates.set_index(["variable", "scale"]).sort_index()
    assert estimates["row_count"].equals(exact["row_count"])
    np.testing.assert_allclose(estimates, exact, rtol=0.03)


def test_variable_overlap_matches_exact_jaccard_pairs_meeting_threshold(
    spark, data_dir
):
    df = load(data_dir, "observations").query("scale == 'r10'")
    df = df[df["category"].isin(PRODUCT_CATEGORIES)]
    runs = {
        variable: set(zip(group["model"], group["scenario"]))
        for variable, group in df.groupby("variable")
    }
    exact_jaccard = {
        (a, b): len(runs[a] & runs[b]) / len(runs[a] | runs[b])
        for a, b in combinations(sorted(runs), 2)
    }
    actual = approx_variable_overlap(spark, data_dir).collect()
    assert sorted(actual) == [
        (*pair, overlap) for pair, overlap in exact_jaccard.items() if overlap >= 0.5
    ]


def test_balanced_supply_matches_world_totals_and_preserves_regional_proportions(
    spark, data_dir
):
    regions = sorted(load(data_dir, "region_list")["region"])
    group_cols = [*RUN_KEY, "year"]
    technologies = ["other", "solar", "wind"]
    wide = load(data_dir, "observations").pivot_table(
        "value", [*group_cols, "scale", "region"], "variable", "max"
    )
    wide = wide.rename(
        columns={SUPPLY_VARIABLES[name]: name for name in SUPPLY_VARIABLES}
    ).eval("other = ele - solar - wind")
    wide = wide[(wide[technologies] > 1e-9).all(axis=1)]
    region_index = [("r10", region) for region in regions] + [("world", "World")]
    groups = {
        key: group.droplevel(group_cols).reindex(region_index)
        for key, group in wide.groupby(group_cols)
    }
    groups = {key: group for key, group in groups.items() if group["ele"].notna().all()}

    result = balance_supply_to_world(spark, data_dir).toPandas().groupby(group_cols)
    assert groups and set(result.groups) == set(groups)
    for key, group in result:
        original, balanced = (
            group.pivot(index="region", columns="technology", values=name).to_numpy()
            for name in ("value", "balanced")
        )
        inputs = groups[key][technologies].to_numpy()
        totals = groups[key]["ele"].to_numpy()
        np.testing.assert_allclose(original, inputs[:-1], rtol=1e-12)
        np.testing.assert_allclose(balanced.sum(axis=0), inputs[-1], rtol=1e-10)
        np.testing.assert_allclose(
            balanced.sum(axis=1),
            totals[:-1] * totals[-1] / totals[:-1].sum(),
            rtol=1e-10,
        )
        assert np.linalg.matrix_rank(balanced / original, rtol=1e-10) == 1
