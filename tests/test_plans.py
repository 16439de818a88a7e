"""Test the physical plan properties that the jobs depend on to scale.

Automatic broadcast joins are disabled and size thresholds lowered so that the plans match those for large tables.
"""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sin
from yearloom.interpolation.yearly import interpolate_common_axis
from yearloom.operators.percentiles import exact_percentiles
from yearloom.operators.runs import flag_members, filter_to_runs, without_excluded
from yearloom.operators.sieve import bloom_filter_rows
from yearloom.products.emissions import (
    select_scope_inputs,
    yearly_emissions,
    interpolate_scopes,
)
from yearloom.products.supply import select_supply_inputs, yearly_supply
from yearloom.quality.duplicates import find_duplicate_keys
from yearloom.quality.sums import compare_child_sums
from yearloom.sources.tables import Workspace
from yearloom.streaming.monitors import detect_revisions, pivot_stored_series
from yearloom.vocabulary import RUN_KEY, SERIES_KEY


@pytest.fixture(scope="module")
def work(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Workspace(session, awkward_dir)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def supply(work):
    return yearly_supply(
        select_supply_inputs(work.table("observations")), work.table("run_corrections")
    )


def emissions(work):
    observations_df, vehicle_stock_df = work.tables("observations", "vehicle_stock")
    return yearly_emissions(
        interpolate_scopes(select_scope_inputs(observations_df)),
        observations_df,
        vehicle_stock_df,
    )


def common_axis(work):
    return interpolate_common_axis(work.spark, work.data_dir)


def hierarchy(work):
    return compare_child_sums(work.table("observations"))


def duplicates(work):
    return find_duplicate_keys(work.table("observations"))


def test_scan_uses_predicate_pushdown_and_column_pruning(work, plan):
    scans = [
        line
        for line in plan(supply(work)).splitlines()
        if "FileScan" in line and "observations" in line
    ]
    assert scans
    for scan in scans:
        assert all(
            predicate in scan
            for predicate in ("EqualTo(scale,r10)", "In(category", "In(variable")
        )
        assert "unit:string" not in scan


@pytest.mark.parametrize(
    ("job", "curves"), [(supply, 2), (emissions, 1), (common_axis, 1)]
)
def test_curves_are_fitted_once_in_jvm_and_yearly_rows_are_not_shuffled(
    work, plan, job, curves
):
    plan_text = plan(job(work))
    assert plan_text.count("zip_with(") == curves
    assert "Exchange" not in plan_text[: plan_text.index("Generate explode(sequence(")]
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|Broadcast|SinglePartition", plan_text
    )


@pytest.mark.parametrize("job", [supply, emissions, common_axis, hierarchy, duplicates])
def test_observations_are_aggregated_before_first_shuffle(work, plan, job):
    ancestors = []
    for line in plan(job(work)).splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [(level, name) for level, name in ancestors if level < depth]
        if operator.startswith("FileScan") and "observations" in operator:
            assert (
                "Aggregate"
                in [
                    name
                    for _, name in ancestors
                    if re.search("Aggregate|Exchange", name)
                ][-1]
            )
        ancestors.append((depth, re.split(r"[ (]", operator)[0]))


@pytest.mark.parametrize(
    "look_up",
    [
        without_excluded,
        lambda df, run_lists_df: filter_to_runs(
            df, run_lists_df.select(RUN_KEY).distinct()
        ),
        lambda df, run_lists_df: flag_members(df, run_lists_df, ["model"], "listed"),
    ],
    ids=["drop", "keep", "flag"],
)
def test_lookups_use_skew_join_for_hot_run(work, plan, look_up):
    df = work.spark.range(0, 60_000, 1, 8).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 997)) AS model", "hash(id) AS v"
    )
    run_lists_df = work.spark.range(99).selectExpr(
        "'exclude' AS list_name", "string(id) AS model", "model AS scenario"
    )
    result_df = look_up(df.selectExpr("*", "reverse(model) AS scenario"), run_lists_df)
    result_df.collect()
    assert "skew=true" in plan(result_df)


def test_bloom_filter_drops_unique_keys_before_recount_shuffle(work, plan):
    plan_text = plan(duplicates(work))
    above_scan = plan_text[: re.search("FileScan.*observations", plan_text).start()]
    assert above_scan.rindex("BroadcastHashJoin") > above_scan.rindex("Exchange")
    df = work.spark.range(200_000)
    keys_df = work.spark.range(0, 200_000, 10)
    match_counts = dict(
        bloom_filter_rows(df, keys_df, ["id"])
        .groupBy(expr("id % 10 = 0"))
        .count()
        .collect()
    )
    assert match_counts[True] == 20_000 and match_counts.get(False, 0) < 20


def test_percentiles_use_skew_join_for_hot_group(work, plan):
    df = work.spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS name", "sin(id) AS value"
    )
    result_df = exact_percentiles(df, ["name"], {"median": 0.5})
    result_df.collect()
    assert "skew=true" in plan(result_df)


def test_revision_alerts_use_skew_join_for_hot_series(work, plan):
    observations_df, submissions_df = work.tables("observations", "submissions")
    key = observations_df.filter("year = 2020").select(SERIES_KEY).first().asDict()
    batch_df = work.spark.range(0, 60_000, 1, 8).select(
        col("id").alias("submission_id"),
        sin("id").alias("y2020"),
        *(lit(v).alias(k) for k, v in key.items()),
    )
    batch_df = batch_df.withColumn(
        "scenario",
        expr("IF(submission_id % 3 = 0, scenario, string(submission_id % 97))"),
    )
    result_df = detect_revisions(
        batch_df.unionByName(submissions_df, allowMissingColumns=True),
        pivot_stored_series(observations_df),
        0.1,
    )
    result_df.collect()
    assert "skew=true" in plan(result_df)
