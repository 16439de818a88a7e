"""Tests for shuffles and sorts in job plans. Automatic broadcast joins are disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.plans import get_query_plan, get_shuffle_keys
from tests.tables import REGIONS, create_df, make_series
from yearloom.analysis.ensemble import compute_balanced_means
from yearloom.analysis.metals import metal_per_avoided_co2
from yearloom.interpolation.totals import compute_missing_totals
from yearloom.learning.downscaling import downscale_coarse_runs
from yearloom.learning.power_gaps import join_yearly_power
from yearloom.learning.upscaling import sum_member_regions, build_upscaling_targets
from yearloom.operators.percentiles import exact_percentiles
from yearloom.quality.spelling import standardized
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace
from yearloom.streaming.monitors import detect_revisions, pivot_stored_series
from yearloom.vocabulary import SCALES


@pytest.fixture
def work(spark, awkward_dir, output_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Workspace(session, awkward_dir, output_dir)


@pytest.mark.parametrize("room", [1000, 0])
def test_upsert_uses_broadcast_anti_join_when_replaced_keys_fit(
    work, monkeypatch, room
):
    monkeypatch.setattr("yearloom.operators.partitioning.LOOKUP_BYTES", room)
    dataset = work.dataset("rows")
    df = work.spark.range(6).selectExpr("string(id % 3) AS run", "id")
    dataset.write(df)
    upserted = dataset.upsert(df.filter("id = 1"), df.filter("id < 2").select("run"))
    assert bool(re.search("BroadcastHashJoin.*LeftAnti", get_query_plan(upserted))) == (
        room > 0
    )
    assert sorted(row.id for row in upserted.collect()) == [1, 2, 5]
    assert dataset.compact().count() == 3 and "replaced_bytes" not in dataset.marker()


def test_member_region_sums_avoid_shuffling_individual_points(work):
    east, north, _ = REGIONS
    rows = make_series({2020: 1, 2021: 5, 2030: 2}, region=east) + make_series(
        {2020: 1, 2021: 4}, region=east, unit="PJ/yr"
    )
    rows += make_series(
        {2020: 3, 2021: 3, 2030: 3}, region=north, unit=None
    ) + make_series({2030: 9}, scale="r5", region="A")
    membership = work.spark.createDataFrame(
        [("r5", "A", east), ("r5", "A", north)], ["scale", "region", "member"]
    )
    sums = sum_member_regions(
        create_df(work.spark, "observations", rows),
        stage(build_upscaling_targets(membership, REGIONS)),
    )
    shuffle_keys = get_shuffle_keys(get_query_plan(sums))
    assert (
        len(shuffle_keys) == 2
        and shuffle_keys[0] == ["model", "scenario", "variable"]
        and "year" not in shuffle_keys[1]
    )
    assert sorted(
        sums.select("year", "unit", "other_unit", "value", "members").collect()
    ) == [
        (2020, "PJ/yr", "PJ/yr", 4, 2),
        (2021, "EJ/yr", "EJ/yr", 8, 2),
    ]


def test_downscaling_uses_codegen_and_does_not_shuffle_totals_by_peer_group(work):
    plan = get_query_plan(downscale_coarse_runs(work.spark, work.data_dir))
    assert all(
        keys == ["model", "scenario"]
        for keys in get_shuffle_keys(plan)
        if "ssp" not in keys
    )
    assert (
        not any("variable" in keys for keys in get_shuffle_keys(plan))
        and "map_from_arrays" not in plan
    )


def test_demand_is_joined_to_savings_before_expanding_to_years(work):
    shuffle_keys = get_shuffle_keys(
        get_query_plan(metal_per_avoided_co2(work.spark, work.data_dir))
    )
    assert shuffle_keys and not any("year" in keys for keys in shuffle_keys)


def test_partitioned_write_uses_concurrent_writers_and_restores_session_config(
    work, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def recording_parquet(writer, *args, **kwargs):
        writer_limits.append(int(work.spark.conf.get(config_key)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_parquet)
    work.spark.conf.unset(config_key)
    observations = work.table("observations")
    assert (
        work.dataset("observations").write(observations, "scale").count()
        == observations.count()
    )
    assert (
        writer_limits[0] >= len(SCALES)
        and work.spark.conf.get(config_key, None) is None
    )


def test_yearly_power_partitions_are_not_coalesced(work):
    points = work.table("observations").drop("scale", "category")
    yearly_power = join_yearly_power(
        points.withColumnRenamed("variable", "scope"),
        points,
        work.table("run_families"),
    )
    assert re.search(
        r"Exchange hashpartitioning\(model#\d+, scenario#\d+, region#.*REPARTITION_BY_NUM",
        get_query_plan(yearly_power),
    )


def test_stored_series_missing_from_batch_are_filtered_before_shuffle(work):
    stored_series = stage(pivot_stored_series(work.table("observations")))
    plan = get_query_plan(
        detect_revisions(work.table("submissions"), stored_series, 0.1)
    )
    plan_above_scan = plan[: re.search("FileScan.*stored#", plan).start()]
    assert plan_above_scan.rfind("BroadcastHashJoin") > plan_above_scan.rindex(
        "Exchange"
    )


def test_percentiles_do_not_reshuffle_values_by_bin(work):
    values = work.spark.range(0, 1001, 1, 4).selectExpr(
        "id % 2 AS name", "double(id) AS value"
    )
    medians = exact_percentiles(values, ["name"], {"median": 0.5})
    join_keys = re.findall(r"Join (\[.*?\])", get_query_plan(medians))
    assert join_keys and not any("bin#" in keys for keys in join_keys)
    assert sorted(medians.collect()) == [(0, 501, 500), (1, 500, 500)]


def test_missing_totals_do_not_shuffle_a_copy_per_ancestor(work):
    rows = make_series({2020: 1, 2030: 2}, variable="A|B|C") + make_series(
        {2020: 7}, variable="A|B"
    )
    totals = compute_missing_totals(
        create_df(
            work.spark, "observations", rows + make_series({2030: 4}, variable="A")
        )
    )
    assert len(get_shuffle_keys(get_query_plan(totals))) == 2
    assert sorted(totals.select("variable", "year", "value").collect()) == [
        ("A", 2020, 7),
        ("A|B", 2030, 2),
    ]


def test_standardizing_names_does_not_shuffle(work):
    assert (
        get_shuffle_keys(get_query_plan(standardized(work.table("observations")))) == []
    )


def test_balanced_means_do_not_shuffle_by_model_and_year(work):
    shuffle_keys = get_shuffle_keys(
        get_query_plan(
            compute_balanced_means(*work.tables("observations", "run_categories"))
        )
    )
    assert shuffle_keys and not any(
        {"model", "year"} <= set(keys) for keys in shuffle_keys
    )
