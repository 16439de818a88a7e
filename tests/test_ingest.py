"""Tests for the output files and input validation of the load, merge and export jobs."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.comparison import assert_same_rows
from tests.tables import (
    collect_by_year,
    create_df,
    load,
    make_series,
    write_table,
    write_tables,
)
from yearloom.errors import DataError, SchemaError
from yearloom.ingest.export import export_wide_csv, stratified_run_sample
from yearloom.ingest.load import (
    clean_observations,
    find_scale_files,
    load_wide_files,
    read_scales,
)
from yearloom.ingest.ratings import recategorize_observations
from yearloom.quality.duplicates import duplicate_key_report
from yearloom.sources.datasets import Dataset, VersionedDirectory
from yearloom.sources.tables import read_table
from yearloom.vocabulary import OBSERVATION_KEY

HEADER = "Model,Scenario,Region,Variable,Unit"


@pytest.fixture
def raw_dir(tmp_path):
    (tmp_path / "run_categories.csv").write_text("category,model,scenario\nC2,m,s\n")
    return tmp_path


def test_reloading_a_scale_overwrites_only_that_partition(spark, raw_dir, output_dir):
    (raw_dir / "r10.csv").write_text(
        f'{HEADER},2020,2017\nm,s,r,v,,1.5,\nm,x,r,v,u,"",-2e1\n'
    )
    (raw_dir / "world.csv").write_text(f"{HEADER},2100\nm,s,World,v,u,0\n")
    world_row = ("world", "C2", "m", "s", "World", "v", "u", 2100, 0)
    assert set(
        load_wide_files(spark, str(raw_dir), output_dir, ["r10", "world"]).collect()
    ) == {
        ("r10", "C2", "m", "s", "r", "v", None, 2020, 1.5),
        ("r10", None, "m", "x", "r", "v", "u", 2017, -20),
        world_row,
    }
    (raw_dir / "r10.csv").write_text(f"{HEADER},2030\nm,s,r,v,u,3\n")
    load_wide_files(spark, str(raw_dir), output_dir, ["r10"])
    stored = read_table(spark, output_dir, "observations")
    assert sorted(stored.collect()) == [
        ("r10", "C2", "m", "s", "r", "v", "u", 2030, 3),
        world_row,
    ]
    with pytest.raises(FileNotFoundError, match="r5, r6"):
        load_wide_files(spark, str(raw_dir), output_dir)


def test_loads_both_file_and_directory_for_same_scale(spark, raw_dir):
    (raw_dir / "r10.csv").write_text(f"{HEADER},2020\nm,s,r,v,u,1\n")
    (raw_dir / "r10").mkdir()
    (raw_dir / "r10" / "later.csv").write_text(f"{HEADER},2030,2040\nm,s,r,v,u,2,3\n")
    assert collect_by_year(load_wide_files(spark, str(raw_dir), scales=["r10"])) == {
        2020: 1,
        2030: 2,
        2040: 3,
    }


# These files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{HEADER},2020,later\nm,s,r,v,u,1,2\n", "not a year: later"),
        (f"{HEADER},2020,2020\nm,s,r,v,u,1,2\n", "repeated or not a year"),
        ("Model,Scenario,2020\nm,s,1\n", "the header must be"),
        (f"{HEADER},2020\nm,s,r,v,u,7d\n", "not a number: '7d' in m, s, r, v, 2020"),
        (f"{HEADER},2020\nm,s,r,v,u,NaN\n", "not a number: 'NaN'"),
        (f"{HEADER},2020\nm,s,r,v,u,1,2\n", "FAILED_READ_FILE|MALFORMED"),
    ],
)
def test_load_fails_on_malformed_file(spark, raw_dir, output_dir, text, complaint):
    (raw_dir / "r5.csv").write_text(text)
    with pytest.raises((SchemaError, PySparkException, Py4JJavaError), match=complaint):
        load_wide_files(spark, str(raw_dir), output_dir, ["r5"])
    assert not Dataset(spark, f"{output_dir}/observations").exists()


def test_export_round_trips_and_replaces_previous_version(
    spark, awkward_dir, tmp_path, output_dir
):
    export_wide_csv(
        spark, write_tables(tmp_path, observations=make_series({2020: 1})), output_dir
    )
    export_wide_csv(spark, awkward_dir, output_dir)
    files = find_scale_files(
        VersionedDirectory(spark, f"{output_dir}/wide_csv").current()
    )
    header = (
        next(Path(str(dict(files)["r10"])).glob("*.csv")).read_text().partition("\n")[0]
    )
    years = sorted(
        set(load(awkward_dir, "observations").query("scale == 'r10'")["year"])
    )
    assert header == ",".join([HEADER, *map(str, years)])

    loaded = read_scales(files, create_df(spark, "run_categories", []))
    stored = read_table(spark, awkward_dir, "observations")
    expected = (
        stored.groupBy(*OBSERVATION_KEY, "unit")
        .max("value")
        .toDF(*OBSERVATION_KEY, "unit", "value")
    )
    assert_same_rows(
        loaded.select(expected.columns).toArrow(), expected.toArrow(), {"value": (0, 0)}
    )


@pytest.mark.parametrize("job", [clean_observations])
def test_stored_files_are_sorted_by_variable(spark, awkward_dir, job):
    for file in job(spark, awkward_dir).inputFiles():
        variables = (
            pq.ParquetFile(file.removeprefix("file://")).read()["variable"].to_pylist()
        )
        assert variables == sorted(variables)


def test_recategorize_changes_only_category_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    assert recategorize_observations(spark, awkward_dir, output_dir).count()
    before, after = (
        read_table(spark, directory, "observations").drop("category")
        for directory in (awkward_dir, output_dir)
    )
    assert_same_rows(after.toArrow(), before.toArrow())
    assert recategorize_observations(spark, awkward_dir, output_dir).isEmpty()


def test_recategorize_fails_when_run_has_multiple_categories(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        observations=make_series({2020: 1}),
        run_categories=[("m", "s", "C1"), ("m", "s", "C2")],
    )
    with pytest.raises(DataError, match="1 rows into 2"):
        recategorize_observations(spark, data_dir, output_dir)
    assert not Dataset(spark, f"{output_dir}/observations").exists()


def test_strict_duplicate_key_report_fails_on_exact_duplicate(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=make_series({2020: 1, 2030: 1}))
    assert duplicate_key_report(spark, data_dir, strict=True).isEmpty()
    write_table(data_dir, "observations", make_series({2020: 1}) * 2)
    with pytest.raises(DataError):
        duplicate_key_report(spark, data_dir, strict=True)


def test_stratified_sample_keeps_ten_percent_of_runs_per_category_with_all_rows(
    spark, sample_dir, output_dir
):
    run_key = ["model", "scenario"]
    row_counts = load(sample_dir, "observations").groupby(run_key).size()
    strata = (
        row_counts.reset_index()
        .merge(load(sample_dir, "run_categories"), how="left")
        .fillna("none")["category"]
    )
    sample = (
        stratified_run_sample(spark, sample_dir, output_dir)
        .toPandas()
        .fillna("none")
        .set_index(run_key)
        .sort_index()
    )

    sizes = strata.value_counts().to_dict()
    assert sample["category"].value_counts().to_dict() == {
        name: math.ceil(size / 10) for name, size in sizes.items()
    }
    assert sample.groupby("category")["weight"].sum().to_dict() == pytest.approx(sizes)
    assert list(sample["stratum_runs"]) == [sizes[name] for name in sample["category"]]
    written_counts = (
        Dataset(spark, f"{output_dir}/sampled_observations")
        .read()
        .toPandas()
        .groupby(run_key)
        .size()
    )
    assert (
        written_counts.to_dict()
        == sample["row_count"].to_dict()
        == row_counts[sample.index].to_dict()
    )
