"""Test input tables, CSV files, scratch directories and published datasets."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from tests.tables import create_df
from yearloom.errors import DataError, SchemaError
from yearloom.operators.selection import MAX_REGIONS, collect_region_names
from yearloom.sources.csv_files import publish_csv, read_csv
from yearloom.sources.datasets import Dataset
from yearloom.sources.demand import read_demand
from yearloom.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from yearloom.sources.scratch import (
    IterationCheckpointer,
    scratch_scope,
    get_checkpoint_dir,
    stage,
    staged,
)
from yearloom.sources.tables import read_table


@pytest.fixture
def dataset(spark, output_dir):
    return Dataset(spark, output_dir)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "name string, value int")


def test_conform_to_schema_reorders_and_casts_columns_and_reports_all_errors(spark):
    schema = TABLE_SCHEMAS["region_ratios"]
    raw_df = spark.createDataFrame(
        [(1, 2100, "r", "x")], "ratio int, year bigint, region string, remark string"
    )
    assert conform_to_schema(raw_df, schema, "ratios").schema == schema
    with pytest.raises(
        SchemaError,
        match="ratios: region is missing .*; year is string but should be int",
    ):
        conform_to_schema(
            raw_df.drop("region").withColumn("year", lit("2100")), schema, "ratios"
        )


def test_read_table_accepts_csv_with_extra_columns(spark, tmp_path):
    (tmp_path / "region_ratios.csv").write_text(
        'ratio,remark,region,year\r\n0.5,"a, b",R10X ,2100\r\n', "utf-8-sig"
    )
    assert read_table(spark, str(tmp_path), "region_ratios").collect() == [
        ("R10X ", 2100, 0.5)
    ]
    (tmp_path / "run_families.csv").write_text("model,scenario\nm,s\n")
    with pytest.raises(SchemaError, match="lacks ssp"):
        read_table(spark, str(tmp_path), "run_families")
    with pytest.raises(FileNotFoundError, match="no table run_lists"):
        read_table(spark, str(tmp_path), "run_lists")


def test_csv_round_trip_preserves_strings_and_numbers(spark, output_dir):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "#x",
        " é\U0001d400 ",
        "null",
        "\\N",
        "a\tb",
        "text",
        '"a",b',
    ]
    numbers = [None, 0.1 + 0.2, -1.7976931348623157e308, 5e-324]
    rows = [(text, number, text) for text in texts for number in numbers]
    source_df = spark.createDataFrame(rows, "text string, number double, last string")
    result_df = read_csv(spark, publish_csv(source_df, output_dir), source_df.schema)
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(rows, key=repr)


def test_collect_region_names_rejects_too_many_regions(spark):
    with pytest.raises(DataError, match="region list"):
        collect_region_names(
            spark.range(MAX_REGIONS + 1).selectExpr("string(id) AS region")
        )


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in stage(spark.range(3)).inputFiles()
    )
    with staged(spark, spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpointer_deletes_previous_iteration_after_writing_next(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.stage(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert checkpointer.stage(first_df.filter("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_write_replaces_dataset_without_deleting_files(spark, dataset):
    with pytest.raises(FileNotFoundError):
        dataset.read()
    first_df = dataset.write(pairs(spark, ("a", 1)))
    assert dataset.write(pairs(spark, ("b", 2))).collect() == [("b", 2)]
    assert first_df.collect() == [("a", 1)]
    assert dataset.superseded() == [f"{dataset.location}/edition=1"]


def test_failed_or_rejected_write_preserves_previous_version(spark, dataset):
    def fail_validation(written_df):
        raise DataError(f"refused {written_df.count()} rows")

    dataset.write(pairs(spark, ("a", 1)))
    with pytest.raises(DataError, match="refused 2 rows"):
        dataset.write(pairs(spark, ("b", 2), ("c", 3)), check=fail_validation)
    with pytest.raises(PySparkException):
        dataset.write(
            pairs(spark, ("b", 2), ("c", 0)).selectExpr(
                "name", "int(1 / value) AS value"
            )
        )
    assert dataset.read().collect() == [("a", 1)]
    assert dataset.write(pairs(spark, ("d", 4))).collect() == [("d", 4)]


def test_partitions_can_be_overwritten_truncated_and_appended_to(spark, dataset):
    dataset.write(pairs(spark, ("a", 1), ("b", 2), ("c", 3)), "name")
    replaced_df = dataset.replace_partitions(pairs(spark, ("a", 9)), "name", ["a", "b"])
    assert sorted(replaced_df.collect()) == [("a", 9), ("c", 3)]
    assert sorted(dataset.append(pairs(spark, ("c", 4)), "name").collect()) == [
        ("a", 9),
        ("c", 3),
        ("c", 4),
    ]
    assert dataset.superseded() == []


def test_upsert_is_incremental_and_idempotent_and_supports_rollback_and_compaction(
    spark, dataset
):
    def upsert(rows, *keys):
        return set(
            dataset.upsert(
                pairs(spark, *rows), spark.createDataFrame(zip(keys), "name string")
            ).collect()
        )

    initial_rows = {(str(number), number) for number in range(200)} | {(None, 0)}
    dataset.write(pairs(spark, *initial_rows))
    assert upsert([("new", 1)], "new", None) == initial_rows - {(None, 0)} | {
        ("new", 1)
    }
    expected = initial_rows - {(None, 0), ("7", 7), ("8", 8)} | {("new", 1), ("7", -7)}
    for _ in range(2):
        assert upsert(
            [("7", -7)], "7", "8"
        ) == expected and dataset.read().count() == len(expected)
        assert spark.read.parquet(str(dataset.current())).count() == 3
    assert dataset.folders() is None

    dataset.undo_upserts()
    assert upsert([], "8") == initial_rows - {("8", 8)}
    dataset.compact()
    assert set(spark.read.parquet(*dataset.folders()).collect()) == initial_rows - {
        ("8", 8)
    }
    assert len(dataset.superseded()) == 6


def test_read_demand_supports_parquet_and_jdbc(spark, tmp_path, monkeypatch):
    demand_df = create_df(spark, "element_demand", [{"model": "m", "scenario": "s"}])
    demand_df.drop("value").write.parquet(str(tmp_path / "extract"))
    assert read_demand(
        spark, "unused", str(tmp_path / "extract"), "model", "scenario"
    ).collect() == [("m", "s")]

    # The URL and credentials are dummy values; no connection is opened.
    options = {
        "url": "jdbc:postgresql://db.invalid/metals",
        "dbtable": "demand",
        "user": "u",
        "password": "made-up",
    }
    (tmp_path / "demand.toml").write_text(
        "".join(f'{name} = "{value}"\n' for name, value in options.items())
    )
    captured = {}
    monkeypatch.setattr(
        DataFrameReader,
        "format",
        lambda reader, source: captured.update(format=source) or reader,
    )
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **kwargs: captured.update(kwargs) or reader,
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda reader: demand_df)
    assert read_demand(
        spark, "unused", str(tmp_path / "demand.toml"), "model"
    ).collect() == [("m",)]
    assert captured == {"format": "jdbc", **options}


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    checkpointer = IterationCheckpointer()
    with scratch_scope():
        scoped_df = stage(spark.range(3))
        checkpointed_df = checkpointer.stage(scoped_df)
    unscoped_df = stage(checkpointed_df)
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (scoped_df, checkpointed_df, unscoped_df)
    ]
    assert [file.exists() for file in files] == [False, True, True]
