"""Read tables by name from the input directory, stored as Parquet, CSV or a published dataset."""

from collections.abc import Mapping
from contextlib import suppress
from copy import copy
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearloom.session import run_concurrently
from yearloom.sources.csv_files import read_csv_columns
from yearloom.sources.datasets import Dataset, VersionedDirectory
from yearloom.sources.files import Location
from yearloom.sources.schemas import (
    TABLE_SCHEMAS,
    TEXT,
    conform_to_schema,
    build_schema,
)
from yearloom.sources.scratch import create_scratch_dir
from yearloom.vocabulary import RUN_LISTS

_RUN_LIST_SCHEMA = build_schema(model=TEXT, scenario=TEXT)


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Find ``<name>``, ``<name>.parquet`` or ``<name>.csv`` in ``data_dir``, in that order."""
    input_dir = Location(spark, data_dir)
    if Dataset(spark, input_dir / name).exists():
        return input_dir / name
    for candidate in (input_dir / f"{name}.parquet", input_dir / f"{name}.csv"):
        if candidate.exists():
            return candidate
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    location = locate_table(spark, data_dir, name)
    if location.name.endswith(".csv"):
        return read_csv_columns(spark, location, TABLE_SCHEMAS[name])
    return conform_to_schema(read_parquet(spark, location), TABLE_SCHEMAS[name], name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_parquet(spark: SparkSession, path: object) -> DataFrame:
    """Read a published dataset or plain Parquet files."""
    dataset = Dataset(spark, path)
    return dataset.read() if dataset.exists() else spark.read.parquet(str(path))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the table's files for change detection."""
    location = locate_table(spark, data_dir, name)
    dataset = Dataset(spark, location)
    return (dataset.current() if dataset.exists() else location).fingerprint()


class Workspace:
    """The input and output directories of a job. The output defaults to a scratch directory.

    ``table(name)`` and ``fingerprint(name)`` are memoized, so all steps of the job see consistent inputs.
    ``settings`` holds the user-supplied options for the data products.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **settings: object,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.output = (
            Location(spark, output_dir) if output_dir else create_scratch_dir(spark)
        )
        self.table = cache(partial(read_table, spark, data_dir))
        self.fingerprint = cache(partial(table_fingerprint, spark, data_dir))

    def tables(self, *names: str) -> list[DataFrame]:
        return run_concurrently(self.spark, self.table, names)

    def dataset(self, name: str) -> Dataset:
        """Return the output dataset with the given name."""
        return Dataset(self.spark, self.output / name)

    def working_copy(self, name: str) -> tuple[DataFrame, str | None]:
        """Return the base DataFrame for an incremental update, and the ``source`` fingerprint to publish with it.

        Uses the output dataset, unless the input directory has a table that the dataset was not derived from.
        """
        dataset = self.dataset(name)
        source_fingerprint = (dataset.marker() or {}).get("source")
        with suppress(FileNotFoundError):
            has_separate_input = str(
                locate_table(self.spark, self.data_dir, name)
            ) != str(dataset.location)
            if has_separate_input and self.fingerprint(name) != source_fingerprint:
                return self.table(name), self.fingerprint(name)
        return dataset.read(), source_fingerprint

    def with_table(self, name: str, df: DataFrame, fingerprint: str) -> "Workspace":
        """Return a copy of this workspace with the input table ``name`` overridden by ``df``."""
        workspace = copy(self)
        workspace.table = lambda table_name: (
            df if table_name == name else self.table(table_name)
        )
        workspace.fingerprint = lambda table_name: (
            fingerprint if table_name == name else self.fingerprint(table_name)
        )
        return workspace

    def with_run_lists(self, paths: Mapping[str, str | None]) -> "Workspace":
        """Return a workspace with the given run lists overridden by CSV files with the header ``model,scenario``.

        Each path is a file, a directory or a versioned directory. Lists without a path still come from ``run_lists``.
        """
        sources = {
            name: VersionedDirectory(self.spark, path)
            for name, path in paths.items()
            if path
        }
        locations = {
            name: source.current() if source.exists() else source.location
            for name, source in sources.items()
        }
        if not locations:
            return self
        fingerprints = {
            name: location.fingerprint() for name, location in locations.items()
        }
        run_list_dfs = [
            read_csv_columns(self.spark, location, _RUN_LIST_SCHEMA).select(
                lit(name).alias("list_name"), "*"
            )
            for name, location in locations.items()
        ]
        if remaining_lists := [name for name in RUN_LISTS if name not in locations]:
            fingerprints["others"] = self.fingerprint("run_lists")
            run_list_dfs.append(
                self.table("run_lists").filter(col("list_name").isin(remaining_lists))
            )
        return self.with_table(
            "run_lists", reduce(DataFrame.unionByName, run_list_dfs), str(fingerprints)
        )
