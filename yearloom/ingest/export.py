"""Data exports: the full database in the exchange format, or a stratified sample of its runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, collect_list, count, expr, lit, sort_array

from yearloom.operators.reshape import pivot
from yearloom.operators.runs import filter_to_runs, with_category
from yearloom.operators.sampling import stratified_sample_runs
from yearloom.session import run_concurrently
from yearloom.sources.csv_files import read_csv, write_csv
from yearloom.sources.datasets import VersionedDirectory
from yearloom.sources.files import Location
from yearloom.sources.schemas import (
    DOUBLE,
    LONG,
    SUBMISSION_YEAR_COLUMNS,
    TEXT,
    build_schema,
)
from yearloom.sources.tables import Workspace
from yearloom.sources.wide_csv import ID_COLUMN_MAPPING, to_exchange_format
from yearloom.vocabulary import RUN_KEY

_NAME_COLUMN_NAMES = list(ID_COLUMN_MAPPING.values())
_READ_BACK_SCHEMA = build_schema(
    scale=TEXT,
    **dict.fromkeys(_NAME_COLUMN_NAMES, TEXT),
    **dict.fromkeys(SUBMISSION_YEAR_COLUMNS, DOUBLE),
    other_years=LONG,
)


def export_scales(
    observations: DataFrame, target: VersionedDirectory
) -> dict[str, list[int]]:
    """Publish wide CSV files for each scale, with one column per year in that scale. Return the years by scale."""
    grouped_years = observations.select("scale", "year").distinct().groupBy("scale")
    years_by_scale = dict(grouped_years.agg(sort_array(collect_list("year"))).collect())

    def write_all_scales(directory: Location) -> None:
        def write_scale(scale: str) -> None:
            year_columns = {f"y{year}": year for year in years_by_scale[scale]}
            wide_df = pivot(
                observations.filter(col("scale") == scale),
                _NAME_COLUMN_NAMES,
                "year",
                year_columns,
            )
            write_csv(
                to_exchange_format(wide_df, year_columns), directory / f"scale={scale}"
            )

        run_concurrently(target.spark, write_scale, years_by_scale)

    target.publish(write_all_scales)
    return years_by_scale


def _read_exported_scale(
    directory: Location, scale: str, years: Sequence[int]
) -> DataFrame:
    schema = build_schema(
        **dict.fromkeys(ID_COLUMN_MAPPING, TEXT),
        **{str(year): DOUBLE for year in years},
    )
    other_year_flags = [
        f"int(`{year}` IS NOT NULL)"
        for year in years
        if year not in SUBMISSION_YEAR_COLUMNS.values()
    ]
    return read_csv(directory.spark, directory / f"scale={scale}", schema).select(
        lit(scale).alias("scale"),
        *[col(header).alias(name) for header, name in ID_COLUMN_MAPPING.items()],
        *[
            expr(
                f"`{year}` AS {col_name}"
                if year in years
                else f"double(NULL) AS {col_name}"
            )
            for col_name, year in SUBMISSION_YEAR_COLUMNS.items()
        ],
        expr(" + ".join(["0L", *other_year_flags])).alias("other_years"),
    )


def export_wide_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the observations in the wide exchange format, one set of CSV files per scale.

    Return the data read back from the exported files: the values on the five-year grid, plus each row's count
    of non-null values in other years.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    target = VersionedDirectory(spark, workspace.output / "wide_csv")
    years_by_scale = export_scales(workspace.table("observations"), target)
    scale_dfs = [
        _read_exported_scale(target.current(), scale, years_by_scale[scale])
        for scale in years_by_scale
    ]
    return (
        reduce(DataFrame.unionByName, scale_dfs)
        if scale_dfs
        else spark.createDataFrame([], _READ_BACK_SCHEMA)
    )


def sample_runs(
    observations: DataFrame, run_categories: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Sample one in ``one_in`` runs per category, rounded up, and add each run's sampling ``weight``."""
    runs = with_category(
        observations.groupBy(RUN_KEY).agg(count("*").alias("row_count")), run_categories
    )

    def get_sample_size(stratum_runs: Column) -> Column:
        return ceil(stratum_runs / one_in)

    weight = col("stratum_runs") / get_sample_size(col("stratum_runs"))
    sampled_runs = stratified_sample_runs(
        runs, col("category"), get_sample_size, seed
    ).filter("drawn")
    return sampled_runs.select(
        *RUN_KEY, "category", "stratum_runs", weight.alias("weight"), "row_count"
    )


def stratified_run_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Build a small database for exploratory analysis from a reproducible sample of runs, stratified by category.

    Return the sampled runs and publish all of their observations as ``sampled_observations``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    observations = workspace.table("observations")
    sample = workspace.dataset("sampled_runs").write(
        sample_runs(observations, workspace.table("run_categories"), one_in, seed)
    )
    workspace.dataset("sampled_observations").write(
        filter_to_runs(observations, sample).select(observations.columns)
    )
    return sample
