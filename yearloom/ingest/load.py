"""Load wide CSV files into the long-format observations dataset."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearloom.operators.runs import with_category
from yearloom.session import run_concurrently
from yearloom.sources.csv_files import write_csv
from yearloom.sources.files import Location
from yearloom.sources.schemas import SUBMISSION_YEAR_COLUMNS, TABLE_SCHEMAS
from yearloom.sources.scratch import create_scratch_dir
from yearloom.sources.tables import Workspace
from yearloom.sources.wide_csv import read_wide_csv, to_exchange_format
from yearloom.vocabulary import SCALES


def find_scale_files(
    directory: Location, scales: Sequence[str] = SCALES
) -> list[tuple[str, Location]]:
    """Return a (scale, location) pair for each path named like ``r10.csv``, ``r10/`` or ``scale=r10/``."""
    existing_names = set(directory.names())
    return [
        (scale, directory / name)
        for scale in scales
        for name in (f"scale={scale}", scale, f"{scale}.csv")
        if name in existing_names
    ]


def read_scales(
    scale_files: Sequence[tuple[str, Location]], run_categories: DataFrame
) -> DataFrame:
    """Read each scale's files as categorised observations.

    Rows are sorted by scale and variable within partitions, so that scans of the output can skip most row groups.
    """
    spark = run_categories.sparkSession
    schema = TABLE_SCHEMAS["observations"]
    if not scale_files:
        return spark.createDataFrame([], schema)

    def read_scale(scale_file: tuple[str, Location]) -> DataFrame:
        scale, location = scale_file
        return read_wide_csv(spark, location).withColumn("scale", lit(scale))

    long_df = reduce(
        DataFrame.unionByName, run_concurrently(spark, read_scale, scale_files)
    )
    return (
        with_category(long_df, run_categories)
        .select(schema.names)
        .sortWithinPartitions("scale", "variable")
    )


def load_wide_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scales: Sequence[str] = SCALES,
) -> DataFrame:
    """Load the wide CSV files in the input directory into the ``observations`` dataset, partitioned by scale.

    The input directory must also contain ``run_categories``. Only the partitions in ``scales`` are overwritten.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    scale_files = find_scale_files(
        Location(spark, data_dir), [scale for scale in SCALES if scale in scales]
    )
    if missing_scales := [scale for scale in scales if scale not in dict(scale_files)]:
        raise FileNotFoundError(
            f"{data_dir} holds no CSV files for {', '.join(missing_scales)}"
        )
    observations = read_scales(scale_files, workspace.table("run_categories"))
    return workspace.dataset("observations").replace_partitions(
        observations, "scale", scales
    )


def clean_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scales: Sequence[str] = SCALES,
) -> DataFrame:
    """Convert the submissions to long-format, categorised observations via the wide CSV format.

    Submissions are written to CSV files per scale, then loaded by the same code path as a modelling team's files.
    There is no deduplication: each non-empty cell produces one row. Only the partitions in ``scales`` are overwritten.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    submissions, run_categories = workspace.tables("submissions", "run_categories")
    wide_df = to_exchange_format(
        submissions.filter(col("scale").isin(*scales)), SUBMISSION_YEAR_COLUMNS, "scale"
    )
    staging_dir = create_scratch_dir(spark) / "wide"
    write_csv(wide_df, staging_dir, "scale")
    observations = read_scales(find_scale_files(staging_dir), run_categories)
    return workspace.dataset("clean_observations").replace_partitions(
        observations, "scale", scales
    )
