"""Streaming jobs that incrementally update tables from submissions. See ``StreamJob`` for the common arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from yearloom.functions.curves import fit_curve
from yearloom.ingest.submissions import latest_by_series, winning_cells
from yearloom.operators.interpolate import evaluate_yearly
from yearloom.operators.reshape import melt_years
from yearloom.operators.runs import with_category
from yearloom.operators.selection import filter_regional
from yearloom.sources.schemas import SUBMISSION_YEAR_COLUMNS, TABLE_SCHEMAS
from yearloom.streaming.runner import StreamJob
from yearloom.vocabulary import ELECTRICITY, REGIONAL_SERIES_KEY, SERIES_KEY


def get_latest_supply_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest submission per electricity supply series as a ``newest`` struct of timestamp, ID and year values."""
    supply = filter_regional(submissions).filter(
        col("variable").startswith(ELECTRICITY)
    )
    return supply.groupBy(REGIONAL_SERIES_KEY).agg(
        F.max(struct("submitted_at", "submission_id", *SUBMISSION_YEAR_COLUMNS)).alias(
            "newest"
        )
    )


def interpolate_submissions(newest: DataFrame) -> DataFrame:
    """Interpolate the latest submission of each series to yearly rows. A submission with no values produces no rows."""
    points_sql = ", ".join(
        f"struct({year} AS year, newest.{column} AS value)"
        for column, year in SUBMISSION_YEAR_COLUMNS.items()
    )
    curves = newest.withColumn(
        "knots", expr(f"filter(array({points_sql}), cell -> cell.value IS NOT NULL)")
    ).select(
        *REGIONAL_SERIES_KEY,
        "newest.submission_id",
        fit_curve("knots", flat_zeros=True).alias("curve"),
    )
    return evaluate_yearly(curves, {"value": "curve"}).select(
        *REGIONAL_SERIES_KEY,
        "year",
        greatest("value", lit(0.0)).alias("value"),
        "submission_id",
    )


def stream_clean_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: int = 0,
) -> DataFrame:
    """Unpivot incoming submissions into categorised, long-format observations, writing each submission exactly once."""
    job = StreamJob(
        "clean_submissions",
        spark,
        data_dir,
        output_dir,
        inbox,
        every,
        lookups=["run_categories"],
    )
    run_categories = job.work.table("run_categories")

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        observations = melt_years(
            with_category(batch_df, run_categories), SUBMISSION_YEAR_COLUMNS
        )
        return observations.select(
            "submission_id", "submitted_at", *TABLE_SCHEMAS["observations"].names
        )

    return job.append(job.first_deliveries(), clean_batch, "scale")


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: int = 0,
) -> DataFrame:
    """Maintain a table of the latest value for each submitted key, handling out-of-order revisions."""
    job = StreamJob("latest_values", spark, data_dir, output_dir, inbox, every)
    return job.upsert(
        latest_by_series(job.first_deliveries()), SERIES_KEY, winning_cells
    )


def stream_supply_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: int = 0,
) -> DataFrame:
    """Maintain the yearly electricity supply table, re-interpolating a series when a newer submission arrives."""
    job = StreamJob(
        "submitted_supply_yearly", spark, data_dir, output_dir, inbox, every
    )
    latest_submissions = get_latest_supply_submissions(job.submissions())
    return job.upsert(latest_submissions, REGIONAL_SERIES_KEY, interpolate_submissions)
