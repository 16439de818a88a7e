"""Streaming jobs that monitor incoming submissions. See ``StreamJob`` for the common arguments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    greatest,
    size,
    to_date,
    when,
)

from yearloom.functions.numeric import EPSILON
from yearloom.operators.partitioning import prepare_lookup
from yearloom.operators.reshape import pivot
from yearloom.operators.runs import distinct_runs, filter_to_runs
from yearloom.operators.selection import filter_regional
from yearloom.operators.sieve import bloom_filter_rows
from yearloom.sources.run_lookup import RunLookup, write_run_lookup
from yearloom.sources.schemas import SUBMISSION_YEAR_COLUMNS
from yearloom.sources.tables import Workspace
from yearloom.streaming.runner import StreamJob
from yearloom.vocabulary import (
    EMISSION_SCOPES,
    RUN_REGION_KEY,
    SERIES_KEY,
    SUPPLY_VARIABLES,
)

# Variables that the emissions and growth share products require for each run and region.
ABATEMENT_VARIABLES = (
    SUPPLY_VARIABLES["ele"],
    SUPPLY_VARIABLES["solar"],
    SUPPLY_VARIABLES["wind"],
    EMISSION_SCOPES["ele"],
)

# Approximate number of observations per bucket of the stored series lookup.
OBSERVATIONS_PER_BUCKET = 5_000_000


def aggregate_daily_submissions(submissions: DataFrame) -> DataFrame:
    """Count submissions, non-null year values and empty submissions per model and submission date."""
    value_count = _count_non_null_years()
    return submissions.groupBy(to_date("submitted_at").alias("day"), "model").agg(
        count("*").alias("submitted"),
        F.sum(value_count).alias("cells"),
        count_if(value_count == 0).alias("empty_rows"),
    )


def compute_run_readiness(submissions: DataFrame) -> DataFrame:
    """Count the required variables received with values per run and region, and record when the set became complete."""
    regional = filter_regional(submissions).withColumn(
        "delivered_at", when(_count_non_null_years() > 0, col("submitted_at"))
    )
    first_delivery_times = [
        F.min(when(col("variable") == variable, col("delivered_at")))
        for variable in ABATEMENT_VARIABLES
    ]
    delivered_count = size(array_compact(array(*first_delivery_times)))
    return regional.groupBy(RUN_REGION_KEY).agg(
        delivered_count.alias("delivered"),
        when(
            delivered_count == len(first_delivery_times),
            greatest(*first_delivery_times),
        ).alias("ready_at"),
    )


def pivot_stored_series(observations: DataFrame) -> DataFrame:
    """Pivot observations to one row per series, with the values for the submission years in the ``stored`` array."""
    wide = pivot(observations, SERIES_KEY, "year", SUBMISSION_YEAR_COLUMNS)
    return wide.select(*SERIES_KEY, array(*SUBMISSION_YEAR_COLUMNS).alias("stored"))


def get_stored_series_lookup(workspace: Workspace) -> RunLookup:
    """Return the ``pivot_stored_series`` lookup, bucketed by run. It is rebuilt only if the observations have changed."""
    dataset = workspace.dataset("lookups/stored_cells")
    fingerprint = workspace.fingerprint("observations")
    if (dataset.marker() or {}).get("source") != fingerprint:
        observations = workspace.table("observations")
        num_buckets = observations.count() / OBSERVATIONS_PER_BUCKET
        write_run_lookup(
            dataset, pivot_stored_series(observations), num_buckets, source=fingerprint
        )
    return RunLookup(dataset)


def detect_revisions(
    submissions: DataFrame, stored_series: DataFrame, tolerance: float
) -> DataFrame:
    """Return an alert for each submission that changes a stored value by more than the relative ``tolerance``."""
    candidate_series = filter_to_runs(
        bloom_filter_rows(stored_series, submissions, SERIES_KEY),
        distinct_runs(submissions),
    )
    comparisons_sql = ", ".join(
        f"struct({year} AS year, abs({column} - stored[{i}]) AS change, abs(stored[{i}]) AS size)"
        for i, (column, year) in enumerate(SUBMISSION_YEAR_COLUMNS.items())
    )
    alert_sql = """
        struct(bigint(size(compared)) AS compared, bigint(size(revised)) AS revised,
               array_min(revised.year) AS first_year, array_max(revised.change) AS max_change)"""
    return (
        submissions.join(prepare_lookup(candidate_series), SERIES_KEY)
        .withColumn(
            "compared",
            expr(f"filter(array({comparisons_sql}), cell -> cell.change IS NOT NULL)"),
        )
        .withColumn(
            "revised",
            F.filter(
                "compared",
                lambda cell: cell["change"] > EPSILON + tolerance * cell["size"],
            ),
        )
        .selectExpr(
            "submission_id",
            *SERIES_KEY,
            f"inline(IF(size(revised) > 0, array({alert_sql}), NULL))",
        )
    )


def _count_non_null_years() -> Column:
    return expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in SUBMISSION_YEAR_COLUMNS)
    )


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: int = 0,
) -> DataFrame:
    """Monitor daily submission volume per model, counting late-arriving rows under their submission date."""
    job = StreamJob("daily_intake", spark, data_dir, output_dir, inbox, every)
    return job.upsert(
        aggregate_daily_submissions(job.first_deliveries()), ["day", "model"]
    )


def stream_run_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: int = 0,
) -> DataFrame:
    """Track when a newly submitted run has all variables that the power abatement products require for a region."""
    job = StreamJob("run_readiness", spark, data_dir, output_dir, inbox, every)
    return job.upsert(compute_run_readiness(job.submissions()), RUN_REGION_KEY)


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: int = 0,
    tolerance: float = 0.1,
) -> DataFrame:
    """Emit an alert when an incoming submission changes stored values by more than the tolerance (default ten percent).

    The observations are read once into a lookup, and each micro-batch reads only the buckets for its own runs. Changing
    ``tolerance`` restarts a replay; with an inbox, the new value applies only to unprocessed submissions.
    """
    job = StreamJob(
        "revision_alerts",
        spark,
        data_dir,
        output_dir,
        inbox,
        every,
        ["observations"],
        tolerance=tolerance,
    )
    lookup = get_stored_series_lookup(job.work)
    return job.append(
        job.first_deliveries(),
        lambda batch_df: detect_revisions(batch_df, lookup.around(batch_df), tolerance),
    )
