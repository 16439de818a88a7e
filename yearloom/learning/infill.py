"""Imputation of transport CO2 from total CO2."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    percentile_approx,
    regr_slope,
    struct,
    when,
)

from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.runs import distinct_runs, flag_members
from yearloom.operators.sampling import assign_holdout
from yearloom.operators.selection import filter_regional
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import CO2_UNIT, EMISSION_SCOPES, RUN_REGION_YEAR_KEY, RUN_KEY

log = logging.getLogger(__name__)

# A (region, year) group with fewer training rows than this falls back to the region-level regression.
MIN_TRAINING_ROWS = 8

_GROUP_KEYS = ["region", "year"]


def build_transport_examples(observations: DataFrame, seed: int) -> DataFrame:
    """Return each ``total`` with its ``reported`` transport emissions, if any, and a per-run ``held_out`` flag."""
    emissions = filter_regional(observations).filter(col("unit") == CO2_UNIT)
    columns = {"total": EMISSION_SCOPES["total"], "reported": EMISSION_SCOPES["trp"]}
    points = stage(
        drop_nulls(pivot(emissions, RUN_REGION_YEAR_KEY, "variable", columns), "total")
    )
    runs = points.groupBy(RUN_KEY).agg((count("reported") > 0).alias("reports"))
    holdout_runs = stage(
        distinct_runs(assign_holdout(runs, col("reports"), seed).filter("held_out"))
    )
    return flag_members(points, holdout_runs, RUN_KEY, "held_out")


def predict_transport(examples: DataFrame) -> DataFrame:
    """Add ``predicted`` from a least-squares regression of transport on total emissions, per region and year.

    Groups with too few training rows fall back to the region-level fit, then to the global fit. Per-region
    outlier bounds exclude spikes from training and clip the totals used for prediction.
    """
    training = _get_training_rows(examples)
    bounds = stage(
        training.groupBy("region").agg(
            _outlier_bounds("total").alias("totals"),
            _outlier_bounds("reported").alias("reports"),
        )
    )
    within_bounds = "total BETWEEN totals.low AND totals.high AND reported BETWEEN reports.low AND reports.high"
    linear_fit = struct(
        avg("total").alias("total"),
        avg("reported").alias("reported"),
        when(F.max("total") > F.min("total"), regr_slope("reported", "total"))
        .otherwise(0.0)
        .alias("slope"),
    )
    inliers = training.join(bounds, "region").filter(within_bounds)
    fits = stage(
        inliers.rollup(_GROUP_KEYS).agg(
            count("*").alias("rows"), linear_fit.alias("line")
        )
    )

    region, year = col("region"), col("year")
    group_fits = fits.filter(
        year.isNotNull() & (col("rows") >= MIN_TRAINING_ROWS)
    ).selectExpr(*_GROUP_KEYS, "line AS cell_line")
    region_fits = fits.filter(year.isNull()).selectExpr("region", "line AS region_line")
    global_fit = fits.filter(region.isNull()).select("line").scalar()
    clipped_total = greatest(least("total", "totals.high"), "totals.low")
    estimate = col("line.reported") + col("line.slope") * (
        clipped_total - col("line.total")
    )
    return (
        examples.join(bounds, "region", "left")
        .join(region_fits, "region", "left")
        .join(group_fits, _GROUP_KEYS, "left")
        .withColumn("line", coalesce("cell_line", "region_line", global_fit))
        .select(
            *examples.columns,
            when(estimate < 0, 0.0).otherwise(estimate).alias("predicted")
        )
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a baseline that predicts the (region, year) mean."""
    training = _get_training_rows(predictions)
    group_means = training.groupBy(_GROUP_KEYS).agg(avg("reported").alias("mean"))
    baseline = coalesce("mean", training.agg(avg("reported")).scalar())
    return (
        drop_nulls(predictions.filter("held_out"), "reported")
        .join(group_means, _GROUP_KEYS, "left")
        .agg(
            count("*").alias("rows"),
            avg(F.abs(col("predicted") - col("reported"))).alias("model_error"),
            avg(F.abs(baseline - col("reported"))).alias("mean_error"),
        )
    )


def _get_training_rows(examples: DataFrame) -> DataFrame:
    return drop_nulls(examples.filter(~col("held_out")), "reported")


def _outlier_bounds(column: str) -> Column:
    """Return the 5th to 95th percentile range, extended by half its width on each side."""
    percentiles = percentile_approx(column, [0.05, 0.95], 1000)
    margin = (percentiles[1] - percentiles[0]) / 2
    return struct(
        (percentiles[0] - margin).alias("low"), (percentiles[1] + margin).alias("high")
    )


def infill_transport_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Estimate transport CO2 where a run reports only total CO2, to fill gaps in the emissions product."""
    workspace = Workspace(spark, data_dir, output_dir)
    examples = build_transport_examples(workspace.table("observations"), seed)
    predictions = workspace.dataset("transport_infill/predictions").write(
        predict_transport(examples)
    )
    errors = workspace.dataset("transport_infill/errors").write(
        compute_holdout_errors(predictions)
    )
    log.info("transport infill on held-out runs: %s", errors.first().asDict())
    return predictions
