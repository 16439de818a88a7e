"""Impute vehicle counts from income and population for the runs and years missing from the imported stock.

Vehicles per capita are modeled as a curve over income for each region. The curve interpolates the medians of narrow
income bins in log-log space, so it is nonparametric and robust to outliers and unit errors.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    struct,
)

from yearloom.operators.partitioning import prepare_lookup
from yearloom.operators.sampling import assign_holdout
from yearloom.products.income import INCOME_PRODUCT
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import RUN_REGION_YEAR_KEY, RUN_KEY

# Per capita income is clamped between 1 dollar and e to this power, about nine million.
_MAX_LOG_INCOME = 16
_BINS_PER_LOG_UNIT = 10


def fit_ownership_lines(training_df: DataFrame) -> DataFrame:
    """Fit a point (``x``, ``y``) and the slopes on either side of it for each ``region`` and income ``bin``.

    The null region holds the fit across all regions. Empty bins are interpolated between the nearest populated bins,
    and the curve is flat beyond the outermost ones.
    """
    medians_df = training_df.groupingSets(
        [["region", "bin"], ["bin"]], "region", "bin"
    ).agg(
        _approx_median(col("log_income")).alias("x"),
        _approx_median(log("reported") - log("population")).alias("y"),
    )
    income_window = Window.partitionBy("region").orderBy("bin")
    prev_point, next_point = (
        lead(struct("bin", "x", "y"), offset).over(income_window) for offset in (-1, 1)
    )
    lines_df = medians_df.withColumns(
        {"before": prev_point, "after": next_point}
    ).selectExpr(
        "region",
        "x",
        "y",
        "coalesce(try_divide(y - before.y, x - before.x), 0) AS slope_below",
        "coalesce(try_divide(after.y - y, after.x - x), 0) AS slope_above",
        f"sequence(IF(before IS NULL, 0, bin), coalesce(after.bin - 1, {_MAX_LOG_INCOME * _BINS_PER_LOG_UNIT})) AS bins",
    )
    return lines_df.withColumn("bin", explode("bins")).drop("bins")


def add_predictions(df: DataFrame) -> DataFrame:
    """Add ``predicted`` vehicle counts, fitted on the non-holdout rows with a positive ``reported`` count."""
    log_income = least(log(greatest("gdp_per_cap", lit(1.0))), lit(_MAX_LOG_INCOME))
    binned_df = df.withColumns(
        {"log_income": log_income, "bin": floor(log_income * _BINS_PER_LOG_UNIT)}
    )
    lines_df = stage(fit_ownership_lines(_get_training_rows(binned_df)))
    line = struct("x", "y", "slope_below", "slope_above")
    ownership_expr = "exp(line.y + IF(log_income < line.x, line.slope_below, line.slope_above) * (log_income - line.x))"
    return (
        binned_df.join(
            lines_df.select("region", "bin", line.alias("regional")),
            ["region", "bin"],
            "left",
        )
        .join(
            lines_df.filter("region IS NULL").select("bin", line.alias("overall")),
            "bin",
            "left",
        )
        .withColumn("line", coalesce("regional", "overall"))
        .select(
            *df.columns, (col("population") * expr(ownership_expr)).alias("predicted")
        )
    )


def compute_holdout_errors(estimates_df: DataFrame) -> DataFrame:
    """Compute the median relative holdout error of the curve and of a regional median per capita baseline."""
    training_df = _get_training_rows(estimates_df)
    median_rate = _approx_median(col("reported") / col("population"))
    medians_df = prepare_lookup(
        training_df.groupBy("region").agg(median_rate.alias("usual"))
    )
    predictions = {
        "curve_error": col("predicted"),
        "regional_median_error": col("population") * col("usual"),
    }
    return (
        estimates_df.filter("held_out AND reported > 0")
        .join(medians_df, "region", "left")
        .withColumn("usual", coalesce("usual", training_df.agg(median_rate).scalar()))
        .agg(
            count("*").alias("held_out_rows"),
            *(
                _approx_median(F.abs(pred / col("reported") - 1)).alias(name)
                for name, pred in predictions.items()
            ),
        )
    )


def _approx_median(values: Column) -> Column:
    """Approximate the median with a mergeable sketch, since one group may hold a large share of all rows."""
    return percentile_approx(values, 0.5)


def _get_training_rows(df: DataFrame) -> DataFrame:
    return df.filter("NOT held_out AND reported > 0")


def infill_vehicle_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Impute vehicle counts missing from the imported stock, so more runs get a business-as-usual transport baseline.

    A fifth of the runs with vehicle data is held out. Two datasets are written under ``vehicle_infill``: the holdout
    ``errors``, and a gap-filled ``vehicle_stock`` that can replace the imported table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    imported_df = workspace.table("vehicle_stock")
    stock_df = imported_df.groupBy(RUN_REGION_YEAR_KEY).agg(
        F.max("vehicle").alias("reported"), F.min("unit").alias("unit")
    )
    income_df = (
        INCOME_PRODUCT.provide(workspace)
        .filter("population > 0")
        .select(*RUN_REGION_YEAR_KEY, "gdp_per_cap", "population")
    )
    joined_df = stage(income_df.join(stock_df, RUN_REGION_YEAR_KEY, "full"))

    features_df = joined_df.filter("population IS NOT NULL")
    runs_df = assign_holdout(
        features_df.groupBy(RUN_KEY).agg(count("reported").alias("known")),
        col("known") > 0,
        seed,
    )
    estimates_df = stage(
        add_predictions(features_df.join(stage(runs_df.drop("known")), RUN_KEY))
    )
    workspace.dataset("vehicle_infill/errors").write(
        compute_holdout_errors(estimates_df)
    )

    vehicle = coalesce("reported", "predicted").alias("vehicle")
    filled_df = estimates_df.unionByName(
        joined_df.filter("population IS NULL"), allowMissingColumns=True
    )
    workspace.dataset("vehicle_infill/vehicle_stock").write(
        filled_df.select(*RUN_REGION_YEAR_KEY, vehicle, "unit")
    )
    return estimates_df.select(
        *RUN_REGION_YEAR_KEY, "reported", "held_out", "predicted", vehicle
    )
