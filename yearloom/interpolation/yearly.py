"""Yearly interpolation jobs that supplement the standard products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearloom.operators.interpolate import interpolate_yearly
from yearloom.operators.selection import filter_product_scope, filter_variables
from yearloom.products.supply import select_supply_inputs
from yearloom.sources.tables import Workspace, read_table
from yearloom.vocabulary import (
    CAPACITY_PREFIX,
    COARSE_SCALES,
    GDP,
    OBSERVATION_KEY,
    POPULATION,
    REGIONAL_SERIES_KEY,
    SERIES_KEY,
)


def interpolate_coarse_scales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate every r5, r6 and world series to yearly values, using the same rules as the regional products.

    Series with no reported negative values are clipped at zero.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    points = workspace.table("observations").filter(col("scale").isin(*COARSE_SCALES))
    yearly_df = interpolate_yearly(
        points, SERIES_KEY, flat_zeros=True, floor="unless_negative"
    )
    flagged_df = yearly_df.select(
        *OBSERVATION_KEY, "value", (col("kind") == "reported").alias("reported")
    )
    return workspace.dataset("coarse_scales_yearly").write(flagged_df, "scale")


def interpolate_decade_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate GDP and population from decade years only, to treat five-year and ten-year models consistently."""
    points = filter_variables(
        filter_product_scope(read_table(spark, data_dir, "observations")),
        [GDP, POPULATION],
    )
    return interpolate_yearly(
        points, REGIONAL_SERIES_KEY, method="not_a_knot", floor="always", knot_step=10
    ).drop("kind")


def interpolate_common_axis(
    spark: SparkSession, data_dir: str, first_year: int = 2005, last_year: int = 2100
) -> DataFrame:
    """Align all capacity series to one yearly axis: zero-fill before the first point, extrapolate after the last."""
    observations = filter_product_scope(read_table(spark, data_dir, "observations"))
    points = observations.filter(col("variable").startswith(CAPACITY_PREFIX))
    return interpolate_yearly(
        points,
        REGIONAL_SERIES_KEY,
        flat_zeros=True,
        floor="always",
        axis=(first_year, last_year),
    )


def interpolate_shape_preserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate electricity supply with a shape-preserving method, for studies sensitive to spline overshoot.

    The curve is monotonic between consecutive reported years, so it needs neither ``flat_zeros`` nor a ``floor``.
    """
    points = select_supply_inputs(read_table(spark, data_dir, "observations"))
    return interpolate_yearly(points, REGIONAL_SERIES_KEY, method="monotone").drop(
        "kind"
    )
