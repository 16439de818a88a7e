"""Yearly electricity supply by technology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from yearloom.functions.curves import fit_curve, overlay_curve
from yearloom.operators.interpolate import evaluate_yearly
from yearloom.operators.partitioning import prepare_lookup, broadcast_if_small, spread
from yearloom.operators.runs import filter_to_runs
from yearloom.operators.selection import filter_product_scope, filter_variables
from yearloom.operators.series import collect_series
from yearloom.products.product import Build, Product
from yearloom.sources.schemas import DOUBLE, INT, TEXT, build_schema
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import (
    RUN_REGION_KEY,
    REGIONAL_SERIES_KEY,
    RUN_KEY,
    SUPPLY_VARIABLES,
)


def select_supply_inputs(observations: DataFrame) -> DataFrame:
    """Select the input observations for the supply product."""
    return filter_variables(
        filter_product_scope(observations), SUPPLY_VARIABLES.values()
    ).drop("scale", "category")


def supply_curves(inputs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Fit each series' ``own`` curve and, if it has a correction, the ``source`` curve of its ``source_scenario``.

    Each corrected series joins to a single source series, so a large run that replaces many others is not
    replicated for each of them. The output is clustered by run and region, so consumers can pivot on the map side.
    """
    series = collect_series(inputs, REGIONAL_SERIES_KEY).select(
        *REGIONAL_SERIES_KEY, "knots"
    )
    source_runs = corrections.select("model", col("source_scenario").alias("scenario"))
    source_series = filter_to_runs(series, source_runs).selectExpr(
        "model",
        "scenario AS source_scenario",
        "region",
        "variable",
        "knots AS source_knots",
    )
    joined = (
        series.join(
            corrections.withColumnRenamed("target_scenario", "scenario"),
            RUN_KEY,
            "left",
        )
        # Uncorrected series use their own scenario as the source, since null join keys would cause skew.
        .withColumn("source_scenario", coalesce("source_scenario", "scenario")).join(
            prepare_lookup(source_series),
            ["model", "source_scenario", "region", "variable"],
            "left",
        )
    )
    return (
        spread(joined, RUN_REGION_KEY)
        .sortWithinPartitions(REGIONAL_SERIES_KEY)
        .select(
            *REGIONAL_SERIES_KEY,
            "source_scenario",
            fit_curve("knots", flat_zeros=True).alias("own"),
            fit_curve("source_knots", flat_zeros=True).alias("source"),
        )
    )


def yearly_supply(inputs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Interpolate each series, overwriting faulty scenarios with the values of their source scenarios.

    A correction covers only the years common to both series and uses the uncorrected source, so corrections
    neither chain nor add rows. It is applied to the curves to avoid joining the yearly rows.
    """
    curves = supply_curves(inputs, corrections).select(
        *REGIONAL_SERIES_KEY, overlay_curve("own", "source").alias("curve")
    )
    yearly = evaluate_yearly(curves, {"value": "curve"})
    return yearly.select(
        *REGIONAL_SERIES_KEY, "year", greatest("value", lit(0.0)).alias("value")
    )


def _build_supply(build: Build) -> DataFrame:
    observations, corrections = build.work.tables("observations", "run_corrections")
    corrections = broadcast_if_small(corrections)
    return build.in_common_unit(
        select_supply_inputs(observations),
        lambda inputs: yearly_supply(inputs, corrections),
    )


SUPPLY_PRODUCT = Product(
    name="electricity_supply_yearly",
    schema=build_schema(
        model=TEXT,
        scenario=TEXT,
        region=TEXT,
        variable=TEXT,
        unit=TEXT,
        year=INT,
        value=DOUBLE,
    ),
    key=(*REGIONAL_SERIES_KEY, "year"),
    recipe=_build_supply,
    tables=("observations", "run_corrections"),
)


def electricity_supply_yearly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build yearly electricity supply by technology, with known faulty scenarios corrected.

    Models report every five or ten years, so the years in between are interpolated with natural cubic splines.
    Values stay at zero between two zero points, and negative values are clipped to zero.
    """
    return SUPPLY_PRODUCT.provide(Workspace(spark, data_dir, output_dir))
