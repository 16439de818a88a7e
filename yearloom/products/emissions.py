"""Yearly CO2 emissions and capture by scope, and their business-as-usual counterfactuals."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, map_from_arrays, when

from yearloom.functions.curves import fit_curve, evaluate_curve
from yearloom.operators.counterfactual import business_as_usual, with_peak_intensity
from yearloom.operators.interpolate import evaluate_yearly
from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.selection import filter_product_scope, filter_variables
from yearloom.operators.series import collect_series, join_by_year
from yearloom.products.product import Build, Product, first_unit
from yearloom.products.supply import SUPPLY_PRODUCT, select_supply_inputs, yearly_supply
from yearloom.sources.schemas import DOUBLE, INT, TEXT, build_schema
from yearloom.sources.tables import Workspace, read_table
from yearloom.vocabulary import (
    CAPTURE_SCOPES,
    ELECTRICITY,
    RUN_REGION_KEY,
    RUN_REGION_YEAR_KEY,
    REGIONAL_SERIES_KEY,
    SCOPES,
)

# Scopes that get a business-as-usual counterpart, named with the suffix "_bau".
SECTORS = ("ele", "trp")

# Scopes that can be negative, because they are net of CO2 removals.
SIGNED_SCOPES = ("total", "ele")

# Capture at or below this level (Mt) in this year is treated as not started, regardless of earlier spline values.
CAPTURE_START_YEAR = 2025
CAPTURE_START_LEVEL = 0.05

# Transport intensity is measured per this many vehicles.
VEHICLES_PER_UNIT = 1e7

SCHEMA = build_schema(
    model=TEXT,
    scenario=TEXT,
    region=TEXT,
    scope=TEXT,
    unit=TEXT,
    year=INT,
    value=DOUBLE,
)


def select_scope_inputs(
    observations: DataFrame, scopes: Iterable[str] = SCOPES
) -> DataFrame:
    """Select the input observations for the given scopes."""
    variables = [SCOPES[scope] for scope in scopes]
    return filter_variables(filter_product_scope(observations), variables).drop(
        "scale", "category"
    )


def scope_name() -> Column:
    """Map the ``variable`` column to its scope name."""
    return map_from_arrays(lit(list(SCOPES.values())), lit(list(SCOPES)))[
        col("variable")
    ]


def interpolate_scopes(inputs: DataFrame) -> DataFrame:
    """Interpolate each scope to yearly values.

    Capture that has not started by ``CAPTURE_START_YEAR`` is held at its first value before that year.
    The result is partitioned by run and region, so scopes can be pivoted without shuffling the yearly rows.
    """
    series = collect_series(inputs, REGIONAL_SERIES_KEY, partition_by=RUN_REGION_KEY)
    curves = series.select(
        *RUN_REGION_KEY,
        scope_name().alias("scope"),
        fit_curve("knots", flat_zeros=True).alias("curve"),
    )
    scope = col("scope")
    not_started = scope.isin(*CAPTURE_SCOPES) & (
        evaluate_curve("curve", CAPTURE_START_YEAR) <= CAPTURE_START_LEVEL
    )
    curves = curves.withColumn("held_value", when(not_started, col("curve")[0]["c0"]))

    value = coalesce(when(col("year") < CAPTURE_START_YEAR, col("held_value")), "value")
    clipped_value = when(scope.isin(*SIGNED_SCOPES), value).otherwise(
        greatest(value, lit(0.0))
    )
    return evaluate_yearly(curves, {"value": "curve"}).select(
        *RUN_REGION_KEY, "scope", "year", clipped_value.alias("value")
    )


def yearly_emissions(
    scopes: DataFrame, supply: DataFrame, vehicle_stock: DataFrame
) -> DataFrame:
    """Return all seven scopes for each year with data, plus ``ele_bau`` and ``trp_bau`` where activity is known.

    Missing capture is filled with 0; missing emissions stay null.
    """
    fleet = vehicle_stock.withColumn("fleet", col("vehicle") / VEHICLES_PER_UNIT)
    wide = pivot(
        scopes, RUN_REGION_YEAR_KEY, "scope", {scope: scope for scope in SCOPES}
    )
    wide = join_by_year(wide, _total_supply(supply), RUN_REGION_KEY, "supply")
    wide = join_by_year(wide, fleet, RUN_REGION_KEY, "fleet")
    wide = with_peak_intensity(
        wide, RUN_REGION_KEY, {"ele": ("ele", "supply"), "trp": ("trp", "fleet")}
    )
    counterfactuals = {
        "ele_bau": business_as_usual("ele", "supply"),
        "trp_bau": business_as_usual("trp", "fleet"),
    }
    return (
        wide.withColumns(
            {scope: coalesce(scope, lit(0.0)) for scope in CAPTURE_SCOPES}
            | counterfactuals
        )
        .unpivot(RUN_REGION_YEAR_KEY, [*SCOPES, *counterfactuals], "scope", "value")
        .filter(col("value").isNotNull() | ~col("scope").isin(*counterfactuals))
    )


def power_intensity(scopes: DataFrame, supply: DataFrame) -> DataFrame:
    """Join power emissions to electricity supply, and compute the carbon intensity and its peak."""
    emissions = scopes.filter(col("scope") == "ele").select(
        *RUN_REGION_YEAR_KEY, col("value").alias("co2")
    )
    joined = drop_nulls(
        join_by_year(emissions, _total_supply(supply), RUN_REGION_KEY, "supply"),
        "supply",
    )
    return with_peak_intensity(
        joined, RUN_REGION_KEY, {"ele": ("co2", "supply")}
    ).selectExpr(
        *RUN_REGION_YEAR_KEY,
        "co2",
        "supply",
        "ele_intensity AS intensity",
        "ele_peak.intensity AS peak_intensity",
        "ele_peak.year AS peak_year",
    )


def _total_supply(supply: DataFrame) -> DataFrame:
    return filter_variables(supply, [ELECTRICITY]).select(
        *RUN_REGION_YEAR_KEY, col("value").alias("supply")
    )


def _build_emissions(build: Build) -> DataFrame:
    observations, vehicle_stock = build.work.tables("observations", "vehicle_stock")
    supply = SUPPLY_PRODUCT.read(build.work)
    return build.in_common_unit(
        select_scope_inputs(observations),
        lambda inputs: yearly_emissions(
            interpolate_scopes(inputs), supply, vehicle_stock
        ),
    )


EMISSIONS_PRODUCT = Product(
    name="co2_emissions_yearly",
    schema=SCHEMA,
    key=(*RUN_REGION_KEY, "scope", "year"),
    recipe=_build_emissions,
    tables=("observations", "vehicle_stock"),
    upstream=(SUPPLY_PRODUCT,),
)


def co2_emissions_yearly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build yearly CO2 emissions and capture in seven scopes, plus business as usual for power and transport.

    A run's abatement in a sector is the difference between its business-as-usual scope and its emissions.
    """
    return EMISSIONS_PRODUCT.provide(Workspace(spark, data_dir, output_dir))


def co2_scopes_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported emission and capture scopes by year, before missing scopes and counterfactuals are added."""
    inputs = select_scope_inputs(read_table(spark, data_dir, "observations"))
    return (
        interpolate_scopes(inputs)
        .withColumn("unit", inputs.agg(first_unit()).scalar())
        .select(SCHEMA.names)
    )


def electricity_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carbon intensity of power in Mt per EJ and its peak, which determines the business-as-usual path."""
    observations = read_table(spark, data_dir, "observations")
    supply = yearly_supply(
        select_supply_inputs(observations),
        read_table(spark, data_dir, "run_corrections"),
    )
    return power_intensity(
        interpolate_scopes(select_scope_inputs(observations, ["ele"])), supply
    )
