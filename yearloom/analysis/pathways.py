"""Indicators for individual CO2 pathways."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from yearloom.operators.reshape import pivot
from yearloom.operators.selection import filter_variables
from yearloom.operators.series import collect_series
from yearloom.sources.tables import read_table
from yearloom.vocabulary import CO2, FINAL_ENERGY, GDP, RUN_REGION_KEY, POPULATION

MT_PER_GT = 1000

_PATHWAY_KEYS = ["scale", *RUN_REGION_KEY]


def compute_pathway_milestones(
    observations: DataFrame, budget_start_year: int = 2020, budget_end_year: int = 2100
) -> DataFrame:
    """Compute each pathway's peak, net-zero year and cumulative emissions, interpolating linearly between points."""
    segments = (
        collect_series(filter_variables(observations, [CO2]), _PATHWAY_KEYS)
        .selectExpr("*", "posexplode_outer(knots) AS (i, here)")
        .selectExpr("*", "get(knots, i + 1) AS next")
    )
    year, value, next_year, next_value = map(
        col, ["here.year", "here.value", "next.year", "next.value"]
    )
    peak = F.max(struct(value, -year, year))
    zero_crossing = when(
        (value > 0) & (next_value <= 0),
        year + (next_year - year) * value / (value - next_value),
    )

    start = greatest(year, lit(budget_start_year))
    end = least(next_year, lit(budget_end_year))
    midpoint_value = value + (next_value - value) * ((start + end) / 2 - year) / (
        next_year - year
    )
    cumulative_emissions = F.sum(when(end > start, midpoint_value * (end - start)))
    covers_budget_period = (F.min(year) <= budget_start_year) & (
        F.max(year) >= budget_end_year
    )
    return segments.groupBy(_PATHWAY_KEYS).agg(
        peak["year"].alias("peak_year"),
        peak["value"].alias("peak_value"),
        F.min(zero_crossing).alias("net_zero_year"),
        when(covers_budget_period, cumulative_emissions / MT_PER_GT).alias("budget_gt"),
    )


def compute_kaya_factors(observations: DataFrame, base_year: int = 2020) -> DataFrame:
    """Compute the four Kaya identity factors and their product, each relative to the base year."""
    pivot_columns = {
        "people": POPULATION,
        "gdp": GDP,
        "energy": FINAL_ENERGY,
        "co2": CO2,
    }
    population, gdp, energy, co2 = map(col, pivot_columns)
    year = col("year")
    valid_df = pivot(
        observations.filter(year >= base_year),
        [*_PATHWAY_KEYS, "year"],
        "variable",
        pivot_columns,
    ).filter((population > 0) & (gdp > 0) & (energy > 0) & co2.isNotNull())
    factors = {
        "population_factor": population,
        "income_factor": gdp / population,
        "energy_factor": energy / gdp,
        "carbon_factor": co2 / energy,
        "emission_factor": co2,
    }
    current_factors = struct(*[factor.alias(name) for name, factor in factors.items()])
    base_factors = F.max(when((year == base_year) & (co2 > 0), current_factors)).over(
        Window.partitionBy(_PATHWAY_KEYS)
    )
    return (
        valid_df.withColumns({"now": current_factors, "base": base_factors})
        .filter((year > base_year) & col("base").isNotNull())
        .selectExpr(
            *_PATHWAY_KEYS,
            "year",
            *[f"now.{name} / base.{name} AS {name}" for name in factors],
        )
    )


def net_zero_and_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak, net-zero year and cumulative 2020-2100 emissions of each CO2 pathway."""
    return compute_pathway_milestones(read_table(spark, data_dir, "observations"))


def emission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in CO2 emissions since 2020 into population, income, energy and carbon factors."""
    return compute_kaya_factors(read_table(spark, data_dir, "observations"))
