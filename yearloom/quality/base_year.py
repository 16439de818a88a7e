"""Base year vetting and harmonization. The base year is historical, so all runs should agree on its values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, inline_outer, lit, try_divide

from yearloom.functions.numeric import EPSILON
from yearloom.operators.partitioning import prepare_lookup
from yearloom.operators.percentiles import exact_percentiles
from yearloom.operators.selection import filter_variables
from yearloom.operators.series import collect_series
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table
from yearloom.vocabulary import (
    CO2,
    ELECTRICITY,
    FINAL_ENERGY,
    GDP,
    RUN_REGION_KEY,
    POPULATION,
    SERIES_KEY,
)

BASE_YEAR = 2020
VETTED_VARIABLES = (CO2, FINAL_ENERGY, ELECTRICITY, GDP, POPULATION)

_PEER_GROUP_KEYS = ["scale", "region", "variable"]


def base_year_values(observations: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return each series' base year ``value`` with the ``median`` and size (``peers``) of its cross-run peer group."""
    base_year_rows = filter_variables(observations, variables).filter(
        col("year") == BASE_YEAR
    )
    values = stage(
        base_year_rows.groupBy(SERIES_KEY).agg(F.max("value").alias("value"))
    )
    medians = exact_percentiles(
        values, _PEER_GROUP_KEYS, {"median": 0.5}
    ).withColumnRenamed("n", "peers")
    return values.join(prepare_lookup(medians), _PEER_GROUP_KEYS)


def find_base_year_outliers(
    observations: DataFrame, tolerance: float = 0.25, min_peers: int = 5
) -> DataFrame:
    """Return the base year values whose relative deviation from the peer median exceeds ``tolerance``.

    Only peer groups with a positive median and at least ``min_peers`` values are checked.
    """
    return (
        base_year_values(observations, VETTED_VARIABLES)
        .filter((col("peers") >= min_peers) & (col("median") > 0))
        .select(
            *SERIES_KEY,
            "value",
            "median",
            (try_divide("value", "median") - 1).alias("deviation"),
            "peers"
        )
        .filter(F.abs("deviation") > tolerance + EPSILON)
    )


def harmonize_pathways(
    observations: DataFrame, variable: str, convergence_year: int = 2050
) -> DataFrame:
    """Shift pathways to start at the base year median. The offset decays linearly to zero by ``convergence_year``."""
    offsets = base_year_values(observations, [variable]).select(
        *SERIES_KEY, expr("median - value AS shift")
    )
    pathways = collect_series(
        filter_variables(observations, [variable]).filter(col("year") >= BASE_YEAR),
        SERIES_KEY,
    )
    weight = greatest(convergence_year - col("year"), lit(0)) / (
        convergence_year - BASE_YEAR
    )
    return (
        pathways.join(offsets, SERIES_KEY)
        .select("scale", *RUN_REGION_KEY, "shift", inline_outer("knots"))
        .select(
            "scale",
            *RUN_REGION_KEY,
            "year",
            "value",
            (col("value") + weight * col("shift")).alias("harmonized")
        )
    )


def base_year_vetting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the runs whose 2020 values are outliers, for example because of unit errors or placeholder values."""
    return find_base_year_outliers(read_table(spark, data_dir, "observations"))


def harmonize_to_base_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the CO2 pathways of all runs to the same 2020 value, with the offset decaying to zero by 2050."""
    return harmonize_pathways(read_table(spark, data_dir, "observations"), CO2)
