"""Aggregation consistency checks across the variable hierarchy and across regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode

from yearloom.functions.names import parent
from yearloom.functions.numeric import EPSILON
from yearloom.operators import strips
from yearloom.operators.selection import collect_region_names
from yearloom.sources.tables import read_table
from yearloom.vocabulary import (
    RUN_REGION_KEY,
    PRICE_PREFIX,
    REGIONAL_SCALE,
    RUN_KEY,
    SERIES_KEY,
    WORLD,
    WORLD_SCALE,
)


def compare_child_sums(observations: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Count the ``cases`` where direct children sum to ``above`` or ``below`` their parent, per model and parent.

    Each series is exploded into two rows, keyed by its own variable and by its parent, so a single aggregation
    groups parents with their children without a join.
    """
    variable = col("variable")
    exploded_df = strips.pack(observations, SERIES_KEY).select(
        "*", posexplode(array(variable, parent(variable))).alias("generation", "parent")
    )
    sums_df = (
        exploded_df.filter(col("parent").isNotNull())
        .groupBy("scale", *RUN_REGION_KEY, "parent", "origin")
        .agg(
            strips.agg_across_strips("sum", "value", where="generation = 1").alias(
                "children"
            ),
            strips.agg_across_strips("max", "value", where="generation = 0").alias(
                "total"
            ),
        )
    )
    diff = col("children") - col("total")
    threshold = EPSILON + tolerance * F.abs("total")
    return (
        strips.unpack(sums_df, "children", "total")
        .filter(col("total").isNotNull())
        .groupBy("model", "parent")
        .agg(
            count("*").alias("cases"),
            count_if(diff > threshold).alias("above"),
            count_if(diff < -threshold).alias("below"),
        )
    )


def compare_regional_sums(
    observations: DataFrame, regions: Sequence[str], tolerance: float = 0.05
) -> DataFrame:
    """Compare regional sums with world values per run and variable, for years with data for all ``regions``."""
    scale, region = col("scale"), col("region")
    additive_df = observations.filter(~col("variable").startswith(PRICE_PREFIX))
    filtered_df = additive_df.filter(
        (scale == REGIONAL_SCALE) | ((scale == WORLD_SCALE) & (region == WORLD))
    )
    sums_df = (
        strips.pack(filtered_df, SERIES_KEY)
        .withColumns(
            {"is_region": scale == REGIONAL_SCALE, "is_listed": region.isin(*regions)}
        )
        .groupBy(*RUN_KEY, "variable", "origin")
        .agg(
            strips.agg_across_strips("max", "value", where="NOT is_region").alias(
                "world"
            ),
            strips.agg_across_strips("sum", "value", where="is_region").alias("total"),
            strips.agg_across_strips(
                "count", "value", where="is_region AND is_listed"
            ).alias("listed"),
        )
    )
    world, total = col("world"), col("total")
    return (
        strips.unpack(sums_df, "world", "total", "listed")
        .filter((world != 0) & (col("listed") == len(regions)))
        .groupBy(*RUN_KEY, "variable")
        .agg(
            count("*").alias("years_checked"),
            count_if(F.abs(total - world) > EPSILON + tolerance * F.abs(world)).alias(
                "years_off"
            ),
            F.min(total / world).alias("min_ratio"),
            F.max(total / world).alias("max_ratio"),
        )
    )


def variable_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per model whether the reported child variables add up to their parent variable."""
    return compare_child_sums(read_table(spark, data_dir, "observations"))


def regions_against_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the regional values of each run add up to its world values."""
    regions = collect_region_names(read_table(spark, data_dir, "region_list"))
    return compare_regional_sums(read_table(spark, data_dir, "observations"), regions)
