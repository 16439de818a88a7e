"""Reconcile components with their totals: derive missing totals and scale regional values to world totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from yearloom.functions.names import get_ancestor, get_depth
from yearloom.functions.numeric import EPSILON
from yearloom.operators import strips
from yearloom.operators.balancing import balance_matrix
from yearloom.operators.partitioning import spread
from yearloom.operators.reshape import pivot
from yearloom.operators.selection import filter_topics, collect_region_names
from yearloom.sources.tables import read_table
from yearloom.vocabulary import (
    OBSERVATION_KEY,
    RUN_REGION_KEY,
    RUN_REGION_YEAR_KEY,
    REGIONAL_SCALE,
    RUN_KEY,
    SERIES_KEY,
    SUPPLY_VARIABLES,
    WORLD,
    WORLD_SCALE,
)

# Topics in which a variable is the sum of its children.
ADDITIVE_TOPICS = ("Capacity", "Secondary Energy", "Carbon Sequestration")

TECHNOLOGIES = ("solar", "wind", "other")


def compute_missing_totals(observations: DataFrame) -> DataFrame:
    """Compute every unreported ancestor of a reported variable as the sum of its direct ``children``.

    Equivalent to a level-by-level rollup: a reported value contributes to each of its ancestors up to, but not
    including, the nearest reported one. Rows are repartitioned by run and region before being exploded by ancestor,
    so the exploded rows are never shuffled, regardless of the depth of the hierarchy.
    """
    partition_keys = ["scale", *RUN_REGION_KEY, "origin"]
    reported_df = spread(strips.pack(observations, SERIES_KEY), partition_keys)
    variable = col("variable")
    level = col("level")
    reported_year_mask = when(
        level == get_depth(variable), strips.non_null_year_mask("value")
    )
    ancestors = (
        reported_df.withColumn("level", explode(sequence(lit(1), get_depth(variable))))
        .withColumns(
            {
                "ancestor": get_ancestor(variable, level),
                "child": get_ancestor(variable, level + 1),
            }
        )
        .withColumn(
            "years",
            F.max(reported_year_mask).over(
                Window.partitionBy(*partition_keys, "ancestor")
            ),
        )
        .filter(level < get_depth(variable))
    )
    bottom_up_window = Window.partitionBy(*partition_keys, "variable").orderBy(
        level.desc()
    )
    contributions = (
        ancestors.withColumn(
            "covered", coalesce(bit_or("years").over(bottom_up_window), lit(0))
        )
        .filter(
            strips.non_null_year_mask("value").bitwiseOR(col("covered"))
            != col("covered")
        )
        .withColumn("value", strips.mask_years("value", "covered"))
    )
    totals = (
        contributions.groupBy(*partition_keys, "ancestor", "child")
        .agg(strips.agg_across_strips("sum", "value").alias("value"))
        .groupBy(*partition_keys, col("ancestor").alias("variable"))
        .agg(
            strips.agg_across_strips("sum", "value").alias("value"),
            strips.agg_across_strips("count", "value").alias("children"),
        )
    )
    return strips.unpack(totals, "value", "children").select(
        *OBSERVATION_KEY, "value", "children"
    )


def balance_regional_supply(
    observations: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Scale regional solar, wind and other supply to their world totals, preserving each region's overall share.

    A run and year is included only if all three are positive in every listed region and in the world.
    """
    scale, region = col("scale"), col("region")
    is_world = scale == WORLD_SCALE
    filtered_df = observations.filter(
        (is_world & (region == WORLD))
        | ((scale == REGIONAL_SCALE) & region.isin(*regions))
    )
    supply_mixes = (
        pivot(
            filtered_df,
            ["scale", *RUN_REGION_YEAR_KEY],
            "variable",
            {name: SUPPLY_VARIABLES[name] for name in ("ele", "solar", "wind")},
        )
        .withColumn("other", expr("ele - solar - wind"))
        .filter(col("other").isNotNull() & (least(*TECHNOLOGIES) > EPSILON))
        .withColumn(
            "mix",
            struct(
                is_world.alias("is_world"),
                "region",
                "ele",
                array(*TECHNOLOGIES).alias("parts"),
            ),
        )
    )
    supply_matrices = (
        supply_mixes.groupBy(*RUN_KEY, "year")
        .agg(count("*").alias("places"), sort_array(collect_list("mix")).alias("mixes"))
        .filter((col("places") == len(regions) + 1) & (col("places") > 1))
        .selectExpr(
            *RUN_KEY,
            "year",
            f"slice(mixes, 1, {len(regions)}) AS regions",
            "element_at(mixes, -1) AS world",
        )
        .selectExpr("*", "flatten(regions.parts) AS cells")
    )
    return (
        supply_matrices.withColumn(
            "fitted",
            balance_matrix(col("cells"), col("regions.ele"), col("world.parts")),
        )
        .selectExpr("*", "posexplode_outer(fitted) AS (i, balanced)")
        .select(
            *RUN_KEY,
            "year",
            expr(f"regions[int(i div {len(TECHNOLOGIES)})].region AS region"),
            lit(list(TECHNOLOGIES))[col("i") % len(TECHNOLOGIES)].alias("technology"),
            expr("cells[i] AS value"),
            "balanced",
        )
    )


def complete_variable_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing capacity, supply and capture totals by rolling up child variables through the hierarchy."""
    return compute_missing_totals(
        filter_topics(read_table(spark, data_dir, "observations"), ADDITIVE_TOPICS)
    )


def balance_supply_to_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile regional solar, wind and other electricity with the world totals, keeping regional proportions."""
    regions = collect_region_names(read_table(spark, data_dir, "region_list"))
    return balance_regional_supply(read_table(spark, data_dir, "observations"), regions)
