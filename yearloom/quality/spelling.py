"""Detect and standardize inconsistent units and variable names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from yearloom.functions.names import normalize_name
from yearloom.operators.partitioning import broadcast_if_small
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace, read_table
from yearloom.vocabulary import RUN_KEY

# Maps each alternative unit to the canonical unit that the products assume and the divisor that converts to it.
UNIT_CONVERSIONS = {
    "EJ/a": ("EJ/yr", 1),
    "PJ/yr": ("EJ/yr", 1000),
    "MW": ("GW", 1000),
    "kt CO2/yr": ("Mt CO2/yr", 1000),
}


def find_mixed_units(observations: DataFrame) -> DataFrame:
    """List the units of each variable that has several, including null, and flag the most frequent as ``usual``."""
    unit_counts = (
        observations.groupBy("variable", "unit", *RUN_KEY)
        .count()
        .groupBy("variable", "unit")
        .agg(F.sum("count").alias("row_count"), count("*").alias("runs"))
    )
    sort_key = struct(-col("row_count"), col("unit").isNull(), "unit")
    mixed_unit_variables = (
        unit_counts.groupBy("variable")
        .agg(
            count("*").alias("units"),
            F.sum("row_count").alias("rows"),
            F.min(sort_key)["unit"].alias("usual"),
        )
        .filter(col("units") > 1)
    )
    return unit_counts.join(mixed_unit_variables, "variable").selectExpr(
        "variable",
        "unit",
        "row_count",
        "runs",
        "row_count / rows AS share",
        "unit <=> usual AS usual",
    )


def find_misspelt_variables(observations: DataFrame) -> DataFrame:
    """Return, per model, the variable names that differ from a more frequent one only by case or surrounding spaces."""
    name_counts = stage(
        observations.groupBy("variable", *RUN_KEY)
        .count()
        .groupBy("model", "variable")
        .agg(F.sum("count").alias("row_count"), count("*").alias("scenarios"))
        .withColumn("folded", normalize_name(col("variable")))
    )
    canonical_names = (
        name_counts.groupBy("folded", "variable")
        .agg(F.sum("row_count").alias("rows"))
        .groupBy("folded")
        .agg(F.min(struct(-col("rows"), "variable"))["variable"].alias("usual_name"))
    )
    return (
        name_counts.join(canonical_names, "folded")
        .filter(col("variable") != col("usual_name"))
        .select("model", "variable", "usual_name", "row_count", "scenarios")
    )


def standardized(observations: DataFrame) -> DataFrame:
    """Rename misspelt variables and convert known alternative units to canonical units, keeping all rows."""
    name_mapping = (
        find_misspelt_variables(observations)
        .select("variable", "usual_name")
        .distinct()
    )
    unit, value = col("unit"), col("value")
    for source_unit, (canonical_unit, divisor) in UNIT_CONVERSIONS.items():
        matches_unit = col("unit") == source_unit
        unit = when(matches_unit, canonical_unit).otherwise(unit)
        value = when(matches_unit, col("value") / divisor).otherwise(value)
    return (
        observations.join(broadcast_if_small(stage(name_mapping)), "variable", "left")
        .withColumns(
            {
                "variable": coalesce("usual_name", "variable"),
                "unit": unit,
                "value": value,
            }
        )
        .select(observations.columns)
    )


def unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variables with more than one unit, since the products assign a single unit to all rows."""
    return find_mixed_units(read_table(spark, data_dir, "observations"))


def variable_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variable name variants that differ only by case or surrounding spaces, which the products silently drop."""
    return find_misspelt_variables(read_table(spark, data_dir, "observations"))


def standardize_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the observations with canonical names and units, so products do not drop or misread series."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.dataset("standardized_observations").write(
        standardized(workspace.table("observations")), "scale"
    )
