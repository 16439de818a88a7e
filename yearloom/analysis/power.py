"""Power sector indicators: renewable shares, capacity factors and capacity additions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from yearloom.functions.curves import fit_curve, evaluate_yearly
from yearloom.functions.numeric import EPSILON
from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.selection import filter_product_scope
from yearloom.operators.series import collect_series
from yearloom.products.capacity import capacity_rows
from yearloom.products.supply import SUPPLY_PRODUCT
from yearloom.sources.tables import Workspace, read_table, read_tables
from yearloom.vocabulary import (
    CAPACITY_VARIABLES,
    CAPACITY_PREFIX,
    RUN_REGION_KEY,
    RUN_REGION_YEAR_KEY,
    REGIONAL_SERIES_KEY,
    SUPPLY_VARIABLES,
)

# Energy generated by 1 GW running at full load for one year (8760 hours).
EJ_PER_GW_YEAR = 0.031536

MILESTONES = {"year_25": 0.25, "year_50": 0.5}


def compute_share_milestones(supply: DataFrame) -> DataFrame:
    """Return the first year the combined solar and wind share of supply reaches each milestone, and its final value."""
    wide_df = pivot(
        supply,
        RUN_REGION_YEAR_KEY,
        "variable",
        {name: SUPPLY_VARIABLES[name] for name in ("ele", "solar", "wind")},
    )
    share = (col("solar") + col("wind")) / col("ele")
    milestone_aggs = [
        F.min(when(share >= threshold - EPSILON, col("year"))).alias(name)
        for name, threshold in MILESTONES.items()
    ]
    return (
        drop_nulls(wide_df, "solar", "wind")
        .filter(col("ele") > EPSILON)
        .groupBy(RUN_REGION_KEY)
        .agg(
            *milestone_aggs,
            F.max("year").alias("last_year"),
            max_by(share, "year").alias("last_share"),
        )
    )


def compute_capacity_factors(observations: DataFrame) -> DataFrame:
    """Compute capacity factors (supply divided by maximum possible output) per model, region and technology."""
    pivot_columns = {
        f"{name}_gw": CAPACITY_VARIABLES[name] for name in CAPACITY_VARIABLES
    } | {f"{name}_ej": SUPPLY_VARIABLES[name] for name in CAPACITY_VARIABLES}
    stack_args = ", ".join(
        f"'{variable.removeprefix(CAPACITY_PREFIX)}', {name}_gw, {name}_ej"
        for name, variable in CAPACITY_VARIABLES.items()
    )
    capacity_factor = col("supply") / (col("capacity") * EJ_PER_GW_YEAR)
    return (
        pivot(
            filter_product_scope(observations),
            RUN_REGION_YEAR_KEY,
            "variable",
            pivot_columns,
        )
        .selectExpr(
            "model",
            "region",
            f"stack({len(CAPACITY_VARIABLES)}, {stack_args}) AS (technology, capacity, supply)",
        )
        .filter((col("capacity") > 0) & col("supply").isNotNull())
        .groupBy("model", "region", "technology")
        .agg(
            count("*").alias("points"),
            (F.sum("supply") / (F.sum("capacity") * EJ_PER_GW_YEAR)).alias(
                "weighted_factor"
            ),
            F.min(capacity_factor).alias("min_factor"),
            F.max(capacity_factor).alias("max_factor"),
        )
    )


def compute_capacity_additions(capacity: DataFrame, lifetime: int) -> DataFrame:
    """Return yearly ``capacity`` with the amounts ``added`` and ``retired``, given a plant ``lifetime`` in years.

    Plants never retire early, so each year's addition depends on earlier additions. The recurrence is computed
    as a fold over the years of each series.
    """
    surviving_expr = (
        f"(built.standing - coalesce(get(built.added, {lifetime - 1}), 0D))"
    )
    additions_expr = f"""
        aggregate(
            needed,
            struct(0D AS standing, CAST(array() AS array<double>) AS added),
            (built, need) -> IF(
                need - {surviving_expr} < {EPSILON},
                struct({surviving_expr} AS standing, array_prepend(built.added, 0D) AS added),
                struct(need AS standing, array_prepend(built.added, need - {surviving_expr}) AS added)),
            built -> reverse(built.added))"""
    return (
        collect_series(capacity, REGIONAL_SERIES_KEY)
        .withColumn("curve", fit_curve("knots", "linear"))
        .withColumn("needed", evaluate_yearly("curve"))
        .selectExpr("*", f"{additions_expr} AS additions")
        .selectExpr("*", "posexplode_outer(additions) AS (i, added)")
        .selectExpr(
            *REGIONAL_SERIES_KEY,
            "first_year + i AS year",
            "needed[i] AS capacity",
            "added",
            f"coalesce(get(additions, i - {lifetime}), 0D) AS retired",
        )
    )


def renewable_share_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the years in which solar and wind first supply a quarter and a half of electricity."""
    return compute_share_milestones(
        SUPPLY_PRODUCT.provide(Workspace(spark, data_dir, output_dir))
    )


def implied_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check capacity against supply using each model's implied solar and wind capacity factors."""
    return compute_capacity_factors(read_table(spark, data_dir, "observations"))


def gross_capacity_additions(
    spark: SparkSession, data_dir: str, lifetime: int = 25
) -> DataFrame:
    """Compute yearly solar and wind capacity additions, including replacements, for estimating metal demand."""
    capacity = capacity_rows(*read_tables(spark, data_dir, "observations", "run_lists"))
    return compute_capacity_additions(capacity, lifetime)
