"""Audits of the products' business rules: corrections, imputed technologies and counterfactuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    posexplode_outer,
    substring_index,
    when,
)

from yearloom.functions.curves import evaluate_yearly
from yearloom.functions.numeric import EPSILON, is_finite, snap_to_zero
from yearloom.operators.runs import filter_to_runs
from yearloom.products.emissions import EMISSIONS_PRODUCT, SECTORS
from yearloom.products.shares import SHARES_PRODUCT
from yearloom.products.supply import supply_curves, select_supply_inputs
from yearloom.sources.tables import Workspace, read_tables
from yearloom.vocabulary import RUN_REGION_KEY, RUN_KEY


def summarize_correction_effects(
    inputs: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return each correction's counts of replaced and uncorrected yearly values, and its maximum absolute change."""
    referenced_runs = corrections.select(
        "model", explode(array("target_scenario", "source_scenario")).alias("scenario")
    )
    yearly = (
        supply_curves(filter_to_runs(inputs, referenced_runs), corrections)
        .select("*", evaluate_yearly("source").alias("source_values"))
        .select("*", posexplode_outer(evaluate_yearly("own")).alias("i", "value"))
        .withColumn(
            "replacement",
            expr("get(source_values, i + own[0].first - source[0].first)"),
        )
    )
    change = greatest("replacement", lit(0.0)) - greatest("value", lit(0.0))
    effects = yearly.groupBy("model", col("scenario").alias("target_scenario")).agg(
        count("replacement").alias("replaced"),
        count_if(col("replacement").isNull()).alias("left_uncorrected"),
        F.max(when(col("replacement").isNotNull(), F.abs(snap_to_zero(change)))).alias(
            "max_change"
        ),
    )
    return corrections.join(effects, ["model", "target_scenario"], "left").fillna(
        0, ["replaced", "left_uncorrected"]
    )


def find_split_mismatches(shares: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Count, per run and energy source, the region-years in which its two technologies do not sum to its total."""
    unpivot_expr = "stack(2, 'solar', solar, pv + csp, 'wind', wind, onshore + offshore) AS (source, total, parts)"
    difference = col("parts") - col("total")
    threshold = EPSILON + tolerance * col("total")
    return (
        shares.selectExpr(*RUN_KEY, unpivot_expr)
        .groupBy(*RUN_KEY, "source")
        .agg(
            count("*").alias("cases"),
            count_if(difference > threshold).alias("above"),
            count_if(difference < -threshold).alias("below"),
            F.max(F.abs(difference)).alias("max_gap"),
        )
        .filter(col("above") + col("below") > 0)
    )


def find_invalid_counterfactuals(emissions: DataFrame) -> DataFrame:
    """Return each run, region and sector with a year that has emissions but no finite business-as-usual value."""
    is_bau = col("scope").endswith("_bau")
    sector_emissions = emissions.filter(
        col("scope").isin(*SECTORS, *(f"{sector}_bau" for sector in SECTORS))
    )
    return (
        sector_emissions.filter(col("value").isNotNull())
        .groupBy(*RUN_REGION_KEY, substring_index("scope", "_", 1).alias("sector"))
        .agg(
            count_if(~is_bau).alias("years"),
            (count_if(~is_bau) - count_if(is_bau)).alias("without_activity"),
            count_if(is_bau & ~is_finite(col("value"))).alias("not_finite"),
        )
        .filter(col("without_activity") + col("not_finite") > 0)
    )


def supply_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each correction's impact on yearly supply, to find no-op or partially applied corrections."""
    observations, corrections = read_tables(
        spark, data_dir, "observations", "run_corrections"
    )
    return summarize_correction_effects(select_supply_inputs(observations), corrections)


def technology_split_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the runs whose growth shares are based on technologies that do not sum to their solar or wind supply.

    For example, if a run reports CSP but no PV, all its solar is attributed to PV, so its CSP is double-counted.
    """
    return find_split_mismatches(
        SHARES_PRODUCT.provide(Workspace(spark, data_dir, output_dir))
    )


def counterfactual_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find business-as-usual values that are missing (no supply or vehicle data) or infinite (a zero in that data).

    These years are silently excluded from every sum of avoided emissions.
    """
    return find_invalid_counterfactuals(
        EMISSIONS_PRODUCT.provide(Workspace(spark, data_dir, output_dir))
    )
