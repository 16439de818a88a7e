"""Avoided emissions relative to business as usual (BAU), and their attribution to technologies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from yearloom.functions.numeric import is_finite, snap_to_zero
from yearloom.operators.partitioning import spread
from yearloom.operators.reshape import pivot
from yearloom.products.emissions import EMISSIONS_PRODUCT, SECTORS
from yearloom.products.product import build_products
from yearloom.products.shares import SHARES_PRODUCT, SHARE_COLUMNS, TECHNOLOGIES
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import RUN_REGION_KEY, RUN_REGION_YEAR_KEY


def compute_yearly_savings(
    emissions: DataFrame,
    sectors: Sequence[str] = SECTORS,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Return ``actual``, ``bau`` and their difference, ``saving``, for each sector and year where both are finite.

    If given, ``shares`` must have at most one row per run, region and year. Its non-key columns are added to the
    result, and ``has_shares`` is true where it has a matching row. It is unioned with the emissions so that both use
    a single shuffle, which leaves the result partitioned by run and region.
    """
    scopes = [scope for sector in sectors for scope in (sector, f"{sector}_bau")]
    stack_args = ", ".join(f"'{sector}', {sector}, {sector}_bau" for sector in sectors)
    actual, bau = col("actual"), col("bau")
    df, extra_columns = emissions, []
    if shares is not None:
        shares = shares.withColumn("has_shares", lit(True))
        extra_columns = [
            name for name in shares.columns if name not in RUN_REGION_YEAR_KEY
        ]
        df = spread(
            df.unionByName(
                shares.withColumn("scope", lit(scopes[0])), allowMissingColumns=True
            ),
            RUN_REGION_KEY,
        )
    extra_aggs = [F.max(name).alias(name) for name in extra_columns]
    return (
        pivot(
            df,
            RUN_REGION_YEAR_KEY,
            "scope",
            {scope: scope for scope in scopes},
            *extra_aggs,
        )
        .selectExpr(
            *RUN_REGION_YEAR_KEY,
            *extra_columns,
            f"stack({len(sectors)}, {stack_args}) AS (sector, actual, bau)",
        )
        .filter(is_finite(actual) & is_finite(bau))
        .withColumn("saving", snap_to_zero(bau - actual))
    )


def compute_total_savings(emissions: DataFrame) -> DataFrame:
    """Sum the yearly savings per run, region and sector."""
    return (
        compute_yearly_savings(emissions)
        .groupBy(*RUN_REGION_KEY, "sector")
        .agg(
            count("*").alias("years"),
            F.sum("actual").alias("actual"),
            F.sum("bau").alias("bau"),
            F.sum("saving").alias("avoided"),
            F.min(when(col("saving") > 0, col("year"))).alias("first_saving_year"),
        )
    )


def attribute_power_savings(emissions: DataFrame, shares: DataFrame) -> DataFrame:
    """Allocate the power sector savings of each run and region to technologies by their yearly growth shares."""
    abatement_aggs = [
        F.sum(col("saving") * col(f"{technology}_share")).alias(technology)
        for technology in TECHNOLOGIES
    ]
    return (
        compute_yearly_savings(
            emissions, ["ele"], shares.select(*RUN_REGION_YEAR_KEY, *SHARE_COLUMNS)
        )
        .filter("has_shares")
        .groupBy(RUN_REGION_KEY)
        .agg(count("*").alias("years"), *abatement_aggs)
        .unpivot([*RUN_REGION_KEY, "years"], list(TECHNOLOGIES), "technology", "abated")
        .select(*RUN_REGION_KEY, "technology", "years", "abated")
    )


def avoided_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each run's avoided power and transport emissions relative to business as usual, in Mt."""
    return compute_total_savings(
        EMISSIONS_PRODUCT.provide(Workspace(spark, data_dir, output_dir))
    )


def abatement_by_technology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute avoided power emissions to PV, CSP, onshore and offshore wind by their growth shares."""
    workspace = Workspace(spark, data_dir, output_dir)
    build_products(workspace, [EMISSIONS_PRODUCT, SHARES_PRODUCT])
    return attribute_power_savings(
        EMISSIONS_PRODUCT.read(workspace), SHARES_PRODUCT.read(workspace)
    )
