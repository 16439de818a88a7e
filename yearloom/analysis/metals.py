"""Metal demand per unit of avoided emissions for electric vehicles, PV and wind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from yearloom.analysis.abatement import compute_yearly_savings
from yearloom.operators.interpolate import interpolate_yearly
from yearloom.operators.series import lookup_year_value, build_year_lookup
from yearloom.products.emissions import EMISSIONS_PRODUCT
from yearloom.products.product import build_products
from yearloom.products.shares import SHARES_PRODUCT
from yearloom.sources.demand import filter_demand_by_technology
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import RUN_REGION_KEY, RUN_REGION_YEAR_KEY

# Savings at or below this threshold (in Mt) are too small to use as a denominator.
MIN_SAVING = 1e-6


def compute_savings_by_technology(emissions: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the yearly ``saving`` per technology (``subdim``).

    Transport savings are attributed to ``ev``; power savings are allocated to ``pv`` and ``wind`` by growth share.
    """
    shares = shares.selectExpr(
        *RUN_REGION_YEAR_KEY, "pv_share", "onshore_share + offshore_share AS wind_share"
    )
    attribution_expr = "stack(3, 'ev', saving, 'pv', saving * pv_share, 'wind', saving * wind_share) AS (subdim, saving)"
    return (
        compute_yearly_savings(emissions, ["ele", "trp"], shares)
        .selectExpr(*RUN_REGION_YEAR_KEY, "sector", "has_shares", attribution_expr)
        .filter("IF(subdim = 'ev', sector = 'trp', sector = 'ele' AND has_shares)")
        .select(*RUN_REGION_YEAR_KEY, "subdim", "saving")
    )


def compute_metal_intensities(demand: DataFrame, savings: DataFrame) -> DataFrame:
    """Compute total demand, total savings and their ratio per run, region, technology and element.

    Only years with both demand and savings are included.
    """
    series_keys = [*RUN_REGION_KEY, "subdim", "element"]
    technology_demand = filter_demand_by_technology(demand.dropna()).filter(
        col("subdim").isin("ev", "pv", "wind")
    )
    return (
        interpolate_yearly(
            technology_demand,
            series_keys,
            method="linear",
            beside=build_year_lookup(savings, [*RUN_REGION_KEY, "subdim"], "saving"),
        )
        .withColumn("saving", lookup_year_value("saving"))
        .filter(col("saving").isNotNull())
        .groupBy(series_keys)
        .agg(
            count("*").alias("years"),
            F.sum("value").alias("demand_kt"),
            F.sum("saving").alias("avoided_mt"),
        )
        .withColumn(
            "kt_per_mt",
            when(col("avoided_mt") > MIN_SAVING, try_divide("demand_kt", "avoided_mt")),
        )
    )


def metal_per_avoided_co2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the demand for each metal, in kt per Mt of CO2 avoided, for electric vehicles, PV and wind.

    Demand is linearly interpolated between reported years and is not extrapolated.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    demand = workspace.table("element_demand")
    build_products(workspace, [EMISSIONS_PRODUCT, SHARES_PRODUCT])
    return compute_metal_intensities(
        demand,
        compute_savings_by_technology(
            EMISSIONS_PRODUCT.read(workspace), SHARES_PRODUCT.read(workspace)
        ),
    )
