"""Vehicle and metal demand indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from yearloom.operators.runs import get_categorized_runs
from yearloom.operators.series import join_by_year
from yearloom.products.income import INCOME_PRODUCT
from yearloom.products.product import build_products
from yearloom.products.transport import TRANSPORT_PRODUCT
from yearloom.sources.demand import filter_demand_by_technology
from yearloom.sources.tables import Workspace, read_tables
from yearloom.vocabulary import RUN_REGION_KEY, RUN_REGION_YEAR_KEY, RUN_KEY

MJ_PER_EJ = 1e12
MJ_PER_KWH = 3.6


def join_vehicle_stock(df: DataFrame, vehicle_stock: DataFrame) -> DataFrame:
    """Join the ``vehicle`` count on run, region and year, keeping only rows where it is positive."""
    return join_by_year(df, vehicle_stock, RUN_REGION_KEY, "vehicle").filter(
        col("vehicle") > 0
    )


def compute_vehicle_indicators(
    transport: DataFrame, income: DataFrame, vehicle_stock: DataFrame
) -> DataFrame:
    """Compute electricity use per vehicle, GDP per capita and vehicles per thousand people.

    The per-capita indicators are null where population is missing or zero.
    """
    vehicle_count = col("vehicle")
    return (
        join_vehicle_stock(transport, vehicle_stock)
        .join(income.filter(col("population") != 0), RUN_REGION_YEAR_KEY, "left")
        .select(
            "category",
            *RUN_REGION_YEAR_KEY,
            vehicle_count,
            (col("trp_ele_ev") * MJ_PER_EJ / MJ_PER_KWH / vehicle_count).alias(
                "kwh_per_vehicle"
            ),
            "gdp_per_cap",
            (1000 * vehicle_count / col("population")).alias("vehicles_per_1000"),
        )
    )


def aggregate_demand_by_category(
    element_demand: DataFrame, run_categories: DataFrame
) -> DataFrame:
    """Return the mean demand, maximum demand and highest-demand run per category, region, element and year."""
    run_demand = (
        filter_demand_by_technology(element_demand.dropna())
        .groupBy(*RUN_REGION_YEAR_KEY, "element", "subdim")
        .agg(F.max("value").alias("value"))
        .groupBy(*RUN_REGION_YEAR_KEY, "element")
        .agg(F.round(F.sum("value"), 6).alias("demand"))
    )
    top_run = F.min(struct(-col("demand"), *RUN_KEY))
    return (
        run_demand.join(get_categorized_runs(run_categories), RUN_KEY)
        .groupBy("category", "region", "element", "year")
        .agg(
            count("*").alias("runs"),
            avg("demand").alias("mean_demand"),
            F.max("demand").alias("max_demand"),
            top_run["model"].alias("top_model"),
            top_run["scenario"].alias("top_scenario"),
        )
    )


def electricity_per_vehicle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute electric vehicle indicators from income, vehicle stock and transport electricity."""
    workspace = Workspace(spark, data_dir, output_dir)
    vehicle_stock = workspace.table("vehicle_stock")
    build_products(workspace, [TRANSPORT_PRODUCT, INCOME_PRODUCT])
    return compute_vehicle_indicators(
        TRANSPORT_PRODUCT.read(workspace), INCOME_PRODUCT.read(workspace), vehicle_stock
    )


def element_demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metal demand across warming categories and identify the run with the highest demand in each."""
    return aggregate_demand_by_category(
        *read_tables(spark, data_dir, "element_demand", "run_categories")
    )
