"""Inputs for coverage checks, read from a written product or derived from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from yearloom.operators.runs import distinct_runs, without_excluded
from yearloom.operators.selection import filter_product_scope, filter_variables
from yearloom.products.emissions import EMISSIONS_PRODUCT, select_scope_inputs
from yearloom.products.product import Product
from yearloom.products.supply import SUPPLY_PRODUCT, select_supply_inputs
from yearloom.products.transport import TRANSPORT_PRODUCT
from yearloom.sources.schemas import conform_to_schema
from yearloom.sources.tables import read_parquet, read_table, read_tables
from yearloom.vocabulary import RUN_REGION_KEY, TRANSPORT_VARIABLES


def read_product(spark: SparkSession, path: str, product: Product) -> DataFrame:
    """Read a product from a published dataset or plain Parquet files and validate its schema."""
    return conform_to_schema(read_parquet(spark, path), product.schema, product.name)


def supply_runs(
    spark: SparkSession, data_dir: str, product_path: str | None
) -> DataFrame:
    if product_path:
        return distinct_runs(read_product(spark, product_path, SUPPLY_PRODUCT))
    return distinct_runs(
        select_supply_inputs(read_table(spark, data_dir, "observations"))
    )


def emissions_runs(
    spark: SparkSession, data_dir: str, product_path: str | None
) -> DataFrame:
    if product_path:
        return distinct_runs(read_product(spark, product_path, EMISSIONS_PRODUCT))
    return distinct_runs(
        select_scope_inputs(read_table(spark, data_dir, "observations"))
    )


def transport_runs(
    spark: SparkSession, data_dir: str, product_path: str | None
) -> DataFrame:
    if product_path:
        return distinct_runs(read_product(spark, product_path, TRANSPORT_PRODUCT))
    observations, run_lists, ratios = read_tables(
        spark, data_dir, "observations", "run_lists", "region_ratios"
    )
    run_regions = (
        filter_variables(
            filter_product_scope(observations), [TRANSPORT_VARIABLES["electricity"]]
        )
        .select(RUN_REGION_KEY)
        .distinct()
    )
    return without_excluded(
        distinct_runs(run_regions.join(ratios, "region")), run_lists
    )
