"""Find the regions missing from each run of a product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
)

from yearloom.coverage.checked_products import read_product
from yearloom.operators.partitioning import prepare_lookup
from yearloom.operators.selection import collect_region_names
from yearloom.products.capacity import CAPACITY_PRODUCT, capacity_inputs
from yearloom.sources.tables import read_table, read_tables
from yearloom.vocabulary import RUN_REGION_KEY, RUN_KEY, SERIES_KEY


def compute_region_presence(df: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Return one row per run in ``df`` and listed region, with a ``present`` flag and the model's scenario counts."""
    region = col("region")
    presence = (
        df.select(RUN_REGION_KEY)
        .distinct()
        .groupBy(RUN_KEY)
        .agg(collect_list(when(region.isin(*regions), region)).alias("covered"))
        .withColumn("region", explode(lit(list(regions)).cast("array<string>")))
        .select(*RUN_REGION_KEY, array_contains("covered", region).alias("present"))
    )
    model_counts = presence.groupBy("model", "region").agg(
        count("*").alias("model_scenarios"),
        count_if("present").alias("region_scenarios"),
    )
    return presence.join(prepare_lookup(model_counts), ["model", "region"]).select(
        *RUN_REGION_KEY, "present", "model_scenarios", "region_scenarios"
    )


def capacity_region_gaps(
    spark: SparkSession, data_dir: str, product_path: str | None = None
) -> DataFrame:
    """List each model's scenarios in the capacity product, and in which regions each is present or missing."""
    if product_path:
        capacity = read_product(spark, product_path, CAPACITY_PRODUCT)
    else:
        observations, run_lists = read_tables(
            spark, data_dir, "observations", "run_lists"
        )
        capacity = capacity_inputs(
            observations.select(*SERIES_KEY, "category").distinct(), run_lists
        )
    return compute_region_presence(
        capacity, collect_region_names(read_table(spark, data_dir, "region_list"))
    )
