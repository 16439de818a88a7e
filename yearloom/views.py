"""Temporary views over the input tables and products for ad hoc SQL queries."""

from contextlib import suppress

from pyspark.sql import SparkSession

from yearloom.plans.build import PRODUCTS
from yearloom.sources.schemas import TABLE_SCHEMAS
from yearloom.sources.tables import Workspace


def register_views(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[str]:
    """Register each existing input table and built product as a temporary view of the same name. Return the view names."""
    workspace = Workspace(spark, data_dir, output_dir)
    views = {
        name: product.read(workspace)
        for name, product in PRODUCTS.items()
        if workspace.dataset(name).exists()
    }
    for name in TABLE_SCHEMAS:
        with suppress(FileNotFoundError):
            views[name] = workspace.table(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
