"""Apply updated warming categories to the stored observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from yearloom.errors import DataError
from yearloom.operators.runs import with_category
from yearloom.sources.datasets import Dataset
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import PRODUCT_CATEGORIES, RUN_KEY


def find_category_changes(
    observations: DataFrame, run_categories: DataFrame
) -> DataFrame:
    """Return one row per run and stale category, indicating whether its rows enter or leave the product scope."""
    stored_categories = observations.groupBy(
        *RUN_KEY, col("category").alias("old_category")
    ).agg(count("*").alias("row_count"))
    was_in_scope = _is_product_category("old_category")
    is_in_scope = _is_product_category("new_category")
    effect = (
        when(is_in_scope & ~was_in_scope, "enters")
        .when(was_in_scope & ~is_in_scope, "leaves")
        .otherwise("none")
    )
    return (
        with_category(stored_categories, run_categories)
        .withColumnRenamed("category", "new_category")
        .filter(~col("old_category").eqNullSafe(col("new_category")))
        .select(
            *RUN_KEY,
            "old_category",
            "new_category",
            "row_count",
            effect.alias("effect"),
        )
    )


def publish_recategorized(
    observations: DataFrame,
    run_categories: DataFrame,
    target: Dataset,
    **metadata: object,
) -> DataFrame:
    """Publish the observations with their current categories. Raise ``DataError`` if the row count would change."""

    def validate_row_count(written_df: DataFrame) -> None:
        input_count = observations.count()
        output_count = written_df.count()
        if output_count != input_count:
            raise DataError(
                f"new categories turn {input_count} rows into {output_count}; is a run rated twice?"
            )

    recategorized_df = with_category(observations, run_categories).select(
        observations.columns
    )
    return target.write(recategorized_df, "scale", check=validate_row_count, **metadata)


def _is_product_category(col_name: str) -> Column:
    return coalesce(col(col_name).isin(*PRODUCT_CATEGORIES), lit(False))


def recategorize_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the observations with the current category of each run, and return the category changes.

    Reads the ``observations`` dataset in the output directory, or the input table if it has not been loaded there yet.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    observations, source = workspace.working_copy("observations")
    publish_recategorized(
        observations,
        workspace.table("run_categories"),
        workspace.dataset("observations"),
        source=source,
    )
    return find_category_changes(observations, workspace.table("run_categories"))
