"""Sign checks for carbon capture. Values should be positive; the emissions product clips negative ones to zero."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number

from yearloom.operators.selection import filter_variables, filter_regional
from yearloom.sources.tables import read_table
from yearloom.vocabulary import (
    CAPTURE_PREFIX,
    CAPTURE_SCOPES,
    RUN_REGION_YEAR_KEY,
    REGIONAL_SERIES_KEY,
)


def sign_counts(observations: DataFrame) -> DataFrame:
    """Return the negative, zero and positive value counts and the value range per model and variable."""
    value = col("value")
    return observations.groupBy("model", "variable").agg(
        count_if(value < 0).alias("negative_rows"),
        count_if(value == 0).alias("zero_rows"),
        count_if(value > 0).alias("positive_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def first_observations(observations: DataFrame, variable: str, rows: int) -> DataFrame:
    """Return the first ``rows`` observations of a variable in a deterministic order, numbered by ``position``."""
    sort_columns = [*RUN_REGION_YEAR_KEY, "value", "unit", "category"]
    position = row_number().over(Window.partitionBy("variable").orderBy(sort_columns))
    sample = (
        filter_variables(observations, [variable]).orderBy(sort_columns).limit(rows)
    )
    return sample.select(
        position.alias("position"),
        "category",
        *REGIONAL_SERIES_KEY,
        "unit",
        "year",
        "value"
    )


def ccs_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capture values by sign to find models reporting negatives, which the emissions product clips to zero."""
    observations = filter_regional(read_table(spark, data_dir, "observations"))
    return sign_counts(observations.filter(col("variable").startswith(CAPTURE_PREFIX)))


def ccs_value_sample(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return the first fossil power capture observations in a deterministic order, for manual inspection."""
    return first_observations(
        filter_regional(read_table(spark, data_dir, "observations")),
        CAPTURE_SCOPES["ccs_ele"],
        rows,
    )
