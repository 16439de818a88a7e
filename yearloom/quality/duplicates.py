"""Duplicate key detection for observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from yearloom.operators import strips
from yearloom.operators.series import require_unique_years
from yearloom.operators.sieve import bloom_filter_rows
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table
from yearloom.vocabulary import OBSERVATION_KEY, SERIES_KEY


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return each duplicate key, with a ``conflict`` flag that is true if its values differ.

    The distinct value count follows from the row count, min and max, except for conflicting keys with three or more
    rows. Only those few keys need a second pass, and a Bloom filter prunes other keys' rows before that shuffle.
    """
    aggregations = {"min_value": "min", "max_value": "max", "row_count": "count"}
    packed = strips.group_by_strip(observations, SERIES_KEY).agg(
        *[
            strips.agg_per_year(aggregate, "value").alias(name)
            for name, aggregate in aggregations.items()
        ]
    )
    duplicates = stage(
        strips.unpack(packed, *aggregations).filter(col("row_count") > 1)
    )
    has_conflict = col("min_value") != col("max_value")
    keys_to_recount = duplicates.filter(has_conflict & (col("row_count") > 2))
    values = (
        bloom_filter_rows(observations, keys_to_recount, OBSERVATION_KEY)
        .select(*OBSERVATION_KEY, "value")
        .distinct()
        .join(keys_to_recount.select(OBSERVATION_KEY), OBSERVATION_KEY)
    )
    # Grouping by a struct avoids reusing the join's partitioning, so Spark can still split skewed join partitions.
    recounted = (
        values.groupBy(struct(*OBSERVATION_KEY).alias("key"))
        .count()
        .selectExpr("key.*", "count AS found")
    )
    distinct_count = coalesce("found", has_conflict.cast("long") + 1).alias(
        "distinct_values"
    )
    return duplicates.join(recounted, OBSERVATION_KEY, "left").select(
        *OBSERVATION_KEY,
        "row_count",
        distinct_count,
        "min_value",
        "max_value",
        has_conflict.alias("conflict")
    )


def duplicate_key_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report duplicate keys, which reshaping and interpolation would hide.

    With ``strict``, any duplicate raises ``DataError``, so the report can serve as a quality gate for a load.
    """
    observations = read_table(spark, data_dir, "observations")
    if strict:
        require_unique_years(observations, SERIES_KEY)
    return find_duplicate_keys(observations)
