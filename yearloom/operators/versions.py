"""Build SCD Type 2 value history, with validity intervals, from timestamped events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from yearloom.operators.partitioning import spread
from yearloom.operators.reshape import melt_years, drop_nulls
from yearloom.sources.scratch import stage


def build_value_versions(
    events: DataFrame, keys: Sequence[str], years: Mapping[str, int] | None = None
) -> DataFrame:
    """Keep the events that change their key's ``value``, and add ``version`` and ``valid_to``.

    ``events`` must be unique on ``keys`` and ``valid_from``. It is range-partitioned on those columns into evenly
    sized partitions (the ``stretch`` column), so a hot key is split even if its events are close in time. Each
    partition is versioned independently, and keys that span partitions are then merged. Each boundary splits at
    most one key, so few keys need merging and the rest avoid another shuffle. Events with a null key are dropped.

    If ``years`` is given, the events are in the wide format of ``melt_years``: each cell is a struct with a ``value``
    field, and each ``year`` is versioned separately. The events are shuffled before they are unpivoted.
    """
    partitioned = drop_nulls(events, *keys).repartitionByRange(*keys, "valid_from")
    partitioned = spread(
        partitioned.withColumn("stretch", spark_partition_id()), [*keys, "stretch"]
    )
    version_keys = keys
    if years:
        version_keys = [*keys, "year"]
        partitioned = melt_years(partitioned, years).select(
            *version_keys, "stretch", "valid_from", "value.*"
        )
    partial_versions = stage(_detect_versions(partitioned, [*version_keys, "stretch"]))
    split_flags = partial_versions.groupBy(*keys).agg(
        (F.min("stretch") < F.max("stretch")).alias("split")
    )
    split_keys = broadcast(split_flags.filter("split").select(*keys))
    complete_versions = partial_versions.join(split_keys, list(keys), "left_anti").drop(
        "stretch"
    )
    return complete_versions.unionByName(
        _merge_partial_versions(
            partial_versions.join(split_keys, list(keys), "left_semi"), version_keys
        )
    )


def _detect_versions(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        events.withColumn(
            "changes", ~lag("value").over(window).eqNullSafe(col("value"))
        )
        .filter("changes")
        .drop("changes")
        .withColumns(
            {
                "version": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
    )


def _merge_partial_versions(
    partial_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge per-partition versions, renumbering them and closing validity intervals across partitions.

    A partition's first version is dropped if it repeats the previous partition's last value.
    """
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy(desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    repeats_previous = (
        lag("last_value")
        .over(key_window.orderBy("stretch"))
        .eqNullSafe(col("first_value"))
    )
    partition_offsets = (
        partial_versions.groupBy(*keys, "stretch")
        .agg(
            count("*").alias("versions"),
            min_by("value", "version").alias("first_value"),
            max_by("value", "version").alias("last_value"),
            F.min("valid_from").alias("first_from"),
            F.min("valid_to").alias("second_from"),
        )
        .withColumn("dropped", repeats_previous.cast("int"))
        .select(
            *keys,
            "stretch",
            "dropped",
            coalesce(
                expr("sum(versions - dropped)").over(preceding_window), lit(0)
            ).alias("before"),
            expr("min(IF(dropped = 1, second_from, first_from))")
            .over(following_window)
            .alias("next_from"),
        )
    )
    return (
        partial_versions.join(partition_offsets, [*keys, "stretch"])
        .filter("version > dropped")
        .withColumns(
            {
                "version": expr("int(before + version - dropped)"),
                "valid_to": coalesce("valid_to", "next_from"),
            }
        )
        .drop("stretch", "dropped", "before", "next_from")
    )
