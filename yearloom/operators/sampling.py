"""Reproducible random sampling of runs with exact sample sizes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from yearloom.vocabulary import RUN_KEY

_SHARD_BITS = 16


def stratified_sample_runs(
    runs: DataFrame, stratum: Column, sample_size: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Add the stratum size ``stratum_runs`` and a ``drawn`` flag, true for ``sample_size(stratum_runs)`` of its runs.

    ``runs`` has one row per run, and null is treated as its own stratum. The runs with the lowest seeded hashes
    of their run key are sampled. To avoid sorting a whole stratum in one task, runs are sharded by the leading
    bits of the hash, ranked within their shard, and offset by the row count of the preceding shards.
    """
    run_hash = xxhash64(lit(seed), *RUN_KEY)
    sharded = runs.withColumns(
        {
            "stratum": struct(stratum.alias("name")),
            "lot": run_hash,
            "shard": shiftright(run_hash, 64 - _SHARD_BITS),
        }
    )
    stratum_window = Window.partitionBy("stratum")
    shard_offsets = (
        sharded.groupBy("stratum", "shard")
        .count()
        .withColumn("stratum_runs", F.sum("count").over(stratum_window))
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("shard")) - col("count"),
        )
    )
    rank = col("before") + row_number().over(
        Window.partitionBy("stratum", "shard").orderBy("lot", *RUN_KEY)
    )
    return sharded.join(shard_offsets, ["stratum", "shard"]).select(
        *runs.columns,
        "stratum_runs",
        (rank <= sample_size(col("stratum_runs"))).alias("drawn")
    )


def assign_holdout(
    runs: DataFrame, is_eligible: Column, seed: int, one_in_n: int = 5
) -> DataFrame:
    """Add a ``held_out`` flag, true for 1/``one_in_n`` of the eligible runs (rounded down) and no others."""
    sampled = stratified_sample_runs(
        runs, is_eligible, lambda size: floor(size / one_in_n), seed
    )
    return sampled.select(*runs.columns, (is_eligible & col("drawn")).alias("held_out"))
