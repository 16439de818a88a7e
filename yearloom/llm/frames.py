"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from yearloom.session import get_partition_count

BROADCAST_BYTES = 64 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BINS_PER_PARTITION = 16
# Memory per id in a broadcast join's hash table, including the row and its slot overhead.
_BYTES_PER_ID = 64


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    Each task holds several copies of a batch outside the JVM heap, and text data fills Spark's 64 MB default. Rows
    larger than the limit are still sent intact, and the batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "8m")


def sanitize_text(column: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def seeded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows, taking those with the lowest ``draw``, a seeded hash of ``id``.

    A limit collects ``size`` rows from every partition into one task, so most other rows are filtered out first.
    """
    hashed_df = df.withColumn("draw", seeded_uniform(seed, "id"))
    return (
        hashed_df.filter(col("draw") * df.count() < 2 * size + 30)
        .orderBy("draw", "id")
        .limit(size)
    )


def wrap_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``wrap_columns`` and keep ``result_columns``, overwriting input columns with the same names."""
    row = col("row")
    for name in result_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def fits_broadcast(ids: DataFrame, max_bytes: int) -> bool:
    return (ids.count() + 1) * _BYTES_PER_ID <= max_bytes


def broadcast_ids_if_small(ids: DataFrame, max_bytes: int) -> DataFrame:
    """Count the materialized ids and hint a broadcast join if they fit ``max_bytes``, otherwise a sort-merge join."""
    return ids.hint("broadcast" if fits_broadcast(ids, max_bytes) else "merge")


def with_exclusive_cumsum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_keys: Sequence[str],
    sort_key: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add the exclusive cumulative sum of ``value`` within each group, ordered by ``sort_key`` and ``tiebreakers``.

    ``sort_key`` must be uniformly distributed over [0, 1). It splits each group into bins, so no task sorts a whole
    group; only a group's bin totals are shuffled to a single partition. Binning does not affect the result.
    """
    n_bins = _BINS_PER_PARTITION * get_partition_count(df.sparkSession)
    binned = df.withColumn(
        "bin", struct(*group_keys, floor(col(sort_key) * n_bins).alias("number"))
    )
    group_window = Window.partitionBy(*(col("bin")[key] for key in group_keys)).orderBy(
        "bin.number"
    )
    bin_offsets = (
        binned.groupBy("bin")
        .agg(F.sum(value).alias("total"))
        .select(
            "bin", (F.sum("total").over(group_window) - col("total")).alias("bin_start")
        )
    )
    bin_window = (
        Window.partitionBy("bin")
        .orderBy(sort_key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window already requires partitioning by bin, so a broadcast join would not avoid a shuffle.
    joined = binned.join(bin_offsets.hint("merge"), "bin")
    exclusive_sum = col("bin_start") + F.sum(value).over(bin_window) - value
    return joined.withColumn(output_column, exclusive_sum).drop("bin", "bin_start")
