"""Stratified sharding: shards have equal row counts and preserve the source distribution of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from yearloom.llm.frames import (
    seeded_uniform,
    unwrap_columns,
    with_exclusive_cumsum,
    wrap_columns,
)
from yearloom.sources.scratch import stage


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index per shard) by proportional stratified interleaving.

    Each source's rows are ranked in seeded random order, and rank r of n gets the sort key (r + 1/2) / n. All rows are
    sorted by that key and split into shards whose row counts differ by at most one. As a result, every contiguous range
    of slots follows the source distribution, not just every shard. Both rankings are distributed across all partitions,
    regardless of source skew. All columns are shuffled in both, so pass only those that are needed.

    A null source is treated as a separate source. Ties are broken by source name. Rows with duplicate or null ids are
    all kept and get adjacent ranks. With fewer rows than shards, some shards are empty. Existing ``shard`` or ``slot``
    columns are replaced. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    source_key = struct(col(source_column).alias("name"))
    keyed_df = wrap_columns(
        df, id=col(id_column), source=source_key, draw=seeded_uniform(seed, id_column)
    )
    source_counts_df = stage(
        df.groupBy(source_key.alias("source")).agg(count("*").alias("source_rows"))
    )
    total_rows = source_counts_df.agg(F.sum("source_rows")).first()[0] or 1

    ranked_df = with_exclusive_cumsum(
        keyed_df, "rank", lit(1), ["source"], "draw", ["id"]
    ).join(source_counts_df, "source")
    fractions_df = stage(
        ranked_df.selectExpr("row", "source", "(rank + 0.5D) / source_rows AS fraction")
    )
    sharded_df = (
        with_exclusive_cumsum(fractions_df, "place", lit(1), [], "fraction", ["source"])
        .withColumn("shard", expr(f"int(place * {n_shards} DIV {total_rows})"))
        .withColumn(
            "slot",
            expr(f"place - (shard * {total_rows}L + {n_shards - 1}) DIV {n_shards}"),
        )
    )
    return unwrap_columns(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. A shard's files, sorted by name, are in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")
