"""Partitioning and join helpers for cases where adaptive query execution (AQE) leaves skew or large shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from yearloom.session import get_partition_count

LOOKUP_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into ``get_partition_count`` partitions, regardless of data size.

    Use this before exploding rows. AQE sizes tasks by their input bytes, and would coalesce partitions in which
    every row is about to produce a hundred more.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def prepare_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a potentially skewed join on its grouping keys.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle, and an aggregate
    on the join keys needs no further shuffle. This coalesce moves no rows but discards the known output
    partitioning, so the aggregate is shuffled again if it is too large to broadcast.
    """
    return aggregated_df.coalesce(get_partition_count(aggregated_df.sparkSession))


def estimate_lookup_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a join hash table built from a materialized DataFrame."""
    row_text = concat_ws(" ", *(col(f"`{name}`").cast("string") for name in df.columns))
    return df.agg(F.sum(octet_length(row_text) + _BYTES_PER_ENTRY)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, size_bytes: int | None = None, otherwise: str | None = None
) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if ``size_bytes`` (estimated if omitted) fits ``LOOKUP_BYTES``.

    Use this for lookups joined to a much larger table: AQE detects that one side is small only after it has
    started shuffling the other. A DataFrame over the limit gets the join hint ``otherwise``, if given.
    """
    if (
        estimate_lookup_bytes(df) if size_bytes is None else size_bytes
    ) <= LOOKUP_BYTES:
        return broadcast(df)
    return df.hint(otherwise) if otherwise else df
