"""Exact percentiles for groups of any size.

Spark's ``percentile`` buffers each group in the memory of one task. Groups here grow with the number of runs,
so percentiles are computed by histogram-based selection instead. This uses plain counts rather than a sketch,
because ``percentile_approx`` over many groups makes Spark sort all the rows of a task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log, rint, row_number, signum

from yearloom.operators.partitioning import prepare_lookup, broadcast_if_small, spread
from yearloom.operators.reshape import drop_nulls
from yearloom.sources.scratch import stage

# Approximate relative width of the initial log-scale bins, independent of sign and magnitude.
_BIN_WIDTH = 0.04

# Bins with more than _MAX_SORT_ROWS values are split into _NUM_SUB_BINS equal-width bins instead of being sorted.
_MAX_SORT_ROWS = 100_000
_NUM_SUB_BINS = 1024


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's size ``n`` and one linearly interpolated column per entry in ``quantiles``.

    Rows with a null in ``keys`` or ``value`` are dropped. ``df`` is read at least twice, so it should be materialized.

    Values are counted in log-scale bins, and only bins containing a target rank are sorted. Oversized bins are
    first split until they are small enough, and bins of identical values are only counted. Binning affects how
    much data is sorted, never the result.
    """
    df = drop_nulls(df.select(*keys, "value"), *keys, "value")
    bins = _find_target_bins(
        df, keys, [rank for p in quantiles.values() for rank in _ranks(p)]
    )

    # A hash join holds only a few bins per group in the task. A sort-merge join would sort all their values.
    candidates = _join_to_bins(
        df, prepare_lookup(bins.filter("low < high")).hint("shuffle_hash"), keys
    )
    # This shuffle decouples the window from the join's partitioning, so Spark can split a skewed group in the join.
    candidates = spread(
        candidates.select(*keys, "n", "before", "value"), [*keys, "before"]
    )
    rank_in_bin = (
        row_number().over(Window.partitionBy(*keys, "before").orderBy("value")) - 1
    )
    ranked = candidates.select(
        *keys, "n", "value", (col("before") + rank_in_bin).alias("first_rank")
    )
    constant_bins = bins.filter("low = high").selectExpr(
        *keys, "n", "low AS value", "before AS first_rank"
    )
    percentiles = [
        _interpolate_percentile(p).alias(name) for name, p in quantiles.items()
    ]
    return ranked.unionByName(constant_bins).groupBy(*keys, "n").agg(*percentiles)


def _find_target_bins(
    df: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return the bins containing any of their group's ``ranks``, with the count of preceding values in ``before``."""
    bin_window = Window.partitionBy(*keys, "before").orderBy("low")

    def filter_target_bins(sub_bins: DataFrame) -> DataFrame:
        """Replace the parent's offset in ``before`` with each bin's own, and keep bins containing a target rank."""
        return (
            sub_bins.withColumn(
                "before", col("before") + F.sum("count").over(bin_window) - col("count")
            )
            .filter(
                " OR ".join(
                    f"{rank} - before BETWEEN 0 AND count - 1" for rank in ranks
                )
            )
            .select(*keys, "n", "before", "count", "low", "high")
        )

    binned = df.withColumns(
        {"sign": signum("value"), "bin": rint(log(F.abs("value")) / _BIN_WIDTH)}
    )
    counts = _aggregate_bins(binned, [*keys, "sign", "bin"]).withColumn(
        "before", lit(0)
    )
    group_size = F.sum("count").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bins = stage(filter_target_bins(counts.withColumn("n", group_size)))

    is_oversized = expr(f"low < high AND count > {_MAX_SORT_ROWS}")
    sub_bin_index = expr(f"floor((value - low) / (high - low) * {_NUM_SUB_BINS})")
    while not bins.filter(is_oversized).isEmpty():
        oversized_df = _join_to_bins(
            df,
            broadcast_if_small(bins.filter(is_oversized), otherwise="shuffle_hash"),
            keys,
        )
        sub_bins = _aggregate_bins(
            oversized_df.withColumn("bin", sub_bin_index), [*keys, "n", "before", "bin"]
        )
        bins = stage(
            bins.filter(~is_oversized).unionByName(filter_target_bins(sub_bins))
        )
    return bins


def _aggregate_bins(binned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each bin's ``count``, minimum (``low``) and maximum (``high``)."""
    return binned.groupBy(*group_cols).agg(
        count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _join_to_bins(df: DataFrame, bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each value to the bin of its group that contains it, dropping unmatched values."""
    return df.join(bins, list(keys)).filter(
        col("value").between(col("low"), col("high"))
    )


def _ranks(quantile: float) -> tuple[str, str]:
    """Return SQL expressions for the 0-based ranks of the two values that bracket a percentile."""
    return f"floor({quantile}D * (n - 1))", f"ceil({quantile}D * (n - 1))"


def _interpolate_percentile(quantile: float) -> Column:
    lower_rank, upper_rank = _ranks(quantile)
    low, high = (
        f"max(IF(first_rank <= {rank}, value, NULL))"
        for rank in (lower_rank, upper_rank)
    )
    return expr(f"{low} + ({quantile}D * (n - 1) - {lower_rank}) * ({high} - {low})")
