"""Aggregate points into one row per series, and detect duplicate or conflicting keys.

Duplicate keys are combined on the map side before anything is collected, so a series never holds more
than one entry per year, however skewed the input is.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    shiftright,
    sort_array,
    struct,
    when,
)

from yearloom.errors import DataError
from yearloom.operators import strips
from yearloom.operators.partitioning import spread


def max_value_per_year(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per ``keys`` and ``year``, keeping the maximum non-null ``value``."""
    return strips.unpack(strips.pack(points, keys), "value")


def preaggregate_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate points into strips for ``collect_series`` and ``find_conflicting_keys``, on any subset of ``keys``.

    Each strip has the per-year maxima in ``value``, the minima in ``least`` (null unless any differs), the row count
    in ``points``, and ``first_year`` and ``last_year``.
    """
    packed = strips.group_by_strip(points, keys).agg(
        strips.agg_per_year("max", "value").alias("value"),
        strips.agg_per_year("min", "value").alias("least"),
        count("*").alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return packed.withColumn("least", when(col("least") != col("value"), col("least")))


def collect_series(
    points: DataFrame,
    keys: Sequence[str],
    knot_cols: Mapping[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per series, with its points as a sorted array of (year, value).

    ``knot_cols`` maps each output array column to its source column; by default ``value`` is collected into
    ``knots``. Duplicate years keep the maximum value. Null values produce no knot, but their years count towards
    ``first_year`` and ``last_year``. The result is partitioned by ``partition_by``, which defaults to ``keys``.
    ``points`` may also be the output of ``preaggregate_points``.
    """
    knot_cols = knot_cols or {"knots": "value"}
    year_bounds = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    if strips.is_packed(points):
        max_aggs = [
            strips.agg_across_strips("max", column).alias(name)
            for name, column in knot_cols.items()
        ]
        packed = (
            spread(points, partition_by or keys)
            .groupBy(*keys, "origin")
            .agg(*max_aggs, *year_bounds)
        )
    else:
        packed = strips.group_by_strip(points, keys).agg(
            *[
                strips.agg_per_year("max", column).alias(name)
                for name, column in knot_cols.items()
            ],
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        packed = spread(packed, partition_by or keys)
    return packed.groupBy(*keys).agg(
        *[strips.collect_points(name).alias(name) for name in knot_cols], *year_bounds
    )


def join_by_year(
    df: DataFrame, points: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the maximum ``column`` in ``points`` for the same ``keys`` and year, or null if there is no match.

    The distinct points of each series are collected into one row in a single shuffle. The join therefore uses
    only ``keys``, and ``df`` stays partitioned by them for downstream window functions.
    """
    joined = df.join(
        build_year_lookup(points, keys, column).hint("merge"), list(keys), "left"
    )
    return joined.withColumn(column, lookup_year_value(column)).drop("years", "yearly")


def build_year_lookup(points: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build one row per ``keys`` with the ``column``, ``years`` and ``yearly`` that ``lookup_year_value`` reads."""
    latest_first = sort_array(
        collect_set(struct("year", col(column).alias("value"))), asc=False
    )
    series = (
        points.filter(col(column).isNotNull())
        .groupBy(*keys)
        .agg(latest_first.alias("points"))
    )
    return series.selectExpr(
        *keys,
        "points.year AS years",
        f"points.value AS {column}",
        "points.year = sequence(points[0].year, points[0].year - size(points) + 1, -1) AS yearly",
    )


def lookup_year_value(column: str) -> Column:
    """Return the maximum value for ``year`` in a ``build_year_lookup`` row, or null if the year is missing.

    Contiguous yearly series are indexed by offset from the last year; only series with gaps or conflicts are scanned.
    """
    return expr(
        f"get({column}, IF(yearly, years[0] - year, int(array_position(years, year)) - 1))"
    )


def find_conflicting_keys(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``keys`` and ``year`` that has conflicting values, with ``min_value`` and ``max_value``.

    ``points`` may also be the output of ``preaggregate_points``.
    """
    if strips.is_packed(points):
        min_max_df = points.groupBy(*keys, "origin").agg(
            strips.agg_across_strips("min", "coalesce(least, value)").alias(
                "min_value"
            ),
            strips.agg_across_strips("max", "value").alias("max_value"),
        )
    else:
        min_max_df = strips.group_by_strip(points, keys).agg(
            strips.agg_per_year("min", "value").alias("min_value"),
            strips.agg_per_year("max", "value").alias("max_value"),
        )
    has_conflict = col("min_value") != col("max_value")
    return strips.unpack(
        min_max_df.filter(has_conflict), "min_value", "max_value"
    ).filter(has_conflict)


def require_unique_years(points: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataError`` if any series has a duplicate year.

    Each year sets one bit in a per-series bitmask, so a series with more rows than set bits has a duplicate.
    """
    year_blocks = points.groupBy(*keys, shiftright("year", 6)).agg(
        expr("count(*) > bit_count(bit_or(shiftleft(1L, year & 63))) AS repeats")
    )
    if duplicate := year_blocks.filter("repeats").select(*keys).first():
        raise DataError(
            f"keys are not unique, for example in the series {duplicate.asDict()}"
        )
