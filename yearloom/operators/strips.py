"""Pack the points of a series into fixed-width arrays to reduce shuffle size.

A point has 12 bytes of year and value and about 100 bytes of key columns, so shuffling points mostly moves
keys. A *strip* is one row that holds the values of 23 years, five years apart, as an array; ``origin`` is
its first year. Models report in steps of five or ten years, so nearly every series fits in the single strip
from 1990 to 2100. Any other year goes into an additional strip of the same series.

Because strips have a fixed width, they are built and merged by map-side hash aggregation in generated code,
and their size does not depend on the number of duplicate keys.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import bit_or, bitwise_not, desc, expr

_START, _STEP, _SLOTS = 1990, 5, 23


def group_by_strip(points: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group points by ``keys`` and strip ``origin``, for aggregation with ``agg_per_year``."""
    with_slot = points.withColumn(
        "slot", expr(f"pmod(year - {_START}, {_STEP * _SLOTS}) div {_STEP}")
    )
    return with_slot.groupBy(*keys, expr(f"int(year - {_STEP} * slot) AS origin"))


def agg_per_year(agg_func: str, column: str) -> Column:
    """Aggregate a column of points into a strip."""
    return _array_expr(
        f"{agg_func}(IF(slot = {slot}, {column}, NULL))" for slot in range(_SLOTS)
    )


def agg_across_strips(
    agg_func: str, column: str, where: str = "true", over: Sequence[str] = ()
) -> Column:
    """Aggregate the strips matching ``where`` element-wise, within a group or a window partitioned by ``over``.

    The grouping or partition keys must include ``origin``.
    """
    window = f" OVER (PARTITION BY {', '.join(over)})" if over else ""
    return _array_expr(
        f"{agg_func}(IF({where}, get({column}, {slot}), NULL)){window}"
        for slot in range(_SLOTS)
    )


def agg_across_labels(agg_func: str, label: str, column: str) -> Column:
    """Aggregate a scalar ``label`` per year, over the strips whose ``column`` is non-null in that year."""
    return _array_expr(
        f"{agg_func}(IF(get({column}, {slot}) IS NULL, NULL, {label}))"
        for slot in range(_SLOTS)
    )


def pack(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack points into strips, keeping the maximum ``value`` per ``keys`` and year."""
    return group_by_strip(points, keys).agg(agg_per_year("max", "value").alias("value"))


def is_packed(df: DataFrame) -> bool:
    """Return whether the ``value`` column holds strips (arrays) rather than scalars."""
    return dict(df.dtypes).get("value", "").startswith("array")


def unpack(strips: DataFrame, *columns: str, masks: Sequence[str] = ()) -> DataFrame:
    """Explode the strip ``columns`` back into points, for the years in which the first column is non-null.

    Each ``non_null_year_mask`` column in ``masks`` becomes a boolean: whether the bit for the point's year is set.
    """
    id_cols = [
        f"`{name}`"
        for name in strips.columns
        if name not in (*columns, *masks, "origin")
    ]
    return (
        strips.selectExpr("*", f"posexplode_outer({columns[0]}) AS (slot, leading)")
        .filter("leading IS NOT NULL")
        .selectExpr(
            *id_cols,
            f"origin + {_STEP} * slot AS year",
            f"leading AS {columns[0]}",
            *[f"get({column}, slot) AS {column}" for column in columns[1:]],
            *[f"getbit({mask}, slot) = 1 AS {mask}" for mask in masks],
        )
    )


def collect_points(column: str) -> Column:
    """Aggregate the strips of one series into an array of its non-null (year, value) points, sorted by year."""
    years = f"sequence(origin, origin + {_STEP * (_SLOTS - 1)}, {_STEP})"
    points = f"filter(arrays_zip({years}, {column}), p -> p.{column} IS NOT NULL)"
    return expr(f"sort_array(flatten(collect_list({points})))").cast(
        "array<struct<year: int, value: double>>"
    )


def non_null_year_mask(column: str) -> Column:
    """Return a bitmask of the years in which a strip is non-null."""
    bits = (
        f"IF(get({column}, {slot}) IS NULL, 0, {1 << slot})" for slot in range(_SLOTS)
    )
    return expr(" | ".join(bits))


def mask_years(column: str, mask: str) -> Column:
    """Null out the years of a strip that are set in a ``non_null_year_mask`` bitmask."""
    return _array_expr(
        f"IF(getbit({mask}, {slot}) = 1, NULL, get({column}, {slot}))"
        for slot in range(_SLOTS)
    )


def keep_max_per_year(
    strips: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Keep each year of ``keys`` only in the strip with the highest ``value``, then the highest ``tiebreaker``."""
    partition_cols = [*keys, "origin"]
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(desc(tiebreaker))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_max_mask = " | ".join(
        f"IF(get(value, {slot}) = get(top, {slot}), 0, {1 << slot})"
        for slot in range(_SLOTS)
    )
    return (
        strips.withColumn("top", agg_across_strips("max", "value", over=partition_cols))
        .withColumn("lost", expr(non_max_mask))
        .withColumn("taken", bit_or(bitwise_not("lost")).over(window))
        .withColumn("value", mask_years("value", "lost | coalesce(taken, 0)"))
        .select(strips.columns)
    )


def _array_expr(elements: Iterable[str]) -> Column:
    return expr(f"array({', '.join(elements)})")
