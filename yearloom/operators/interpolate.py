"""Interpolate yearly values for series reported every five or ten years.

Only the reported points are shuffled. Curves are fitted on one row per series and exploded into yearly rows
as the last step, inside the JVM.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_element_at,
    when,
)

from yearloom.functions.curves import fit_curve, evaluate_piece
from yearloom.operators.series import collect_series

FloorMode = Literal["never", "always", "unless_negative"]


def interpolate_yearly(
    points: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = ("value",),
    *,
    method: str = "natural",
    flat_zeros: bool = False,
    floor: FloorMode = "never",
    knot_step: int = 1,
    axis: tuple[int, int] | None = None,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and year, with ``keys``, ``year``, the ``values`` columns and ``kind``.

    The years span ``axis`` if given, otherwise the first to the last row of the series, including null values.
    Years before the first value are padded with 0, and the last cubic is extrapolated past the last value. ``kind``
    labels each year as ``padded``, ``reported``, ``interpolated`` or ``extrapolated``. Series without knots are
    dropped. All ``values`` columns share their knots, so a null in one makes that year null in all of them.

    :param method: passed to ``fit_curve``, along with ``flat_zeros``.
    :param floor: when to clip negative results to 0; ``unless_negative`` skips series with a negative point.
    :param knot_step: only years divisible by this are used as knots.
    :param beside: DataFrame inner-joined to the series on the ``keys`` it contains, before they are exploded.
        Unmatched series are dropped, and its non-key columns are added to the output.
    """
    if len(values) > 1:
        all_non_null = expr(" AND ".join(f"{value} IS NOT NULL" for value in values))
        points = points.withColumns(
            {value: when(all_non_null, col(value)) for value in values}
        )
    knot_cols = {value: f"{value}_knots" for value in values}
    ref_knots = knot_cols[values[0]]
    lookup_cols = [] if beside is None else beside.columns
    join_keys = [key for key in keys if key in lookup_cols]
    extra_cols = [c for c in lookup_cols if c not in keys]
    series = collect_series(
        points,
        keys,
        {name: value for value, name in knot_cols.items()},
        partition_by=join_keys,
    )
    if lookup_cols:
        series = series.join(beside.hint("merge"), join_keys)
    series = series.withColumns(
        {"first_value_year": get(ref_knots, 0)["year"]}
        | {
            f"{value}_least": _lower_bound(floor, name)
            for value, name in knot_cols.items()
        }
    )
    if knot_step > 1:
        series = series.withColumns(
            {
                name: F.filter(name, lambda knot: knot["year"] % knot_step == 0)
                for name in knot_cols.values()
            }
        )
    series = series.withColumns(
        {
            "first_knot": get(ref_knots, 0)["year"],
            "last_knot": try_element_at(ref_knots, lit(-1))["year"],
        }
        | {
            f"{value}_curve": fit_curve(name, method, flat_zeros)
            for value, name in knot_cols.items()
        }
    )
    year_range = (
        (lit(axis[0]), lit(axis[1])) if axis else (col("first_year"), col("last_year"))
    )
    yearly = evaluate_yearly(
        series, {value: f"{value}_curve" for value in values}, year_range
    )

    year = col("year")
    is_padded = year < col("first_value_year")
    kind = (
        when(is_padded, "padded")
        .when(col("at_knot"), "reported")
        .when(year.between(col("first_knot"), col("last_knot")), "interpolated")
        .otherwise("extrapolated")
    )
    value_exprs = [
        when(is_padded, 0.0).otherwise(greatest(v, f"{v}_least")).alias(v)
        for v in values
    ]
    return yearly.select(*keys, "year", *value_exprs, kind.alias("kind"), *extra_cols)


def evaluate_yearly(
    series: DataFrame,
    curves: Mapping[str, str],
    year_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Explode each series into one row per ``year``, with the value of each curve and ``at_knot``.

    ``curves`` maps each output column to its curve column; all curves in a row must have the same knot years.
    ``year_range`` overrides the first and last year: the curves are truncated to it, or their outer pieces
    are extrapolated to cover it.
    """
    ref_curve, *other_curves = curves.values()
    # A plain explode would make the optimizer add a filter for empty curves, which fits each curve twice.
    pieces = series.selectExpr("*", f"size({ref_curve}) AS pieces").selectExpr(
        "*", f"posexplode_outer({ref_curve}) AS (piece_no, {ref_curve}_piece)"
    )
    pieces = pieces.withColumns(
        {f"{curve}_piece": get(curve, "piece_no") for curve in other_curves}
    )
    first = col(f"{ref_curve}_piece.first")
    last = col(f"{ref_curve}_piece.last")
    if year_range:
        piece_no = col("piece_no")
        first = when(piece_no == 0, year_range[0]).otherwise(
            greatest(first, year_range[0])
        )
        last = when(piece_no == col("pieces") - 1, year_range[1]).otherwise(
            least(last, year_range[1])
        )
        pieces = pieces.filter(piece_no.isNotNull() & (first <= last))
    return pieces.withColumn("year", explode(sequence(first, last))).select(
        *[name for name in series.columns if name not in curves.values()],
        "year",
        *[
            evaluate_piece(f"{curve}_piece", "year").alias(value)
            for value, curve in curves.items()
        ],
        expr(f"year = {ref_curve}_piece.origin AS at_knot"),
    )


def _lower_bound(floor: FloorMode, knots_col: str) -> Column:
    """Return 0 if the series should be clipped, otherwise null, which ``greatest`` ignores."""
    conditions = {
        "never": "false",
        "always": "true",
        "unless_negative": f"array_min({knots_col}.value) >= 0",
    }
    if floor not in conditions:
        raise ValueError(
            f"unknown floor {floor!r}; choose from {', '.join(conditions)}"
        )
    return expr(f"IF({conditions[floor]}, 0D, NULL)")
