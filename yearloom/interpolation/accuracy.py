"""Accuracy metrics for interpolated and imputed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from yearloom.functions.curves import fit_curve, evaluate_piece, evaluate_curve
from yearloom.functions.numeric import EPSILON, sum_columns, snap_to_zero
from yearloom.operators.partitioning import prepare_lookup, broadcast_if_small, spread
from yearloom.operators.runs import get_known_families
from yearloom.operators.selection import filter_product_scope
from yearloom.operators.series import collect_series, max_value_per_year
from yearloom.products.income import income_inputs
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table, read_tables
from yearloom.vocabulary import ELECTRICITY, REGIONAL_SERIES_KEY, RUN_KEY, SERIES_KEY

COMPARED_METHODS = ("natural", "not_a_knot", "linear")

_MAGNITUDE_SQL = (
    "greatest(array_max(knots.value), -array_min(knots.value)) AS magnitude"
)


def find_overshoots(points: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find the series whose unconstrained natural spline overshoots the range of the two adjacent knots.

    An overshoot is reported if it exceeds ``tolerance`` times the maximum absolute value of the series.
    """
    interpolated_years = (
        collect_series(points, REGIONAL_SERIES_KEY)
        .select("*", expr(_MAGNITUDE_SQL), fit_curve("knots").alias("curve"))
        .selectExpr("*", "posexplode_outer(curve) AS (i, piece)")
        .filter("piece.last > piece.first")
        .selectExpr(
            "*",
            "bigint(size(knots)) AS points",
            "piece.c0 AS before",
            "get(knots, i + 1).value AS after",
        )
        .selectExpr("*", "explode(sequence(piece.first + 1, piece.last)) AS year")
    )
    value = evaluate_piece("piece", "year")
    excess = greatest(
        least("before", "after") - value, value - greatest("before", "after")
    )
    return (
        interpolated_years.withColumn("excess", excess)
        .filter(col("excess") > EPSILON + tolerance * col("magnitude"))
        .groupBy(*REGIONAL_SERIES_KEY, "points")
        .agg(
            count("*").alias("overshoot_years"),
            F.min("year").alias("first_year"),
            F.max("excess").alias("max_excess"),
        )
    )


def compute_holdout_errors(
    points: DataFrame, knot_step: int = 10, min_knots: int = 4
) -> DataFrame:
    """Compute the error of predicting held-out points from the knots alone, per variable and method.

    Errors are relative to the maximum absolute knot value of the series. Every method is linear in the knot values,
    so curves are fitted per set of knot years rather than per series. Twelve decade years give at most 4,096 sets.
    """
    is_knot = f"p.year % {knot_step} = 0"
    # Null out the knots of series without test points to avoid materialising them.
    series = stage(
        collect_series(points, SERIES_KEY, {"points": "value"})
        .selectExpr(
            "variable", "points", f"filter(points, p -> NOT {is_knot}) AS tests"
        )
        .selectExpr(
            "variable",
            "tests",
            f"IF(size(tests) > 0, filter(points, p -> {is_knot}), NULL) AS knots",
        )
    )
    test_points = (
        series.selectExpr(
            "variable",
            "tests",
            "knots.year AS knot_years",
            "knots.value AS knot_values",
            _MAGNITUDE_SQL,
        )
        .filter(size("knot_years") >= min_knots)
        .select("*", inline_outer("tests"))
        .filter("year BETWEEN get(knot_years, 0) AND try_element_at(knot_years, -1)")
    )
    weights = stage(_compute_knot_weights(test_points))
    (max_knots,) = weights.agg(F.max(size("knot_years"))).first()
    terms = (
        expr(f"coalesce(get(weights, {i}) * get(knot_values, {i}), 0D)")
        for i in range(max_knots or 1)
    )
    error = snap_to_zero(col("miss"))
    return (
        test_points.filter(col("magnitude") > 0)
        .join(broadcast_if_small(weights), ["knot_years", "year"])
        .withColumn("miss", F.abs(sum_columns(terms) - col("value")) / col("magnitude"))
        .groupBy("variable", "method")
        .agg(
            count("*").alias("test_points"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )


def _compute_knot_weights(test_points: DataFrame) -> DataFrame:
    """Compute the interpolation ``weights`` of the knots for each ``knot_years``, ``year`` and ``method``.

    A knot's weights are given by its basis function: the curve that is 1 at that knot and 0 at all others.
    """
    impulse_sql = "transform(knot_years, y -> struct(y AS year, IF(y = knot_year, 1D, 0D) AS value)) AS knots"
    curves = [
        struct(lit(m).alias("method"), fit_curve("knots", m).alias("curve"))
        for m in COMPARED_METHODS
    ]
    weight = struct("knot_year", evaluate_curve("curve", "year").alias("weight"))
    return (
        spread(test_points.select("knot_years", "year").distinct(), ["knot_years"])
        .groupBy("knot_years")
        .agg(collect_list("year").alias("years"))
        .withColumn("knot_year", explode("knot_years"))
        .selectExpr("*", impulse_sql)
        .select("*", inline(array(*curves)))
        .withColumn("year", explode("years"))
        .groupBy("knot_years", "year", "method")
        .agg(sort_array(collect_list(weight))["weight"].alias("weights"))
    )


def compute_imputation_errors(points: DataFrame, run_families: DataFrame) -> DataFrame:
    """Compute the relative error of imputing each positive point with the mean of the other runs in its family.

    The leave-one-out mean is derived by subtracting the point from the family sum, which avoids pairing up runs.
    """
    group_keys = ["ssp", "region", "variable"]
    positive_points = (
        max_value_per_year(points, REGIONAL_SERIES_KEY)
        .filter(col("value") > 0)
        .join(get_known_families(run_families), RUN_KEY)
    )
    family_totals = positive_points.groupBy(*group_keys, "year").agg(
        F.sum("value").alias("total"), count("*").alias("runs")
    )
    value = col("value")
    error = snap_to_zero(
        F.abs((col("total") - value) / (col("runs") - 1) - value) / value
    )
    return (
        positive_points.join(
            prepare_lookup(family_totals).filter(col("runs") > 1), [*group_keys, "year"]
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("points"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )


def spline_overshoot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the supply series whose spline overshoots the adjacent knots, before they are used in a product."""
    observations = filter_product_scope(read_table(spark, data_dir, "observations"))
    return find_overshoots(observations.filter(col("variable").startswith(ELECTRICITY)))


def spline_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each interpolation method predicts held-out values using only the decade years as knots."""
    return compute_holdout_errors(read_table(spark, data_dir, "observations"))


def family_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error of imputing GDP and population with family means, using leave-one-out validation."""
    observations, run_families = read_tables(
        spark, data_dir, "observations", "run_families"
    )
    return compute_imputation_errors(income_inputs(observations), run_families)
