"""Profile the contents of the database to support analysis planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from yearloom.functions.names import get_topic
from yearloom.operators.overlap import find_overlapping_sets
from yearloom.operators.selection import filter_product_scope
from yearloom.operators.series import collect_series
from yearloom.sources.tables import Workspace, read_table
from yearloom.vocabulary import RUN_REGION_KEY, RUN_KEY, SERIES_KEY

# HyperLogLog sketches of 2**14 registers have a standard error below 1%.
_SKETCH_LG_CONFIG_K = 14


def compute_coverage_rollup(observations: DataFrame) -> DataFrame:
    """Compute exact counts by scale, topic and category, with subtotals. ``depth`` is the number of grouping columns.

    A rollup with distinct counts expands its input, so the input is pre-aggregated to one row per run and group.
    A series has one scale and topic but can have several categories, so subtotals count it only under its first
    category to avoid double counting.
    """
    rollup_cols = ["scale", "topic", "category"]
    summary_aggs = [
        F.sum("rows").alias("rows"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    is_first = (
        row_number().over(Window.partitionBy(SERIES_KEY).orderBy("category")) == 1
    )
    run_stats = (
        observations.withColumns(
            {"rows": lit(1), "first_year": col("year"), "last_year": col("year")}
        )
        .groupBy(*SERIES_KEY, "category")
        .agg(*summary_aggs)
        .withColumns({"topic": get_topic(col("variable")), "is_first": is_first})
        .groupBy(*rollup_cols, *RUN_KEY)
        .agg(
            *summary_aggs,
            count("*").alias("series"),
            count_if("is_first").alias("first_series"),
        )
    )
    depth = len(rollup_cols) - bit_count(grouping_id())
    rollup_stats = run_stats.rollup(*rollup_cols).agg(
        depth.alias("depth"),
        count_distinct("model").alias("models"),
        count_distinct(*RUN_KEY).alias("runs"),
        when(depth == len(rollup_cols), F.sum("series"))
        .otherwise(F.sum("first_series"))
        .alias("series"),
        *summary_aggs,
    )
    # Spark's rollup omits the grand total row when the input is empty.
    grand_total = observations.sparkSession.sql("SELECT 0 AS depth")
    count_cols = ["rows", "models", "runs", "series"]
    return (
        rollup_stats.unionByName(grand_total, allowMissingColumns=True)
        .fillna(0, count_cols)
        .groupBy("depth", *rollup_cols)
        .agg(
            *[
                F.max(column).alias(column)
                for column in (*count_cols, "first_year", "last_year")
            ]
        )
        .withColumnRenamed("rows", "row_count")
    )


def count_time_steps(observations: DataFrame) -> DataFrame:
    """Count intervals and series per model and time step in years. A single-year series counts as step 0."""
    return (
        collect_series(observations, SERIES_KEY, {"knots": "year"})
        .selectExpr("model", "knots.year AS years")
        .selectExpr(
            "model",
            "transform(slice(years, 2, size(years)), (year, i) -> year - years[i]) AS steps",
        )
        .withColumn("step", explode_outer(array_distinct("steps")))
        .fillna(0, "step")
        .withColumn(
            "intervals", size("steps") - size(array_remove("steps", col("step")))
        )
        .groupBy("model", "step")
        .agg(F.sum("intervals").alias("intervals"), count("*").alias("series"))
    )


def build_coverage_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog sketches of runs and series per variable and scale."""
    series_counts = observations.groupBy(SERIES_KEY).count()
    return series_counts.groupBy("variable", "scale").agg(
        F.sum("count").alias("row_count"),
        hll_sketch_agg(xxhash64(*RUN_KEY), _SKETCH_LG_CONFIG_K).alias("runs"),
        hll_sketch_agg(xxhash64("scale", *RUN_REGION_KEY), _SKETCH_LG_CONFIG_K).alias(
            "series"
        ),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from sketches per variable and scale. Rows with a null scale merge all scales."""
    return sketches.groupingSets(
        [("variable", "scale"), ("variable",)], "variable", "scale"
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("runs")).alias("runs"),
        hll_sketch_estimate(hll_union_agg("series")).alias("series"),
    )


def reporting_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the database by scale, topic and category, with subtotals."""
    return compute_coverage_rollup(read_table(spark, data_dir, "observations"))


def time_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's time steps and gaps, to show how much the yearly products rely on interpolation."""
    return count_time_steps(read_table(spark, data_dir, "observations"))


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many runs and series report each variable, using stored sketches that merge across scales."""
    workspace = Workspace(spark, data_dir, output_dir)
    return estimate_coverage(
        workspace.dataset("coverage_sketches").write(
            build_coverage_sketches(workspace.table("observations"))
        )
    )


def approx_variable_overlap(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of variables reported by mostly the same runs, which can be joined without losing many runs."""
    observations = filter_product_scope(read_table(spark, data_dir, "observations"))
    memberships = observations.select(
        col("variable").alias("name"), xxhash64(*RUN_KEY).alias("member")
    )
    return find_overlapping_sets(memberships, threshold).toDF(
        "variable_a", "variable_b", "overlap"
    )
