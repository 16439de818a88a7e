"""Ensemble statistics across runs: percentiles, means and groups of runs with shared assumptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, percentile_approx, struct

from yearloom.operators import strips
from yearloom.operators.graphs import connected_components
from yearloom.operators.partitioning import prepare_lookup
from yearloom.operators.percentiles import exact_percentiles
from yearloom.operators.reshape import collect_year_vectors
from yearloom.operators.runs import get_categorized_runs
from yearloom.operators.selection import filter_variables, filter_world
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table, read_tables
from yearloom.vocabulary import GDP, PATHWAY_YEARS, POPULATION, RUN_KEY, SERIES_KEY

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
BAND_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_GROUP_KEYS = ["scale", "region", "variable", "year"]


def compute_category_percentiles(
    observations: DataFrame, run_categories: DataFrame
) -> DataFrame:
    """Compute exact percentiles across the runs in each current category, per scale, region, variable and year."""
    categorized_runs = get_categorized_runs(run_categories)
    series = (
        strips.pack(observations, SERIES_KEY)
        .join(categorized_runs, RUN_KEY)
        .drop(*RUN_KEY)
    )
    # Cluster the series so that each task counts bins for only a few groups and the keys compress well in a shuffle.
    cluster_keys = ["variable", "category", "scale", "region"]
    values = strips.unpack(
        stage(
            series.hint("rebalance", *cluster_keys).sortWithinPartitions(cluster_keys)
        ),
        "value",
    )
    return exact_percentiles(
        values, ["category", *_GROUP_KEYS], PERCENTILES
    ).withColumnRenamed("n", "runs")


def compute_ensemble_bands(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles over all rows using mergeable sketches, with a rank error of at most 1/``accuracy``."""
    bands = percentile_approx("value", list(BAND_PERCENTILES.values()), accuracy)
    return observations.groupBy(_GROUP_KEYS).agg(
        count("*").alias("row_count"),
        *[bands[i].alias(name) for i, name in enumerate(BAND_PERCENTILES)]
    )


def compute_balanced_means(
    observations: DataFrame, run_categories: DataFrame
) -> DataFrame:
    """Compute the mean over runs and the mean of per-model means of world values, per category, variable, unit and year."""
    group_keys = ["category", "variable", "unit", "year"]
    pathways = strips.pack(
        filter_world(observations), [*RUN_KEY, "variable", "unit"]
    ).join(get_categorized_runs(run_categories), RUN_KEY)
    model_totals = pathways.groupBy(
        "category", "variable", "unit", "model", "origin"
    ).agg(
        strips.agg_across_strips("sum", "value").alias("total"),
        strips.agg_across_strips("count", "value").alias("runs"),
    )
    model_mean = col("total") / col("runs")
    return (
        strips.unpack(model_totals, "total", "runs")
        .groupBy(group_keys)
        .agg(
            F.sum("runs").alias("runs"),
            count("*").alias("models"),
            (F.sum("total") / F.sum("runs")).alias("plain_mean"),
            avg(model_mean).alias("balanced_mean"),
            F.min(model_mean).alias("min_model_mean"),
            F.max(model_mean).alias("max_model_mean"),
        )
    )


def group_runs_by_assumptions(observations: DataFrame) -> DataFrame:
    """Group runs connected by identical population or GDP pathways, returning each with its group's first run and size.

    To avoid pairwise edges, each run is linked only to the first run with the same pathway (its leader), and
    connected components are computed over the leaders only.
    """
    drivers = filter_variables(filter_world(observations), [POPULATION, GDP])
    pathways = collect_year_vectors(
        drivers, [*RUN_KEY, "variable"], PATHWAY_YEARS
    ).withColumn("run", struct(*RUN_KEY))
    leaders = pathways.groupBy("variable", "vector").agg(F.min("run").alias("leader"))
    edges = stage(
        pathways.join(prepare_lookup(leaders), ["variable", "vector"])
        .groupBy("run")
        .agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
    )
    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    members = edges.join(components, "a", "left").select(
        "run", coalesce("root", "a").alias("root")
    )
    group_sizes = members.groupBy("root").agg(count("*").alias("group_size"))
    return members.join(prepare_lookup(group_sizes), "root").selectExpr(
        "run.model",
        "run.scenario",
        "root.model AS group_model",
        "root.scenario AS group_scenario",
        "group_size",
    )


def category_pathway_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pathway percentiles for each warming category by region, variable and year."""
    return compute_category_percentiles(
        *read_tables(spark, data_dir, "observations", "run_categories")
    )


def approx_ensemble_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentile bands across all runs by region, variable and year."""
    return compute_ensemble_bands(read_table(spark, data_dir, "observations"))


def model_balanced_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the world pathways in each category, weighting models equally regardless of their run count."""
    return compute_balanced_means(
        *read_tables(spark, data_dir, "observations", "run_categories")
    )


def shared_driver_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs that share population or GDP assumptions to show how many are independent."""
    return group_runs_by_assumptions(read_table(spark, data_dir, "observations"))
