"""Nearest-neighbour search, k-means clustering and PCA of the world CO2 pathways."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    collect_list,
    expr,
    get,
    lit,
    percentile_approx,
    struct,
)

from yearloom.functions.vectors import (
    distances_to_points,
    sum_elements,
    aggregate_elementwise,
)
from yearloom.operators.neighbours import nearest_neighbours
from yearloom.operators.reshape import collect_year_vectors
from yearloom.operators.selection import filter_world_co2
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table
from yearloom.vocabulary import PATHWAY_YEARS, RUN_KEY

VECTOR_SIZE = len(PATHWAY_YEARS)

# Clustering has converged once at most this fraction of the runs would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_ITERATIONS = 300

# A component whose explained variance ratio is below this is treated as having zero variance.
_MIN_VARIANCE_SHARE = 1e-12


def build_co2_pathways(observations: DataFrame) -> DataFrame:
    """Build a ``vector`` of world CO2 values for each run that reports all pathway years."""
    return collect_year_vectors(filter_world_co2(observations), RUN_KEY, PATHWAY_YEARS)


def cluster_pathways(pathways: DataFrame, clusters: int) -> DataFrame:
    """Run k-means, number the clusters by ascending cumulative emissions and flag a ``representative`` run in each.

    Clusters are initialised from quantile bins of cumulative emissions, and iterating can only improve on them.
    MLlib's k-means does not support this initialisation: it seeds randomly, favours outliers and may leave
    clusters empty.
    """
    pathways = stage(pathways)
    clusters = pathways.select("vector").distinct().limit(clusters).count()
    assignment, centroids = (
        _fit_k_means(pathways, clusters)
        if clusters
        else (lit(0), [[0.0] * VECTOR_SIZE])
    )
    cluster_ids = (np.argsort(np.argsort(np.sum(centroids, axis=1))) + 1).tolist()
    members = pathways.withColumn("index", assignment).select(
        *RUN_KEY,
        get(lit(cluster_ids), "index").alias("cluster"),
        get(distances_to_points("vector", centroids), "index").alias("distance"),
    )
    candidate = struct("distance", *RUN_KEY)
    representatives = (
        members.groupBy("cluster")
        .agg(F.min(candidate).alias("run"))
        .agg(collect_list("run"))
        .scalar()
    )
    return members.withColumn(
        "representative", array_contains(representatives, candidate)
    )


def _fit_k_means(
    pathways: DataFrame, clusters: int
) -> tuple[Column, list[list[float]]]:
    """Run Lloyd's algorithm with one aggregation per iteration. Return the cluster index column and the centroids."""
    total = sum_elements("vector[{i}]", VECTOR_SIZE)
    bin_edges = pathways.agg(
        percentile_approx(total, [index / clusters for index in range(clusters)])
    ).first()[0]
    assignment = sum(((total > edge).cast("int") for edge in bin_edges[1:]), lit(0))
    means, _ = _compute_centroids(pathways, assignment, assignment)
    max_reassigned = _CONVERGENCE_THRESHOLD * pathways.count()
    for _ in range(_MAX_ITERATIONS):
        fallback_centroid = (
            _find_farthest_pathway(pathways, list(means.values()))
            if len(means) < clusters
            else None
        )
        centroids = [means.get(index, fallback_centroid) for index in range(clusters)]
        next_assignment = _find_nearest_centroid(centroids)
        next_means, num_reassigned = _compute_centroids(
            pathways, next_assignment, assignment
        )
        if fallback_centroid is None and num_reassigned <= max_reassigned:
            return assignment, centroids
        assignment, means = next_assignment, next_means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _compute_centroids(
    pathways: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[dict[int, list[float]], int]:
    """Return the centroid of each non-empty cluster and the number of runs reassigned since ``prev_assignment``."""
    rows = (
        pathways.select(
            "vector", assignment.alias("cluster"), prev_assignment.alias("before")
        )
        .groupBy("cluster")
        .agg(
            aggregate_elementwise("avg", "vector", VECTOR_SIZE).alias("mean"),
            expr("count_if(cluster != before) AS moved"),
        )
        .collect()
    )
    return {row.cluster: row.mean for row in rows}, sum(row.moved for row in rows)


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = distances_to_points("vector", centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_farthest_pathway(
    pathways: DataFrame, centroids: list[list[float]]
) -> list[float]:
    """Return the pathway farthest from its nearest centroid, used to reseed an empty cluster."""
    min_distance = array_min(distances_to_points("vector", centroids))
    return pathways.agg(F.max(struct(min_distance, "vector"))["vector"]).first()[0]


def compute_pca_scores(pathways: DataFrame, num_components: int = 2) -> DataFrame:
    """Compute each run's scores on the leading principal components and each component's explained variance ratio.

    Spark aggregates the covariance matrix, which is small: one row and column per pathway year.
    """
    pathways = stage(pathways)
    means, covariance = _compute_mean_and_covariance(pathways)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    score_cols, ratio_cols = [], []
    for component in range(1, num_components + 1):
        variance_ratio = (
            eigenvalues[-component] / covariance.trace() if covariance.any() else 0.0
        )
        axis = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        if variance_ratio < _MIN_VARIANCE_SHARE:
            variance_ratio, axis = 0.0, np.zeros(VECTOR_SIZE)
        terms = [
            f"(vector[{i}] - {means[i]!r}D) * {weight!r}D"
            for i, weight in enumerate(axis.tolist())
        ]
        score_cols.append(expr(" + ".join(["0D", *terms])).alias(f"score_{component}"))
        ratio_cols.append(lit(float(variance_ratio)).alias(f"explained_{component}"))
    return pathways.select(*RUN_KEY, *score_cols, *ratio_cols)


def _compute_mean_and_covariance(pathways: DataFrame) -> tuple[list[float], np.ndarray]:
    """Return the means and covariance matrix. Years constant across runs get exact zeros instead of rounding noise."""
    pairs = list(combinations_with_replacement(range(VECTOR_SIZE), 2))
    stats = pathways.agg(
        *[
            aggregate_elementwise(aggregate, "vector", VECTOR_SIZE)
            for aggregate in ("avg", "min", "max")
        ],
        expr(
            f"array({', '.join(f'covar_pop(vector[{i}], vector[{j}])' for i, j in pairs)})"
        ),
    ).first()
    means, minima, maxima, pair_covariances = (
        [value or 0.0 for value in values] for values in stats
    )
    covariance = np.zeros((VECTOR_SIZE, VECTOR_SIZE))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        if minima[i] < maxima[i] and minima[j] < maxima[j]:
            covariance[i, j] = covariance[j, i] = pair_covariance
    return means, covariance


def similar_pathways(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each run's nearest neighbours (five by default) by world CO2 pathway, as peers or imputation donors."""
    pathways = build_co2_pathways(
        read_table(spark, data_dir, "observations")
    ).withColumn("id", struct(*RUN_KEY))
    return nearest_neighbours(pathways, VECTOR_SIZE, neighbours).selectExpr(
        "id.model",
        "id.scenario",
        "position",
        "neighbour.model AS neighbor_model",
        "neighbour.scenario AS neighbor_scenario",
        "distance",
    )


def pathway_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Group the world CO2 pathways into clusters (six by default) and select a representative run for each."""
    return cluster_pathways(
        build_co2_pathways(read_table(spark, data_dir, "observations")), clusters
    )


def pathway_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the world CO2 pathways onto their first two principal components to visualise the ensemble."""
    return compute_pca_scores(
        build_co2_pathways(read_table(spark, data_dir, "observations"))
    )
