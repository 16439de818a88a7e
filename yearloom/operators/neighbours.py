"""Approximate nearest-neighbour search for low-dimensional vectors, scaling about linearly with their number.

Identical vectors are deduplicated into one *site*. Spark builds several random partition trees at once: each oversized
cell samples a few sites as pivots, and every site is assigned to its nearest pivot. Sites are then compared within
each leaf of each tree. Nearby sites share a leaf in most trees, so a true neighbour is rarely missed; when it is,
another that is almost as close is returned instead.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from yearloom.functions.vectors import euclidean_distance, distances_to_vectors
from yearloom.operators.partitioning import prepare_lookup, spread
from yearloom.session import register_pickle_by_value
from yearloom.sources.scratch import IterationCheckpointer, stage

register_pickle_by_value(__name__)

NUM_TREES = 8
MAX_LEAF_SIZE = 512
_NUM_PIVOTS = 8


def nearest_neighbours(
    items: DataFrame, dim: int, k: int, leaf_sites: int = MAX_LEAF_SIZE
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each ``id`` by its ``dim``-dimensional ``vector``.

    Return ``id``, a 1-based ``position``, ``neighbour`` and the exact ``distance``. Ties go to the smaller id.
    An item is never its own neighbour, and gets fewer than ``k`` only if there are not enough other items. Each site
    is compared with at most ``NUM_TREES * leaf_sites`` others. The search is exact for up to ``leaf_sites`` sites.
    """
    items = stage(items.select("id", "vector"))
    k_with_self = k + 1
    sites = _deduplicate_vectors(items, k_with_self)
    leaves = spread(partition_into_leaves(sites, dim, leaf_sites), ["cell"]).groupBy(
        "cell"
    )
    leaf_pairs = leaves.applyInArrow(
        lambda leaf: _nearest_in_leaf(k_with_self, leaf), "site long, other long"
    )
    # Fallback candidates guarantee enough neighbours for a site whose leaves are all too small.
    fallback_sites = (
        sites.orderBy("vector").limit(k_with_self).agg(collect_list("site")).first()[0]
    )
    fallback_pairs = sites.select(
        "site", explode(lit(fallback_sites).cast("array<long>")).alias("other")
    )

    nearest = (
        leaf_pairs.union(fallback_pairs)
        .distinct()
        .join(sites.selectExpr("site AS other", "vector AS there", "members"), "other")
        .join(sites.select("site", "vector"), "site")
        .select(
            "vector",
            euclidean_distance("vector", "there", dim).alias("distance"),
            explode("members").alias("neighbour"),
        )
        .groupBy("vector")
        .agg(
            F.slice(
                sort_array(collect_list(struct("distance", "neighbour"))),
                1,
                k_with_self,
            ).alias("nearest")
        )
    )
    top_k = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    return (
        items.join(prepare_lookup(nearest), "vector")
        .select("id", posexplode(top_k).alias("index", "found"))
        .selectExpr("id", "index + 1 AS position", "found.neighbour", "found.distance")
    )


def partition_into_leaves(sites: DataFrame, dim: int, leaf_sites: int) -> DataFrame:
    """Assign each ``site`` and ``vector`` to one leaf ``cell`` per tree, with at most ``leaf_sites`` sites per leaf."""
    active = sites.selectExpr(
        "site", "vector", f"explode(sequence(1L, {NUM_TREES})) AS cell"
    )
    pivots = array(
        *(
            min_by("vector", xxhash64(lit(seed), "cell", "vector"))
            for seed in range(_NUM_PIVOTS)
        )
    )
    # Break ties between equidistant pivots by hash, so that every cell splits.
    nearest_pivot = "array_min(transform(gaps, (gap, i) -> struct(gap, xxhash64(i, cell, vector), i AS pivot))).pivot"
    checkpointer, leaves = IterationCheckpointer(), []
    while True:
        cells = active.groupBy("cell").agg(
            count("*").alias("sites"), array_distinct(pivots).alias("pivots")
        )
        oversized = stage(cells.filter(col("sites") > leaf_sites).drop("sites"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaves, active)
        leaves.append(
            stage(active.join(oversized, "cell", "left_anti").select(active.columns))
        )
        distances = active.join(oversized, "cell").withColumn(
            "gaps", distances_to_vectors("vector", "pivots", dim)
        )
        active = checkpointer.stage(
            distances.selectExpr(
                "site", "vector", f"xxhash64(cell, {nearest_pivot}) AS cell"
            )
        )


def _deduplicate_vectors(items: DataFrame, max_ids: int) -> DataFrame:
    """Assign a site id to each distinct vector, keeping its ``max_ids`` smallest ids; larger ones lose every tie."""
    rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    top_items = items.withColumn("rank", rank).filter(col("rank") <= max_ids)
    sites = top_items.groupBy("vector").agg(collect_list("id").alias("members"))
    return stage(sites.withColumn("site", monotonically_increasing_id()))


def _nearest_in_leaf(k: int, leaf: pa.Table) -> pa.Table:
    """Pair each site in a leaf with its ``k`` nearest sites, including itself and any ties at the k-th distance."""
    vectors = (
        leaf["vector"].combine_chunks().flatten().to_numpy().reshape(len(leaf), -1)
    )
    sq_distances = sum(np.subtract.outer(coords, coords) ** 2 for coords in vectors.T)
    kth = min(k, len(leaf)) - 1
    site_idx, neighbour_idx = np.nonzero(
        sq_distances <= np.partition(sq_distances, kth, axis=1)[:, [kth]]
    )
    return pa.table(
        {"site": leaf["site"].take(site_idx), "other": leaf["site"].take(neighbour_idx)}
    )
