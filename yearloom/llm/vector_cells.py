"""Partitioning of vectors into overlapping cells of bounded size, so that similar vectors share a cell.

Spherical k-means partitions each group of vectors into cells and recursively splits oversized cells. One level handles
about a million vectors per group, and two levels a few hundred million. A cell's centroids are fitted in a task and
shuffled only to that cell's vectors, so the centroid count is not limited by driver memory or broadcast size.

A vector is *inner* to a cell if its angle to the centroid is at most half the threshold angle. Inner vectors all match
each other without being compared, so they do not count towards the cell size limit.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from yearloom.llm.frames import seeded_uniform
from yearloom.llm.spherical_kmeans import (
    ROUNDING_TOLERANCE,
    assign_cells,
    to_unit_matrix,
    fit_centroids,
)
from yearloom.operators.partitioning import spread

_KMEANS_ITERATIONS = 6
_LEAST_CENTRES, _SAMPLE_PER_CENTRE = 32, 16
# Allocate enough centroids for this many assignments per vector, leaving headroom for skewed cell sizes.
_PLANNED_ASSIGNMENTS = 12
_SHARD_ROWS = 16_384
# Split a cell only if that reduces its pairwise comparisons to less than this fraction.
_MAX_SPLIT_COST_RATIO = 0.9


@dataclass(frozen=True)
class CellConfig:
    """Cell partitioning settings. See ``embedding_duplicate_groups`` for details."""

    threshold: float
    spare_probes: int | None
    cell_rows: int
    sample_rows: int
    seed: int

    def seats(
        self, points: np.ndarray, centroids: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells and return the point index, cell index and inner flag of each assignment.

        The probe count grows by one for each fourfold increase in centroids. Spare probes apply only at the first
        level, because at deeper levels a similar pair can be found through any of the parent cells it shares.
        """
        n_probes = len(centroids)
        if self.spare_probes is not None:
            n_probes = max(round(math.log2(len(centroids)) / 2), 2) + (
                0 if level else self.spare_probes
            )
        rows, cells, cosines = assign_cells(
            points, centroids, math.sqrt(2 - 2 * self.threshold) / 2, n_probes
        )
        return (
            rows,
            cells,
            cosines >= math.sqrt((1 + self.threshold) / 2) + ROUNDING_TOLERANCE,
        )


def partition_into_cells(
    points_df: DataFrame, config: CellConfig, stage_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(point, cell, inner)`` assignments for a staged DataFrame of ``(point, group, vector)`` rows."""
    assignments_df = points_df.selectExpr(
        "point", "xxhash64(group, size(vector)) AS cell", "false AS inner", "vector"
    )
    leaf_dfs = []
    for level in count():
        sizes_df = assignments_df.groupBy("cell").agg(
            F.count("*").alias("n_all"), count_if(~col("inner")).alias("n_outer")
        )
        oversized_df = stage_fn(
            sizes_df.filter(col("n_outer") > (config.cell_rows if level else 1))
        )
        if oversized_df.isEmpty():
            return reduce(
                DataFrame.union,
                (
                    df.select("point", "cell", "inner")
                    for df in [*leaf_dfs, assignments_df]
                ),
            )
        members_df = assignments_df.join(oversized_df, "cell")
        if level:
            members_df = stage_fn(
                members_df.join(points_df.select("point", "vector"), "point")
            )
        centroids_df = stage_fn(_fit_cell_centroids(members_df, config, level))
        leaf_dfs.append(
            assignments_df.join(centroids_df.select("cell"), "cell", "left_anti")
        )
        assignments_df = stage_fn(_split_cells(members_df, centroids_df, config, level))


def _fit_cell_centroids(
    members_df: DataFrame, config: CellConfig, level: int
) -> DataFrame:
    """Fit centroids for each cell worth splitting. Inner vectors make up at most a fifth of a cell's sample."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("draw", "ascending"), ("point", "ascending")])
        points = to_unit_matrix(sample["vector"].combine_chunks())
        n_outer = sample["inner"].combine_chunks().false_count
        centroids = fit_centroids(
            points, sample["n_centres"][0].as_py(), config.threshold, _KMEANS_ITERATIONS
        )
        _, cells, is_inner = config.seats(points, centroids, level)
        should_split = (
            np.bincount(cells[~is_inner]) ** 2
        ).sum() < _MAX_SPLIT_COST_RATIO * n_outer**2
        return (
            sample.select(["cell", "n_all"])[:1]
            .append_column("centres", [[centroids.tobytes()]])
            .filter([should_split])
        )

    n_required = ceil(col("n_outer") * _PLANNED_ASSIGNMENTS / config.cell_rows)
    n_centroids = greatest(
        least(n_required, lit(config.sample_rows // _SAMPLE_PER_CENTRE)),
        lit(_LEAST_CENTRES),
    )
    effective_population = expr(
        "IF(inner, greatest(4 * (n_all - n_outer), n_outer), n_outer)"
    )
    candidates_df = members_df.withColumns(
        {
            "n_centres": n_centroids,
            "draw": seeded_uniform(config.seed, "cell", "vector")
            * effective_population,
        }
    )
    sample_df = spread(
        candidates_df.filter(col("draw") < col("n_centres") * _SAMPLE_PER_CENTRE),
        ["cell"],
    )
    return sample_df.groupBy("cell").applyInArrow(
        fit_cell, "cell long, n_all long, centres binary"
    )


def _split_cells(
    members_df: DataFrame, centroids_df: DataFrame, config: CellConfig, level: int
) -> DataFrame:
    """Assign vectors to child cells by sharding each parent cell and replicating its centroids to every shard."""

    def assign_shard(shard: pa.Table, centroid_table: pa.Table) -> pa.Table:
        rows = np.empty(0, np.int64)
        cells = np.empty(0, np.int64)
        is_inner = np.empty(0, bool)
        if len(shard) and len(centroid_table):
            points = to_unit_matrix(shard["vector"].combine_chunks())
            centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
                -1, points.shape[1]
            )
            rows, cells, is_inner = config.seats(points, centroids, level)
        return (
            shard.select(["point", "cell"])
            .take(rows)
            .append_column("new", [cells])
            .append_column("inner", [is_inner])
        )

    keys = ["cell", "shard"]
    n_shards = ceil(col("n_all") / _SHARD_ROWS)
    sharded_df = members_df.select(
        "point", "vector", "cell", pmod(xxhash64("point"), n_shards).alias("shard")
    )
    replicated_df = centroids_df.select(
        "centres", "cell", explode(sequence(lit(0), n_shards - 1)).alias("shard")
    )
    cogrouped = (
        spread(sharded_df, keys)
        .groupBy(keys)
        .cogroup(spread(replicated_df, keys).groupBy(keys))
    )
    assignments_df = cogrouped.applyInArrow(
        assign_shard, "point long, cell long, new long, inner boolean"
    )
    return assignments_df.select(
        "point", xxhash64("cell", "new").alias("cell"), "inner"
    )
