"""Near-duplicate embedding detection by pairwise comparison within spherical k-means cells."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    mode,
    monotonically_increasing_id,
)

from yearloom.llm.batches import get_list_offsets, get_parent_indices
from yearloom.llm.spherical_kmeans import to_unit_matrix
from yearloom.llm.tiles import compare_in_tiles
from yearloom.llm.vector_cells import CellConfig, partition_into_cells
from yearloom.operators.graphs import connected_components
from yearloom.operators.partitioning import prepare_lookup
from yearloom.session import release_unused_resources
from yearloom.sources.scratch import stage, staging

CELL_ROWS = 4096
SAMPLE_ROWS = 32_768
SPARE_PROBES = 2

_CHUNK_ROWS = 256


def embedding_duplicate_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    spare_probes: int | None = SPARE_PROBES,
    cell_rows: int = CELL_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
) -> DataFrame:
    """Link vectors in the same group whose double-precision cosine similarity is at least ``threshold``.

    Return one row per id: ``id_column``, ``n_links`` (number of other vectors linked directly), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (whether the row's id is that minimum).

    Each group is partitioned into cells until none has more than ``cell_rows`` vectors to compare. Centroids are fitted
    on at most about ``sample_rows`` vectors. A cell that cannot be split is compared exhaustively, in blocks of
    ``cell_rows``. Given k centroids, a vector is assigned to the nearest log4(k) + ``spare_probes`` cells. At the
    default threshold, recall exceeds 99% even for borderline pairs. With ``spare_probes=None``, a vector is assigned to
    every cell whose boundary is within half the linking distance, which guarantees full recall.

    Vectors that are null, empty or zero, contain a null or non-finite component, or have a null group are never linked.
    Only vectors of the same dimension are compared. Identical vectors are deduplicated by a 128-bit hash first.
    Rows that share an id form one item, with the links of all its distinct vectors. Rows with a null id are dropped.
    Other columns are not read, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or (spare_probes or 0) < 0 or cell_rows < 1:
        raise ValueError(
            "the threshold must lie in [-1, 1], probes must not be negative, and a cell needs a row"
        )
    config = CellConfig(threshold, spare_probes, cell_rows, sample_rows, seed)
    vector = col(vector_column)
    vector_type = vectors.select(vector).dtypes[0][1]
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        (col(group_column) if group_column else lit(0)).alias("group"),
        (
            vector if vector_type == "array<float>" else vector.cast("array<double>")
        ).alias("vector"),
    ).filter("id IS NOT NULL")
    is_valid = "group IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    valid_df = df.filter(is_valid).withColumn(
        "digest", expr("struct(xxhash64(group, vector), xxhash64(vector, group))")
    )

    with staging() as materialize:
        members = materialize(valid_df.select("digest", "id").distinct())
        copy_counts = members.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        deduplicated = (
            valid_df.drop("id").dropDuplicates(["digest"]).join(copy_counts, "digest")
        )
        points = materialize(
            deduplicated.withColumn("point", monotonically_increasing_id())
        )
        links = materialize(_find_similarity_links(points, config, materialize))
        release_unused_resources(vectors.sparkSession)

        links_by_point = links.groupBy("point").agg(F.sum("links").alias("links"))
        links_by_digest = points.join(links_by_point, "point", "left").selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS links", "id AS least"
        )
        members = stage(
            members.join(links_by_digest, "digest").select("id", "links", "least")
        )
        edges = links.select("id", "least").union(members.drop("links")).toDF("a", "b")
        components = connected_components(edges).toDF("id", "root")

    all_items = df.selectExpr("id", "0L AS links").union(members.select("id", "links"))
    link_counts = all_items.groupBy("id").agg(F.sum("links").alias("n_links"))
    return link_counts.join(components, "id", "left").select(
        col("id").alias(id_column),
        "n_links",
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _find_similarity_links(
    points: DataFrame, config: CellConfig, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return rows of ``point``, ``id``, a partial link count (``links``) and a local minimum connected id (``least``).

    Points whose lowest-numbered inner cell is the same form a *core*. Link counts within a core are derived from its
    size, so the largest core in each cell does not need to be compared with itself.
    """
    assignments = partition_into_cells(points, config, materialize)
    cells_by_point = assignments.groupBy("point").agg(
        collect_set("cell").alias("cells"), expr("min(IF(inner, cell, NULL)) core")
    )
    assigned_points = materialize(points.drop("digest").join(cells_by_point, "point"))

    core_points = assigned_points.filter("core IS NOT NULL")
    core_stats = core_points.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("id").alias("least")
    )
    core_links = core_points.join(prepare_lookup(core_stats), "core").selectExpr(
        "point", "id", "size - copies AS links", "least"
    )

    cell_members = assigned_points.withColumn("cell", explode("cells"))
    largest_cores = (
        cell_members.filter("core IS NOT NULL")
        .groupBy("cell")
        .agg(mode("core", deterministic=True).alias("largest"))
    )
    candidates = cell_members.join(
        materialize(largest_cores), "cell", "left"
    ).selectExpr(
        "struct(group, size(vector), cell) AS cell",
        "coalesce(core = largest, false) AS passive",
        "array_compact(array_append(filter(cells, other -> other < cell), ~core)) AS elsewhere",
        *("point", "id", "copies", "vector"),
    )
    compare = partial(_compare_tile, config.threshold)
    schema = "point long, id long, links long, least long"
    return compare_in_tiles(
        candidates, "cell", config.cell_rows, compare, schema
    ).union(core_links.filter("links > 0"))


def _compare_tile(
    threshold: float, tile: pa.RecordBatch, pairs: np.ndarray
) -> pa.Table:
    """Return the link count and minimum connected id for each linked row in a tile.

    To avoid double counting, skip pairs whose ``elsewhere`` lists share a lower-numbered cell or a core.
    """
    unit_vectors = to_unit_matrix(tile["vector"])
    copy_counts = tile["copies"].to_numpy()
    chunks = [
        slice(start, min(start + _CHUNK_ROWS, len(pairs)))
        for start in range(0, len(pairs), _CHUNK_ROWS)
    ]
    adjacency = np.zeros_like(pairs)
    for chunk in chunks:
        columns = slice(chunk.start, None)
        adjacency[chunk, columns] = pairs[chunk, columns] & (
            unit_vectors[chunk] @ unit_vectors[columns].T >= threshold
        )

    linked_rows = np.union1d(
        np.flatnonzero(adjacency.any(axis=1)), np.flatnonzero(adjacency.any(axis=0))
    )
    for group_indices in _group_rows_by_value(tile["elsewhere"].take(linked_rows)):
        rows = linked_rows[group_indices]
        adjacency[np.ix_(rows[rows < len(adjacency)], rows)] = False

    link_counts = np.zeros(len(tile), np.int64)
    for chunk in chunks:
        rows = chunk.start + np.flatnonzero(adjacency[chunk].any(axis=1))
        link_counts += np.einsum("i,ij->j", copy_counts[rows], adjacency[rows])
        link_counts[rows] += np.einsum("ij,j->i", adjacency[rows], copy_counts)
    min_ids = _min_component_ids(adjacency, tile["id"].to_numpy())
    return pa.table(
        {
            "point": tile["point"],
            "id": tile["id"],
            "links": link_counts,
            "least": min_ids,
        }
    ).filter(link_counts > 0)


def _group_rows_by_value(lists: pa.ListArray) -> list[np.ndarray]:
    """For each value shared by multiple lists, return the row indices of those lists."""
    values = lists.flatten().to_numpy()
    order = np.argsort(values)
    groups = np.split(
        get_parent_indices(get_list_offsets(lists))[order],
        np.flatnonzero(np.diff(values[order])) + 1,
    )
    return [rows for rows in groups if len(rows) > 1]


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's component, using a breadth-first search that visits each node once."""
    min_ids, n_rows = ids.copy(), len(adjacency)
    unvisited = np.ones(len(ids), bool)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        component = []
        frontier = np.array([start] if unvisited[start] else [], np.int64)
        while len(frontier):
            unvisited[frontier] = False
            component.extend(frontier)
            is_adjacent = adjacency[frontier[frontier < n_rows]].any(axis=0)
            is_adjacent[:n_rows] |= adjacency[:, frontier].any(axis=1)
            frontier = np.flatnonzero(is_adjacent & unvisited)
        if component:
            min_ids[component] = ids[component].min()
    return min_ids
