"""Graph algorithms whose iteration count grows logarithmically with path length.

Nodes may be of any orderable type. Each iteration is checkpointed, so losing an executor recomputes only
part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from yearloom.operators.partitioning import prepare_lookup
from yearloom.sources.scratch import IterationCheckpointer


def follow_links(links: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` to its terminal node. Each node has at most one outgoing link.

    Return ``node``, ``end`` and ``hops``; the last two are null if the path enters a cycle. Pointer jumping
    doubles the distance covered in each iteration. Terminating paths occur in every length up to the longest,
    so once an iteration resolves no new path, all remaining paths lead to cycles.
    """
    paths = links.selectExpr("node", "next AS reached", "1L AS hops", "false AS ended")
    checkpointer = IterationCheckpointer()
    active_count = None
    while True:
        successors = paths.selectExpr(
            "node AS reached", "struct(reached, hops, ended) AS ahead"
        )
        paths = checkpointer.stage(
            paths.join(successors, "reached", "left").selectExpr(
                "node",
                "IF(ahead IS NULL, reached, ahead.reached) AS reached",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.ended, true) AS ended",
            )
        )
        prev_active_count = active_count
        active_count = paths.filter("NOT ended").count()
        if active_count in (0, prev_active_count):
            return paths.selectExpr(
                "node",
                "IF(ended, reached, NULL) AS end",
                "IF(ended, hops, NULL) AS hops",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to ``root``, the minimum node of its component.

    Roots and nodes with no edge to another node are omitted. This alternates the large-star and small-star
    steps of Kiveris et al. (2014) until the graph is a star forest. Each step is a per-node minimum and a join,
    so the neighbours of a high-degree node are never collected in one task, and the edge count never grows.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.stage(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpointer.stage(_small_star(_large_star(edges)))
    return edges.selectExpr("a AS node", "b AS root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping self-loops and duplicates."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        _symmetrize_edges(edges).groupBy("a").agg(expr("least(a, min(b)) AS target"))
    )
    return edges.join(
        prepare_lookup(min_neighbours).withColumnRenamed("a", "b"), "b"
    ).selectExpr("a", "target AS b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("target"))
    return (
        edges.join(prepare_lookup(min_neighbours), "a")
        .selectExpr("IF(b = target, a, b) AS a", "target AS b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(expr("count(*) > 1 AND bool_or(b < a) AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
