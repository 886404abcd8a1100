"""Distributed connected components, implemented using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.scratch import ScratchDir, MaterializedTable, look_up


def connected_components(
    input_edges: DataFrame, scratch: ScratchDir
) -> MaterializedTable:
    """Return ``(node, root)`` for every connected non-root node, where the root is its component's smallest node.

    ``input_edges`` has two columns of one orderable type. Direction, duplicates, self-loops and nulls are ignored.

    Each iteration hooks every node to its smallest neighbour, shortcuts those pointers and rewires the other
    edges along them, until every component is a star. The edge count never grows, and a path converges in
    a logarithmic number of iterations. Adjacency lists are never collected: the smallest neighbour is a
    map-side aggregate, and the joins salt high-degree nodes to handle skew.
    """
    edges = scratch.store(_canonicalize_edges(input_edges.toDF("node", "root")))
    while (non_star_nodes := scratch.store(_find_non_star_nodes(edges.frame))).rows:
        edges = scratch.store(
            _canonicalize_edges(_rewire_edges(edges.frame, non_star_nodes))
        )
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_df = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return oriented_df.distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, with their ``lowest`` neighbour."""
    neighbours_df = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    node_stats_df = neighbours_df.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats_df.filter("lowest < node AND degree > 1").select("node", "lowest")


def _rewire_edges(edges: DataFrame, non_star_nodes: MaterializedTable) -> DataFrame:
    """Replace each edge endpoint that is a non-star node with that node's smallest neighbour.

    On a node's edge to its own smallest neighbour, only the smaller endpoint moves, which preserves connectivity.
    """
    for endpoint in ("node", "root"):
        edges = look_up(
            edges,
            non_star_nodes._replace(
                frame=non_star_nodes.frame.toDF(endpoint, f"below_{endpoint}")
            ),
            [endpoint],
        )
    return edges.selectExpr(
        "IF(below_node < root, below_node, node) AS node",
        "coalesce(below_root, root) AS root",
    )
