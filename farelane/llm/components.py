"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, least

from farelane.workspace import Materializer


def connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given an edge list of two integer columns.

    Roots have no row of their own. Converges in a logarithmic number of iterations using only aggregations and
    joins, so no task has to collect a node's adjacency list.
    """
    edges = store(_orient_edges(links))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = edges.join(
            store(_min_neighbours(symmetric_edges).withColumnRenamed("node", "root")),
            "root",
        )
        large_star = store(large_star.select("node", col("lowest").alias("root")))
        small_star = large_star.join(store(_min_neighbours(large_star)), "node")
        edges = store(
            _orient_edges(small_star.select(explode(array("node", "root")), "lowest"))
        )
    return edges


def _orient_edges(links: DataFrame) -> DataFrame:
    edges = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("root")
    )
    return edges.where("node != root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its outgoing neighbours."""
    return edges.groupBy("node").agg(least("node", F.min("root")).alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(expr("stack(2, node, 1, root, 0) as (node, points)"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("outgoing"), count("*").alias("degree")
    )
    return degrees.where("outgoing > 0 and degree > 1").isEmpty()
