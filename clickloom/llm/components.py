"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.scratch import stored


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to the smallest node in its component, ``root``.

    Roots have no row of their own. The number of steps is logarithmic in component size, and each
    step is an aggregation and a join, so no task holds a node's full adjacency list in memory.
    """
    edges = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = stored(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, larger)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("larger") & (F.count("*") > 1)).alias("inner"))
        .filter("`inner`")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("node").agg(F.min("root").alias("least")), "neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return stored(
        joined.select("node", F.coalesce("least", "root").alias("root")), "edges"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour, replacing the old edges."""
    joined = edges.join(_min_neighbours(edges), "node")
    return stored(
        joined.selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        ).distinct(),
        "edges",
    )
