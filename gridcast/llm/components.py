"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.frames import prepare_for_skew_join
from gridcast.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in the longest
    path, and a node's adjacency list is never collected in one place.
    """
    edges = materialize(_canonicalize_edges(edge_list), "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").filter("one <> other")
    return pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return _canonicalize_edges(
        joined.select(F.explode(F.array("node", "root")), "lowest")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, below, above)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("below") + F.max("above")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
