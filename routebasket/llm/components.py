"""Compute the connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from routebasket.sources.storage import materialize, release_materialized


def _replace_with_roots(edges: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots.

    Both sides of the join are materialized, so Spark can split partitions skewed by high-degree nodes.
    """
    lookup = roots.select(col("node").alias(column), col("root").alias("new_name"))
    return edges.join(lookup, column, "left").withColumn(
        column, coalesce("new_name", column)
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a materialized forest at its root by pointer jumping, halving path lengths on each pass."""
    while True:
        grandparents = materialize(
            _replace_with_roots(parents.select("node", "root"), "root", parents)
        )
        release_materialized(parents)
        if grandparents.filter(col("new_name").isNotNull()).isEmpty():
            return grandparents
        parents = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has non-null endpoints ``a`` and ``b``, in either order, and may contain duplicates and self-loops.
    Each iteration merges every tree into its smallest neighbouring tree, which at least halves the number of trees
    every two iterations.
    """
    roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    cross_edges = None
    while True:
        oriented = (
            edges.filter(col("a") != col("b"))
            .select(greatest("a", "b"), least("a", "b"))
            .toDF("a", "b")
        )
        prev_cross_edges = cross_edges
        cross_edges = materialize(oriented.distinct())
        if prev_cross_edges is not None:
            release_materialized(prev_cross_edges)
        if cross_edges.isEmpty():
            return roots.select("node", "root")
        min_neighbours = cross_edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        forest = materialize(roots.select("node", "root").union(min_neighbours))
        release_materialized(roots)
        roots = _compress_paths(forest)
        edges = _replace_with_roots(
            _replace_with_roots(cross_edges, "a", roots).select("a", "b"), "b", roots
        )
