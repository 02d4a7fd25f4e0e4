"""Distributed connected components using the large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tillscope.operators.joins import null_safe_join
from tillscope.workspace import Workspace


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = null_safe_join(
        edges, _get_min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = null_safe_join(edges, _get_min_neighbours(edges), ["high"])
    return edges_with_min.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    degrees = endpoints.agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("leaf")
    )
    return degrees.filter(col("leaf") & (col("links") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Edges are rewired until
    each component is a star around its root (Kiveris et al., 2014, "Connected Components in
    MapReduce and Beyond"). A chain of n nodes takes about log n iterations, the edge count never
    grows, and no step collects a node's adjacency list.
    """
    spark = edges.sparkSession
    workspace = Workspace(spark, "links")
    edges = workspace.save(edges)
    while not _is_star_forest(edges):
        previous_workspace = workspace
        workspace = Workspace(spark, "links")
        edges = workspace.save(_small_star(_large_star(edges)))
        previous_workspace.discard()
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "root")
