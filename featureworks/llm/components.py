"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint
from featureworks.operators.joins import lookup_join, materialize_with_size


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node it can reach.

    The smallest node of each component is omitted from the result. In each iteration, every node takes its smallest
    neighbour as its parent. The edge to the parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints (Liu and Tarjan, 2019). Long paths halve in length with each iteration, and no task has to
    hold all edges of a node.
    """
    edges = checkpoint(_canonicalize_edges(edge_list, *edge_list.columns))
    while True:
        parents = materialize_with_size(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        neighbour_parents = parents.reshaped(
            parents.frame.toDF("neighbour", "neighbour_parent")
        )
        joined = lookup_join(
            lookup_join(edges, parents, ["node"]),
            neighbour_parents,
            ["neighbour"],
            keys_like=edges,
        )
        is_parent_edge = F.col("neighbour") == F.col("parent")
        if not joined.agg(
            F.bool_or(~is_parent_edge | F.col("neighbour_parent").isNotNull())
        ).first()[0]:
            return parents.frame.toDF("node", "component")
        redirected_edges = joined.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("neighbour_parent", "neighbour").alias("other"),
        )
        edges = checkpoint(_canonicalize_edges(redirected_edges, "one", "other"))


def _canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    non_loops = edges.filter(F.col(src) != F.col(dst))
    return non_loops.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    ).distinct()
