"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(*ends: tuple[str, str]):
    """One row ``node, root`` for each of the given pairs of columns."""
    return F.inline(F.array(*[F.struct(F.col(node).alias("node"), F.col(root).alias("root")) for node, root in ends]))


def is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs under one root and no root hangs under another."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("hangs")), F.struct(F.col("root").alias("end"), F.lit(0).alias("hangs")),
    )))
    roles = ends.groupBy("end").agg(F.sum("hangs").alias("above"), F.min("hangs").alias("only_hangs"))
    return roles.where("above > 1 OR (above = 1 AND only_hangs = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the component's smallest node.

    Alternates two steps until only stars are left: hang a node's larger
    neighbours under its smallest neighbour, then the smaller ones. Components
    turn into stars in about as many rounds as the logarithm of their length.
    Nodes of high degree only meet partial minima before a shuffle.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    while not is_star_forest(edges):
        both = edges.select(_edges(("node", "root"), ("root", "node")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = large.join(low, "node").select(_edges(("node", "low"), ("root", "low"))).where("node != root").distinct().checkpoint()
    return edges
