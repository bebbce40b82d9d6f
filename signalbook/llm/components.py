"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbook.sources.sinks import reuse


def _star(edges: DataFrame) -> DataFrame:
    """Point each ``v`` at the smallest node that its neighbour ``u`` sees (itself included)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def _is_settled(edges: DataFrame) -> bool:
    """Every node is either a root or the child of exactly one root."""
    ends = edges.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("root")).unionAll(
        edges.groupBy("v").agg(F.lit(0).alias("child"), F.lit(1).alias("root"))
    )
    seen = ends.groupBy("n").agg(F.sum("child").alias("child"), F.max("root").alias("root"))
    return seen.where(F.col("child") + F.col("root") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(u, v)``; a component is named by its smallest node.

    A large-star step hangs each larger neighbour of a node below the smallest node it sees, a
    small-star step does the same with the smaller neighbours; the number of rounds grows with the
    logarithm of the graph's size. Each round is written to the shared checkpoint folder, so a lost
    executor costs one re-read. Self links, repeated and reversed edges are allowed; an empty table
    gives an empty result.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = reuse(edges)
    while not _is_settled(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _star(large)
        hung = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            small.select("u", F.col("m").alias("v"))
        )
        edges = reuse(hung.where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
