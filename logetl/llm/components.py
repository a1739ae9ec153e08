"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.sources.workspace import held_twice


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b; long); root is the least node it reaches.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its least neighbour, then hangs itself and its smaller
    neighbours there. Components keep their nodes and end as stars around their
    least node, after a number of rounds that grows with the logarithm of their
    size. Each round is computed once and held, so that plans stay short.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = held_twice(links.select(*ordered).where("a > b").distinct())
    seen = None
    while (now := _state(edges)) != seen:
        seen = now
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        edges = _hang(both, larger=True)
        edges = held_twice(_hang(edges, larger=False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) from neighbours of every node ``a`` to the least node among them and ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = edges.join(least, "a")
    moved = joined.where("b > a") if larger else joined
    hung = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        hung = hung.union(least.select("a", F.col("low").alias("b")))
    return hung.where("a > b").distinct()
